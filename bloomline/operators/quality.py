"""Data-quality reports over labelled rows, staging runs and raw exports.

Rows are "equal" when all data values are equal, NULL equal to NULL and
NaN equal to NaN, which is exactly Spark's grouping semantics, so every
report here is a (partial + final) aggregation keyed on the columns.
A hot key (the backfill run, a specimen with many label rows) is reduced
map-side before the shuffle, so no task receives its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import is_bad_number, is_missing_text
from ..schema import DATA_COLUMNS, MEASUREMENTS, TARGET, col
from .prepare import finite


def label_conflicts(targets: DataFrame, key: str = "specimen_id", n_classes: int = 3) -> DataFrame:
    """Specimens with two or more distinct in-range targets."""
    valid = F.when(F.col(TARGET).between(0, n_classes - 1), F.col(TARGET))
    out = targets.groupBy(key).agg(
        F.array_sort(F.collect_set(valid)).alias("targets"),
        F.count(F.lit(1)).cast("bigint").alias("label_rows"))
    return out.where(F.size("targets") >= 2)


def label_coverage(features: DataFrame, targets: DataFrame, key: str = "specimen_id") -> DataFrame:
    """Specimens with features and labels, only features, only labels; repeated label rows.

    Label rows are reduced per specimen first (row count and distinct
    targets, NULL counted as one value), then joined to the feature keys.
    """
    f = features.select(key).distinct().withColumn("__f", F.lit(True))
    t = targets.groupBy(key).agg(
        F.count(F.lit(1)).alias("__rows"),
        (F.size(F.collect_set(TARGET)) + F.max(F.col(TARGET).isNull().cast("int"))).alias("__pairs"))
    both = f.join(t, key, "full")
    return both.agg(
        F.count_if(F.col("__f").isNotNull() & F.col("__rows").isNotNull()).cast("bigint").alias("matched"),
        F.count_if(F.col("__f").isNotNull() & F.col("__rows").isNull()).cast("bigint").alias("features_only"),
        F.count_if(F.col("__f").isNull() & F.col("__rows").isNotNull()).cast("bigint").alias("labels_only"),
        F.coalesce(F.sum(F.col("__rows") - F.col("__pairs")), F.lit(0)).cast("bigint").alias("repeated_label_rows"))


def reject_reason(numeric: Sequence[str], label: str) -> Column:
    """'bad_number', 'missing_value', 'missing_species' or NULL for a usable line."""
    bad = F.lit(False)
    missing = F.lit(False)
    for c in numeric:
        bad = bad | is_bad_number(col(c))
        missing = missing | is_missing_text(col(c))
    return (F.when(bad, F.lit("bad_number"))
            .when(missing, F.lit("missing_value"))
            .when(is_missing_text(col(label)), F.lit("missing_species")))


def field_sheet_rejects(sheets: DataFrame, numeric: Sequence[str], label: str = "species") -> DataFrame:
    """Lines of a text export that cannot become a complete row, with the reason."""
    return sheets.withColumn("reason", reject_reason(numeric, label)).where(F.col("reason").isNotNull())


def _is_nan(c: Column) -> Column:
    return F.coalesce(F.isnan(c), F.lit(False))


def ingest_run_profile(staging: DataFrame, run: str = "timestamp",
                       columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Size, complete rows, NaN rows and distinct data rows of every run."""
    complete = F.lit(True)
    any_nan = F.lit(False)
    for c in columns:
        complete = complete & col(c).isNotNull()
        if c != TARGET:
            any_nan = any_nan | _is_nan(col(c))
    per_row = staging.groupBy(col(run).alias(run), *[col(c) for c in columns]).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(complete).alias("complete"),
        F.count_if(any_nan).alias("nan"))
    return per_row.groupBy(run).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("complete").cast("bigint").alias("complete_rows"),
        F.sum("nan").cast("bigint").alias("nan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))


def feature_profile(staging: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """NULL and NaN counts, range, mean and sample deviation of each column, one pass."""
    types = dict(staging.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for k, c in enumerate(columns):
        v = col(c).cast("double")
        is_nan = _is_nan(v) if types[c] in ("double", "float") else F.lit(False)
        value = F.when(~is_nan, v)
        aggs += [F.count_if(col(c).isNull()).alias(f"n{k}"), F.count_if(is_nan).alias(f"nan{k}"),
                 F.min(value).alias(f"min{k}"), F.max(value).alias(f"max{k}"),
                 F.avg(value).alias(f"mean{k}"), F.stddev_samp(value).alias(f"sd{k}")]
    wide = staging.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("__rows").cast("bigint").alias("rows"),
                 F.col(f"n{k}").cast("bigint").alias("nulls"), F.col(f"nan{k}").cast("bigint").alias("nans"),
                 F.col(f"min{k}").alias("min"), F.col(f"max{k}").alias("max"),
                 F.col(f"mean{k}").alias("mean"), F.col(f"sd{k}").alias("stddev"))
        for k, c in enumerate(columns)
    ])
    return wide.select(F.explode(rows).alias("__p")).select("__p.*")


def class_balance(processed: DataFrame, target: str = TARGET) -> DataFrame:
    """Rows per target value and each value's share of all rows."""
    counts = processed.groupBy(col(target).alias("target")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    # One row per class value: the window over the whole (tiny) result is cheap.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("target", "rows", (F.col("rows") / total).alias("share"))


def staging_duplicates(staging: DataFrame, run: str = "timestamp",
                       columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Data rows held more than once, with copies, runs and first and last run."""
    return (staging.groupBy(*[col(c) for c in columns])
            .agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
                 F.count_distinct(col(run)).cast("bigint").alias("runs"),
                 F.min(col(run)).alias("first_run"), F.max(col(run)).alias("last_run"))
            .where(F.col("copies") >= 2))


def distinct_rows(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """One copy of each distinct data row."""
    return df.select(*[col(c) for c in columns]).distinct()


def first_seen_rows_by_run(staging: DataFrame, run: str = "timestamp",
                           columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Rows per run and the distinct data rows first staged by that run."""
    stamped = staging.where(col(run).isNotNull())
    sizes = stamped.groupBy(col(run).alias(run)).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    first = (stamped.groupBy(*[col(c) for c in columns]).agg(F.min(col(run)).alias(run))
             .groupBy(run).agg(F.count(F.lit(1)).cast("bigint").alias("new_rows")))
    return sizes.join(first, run, "left").select(
        run, "rows", F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"))


def feature_quantiles(processed: DataFrame, probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
                      features: Sequence[str] = MEASUREMENTS, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the finite values of each feature (rank error ~1/accuracy)."""
    probs = [float(p) for p in probabilities]
    aggs = [F.percentile_approx(F.when(finite(col(c)), col(c)), probs, accuracy).alias(f"q{k}")
            for k, c in enumerate(features)]
    wide = processed.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(p).alias("q"), F.col(f"q{k}")[j].alias("value"))
        for k, c in enumerate(features) for j, p in enumerate(probs)
    ])
    return wide.select(F.explode(rows).alias("__q")).select("__q.*")


def _row_identity(columns: Sequence[str]) -> Column:
    """A struct equal for equal rows: NULL flags keep NULL apart from values, -0.0 is 0.0."""
    parts = []
    for c in columns:
        v = col(c)
        parts += [F.when(v == 0, F.lit(0)).otherwise(v).alias(c), v.isNull().alias(c + "_null")]
    return F.struct(*parts)


def distinct_rows_estimate(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct data rows."""
    return df.agg(F.approx_count_distinct(_row_identity(columns), rsd).cast("bigint").alias("distinct_rows"))


def stratified_sample(processed: DataFrame, fractions: dict | None = None, seed: int = 0,
                      target: str = TARGET) -> DataFrame:
    """Keep each row independently with its class's probability.

    The draw is a hash of the seed, the row's values and its number among
    equal rows, so it does not depend on how the rows are partitioned.
    """
    fractions = fractions or {0: 0.01, 1: 0.01, 2: 0.01}
    rows = processed.where(col(target).isin(*fractions.keys()))
    names = [f"`{c}`" for c in rows.columns]
    copies = (rows.groupBy(*names).agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n")))))
    draw = F.pmod(F.xxhash64(F.lit(seed), *names, "__copy"), F.lit(1 << 40)) / float(1 << 40)
    chance = F.coalesce(*[F.when(col(target) == int(k), F.lit(float(v))) for k, v in fractions.items()])
    return copies.where(draw < chance).select(*names)
