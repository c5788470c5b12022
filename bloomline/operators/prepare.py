"""Row preparation: stamping, dropping, cleaning, renaming, stacking and joining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import float32
from .ordering import global_positions
from .sizing import broadcast_if_small
from ..schema import DATA_COLUMNS, MEASUREMENTS, TARGET, col
from ..session import cut_lineage


def stamp_ingest_time(df: DataFrame, at=None, column: str = "timestamp") -> DataFrame:
    """Set ``column`` to one instant for every row, keeping its position.

    ``at`` may be a datetime or timestamp text; when absent it is the
    query's start time, which Spark fixes once per query.
    """
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def drop_columns(df: DataFrame, names: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Remove columns by name, ignoring case; unknown names are ignored."""
    wanted = {n.lower() for n in names}
    return df.select(*[col(c) for c in df.columns if c.lower() not in wanted])


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None, drop_nan: bool = False) -> DataFrame:
    """Keep rows whose checked columns are all non-NULL (NaN is a value unless ``drop_nan``)."""
    names = list(columns) if columns is not None else list(df.columns)
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in names:
        cond = cond & col(c).isNotNull()
        if drop_nan and types[c] in ("double", "float"):
            cond = cond & ~F.isnan(col(c))
    return df.where(cond)


def clean_staging(staging: DataFrame) -> DataFrame:
    """The processed rows: the ingest time dropped, then rows with any NULL dropped."""
    return drop_null_rows(drop_columns(staging, ["timestamp"]))


def rename_column(df: DataFrame, old: str = "species", new: str = "target") -> DataFrame:
    """Rename one column in place; an absent column leaves the table unchanged."""
    return df.withColumnsRenamed({old: new}) if old in df.columns else df


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def category_dictionary(df: DataFrame, column: str) -> DataFrame:
    """Each distinct non-NULL text of ``column`` with its 0-based code-point rank.

    Distinct values are found with a partial aggregation; the dictionary
    is small (one row per category), so ranking it on one partition is
    cheap and exact.
    """
    distinct = df.select(col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    ranked = global_positions(distinct, [F.col("value").cast("binary")], name="code")
    return ranked.select(F.col("value").alias(column), "code")


def encode_categories(df: DataFrame, column: str, dictionary: DataFrame | None = None,
                      output: str | None = None) -> DataFrame:
    """Replace ``column`` by its dictionary code in place; NULL and unseen texts give -1."""
    dictionary = category_dictionary(df, column) if dictionary is None else dictionary
    out_name = output or column
    d = dictionary.select(F.col(column).alias("__cat"), F.col("code").alias("__code"))
    joined = df.join(broadcast_if_small(d), col(column) == F.col("__cat"), "left")
    code = F.coalesce(F.col("__code"), F.lit(-1)).cast("bigint")
    return joined.select(*[code.alias(out_name) if c == column else col(c) for c in df.columns])


def split_features_target(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Training examples: every non-target column as a float vector, and the target."""
    features = [col(c) for c in df.columns if c != target]
    return df.select(F.array(*[f.cast("float") for f in features]).alias("features"),
                     col(target).cast("bigint").alias("target"))


def attach_labels(features: DataFrame, labels: DataFrame, key: str = "specimen_id") -> DataFrame:
    """Full outer join of feature and label rows on ``key``; unmatched rows kept.

    Written as every label row with its features (left join) plus the
    features without a label (anti-join against the distinct label keys).
    Adaptive execution can split a key holding a large share of the label
    rows across tasks here, which it cannot do for a full outer join. It
    sizes tasks by compressed bytes, so each join has the wide feature rows
    on one side: a task of keys alone would hold many times as many rows.
    The result is the same multiset.
    """
    f_cols = [c for c in features.columns if c != key]
    l_cols = [c for c in labels.columns if c != key]
    order = [key, *f_cols, *l_cols]
    labelled = labels.join(features, key, "left")
    unlabelled = features.join(labels.select(key).distinct(), key, "left_anti")
    return labelled.select(*order).unionByName(unlabelled, allowMissingColumns=True).select(*order)


def dataset_shape(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Row count (0 when empty) and feature count (columns minus the target)."""
    n_features = len([c for c in df.columns if c != target])
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(n_features).cast("int").alias("features"))


def detect_new_rows(source: DataFrame, seen: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Multiset difference: rows of ``source`` not yet held in ``seen``.

    A distinct row occurring s times in source and t times in seen comes
    out max(0, s - t) times; NULL equals NULL and NaN equals NaN.
    """
    cols = [col(c) for c in columns]
    return source.select(*cols).exceptAll(seen.select(*cols))


def detect_few_new_rows(source: DataFrame, seen: DataFrame, columns: Sequence[str] = DATA_COLUMNS,
                        buckets: int = 1 << 16) -> DataFrame:
    """The rows of :func:`detect_new_rows`, without a shuffle of what both tables hold alike.

    Rows fall into buckets by a hash of their content. Each bucket has a row
    count and two additive checksums (64 bits together), which every task sums
    up before they are shuffled; rows are compared only in buckets where the
    tables differ. This pays when new rows are fewer than ``buckets``. When
    most buckets differ, all rows are compared at once. Both tables are read
    twice, so they must be stored ones.
    """
    content = [c for name in columns for c in (F.isnull(col(name)), col(name))]
    bucket = F.pmod(F.xxhash64(*content), F.lit(buckets)).cast("int").alias("bucket")
    check = F.xxhash64(F.lit("check"), *content)

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        parts = [F.lit(1), F.shiftright(check, 32), check.bitwiseAND(F.lit(0xFFFFFFFF))]
        return rows.select(bucket, *[(p * F.lit(sign)).cast("bigint").alias(f"s{k}") for k, p in enumerate(parts)])

    sums = signed(source, 1).unionByName(signed(seen, -1)).groupBy("bucket").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(3)])
    changed = cut_lineage(sums.where("s0 <> 0 OR s1 <> 0 OR s2 <> 0").select("bucket"))
    if changed.count() > buckets // 2:
        return detect_new_rows(source, seen, columns)

    def affected(rows: DataFrame) -> DataFrame:
        # At most half of ``buckets`` numbers are broadcast.
        own = rows.select(*[col(c) for c in columns], bucket.alias("__bucket"))
        return own.join(F.broadcast(changed), F.col("__bucket") == F.col("bucket"), "left_semi")

    return detect_new_rows(affected(source), affected(seen), columns)


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def training_rows(processed: DataFrame, n_classes: int = 3, features: Sequence[str] = MEASUREMENTS,
                  target: str = TARGET) -> DataFrame:
    """Processed rows usable for training: target in range, features finite."""
    cond = col(target).between(0, n_classes - 1)
    for m in features:
        cond = cond & finite(col(m))
    return processed.where(cond)


def is_heldout(measurements: Sequence[str] = MEASUREMENTS) -> Column:
    """Held-out rule: round(100 x sum of measurements) mod 5 = 0 (equal rows agree).

    The remainder is taken in double precision, which holds sums beyond the
    range of bigint too. ``rint`` takes halves to the even number, so those it
    takes down go up one; Spark's ``round`` goes through decimal text, which
    takes longer than reading the row.
    """
    total = None
    for m in measurements:
        total = col(m) if total is None else total + col(m)
    size = F.abs(total * F.lit(100.0))
    down = (size - F.rint(size) == 0.5).cast("double")
    return (F.rint(size) + down) % F.lit(5.0) == 0


def features_float32(df: DataFrame, measurements: Sequence[str] = MEASUREMENTS) -> list[Column]:
    return [float32(col(m)) for m in measurements]
