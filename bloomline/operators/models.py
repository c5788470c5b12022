"""Model tables: stored weights, their integrity, versions and serving history.

Weights are rows ``(model, version, layer, out_idx, in_idx, value)`` with
in_idx -1 for biases. A version is *loadable* when every position of the
network shape has rows, the rows of a position agree, nothing lies outside
the shape and every value is finite. The weights table holds a fixed,
small number of rows per version, so the parameters of the versions being
scored are fetched to the driver (bounded and checked) and inlined into
the scoring expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.network import Network
from ..schema import LAYER_SHAPES, PARAMETER_COUNT
from .sizing import broadcast_if_small

KEY = ["model", "version"]
POSITION = ["layer", "out_idx", "in_idx"]
MOST_PARAMETERS = 1 << 27  # 1 GB of values, which every scoring task holds

def in_shape(shapes=LAYER_SHAPES) -> Column:
    """True when (layer, out_idx, in_idx) is a position of the network."""
    cond = F.lit(False)
    for layer, (n_out, n_in) in enumerate(shapes):
        cond = cond | ((F.col("layer") == layer) & F.col("out_idx").between(0, n_out - 1)
                       & F.col("in_idx").between(-1, n_in - 1))
    return F.coalesce(cond, F.lit(False))


def _finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def integrity(weights: DataFrame, catalog: DataFrame | None = None,
              shapes=LAYER_SHAPES) -> DataFrame:
    """One row per (model, version) in weights or catalog with its defects."""
    expected = sum(n_out * (n_in + 1) for n_out, n_in in shapes)
    w = weights.select(*KEY, *POSITION, "value").withColumn("in_shape", in_shape(shapes))
    per_position = (
        w.where("in_shape").groupBy(*KEY, *POSITION)
        .agg(F.count_distinct("value").alias("n_values"))
        .groupBy(*KEY)
        .agg(F.count("*").cast("int").alias("positions"),
             F.count_if(F.col("n_values") > 1).cast("int").alias("conflicting"))
    )
    distinct_rows = (
        w.groupBy(*KEY, *POSITION, "value").count()
        .groupBy(*KEY).agg(F.count("*").alias("distinct_rows"))
    )
    totals = w.groupBy(*KEY).agg(
        F.count("*").alias("rows"),
        F.count_if(~F.col("in_shape")).alias("extra_rows"),
        F.count_if(~_finite(F.col("value"))).alias("non_finite"),
    )
    stats = (
        totals.join(distinct_rows, KEY, "left").join(per_position, KEY, "left")
        .select(*KEY, F.lit(True).alias("in_weights"),
                F.coalesce("positions", F.lit(0)).alias("positions"),
                "extra_rows",
                F.coalesce("conflicting", F.lit(0)).alias("conflicting"),
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "non_finite")
    )
    if catalog is not None:
        registered = catalog.select(*KEY).distinct().withColumn("in_catalog", F.lit(True))
        stats = stats.join(registered, KEY, "full")
    else:
        stats = stats.withColumn("in_catalog", F.lit(False))
    return stats.select(
        *KEY,
        F.coalesce("in_weights", F.lit(False)).alias("in_weights"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("positions", F.lit(0)).cast("int").alias("positions"),
        F.coalesce("extra_rows", F.lit(0)).cast("bigint").alias("extra_rows"),
        F.coalesce("conflicting", F.lit(0)).cast("int").alias("conflicting"),
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce("non_finite", F.lit(0)).cast("bigint").alias("non_finite"),
        (F.coalesce("in_weights", F.lit(False))
         & (F.col("positions") == expected) & (F.col("extra_rows") == 0)
         & (F.col("conflicting") == 0) & (F.col("non_finite") == 0)).alias("loadable"),
    )


def loadable_versions(weights: DataFrame, shapes=LAYER_SHAPES) -> DataFrame:
    """(model, version) of every loadable stored version."""
    return integrity(weights, None, shapes).where("loadable").select(*KEY)


def loadable_weights(weights: DataFrame, shapes=LAYER_SHAPES) -> DataFrame:
    """One row per position of every loadable version (exact repeats collapse)."""
    ok = loadable_versions(weights, shapes)
    return (weights.select(*KEY, *POSITION, "value").dropDuplicates()
            .join(broadcast_if_small(ok), KEY, "left_semi"))


def _defects(row) -> str:
    problems = []
    if not row["in_weights"]:
        problems.append("no stored weights")
    if row["positions"] != PARAMETER_COUNT:
        problems.append(f"{PARAMETER_COUNT - row['positions']} missing positions")
    if row["extra_rows"]:
        problems.append(f"{row['extra_rows']} rows outside the shape")
    if row["conflicting"]:
        problems.append(f"{row['conflicting']} positions with conflicting values")
    if row["non_finite"]:
        problems.append(f"{row['non_finite']} non-finite values")
    return ", ".join(problems) or "unknown defect"


def fetch_network(weights: DataFrame, model: str, version: int) -> Network:
    """Load one version's parameters, failing with its defects if not loadable."""
    one = weights.where((F.col("model") == model) & (F.col("version") == version))
    report = integrity(one).collect()
    if not report:
        raise ValueError(f"model {model!r} version {version} is not stored")
    if not report[0]["loadable"]:
        raise ValueError(f"model {model!r} version {version} is not loadable: {_defects(report[0])}")
    rows = one.select(*POSITION, "value").dropDuplicates().limit(PARAMETER_COUNT + 1).collect()
    return Network(model, int(version), {(r.layer, r.out_idx, r.in_idx): r.value for r in rows})


def fetch_layers(weights: DataFrame, model: str, version: int, widths: Sequence[int] | None = None) -> list:
    """Weight matrix and bias vector of each layer of one version, whatever its layout.

    ``widths`` is the layout as registered with the version (inputs, then the
    outputs of each layer); without it the stored positions tell. One row per
    output of a layer reaches the driver, at most ``MOST_PARAMETERS`` values
    in all. Fails when the layout is broken, a position is missing or has two
    values, or a value is not finite.
    """
    def refuse(why):
        raise ValueError(f"model {model!r} version {version} is not loadable: {why}")

    one = weights.where((F.col("model") == model) & (F.col("version") == version)).select(*POSITION, "value")
    found = one.groupBy("layer").agg(F.max("out_idx") + 1, F.max("in_idx") + 1, F.count("*")).orderBy("layer").collect()
    if not found:
        raise ValueError(f"model {model!r} version {version} is not stored")
    shapes = [tuple(r)[1:3] for r in found]
    if [r.layer for r in found] != list(range(len(found))) or any(a[0] != b[1] for a, b in zip(shapes, shapes[1:])):
        refuse(f"layers of shapes {shapes} do not follow each other")
    if widths is not None and list(widths) != [shapes[0][1], *(s[0] for s in shapes)]:
        refuse(f"stored layers of shapes {shapes} differ from the registered layout {list(widths)}")
    if sum(r[3] for r in found) > MOST_PARAMETERS:
        refuse(f"more than {MOST_PARAMETERS} rows")
    outputs = (one.groupBy("layer", "out_idx").agg(F.sort_array(F.collect_set(F.struct("in_idx", "value"))).alias("own"))
               .select("layer", "out_idx", F.col("own.in_idx").alias("in_idx"), F.col("own.value").alias("value")).toArrow())
    layers = [(np.full((n_out, n_in), np.nan), np.full(n_out, np.nan)) for n_out, n_in in shapes]
    for layer, j, inputs, values in zip(*(outputs.column(c) for c in range(4))):
        w, b = layers[layer.as_py()]
        inputs = inputs.values.to_numpy(zero_copy_only=False)
        if j.as_py() < 0 or len(inputs) != w.shape[1] + 1 or (inputs != np.arange(-1, w.shape[1])).any():
            refuse(f"layer {layer} output {j} has missing or conflicting positions")
        values = values.values.to_numpy(zero_copy_only=False)
        b[j.as_py()], w[j.as_py()] = values[0], values[1:]
    if not all(np.isfinite(w).all() and np.isfinite(b).all() for w, b in layers):
        refuse("missing outputs or values that are not finite")
    return layers


def fetch_networks(weights: DataFrame, versions: DataFrame | None = None) -> list[Network]:
    """Parameters of every loadable version (optionally only those in ``versions``).

    A version is a few hundred numbers whatever the data size.
    """
    good = loadable_weights(weights)
    if versions is not None:
        good = good.join(broadcast_if_small(versions.select(*KEY).distinct()), KEY, "left_semi")
    grouped: dict = {}
    for r in good.toLocalIterator():
        grouped.setdefault((r.model, int(r.version)), {})[(r.layer, r.out_idx, r.in_idx)] = r.value
    return [Network(m, v, p) for (m, v), p in sorted(grouped.items())]


def network_rows(spark, net: Network) -> DataFrame:
    """The parameters of ``net`` as weight rows."""
    data = [(net.model, int(net.version), l, j, i, float(v)) for (l, j, i), v in sorted(net.params.items())]
    return spark.createDataFrame(
        data, "model string, version bigint, layer int, out_idx int, in_idx int, value double")


def save_weights(weights: DataFrame, path: str) -> None:
    """Store weight rows, replacing only the (model, version) partitions written."""
    (weights.select("model", "version", *POSITION, "value")
     .repartition(1, "model", "version")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("model", "version")
     .parquet(path))


def read_weights(spark, path: str) -> DataFrame:
    """Read a weights store written by :func:`save_weights`."""
    schema = "model string, version bigint, layer int, out_idx int, in_idx int, value double"
    return spark.read.schema(schema).parquet(path).select("model", "version", *POSITION, "value")


def layer_change(weights: DataFrame) -> DataFrame:
    """L2 distance per layer between each loadable version and the previous one."""
    good = loadable_weights(weights)
    versions = good.select(*KEY).distinct()
    w = Window.partitionBy("model").orderBy("version")
    pairs = versions.withColumn("previous_version", F.lag("version").over(w)).where(
        F.col("previous_version").isNotNull())
    new = good.alias("n").join(pairs, KEY)
    old = good.select("model", F.col("version").alias("previous_version"), *POSITION,
                      F.col("value").alias("old_value"))
    return (new.join(old, ["model", "previous_version", *POSITION])
            .groupBy("model", "version", "layer", "previous_version")
            .agg(F.sqrt(F.sum(F.pow(F.col("value") - F.col("old_value"), 2))).alias("l2"))
            .select("model", "version", "layer", "previous_version", "l2"))


def serving_intervals(promotions: DataFrame) -> DataFrame:
    """Half-open [valid_from, valid_to) serving interval of each promotion row."""
    w = Window.partitionBy("model").orderBy("promoted_at")
    return promotions.select(
        "model", "version", "action",
        F.col("promoted_at").alias("valid_from"),
        F.lead("promoted_at").over(w).alias("valid_to"),
    )


def current_versions(promotions: DataFrame) -> DataFrame:
    """The version of each model's latest promotion row."""
    w = Window.partitionBy("model").orderBy(F.col("promoted_at").desc())
    return (promotions.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .select("model", "version"))


def served_version(requests: DataFrame, promotions: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Add ``version``: the version of the request's model serving at its time.

    The promotion history is small (checked) and broadcast to every task,
    so the request log is not shuffled; each request matches at most one
    half-open interval.
    """
    intervals = serving_intervals(promotions).select(
        F.col("model").alias("_m"), F.col("version").alias("version"), "valid_from", "valid_to")
    cond = ((requests["model"] == intervals["_m"]) & (requests[time_col] >= intervals["valid_from"])
            & (intervals["valid_to"].isNull() | (requests[time_col] < intervals["valid_to"])))
    return requests.join(broadcast_if_small(intervals), cond, "left").drop("_m", "valid_from", "valid_to")
