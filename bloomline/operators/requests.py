"""Request logs: parsing, scoring, serving versions and usage reports.

Requests are parsed once into VARIANT, instances are exploded to rows,
scored by a narrow projection and, where a per-request answer is needed,
regrouped by request_id (one small shuffle of (id, index, label) rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..functions.calendar import utc_day, utc_month
from ..functions.network import Network, argmax, decode, with_logits
from ..functions.requests import checked_requests, instance_features
from ..schema import MEASUREMENTS
from . import models


def parse_requests(requests: DataFrame, payload: str = "payload",
                   keep: Sequence[str] = ("request_id",), width: int = 4) -> DataFrame:
    """One row per instance of a valid request, one row with ``error`` per bad request.

    Columns: ``keep``, instance_idx (0-based), features (array<float>), error.
    """
    staged = checked_requests(requests, payload, list(keep), width)
    features = F.when(F.col("error").isNull(), instance_features(F.col("__src")))
    return staged.select(*keep, F.posexplode_outer(features).alias("instance_idx", "features"), "error")


def _feature_columns(width: int = 4) -> list[Column]:
    return [F.col("features")[i].cast("double") for i in range(width)]


def score_instances(instances: DataFrame, net: Network) -> DataFrame:
    """Add logits, class and label to valid instance rows (features array)."""
    scored = with_logits(instances, _feature_columns(), [net], "logits")
    scored = scored.withColumn("class", argmax(F.col("logits")))
    return scored.withColumn("label", decode(F.col("class")))


def score_instances_by_version(instances: DataFrame, nets: Sequence[Network],
                               model_col: str = "model", version_col: str = "version",
                               prefix: str = "") -> DataFrame:
    """Score each row with the network named by its own (model, version) columns.

    Rows whose version is not among ``nets`` get NULL logits and class.
    """
    nets = list(nets)
    if not nets:
        return instances.withColumns({prefix + "logits": F.lit(None).cast("array<double>"),
                                      prefix + "class": F.lit(None).cast("bigint")})
    index = None
    for k, n in enumerate(nets):
        hit = (F.col(model_col) == n.model) & (F.col(version_col) == n.version)
        index = F.when(hit, F.lit(k)) if index is None else index.when(hit, F.lit(k))
    scored = with_logits(instances, _feature_columns(), nets, prefix + "logits", index=index,
                         tag=f"__nn{prefix}")
    return scored.withColumn(prefix + "class", argmax(F.col(prefix + "logits")))


def regroup_labels(scored: DataFrame, key: str = "request_id") -> DataFrame:
    """Per request: labels in instance order (NULL for a failed request) and its error."""
    return scored.groupBy(key).agg(
        F.first("error", ignorenulls=True).alias("error"),
        F.array_sort(F.collect_list(F.when(F.col("error").isNull(),
                                           F.struct(F.col("instance_idx"), F.col("label"))))).alias("__l"),
    ).select(key, F.when(F.col("error").isNull(), F.col("__l.label")).alias("labels"), "error")


def score_requests(requests: DataFrame, net: Network) -> DataFrame:
    """Each request's class names in instance order, or its parse error."""
    # Failed requests have no features, hence no label, and pass through the same pass.
    return regroup_labels(score_instances(parse_requests(requests), net)).select("request_id", "labels", "error")


def served_versions(requests: DataFrame, promotions: DataFrame) -> DataFrame:
    """request_id, model and the version serving that model at received_at."""
    return models.served_version(requests.select("request_id", "model", "received_at"), promotions).select(
        "request_id", "model", "version")


def error_report(requests: DataFrame) -> DataFrame:
    """Requests per (client, error kind) for malformed requests."""
    errors = checked_requests(requests, "payload", ["client_id"])
    return (errors.where(F.col("error").isNotNull()).groupBy("client_id", "error")
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests")))


def client_daily_usage(requests: DataFrame) -> DataFrame:
    """Requests, valid instances and errors per client and UTC day."""
    parsed = parse_requests(requests, keep=("request_id", "client_id", "received_at"))
    per_request = parsed.groupBy("request_id", "client_id", "received_at").agg(
        F.count_if(F.col("error").isNull()).alias("n"), F.max(F.col("error").isNotNull().cast("int")).alias("e"))
    return (per_request.groupBy("client_id", utc_day(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                 F.sum("n").cast("bigint").alias("instances"),
                 F.sum("e").cast("bigint").alias("errors")))


def top_clients_monthly(requests: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` clients by valid instances in each UTC month."""
    parsed = parse_requests(requests, keep=("client_id", "received_at")).where(F.col("error").isNull())
    counts = parsed.groupBy(utc_month(F.col("received_at")).alias("month"), "client_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("instances"))
    return top_per_group(counts, "month", top, [F.col("instances").desc(), F.col("client_id").cast("binary")],
                         "client_id").select("month", "rank", "client_id", "instances")


def top_per_group(df: DataFrame, group: str, top: int, order, spread_by: str, buckets: int = 64) -> DataFrame:
    """The first ``top`` rows of each group in ``order``, with a 1-based ``rank``.

    Two rounds: the top rows within (group, hash bucket of ``spread_by``),
    then the top among those few candidates per group, so no task ever
    holds all rows of a large group.
    """
    bucket = F.pmod(F.hash(F.col(spread_by)), F.lit(buckets))
    local = Window.partitionBy(group, "__bucket").orderBy(*order)
    candidates = (df.withColumn("__bucket", bucket).withColumn("__r", F.row_number().over(local))
                  .where(F.col("__r") <= top).drop("__r", "__bucket"))
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= top)


def daily_distinct_clients(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact requests and estimated distinct clients per UTC day."""
    return requests.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.approx_count_distinct("client_id", rsd).cast("bigint").alias("clients"))


def lateness(requests: DataFrame, order: str = "request_id", time_col: str = "received_at",
             partitions: int | None = None) -> DataFrame:
    """Add ``lateness_us``: how far behind the latest earlier-arrived request each request is.

    A running maximum over arrival order, computed without a global window:
    rows are range-partitioned on ``order`` into blocks, each block's max
    is a tiny table whose exclusive prefix max is broadcast, and the
    running max inside a block is a window partitioned by block.
    """
    spark = requests.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    t = F.unix_micros(F.col(time_col))
    blocks = cut_lineage(requests.repartitionByRange(n, order).withColumn("__block", F.spark_partition_id()))
    block_max = blocks.groupBy("__block").agg(F.max(t).alias("__bmax"))
    wb = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("__block", F.max("__bmax").over(wb).alias("__before"))
    w = Window.partitionBy("__block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = blocks.withColumn("__inside", F.max(t).over(w))
    joined = inside.join(F.broadcast(prefix), "__block")
    latest = F.greatest(F.col("__inside"), F.col("__before"))
    late = F.greatest(F.coalesce(latest - t, F.lit(0)), F.lit(0))
    return joined.withColumn("lateness_us", late).drop("__block", "__inside", "__before")


def late_requests(requests: DataFrame) -> DataFrame:
    """Per UTC day: requests, those over 1 hour and 1 day late, and the largest lateness."""
    late = lateness(requests.select("request_id", "received_at"))
    hour, day = 3_600_000_000, 86_400_000_000
    return late.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("lateness_us") > hour).cast("bigint").alias("late_1h"),
        F.count_if(F.col("lateness_us") > day).cast("bigint").alias("late_1d"),
        (F.max("lateness_us") / F.lit(1e6)).alias("max_lateness_s"))


def valid_instances_with_version(requests: DataFrame, promotions: DataFrame, weights: DataFrame,
                                 keep: Sequence[str] = ("request_id", "received_at", "model")):
    """Valid instances of requests whose model has a loadable serving version.

    Returns (instances with model and version, networks of those versions).
    """
    served = models.served_version(requests, promotions)
    nets = models.fetch_networks(weights, promotions.select("model", "version"))
    usable = {(n.model, n.version) for n in nets}
    cond = F.lit(False)
    for m, v in usable:
        cond = cond | ((F.col("model") == m) & (F.col("version") == v))
    # Only requests with a usable serving version are parsed at all.
    parsed = parse_requests(served.where(cond), keep=tuple(keep) + ("version",)).where(F.col("error").isNull())
    return parsed, nets


def prediction_mix_daily(requests: DataFrame, promotions: DataFrame, weights: DataFrame) -> DataFrame:
    """Predicted classes per UTC day and model, each request scored by its serving version."""
    inst, nets = valid_instances_with_version(requests, promotions, weights)
    scored = score_instances_by_version(inst, nets).withColumn("label", decode(F.col("class")))
    return scored.groupBy(utc_day(F.col("received_at")).alias("day"), "model", "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("instances"))


def replay_requests(requests: DataFrame, promotions: DataFrame, weights: DataFrame) -> DataFrame:
    """Re-score each request with the version serving its model when it was sent."""
    served = models.served_version(requests, promotions)
    nets = models.fetch_networks(weights, promotions.select("model", "version"))
    parsed = parse_requests(served, keep=("request_id", "model", "version"))
    loadable = F.lit(False)
    for n in nets:
        loadable = loadable | ((F.col("model") == n.model) & (F.col("version") == n.version))
    status = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("version").isNull(), F.lit("no_version"))
              .when(~loadable, F.lit("not_loadable")))
    parsed = parsed.withColumn("error", status)
    # Rows without features or a loadable version get no class and pass through the same pass.
    rows = score_instances_by_version(parsed, nets).withColumn("label", decode(F.col("class")))
    return rows.groupBy("request_id", "version").agg(
        F.first("error", ignorenulls=True).alias("error"),
        F.array_sort(F.collect_list(F.when(F.col("error").isNull(),
                                           F.struct("instance_idx", "label")))).alias("__l"),
    ).select("request_id", "version", F.when(F.col("error").isNull(), F.col("__l.label")).alias("labels"), "error")


def agreement_by_day(pairs: DataFrame) -> DataFrame:
    """instances, agree and agreement per UTC day from rows with class_a and class_b."""
    return pairs.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("instances"),
        F.count_if(F.col("class_a") == F.col("class_b")).cast("bigint").alias("agree"),
    ).withColumn("agreement", F.col("agree") / F.col("instances"))


def shadow_compare(requests: DataFrame, promotions: DataFrame, weights: DataFrame,
                   model: str, candidate: Network) -> DataFrame:
    """Daily agreement of a candidate version with the version that served each request."""
    inst, nets = valid_instances_with_version(requests.where(F.col("model") == model), promotions, weights)
    served = score_instances_by_version(inst, nets, prefix="a_")
    both = with_logits(served, _feature_columns(), [candidate], "b_logits", tag="__nnb")
    both = both.withColumn("b_class", argmax(F.col("b_logits")))
    return agreement_by_day(both.select("received_at", F.col("a_class").alias("class_a"),
                                        F.col("b_class").alias("class_b")))


def canary_agreement(requests: DataFrame, promotions: DataFrame, weights: DataFrame,
                     model_a: str, model_b: str) -> DataFrame:
    """Daily agreement between the serving versions of two models on the same instances."""
    reqs = requests.where(F.col("model").isin(model_a, model_b)).select("request_id", "received_at", "payload")
    a = models.served_version(reqs.withColumn("model", F.lit(model_a)), promotions).withColumnRenamed(
        "version", "version_a")
    ab = models.served_version(a.withColumn("model", F.lit(model_b)), promotions).withColumnRenamed(
        "version", "version_b")
    nets = models.fetch_networks(weights, promotions.select("model", "version"))
    ok_a = F.lit(False)
    ok_b = F.lit(False)
    for n in nets:
        if n.model == model_a:
            ok_a = ok_a | (F.col("version_a") == n.version)
        if n.model == model_b:
            ok_b = ok_b | (F.col("version_b") == n.version)
    usable = ab.where(ok_a & ok_b)
    parsed = parse_requests(usable, keep=("request_id", "received_at", "version_a", "version_b")).where(
        F.col("error").isNull())
    parsed = parsed.withColumns({"model_a": F.lit(model_a), "model_b": F.lit(model_b)})
    sa = score_instances_by_version(parsed, [n for n in nets if n.model == model_a], "model_a", "version_a", "a_")
    sb = score_instances_by_version(sa, [n for n in nets if n.model == model_b], "model_b", "version_b", "b_")
    return agreement_by_day(sb.select("received_at", F.col("a_class").alias("class_a"),
                                      F.col("b_class").alias("class_b")))


def instance_feature_rows(instances: DataFrame, names: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """One row per (instance, feature) with the feature's float32 value as double."""
    items = F.array(*[F.struct(F.lit(n).alias("feature"), F.col("features")[i].cast("double").alias("value"))
                      for i, n in enumerate(names)])
    return instances.select("*", F.explode(items).alias("__f")).select("*", "__f.feature", "__f.value").drop("__f")
