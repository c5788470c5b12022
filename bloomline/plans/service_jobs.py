"""Jobs around the versions in service: labels they can give, how well they did, and answers to correct."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import utc_day
from ..functions.network import argmax, decode, with_logits
from ..operators import models, prepare, scoring
from ..operators import requests as req
from ..operators.sizing import broadcast_if_small, spread
from ..schema import DATA_COLUMNS, DEFAULT_MODEL, MEASUREMENTS, TARGET, col
from ..tables import read_table
from .common import weights, workspace


def label_specimens(features: DataFrame, labels: DataFrame, weights_df: DataFrame, promotions: DataFrame,
                    model: str = DEFAULT_MODEL) -> DataFrame:
    """Predicted species of every measured specimen without a usable label, by the version now in service.

    A usable label is a target from 0 to 2; one is enough to leave a specimen
    out. Measurements that are missing or not finite give no prediction.
    Fails when the version in service is not loadable.
    """
    current = models.current_versions(promotions.where(F.col("model") == model)).first()
    if current is None:
        raise ValueError(f"model {model!r} has never been promoted")
    net = models.fetch_network(weights_df, model, current["version"])
    known = labels.where(col(TARGET).between(0, 2)).select("specimen_id").distinct()
    scored = scoring.score(features.join(known, "specimen_id", "left_anti"), net)
    measured = F.lit(True)
    for c in MEASUREMENTS:
        measured = measured & prepare.finite(col(c))
    scored = scored.withColumn("class", F.when(measured, F.col("class")))
    return scored.select("specimen_id", "class", decode(F.col("class")).alias("label"), F.lit(model).alias("model"),
                         F.lit(int(current["version"])).cast("bigint").alias("version"))


def label_specimens_job(spark: SparkSession, root: str, predictions: str | None = None) -> DataFrame:
    """Write the predictions for unlabelled specimens as a table and read it back."""
    path = predictions or os.path.join(workspace(spark, "labels"), "predicted_labels")
    label_specimens(read_table(spark, root, "specimen_features"), read_table(spark, root, "specimen_targets"),
                    weights(spark, root), read_table(spark, root, "model_promotions")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def served_accuracy(staging: DataFrame, weights_df: DataFrame, promotions: DataFrame, model: str = DEFAULT_MODEL,
                    min_accuracy: float = 0.90) -> DataFrame:
    """Accuracy of the version then in service on the rows of each collection run.

    One row per ingest time. total counts the run's rows without a NULL;
    correct is NULL without a loadable version; status is 'alert' when the
    accuracy is too low or the version not loadable, 'valid' when it is high
    enough, else NULL.
    """
    runs = staging.where(F.col("timestamp").isNotNull()).withColumn("model", F.lit(model))
    runs = models.served_version(runs, promotions, "timestamp")
    nets = models.fetch_networks(weights_df, promotions.where(F.col("model") == model))
    index = F.lit(None).cast("int")
    for k, net in enumerate(nets):
        index = F.when(F.col("version") == net.version, k).otherwise(index)
    kept = F.lit(True)
    for c in DATA_COLUMNS:
        kept = kept & col(c).isNotNull()
    runs = runs.withColumns({"k": index, "kept": kept})
    if nets:
        runs = with_logits(runs, [col(c) for c in MEASUREMENTS], nets, index=F.col("k"))
    else:
        runs = runs.withColumn("logits", F.lit(None).cast("array<double>"))
    right = F.col("kept") & F.coalesce(argmax(F.col("logits")) == col(TARGET), F.lit(False))
    out = runs.groupBy("timestamp").agg(F.max("version").alias("version"), F.count_if("kept").alias("total"), F.max("k").alias("k"),
                                        F.count_if(right).alias("right"))
    correct = F.when(F.col("k").isNotNull(), F.col("right"))
    accuracy = F.try_divide(correct.cast("double"), F.col("total"))
    status = (F.when((accuracy < min_accuracy) | F.col("version").isNotNull() & F.col("k").isNull(), "alert")
              .when(accuracy >= min_accuracy, "valid"))
    return out.select("timestamp", "version", "total", correct.alias("correct"), accuracy.alias("accuracy"), status.alias("status"))


def served_accuracy_by_run(spark: SparkSession, root: str, alerts: str | None = None) -> DataFrame:
    """Accuracy in service per collection run; weak runs also go to a table of alerts for human review."""
    path = alerts or os.path.join(workspace(spark, "alerts"), "served_accuracy")
    out = served_accuracy(spread(read_table(spark, root, "staging_rows")), weights(spark, root), read_table(spark, root, "model_promotions"))
    all_runs = os.path.join(workspace(spark, "accuracy"), "runs")
    out.write.parquet(all_runs)
    out = spark.read.parquet(all_runs)
    out.where("status = 'alert'").write.mode("overwrite").parquet(path)
    return out


def rollback_corrections(requests: DataFrame, weights_df: DataFrame, promotions: DataFrame) -> DataFrame:
    """Request instances that a withdrawn version answered differently from the version restored after it.

    A rollback withdraws the version promoted just before it; affected are
    the requests sent while that one served. Versions that are not loadable
    correct nothing.
    """
    in_time = Window.partitionBy("model").orderBy("promoted_at")
    steps = promotions.select("model", "action", F.col("version").alias("restored_version"), F.col("promoted_at").alias("until"),
                              F.lag("version").over(in_time).alias("withdrawn_version"), F.lag("promoted_at").over(in_time).alias("since"))
    nets = models.fetch_networks(weights_df, promotions)
    usable = weights_df.sparkSession.createDataFrame([(n.model, int(n.version)) for n in nets], "model string, version bigint")
    gone = steps.where("action = 'rollback' AND since IS NOT NULL").drop("action")
    for c in ("restored_version", "withdrawn_version"):
        gone = gone.join(F.broadcast(usable.withColumnRenamed("version", c)), ["model", c])  # one row per stored version
    gone = gone.withColumnRenamed("model", "__model")
    sent = (F.col("model") == F.col("__model")) & (F.col("received_at") >= F.col("since")) & (F.col("received_at") < F.col("until"))
    affected = requests.join(broadcast_if_small(gone), sent)
    keep = ("request_id", "client_id", "model", "withdrawn_version", "restored_version")
    scored = req.parse_requests(affected, keep=keep).where(F.col("error").isNull())
    for c, prefix in (("withdrawn_version", "old_"), ("restored_version", "new_")):
        scored = req.score_instances_by_version(scored, nets, "model", c, prefix)
    return scored.where("old_class != new_class").select(
        "request_id", "instance_idx", "client_id", "model", "withdrawn_version", "restored_version",
        decode(F.col("old_class")).alias("old_label"), decode(F.col("new_class")).alias("new_label"))


def rollback_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    return rollback_corrections(spread(read_table(spark, root, "inference_requests")), weights(spark, root),
                                read_table(spark, root, "model_promotions"))


def request_latency_by_client(spark: SparkSession, root: str, allowed_s: float = 3600) -> DataFrame:
    """Per client and day, how many requests came later than allowed after earlier ones from anyone."""
    late = req.lateness(read_table(spark, root, "inference_requests").select("request_id", "client_id", "received_at"))
    over = F.count_if(F.col("lateness_us") > allowed_s * 1_000_000)
    return late.groupBy("client_id", utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), over.alias("late"), (over / F.count(F.lit(1))).alias("late_share"),
        (F.max("lateness_us") / F.lit(1e6)).alias("max_lateness_s"))


# Expected-result SQL (DuckDB dialect).

REQUEST_LATENCY_BY_CLIENT_SQL = """
WITH l AS (
  SELECT client_id, received_at,
         greatest(coalesce(epoch_us(max(received_at) OVER (ORDER BY request_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(received_at), 0), 0) AS late_us
  FROM inference_requests)
SELECT client_id, CAST(date_trunc('day', received_at AT TIME ZONE 'UTC') AS DATE) AS day, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE late_us > 3600000000)::BIGINT AS late,
       count(*) FILTER (WHERE late_us > 3600000000) / count(*) AS late_share,
       max(late_us) / 1e6 AS max_lateness_s
FROM l GROUP BY 1, 2
"""
