"""Reviews by classifiers that never saw what they judge: specimens' labels, and versions as they age."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.network import argmax, cross_entropy, with_logits
from ..operators import prepare, scoring
from ..operators import training as tr
from ..schema import DATA_COLUMNS, MEASUREMENTS, TARGET, col
from ..session import cut_lineage
from ..tables import read_table
from .common import workspace

# Starts of the quarters after the first, at which the backtest trains anew.
QUARTERS = tuple(datetime(2026, month, 1, tzinfo=timezone.utc) for month in (4, 7, 10))


def review_labels(features: DataFrame, labels: DataFrame, folds: int = 5, settings: tr.TrainSettings | None = None) -> DataFrame:
    """Every usable label beside the class and probability that a classifier trained without its specimen gives.

    Usable are targets from 0 to 2 of specimens with finite measurements;
    exact repeats count once, conflicting labels have a row each. Specimens
    are dealt into ``folds`` by their id, and each fold is judged by a
    classifier trained on the others.
    """
    measured = prepare.training_rows(labels.select("specimen_id", TARGET).distinct().join(features, "specimen_id"))
    fold = F.pmod(F.col("specimen_id"), F.lit(folds)).cast("int")
    rows = cut_lineage(measured.select("specimen_id", TARGET, *MEASUREMENTS, fold.alias("fold")).distinct())
    nets = tr.train_parts(rows, [F.col("fold") != k for k in range(folds)], settings)
    scored = with_logits(rows, [col(c) for c in MEASUREMENTS], nets, index=F.col("fold"))
    scored = scored.withColumn("predicted", argmax(F.col("logits")))
    return scored.select("specimen_id", TARGET, "fold", "predicted",
                         F.exp(-cross_entropy(F.col("logits"), F.col(TARGET))).alias("label_probability"),
                         (F.col("predicted") != F.col(TARGET)).alias("suspect"))


def label_review_job(spark: SparkSession, root: str, review: str | None = None) -> DataFrame:
    """Judge all labels; those in doubt also go to a table for review, least probable first."""
    judged = os.path.join(workspace(spark, "review"), "labels")
    review_labels(read_table(spark, root, "specimen_features"), read_table(spark, root, "specimen_targets")).write.parquet(judged)
    out = spark.read.parquet(judged)
    (out.where("suspect").orderBy("label_probability", "specimen_id", TARGET)
     .write.mode("overwrite").parquet(review or os.path.join(workspace(spark, "review"), "suspects")))
    return out


def backtest(staging: DataFrame, cuts: Sequence[datetime] = QUARTERS, settings: tr.TrainSettings | None = None) -> DataFrame:
    """Accuracy, in each period, of the versions trained at its start and at earlier ones.

    At each cut a version is trained on the rows staged before it. A period
    lasts from a cut to the next, the last one without end; its test rows are
    the held-out rows staged in it. Rows without an ingest time are left out.
    """
    spark, cuts = staging.sparkSession, sorted(cuts)
    at, last = F.col("timestamp"), len(cuts) - 1
    usable = prepare.training_rows(staging.where(at.isNotNull())).select(*DATA_COLUMNS, "timestamp")
    rows = cut_lineage(usable.withColumn("heldout", prepare.is_heldout()))
    fit = rows.where("NOT heldout")
    before = [at < F.lit(cut) for cut in cuts]
    nets = tr.train_parts(fit, before, settings)
    sizes = fit.agg(*[F.count_if(b) for b in before]).first()
    period = F.lit(None).cast("int")
    for k, cut in enumerate(cuts):
        period = F.when(at >= F.lit(cut), k).otherwise(period)
    tests = rows.where("heldout").withColumn("period", period).where("period IS NOT NULL")
    scored = scoring.score_versions(tests, nets, keep=["period", TARGET]).where("version <= period")
    found = scored.groupBy("version", "period").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("class") == F.col(TARGET)).alias("right"))
    pairs = spark.createDataFrame([(v, p, cuts[v].astimezone(timezone.utc).date(), cuts[p].astimezone(timezone.utc).date(), int(sizes[v]))
                                   for v in range(last + 1) for p in range(v, last + 1)],
                                  "version bigint, period int, trained_until date, period_start date, train_rows bigint")
    return pairs.join(found, ["version", "period"], "left").select(
        "trained_until", "period_start", "train_rows", F.coalesce("n", F.lit(0)).cast("bigint").alias("test_rows"),
        (F.col("right") / F.col("n")).alias("accuracy"))


def retraining_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay the year with quarterly retraining over the stored staging rows."""
    return backtest(read_table(spark, root, "staging_rows"))
