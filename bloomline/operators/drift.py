"""Drift of served request features against the training data.

The reference side is the training rows; the served side is the valid
request instances (float32 features). Both are reduced to small
per-(feature) or per-(month, feature, bin) tables before they meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import utc_month
from ..schema import MEASUREMENTS, col
from .ordering import running_total

SHARE_FLOOR = 0.0001


def reference_values(training: DataFrame, names: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """(feature, value) rows of the training data."""
    items = F.array(*[F.struct(F.lit(n).alias("feature"), col(n).alias("value")) for n in names])
    return training.select(F.explode(items).alias("__f")).select("__f.feature", "__f.value")


def monthly_drift(training: DataFrame, served: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Mean shift of each feature per month, in units of the training deviation.

    ``served`` has (received_at, feature, value) rows.
    """
    ref = reference_values(training).groupBy("feature").agg(
        F.avg("value").alias("ref_mean"), F.stddev_pop("value").alias("ref_std"))
    month = served.groupBy(utc_month(F.col("received_at")).alias("month"), "feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("instances"),
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"))
    shift = (F.col("mean") - F.col("ref_mean")) / F.col("ref_std")
    return (month.join(F.broadcast(ref), "feature")
            .select("month", "feature", "instances", "mean", "stddev", shift.alias("shift"))
            .withColumn("drifted", F.abs(F.col("shift")) > threshold))


def decile_edges(training: DataFrame, parts: int = 10) -> DataFrame:
    """Per feature, distinct edges q1..q(parts-1): qk is the smallest value with
    at least k*n/parts reference values at or below it (exact)."""
    hist = reference_values(training).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    cum = running_total(hist, [F.col("feature"), F.col("value")], "n", "cum")
    totals = hist.groupBy("feature").agg(F.sum("n").alias("total"))
    # One row per feature: a window over this tiny table is cheap.
    before = Window.orderBy("feature").rowsBetween(Window.unboundedPreceding, -1)
    w_start = totals.withColumn("start", F.coalesce(F.sum("total").over(before), F.lit(0)))
    within = cum.join(F.broadcast(w_start), "feature").withColumn("c", F.col("cum") - F.col("start"))
    aggs = [F.min(F.when(F.col("c") * parts >= F.col("total") * k, F.col("value"))).alias(f"q{k}")
            for k in range(1, parts)]
    edges = within.groupBy("feature").agg(*aggs)
    return edges.select("feature", F.array_distinct(F.array(*[f"q{k}" for k in range(1, parts)])).alias("edges"))


def _bin(value, edges):
    return F.size(F.filter(edges, lambda e: e < value))


def monthly_psi(training: DataFrame, served: DataFrame, parts: int = 10) -> DataFrame:
    """Population stability index per (month, feature) over decile bins of the training data."""
    edges = decile_edges(training, parts)
    ref = (reference_values(training).join(F.broadcast(edges), "feature")
           .groupBy("feature", _bin(F.col("value"), F.col("edges")).alias("bin"))
           .agg(F.count(F.lit(1)).alias("ref_n")))
    ref_total = ref.groupBy("feature").agg(F.sum("ref_n").alias("ref_total"))
    month = (served.join(F.broadcast(edges), "feature")
             .groupBy(utc_month(F.col("received_at")).alias("month"), "feature",
                      _bin(F.col("value"), F.col("edges")).alias("bin"))
             .agg(F.count(F.lit(1)).alias("n")))
    month_total = month.groupBy("month", "feature").agg(F.sum("n").alias("instances"))
    grid = (month_total.join(F.broadcast(edges), "feature")
            .select("month", "feature", "instances",
                    F.explode(F.sequence(F.lit(0), F.size("edges"))).alias("bin")))
    full = (grid.join(month, ["month", "feature", "bin"], "left")
            .join(F.broadcast(ref), ["feature", "bin"], "left")
            .join(F.broadcast(ref_total), "feature"))
    p = F.greatest(F.coalesce(F.col("n"), F.lit(0)) / F.col("instances"), F.lit(SHARE_FLOOR))
    r = F.greatest(F.coalesce(F.col("ref_n"), F.lit(0)) / F.col("ref_total"), F.lit(SHARE_FLOOR))
    return full.groupBy("month", "feature").agg(
        F.first("instances").cast("bigint").alias("instances"),
        F.sum((p - r) * F.log(p / r)).alias("psi"))
