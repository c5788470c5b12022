"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds under which a dimension-like table is shipped to every task.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and ``max_bytes`` of text in all, else ``df``.

    Both are measured on a bounded ``limit``, so checking a large table costs
    no more than reading ``max_rows + 1`` rows of it.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    rows, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size.cast("long"))).first()
    return F.broadcast(df) if rows <= max_rows and (total or 0) <= max_bytes else df


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``minimum`` partitions when it has fewer.

    A small file is read by one or two tasks; CPU-heavy row work (JSON
    parsing, scoring many versions) then runs on one core. Large inputs
    already have enough splits and pass through unchanged (no shuffle).
    """
    spark = df.sparkSession
    minimum = minimum or spark.sparkContext.defaultParallelism
    return df.repartition(minimum) if df.rdd.getNumPartitions() < minimum else df
