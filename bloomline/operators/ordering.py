"""Dense global row numbering without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Here
rows are range-partitioned on the ordering key and sorted inside each
partition; ``monotonically_increasing_id`` then carries the partition id
(high bits) and the row's place in it (low 33 bits). Per-partition counts
are one row per partition, so their running sum is tiny and broadcast.

Range boundaries are sampled anew each time a plan runs, so the ranged rows
are checkpointed once; counts and positions both read that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Add a 0-based bigint position in the total order given by ``order``.

    ``order`` must be a total order (break ties explicitly) for positions
    to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("__mid", mid).withColumns({
        "__part": F.shiftright(F.col("__mid"), 33),
        "__idx": F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)),
    })
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(name, (F.col("__off") + F.col("__idx")).cast("bigint"))
            .drop("__mid", "__part", "__idx", "__off"))


def arrival_positions(df: DataFrame, name: str = "pos") -> DataFrame:
    """Add a dense 0-based position following the input's partition order.

    No sort: positions follow the order rows are read, which is fixed for
    a given input (one extra pass counts the rows of each partition).
    """
    mid = F.monotonically_increasing_id()
    tagged = df.withColumn("__mid", mid).withColumns({
        "__part": F.shiftright(F.col("__mid"), 33),
        "__idx": F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)),
    })
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(name, (F.col("__off") + F.col("__idx")).cast("bigint"))
            .drop("__mid", "__part", "__idx", "__off"))


def exact_partitions(df: DataFrame, n: int) -> DataFrame:
    """Spread rows over ``n`` partitions whose sizes differ by at most one.

    Rows travel with their partition's number, which compresses to almost
    nothing, not with their position, which takes several bytes a row.
    """
    numbered = arrival_positions(df, "__pos")
    dealt = numbered.withColumn("__pos", F.pmod(F.col("__pos"), F.lit(n)).cast("int"))
    return dealt.repartitionById(n, F.col("__pos")).drop("__pos")


def running_total(df: DataFrame, order: Sequence[Column], weight: str, name: str = "running",
                  partitions: int | None = None) -> DataFrame:
    """Add the inclusive running sum of ``weight`` in the total order ``order``.

    Range blocks are summed on their own (one row per block), their
    exclusive prefix is broadcast, and the sum inside a block is a window
    partitioned by block, so no task holds more than one block.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = cut_lineage(df.repartitionByRange(n, *order).withColumn("__block", F.spark_partition_id()))
    sums = blocks.groupBy("__block").agg(F.sum(weight).alias("__bsum"))
    wb = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = sums.select("__block", F.coalesce(F.sum("__bsum").over(wb), F.lit(0)).alias("__before"))
    w = Window.partitionBy("__block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = blocks.withColumn("__inside", F.sum(weight).over(w))
    return (inside.join(F.broadcast(prefix), "__block")
            .withColumn(name, F.col("__before") + F.col("__inside"))
            .drop("__block", "__inside", "__before"))
