"""Sharding and mini-batching of training rows, without a global window.

The shuffle order is ``md5(seed:epoch:row content)``, so it depends on
the data and the seed, not on partitioning. Dense positions
come from range partitioning (see ``ordering.global_positions``); padding
rows repeat the first shuffled rows so every replica gets the same count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import col
from ..session import cut_lineage
from .ordering import global_positions


def shard_rows(rows: DataFrame, shards: int = 2, seed: int = 0, epoch: int = 0) -> DataFrame:
    """Shuffle rows and deal them to ``shards`` replicas: adds ``pos`` and ``shard``.

    Output has ceil(n / shards) * shards rows; the row at pos >= n repeats
    the row at pos - n.
    """
    columns = list(rows.columns)
    content = F.concat_ws("\u0001", *[F.coalesce(col(c).cast("string"), F.lit("\u0000")) for c in columns])
    # Copies of one row share a key; the read order breaks the tie, which
    # cannot change the output because the copies are identical. It also
    # lets range partitioning split a heavily repeated row across tasks.
    keyed = rows.withColumn("__key", F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(str(epoch)), content))) \
        .withColumn("__tie", F.monotonically_increasing_id())
    numbered = global_positions(keyed, [F.col("__key"), F.col("__tie")]).drop("__key", "__tie")
    # Positions are used twice (count and padding): keep one reliable copy.
    numbered = cut_lineage(numbered, keep_in_memory=True)
    n = numbered.count()
    total = -(-n // shards) * shards
    extra = total - n
    padding = numbered.where(F.col("pos") < extra).withColumn("pos", F.col("pos") + F.lit(n))
    out = numbered.unionByName(padding)
    return out.withColumn("shard", F.pmod(F.col("pos"), F.lit(shards)).cast("int"))


def assign_batches(sharded: DataFrame, shards: int = 2, batch_size: int = 64) -> DataFrame:
    """Add ``batch`` = (pos div shards) div batch_size: the within-shard mini-batch."""
    within = F.floor(F.col("pos") / F.lit(shards))
    return sharded.withColumn("batch", F.floor(within / F.lit(batch_size)).cast("int"))
