"""Spread documents over shards of near-equal size, equal texts together.

Longest-processing-time scheduling: the largest group goes first, always to
the least loaded shard. Groups that weigh something against a shard are
placed one by one through a heap; their number is bounded by their size.
The many small ones are placed as classes of like size, each class filling
the shards up to a common level, so the plan stays small at any scale.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .exchange import saved

SINGLES_PER_SHARD = 1000
CLASSES_PER_E = 100  # size classes are one percent wide


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add a gapless number from 0 within each group, without bringing a group into one task."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(group, "__part").agg(F.count("*").alias("__n"))
    counts = counts.select(group, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    own = F.row_number().over(Window.partitionBy(group, "__part").orderBy(*order)) - 1
    return (df.withColumn("__own", own).join(counts, [group, "__part"])
            .withColumn(name, (F.col("__before") + F.col("__own")).cast("long")).drop("__part", "__own", "__before"))


def schedule(singles: list[tuple[object, int]], classes: list[tuple[int, int, float]], shards: int):
    """Shard of each single item, and for each class how many items each shard takes.

    ``singles``: (name, size); ``classes``: (class, count, mean size).
    """
    heap = [(0.0, s) for s in range(shards)]
    items = sorted([(size, 0, name, 1) for name, size in singles] + [(mean, 1, c, n) for c, n, mean in classes],
                   key=lambda x: (-x[0], x[1], x[2]))
    placed, quotas = {}, {}
    for size, many, name, count in items:
        if not many:
            load, shard = heapq.heappop(heap)
            placed[name] = shard
            heapq.heappush(heap, (load + size, shard))
            continue
        quota, loads = [0] * shards, dict((s, load) for load, s in heap)
        low, high = min(loads.values()), max(loads.values()) + size * count
        for _ in range(200):  # the level up to which whole items fit
            level = (low + high) / 2
            fits = sum(max(0, int((level - load) // size)) for load in loads.values())
            low, high = (level, high) if fits <= count else (low, level)
        for s, load in loads.items():
            quota[s] = max(0, int((low - load) // size))
        heap = [(load + quota[s] * size, s) for s, load in loads.items()]
        heapq.heapify(heap)
        for _ in range(count - sum(quota)):
            load, s = heapq.heappop(heap)
            quota[s] += 1
            heapq.heappush(heap, (load + size, s))
        quotas[name] = quota
    return placed, quotas


def group_shards(rows: DataFrame, shards: int) -> DataFrame:
    """(group, shard) for rows of (group long, size long)."""
    spark = rows.sparkSession
    groups = saved(rows.groupBy("group").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    single = F.col("size") * (shards * SINGLES_PER_SHARD) >= total  # at most shards * SINGLES_PER_SHARD groups
    kind = F.floor(F.log("size") * CLASSES_PER_E).cast("int")
    small = groups.where(~single).withColumn("class", kind)
    classes = [(r[0], r[1], r[2]) for r in small.groupBy("class").agg(F.count("*"), F.avg("size")).collect()]
    placed, quotas = schedule([(r.group, r.size_) for r in groups.where(single).select("group", F.col("size").alias("size_")).collect()],
                              classes, shards)
    alone = spark.createDataFrame([(g, s) for g, s in placed.items()], "group long, shard int")
    ends = [(c, [sum(q[: i + 1]) for i in range(shards)]) for c, q in quotas.items()]
    ends = spark.createDataFrame(ends, "class int, ends array<long>")
    dealt = numbered(small, "class", ["group"], "__rank").join(F.broadcast(ends), "class")
    shard = F.size(F.filter("ends", lambda e: e <= F.col("__rank"))).alias("shard")
    return alone.unionAll(dealt.select("group", shard))


def assign_shards(docs: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard and place of every document.

    Size is the UTF-8 length of the text (none for null) plus 8; null and
    empty texts form one group. Returns the id, size, text_crc32, shard (0
    to shards - 1) and slot (gapless from 0 in each shard). The same input
    gives the same shards; repeated rows get slots of their own.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = saved(docs.select(F.col(doc_id).alias("id"), (F.octet_length(content) + 8).cast("long").alias("size"),
                             F.crc32(content).alias("text_crc32"), F.xxhash64(content).alias("group")), "shard-rows")
    placed = rows.join(group_shards(rows, shards), "group")
    return (numbered(placed, "shard", ["id", "group"], "slot")
            .select(F.col("id").alias(doc_id), "size", "text_crc32", "shard", "slot"))


def sharded(docs: DataFrame, shards: int = 24, text: str = "text") -> DataFrame:
    """The documents with the shard each belongs to, in column ``shard``."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.xxhash64(content).alias("group"), (F.octet_length(content) + 8).cast("long").alias("size"))
    places = group_shards(rows, shards).withColumnRenamed("group", "__group").withColumnRenamed("shard", "__shard")
    return (docs.withColumn("__group", F.xxhash64(content)).join(places, "__group").drop("__group", "shard")
            .withColumnRenamed("__shard", "shard"))
