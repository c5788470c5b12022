"""Groups of near-duplicate documents: an exact Jaccard join on word n-grams.

1. One exchange over the corpus tells each document which of its n-grams
   occur in other documents too. A document that shares too few of them
   can't be similar to any other and is done.
2. Equal sets are joined into one. The rest order their n-grams rarest
   first; similar sets have a common n-gram in a short prefix of that order,
   so the connected groups of shared prefix n-grams hold every link.
3. Inside each group a prefix tree finds the links. Groups too large for
   one task are dealt over several, twice in different ways, which joins most
   of each cluster; only sets that still share an n-gram with another
   cluster are then compared block by block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .exchange import exchange, saved
from .prefix_tree import similar_groups
from .words import Words, chain, mix, runs

U64 = np.uint64
GROUP_BYTES = 64 << 20  # n-gram fingerprints that one task compares


def shingle_sets(texts, n: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of documents, and the distinct n-gram fingerprints of each: document, value (sorted by both)."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    first, codes = words.windows(n, hashes)
    owner = words.doc[first]
    for k in range(1, n):  # shorter documents count as one n-gram
        short = np.flatnonzero(words.counts == k)
        if len(short):
            owner = np.concatenate([owner, short])
            codes = np.concatenate([codes, chain(hashes, k)[words.bounds[short]]])
    order = np.argsort(codes)
    order = order[np.argsort(owner[order].astype(np.uint32), kind="stable")]
    owner, codes = owner[order], codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return words.n_docs, owner[new], codes[new]


def _sets_with_partners(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document its id, n-gram count, the fingerprint of its set and, if it may have partners, the shared n-grams."""

    def ask(block):
        n_docs, owner, codes = shingle_sets(block.column(1), n)
        sizes = np.bincount(owner, minlength=n_docs)
        total = np.concatenate([np.zeros(1, U64), np.cumsum(mix(codes + U64(1)), dtype=U64)])
        end = np.cumsum(sizes)
        name = mix(total[end] - total[end - sizes] + sizes.astype(U64)).view(np.int64)
        once = np.zeros(n_docs, bool)  # one document for each set
        once[np.unique(name, return_index=True)[1]] = True
        keep = once[owner]
        owner, codes = owner[keep], codes[keep]
        short = codes >> U64(24)  # 40 bits: a chance match only keeps an n-gram that could have gone
        order = np.argsort(short)
        start = runs(short[order])
        count = np.diff([*start, len(order)])
        group = np.empty(len(order), np.int64)
        group[order] = np.repeat(np.arange(len(start)), count)
        values = short[order[start]]
        return (sizes, name, owner, codes, group), [((values >> U64(8)).astype(np.uint32),
                                                     [values, np.minimum(count, 255).astype(np.uint8)])]

    def answer(columns, _sources):
        values, counts = columns[0]
        order = np.argsort(values)
        start = runs(values[order])
        out = np.zeros(len(values), np.uint8)
        if len(start):
            total = np.add.reduceat(counts[order].astype(np.int64), start)
            out[order] = np.repeat(np.minimum(total, 255), np.diff([*start, len(values)]))
        return [[out]], []

    def finish(block, state, replies, _totals):
        sizes, name, owner, codes, group = state
        held = replies[0][0][group]
        shared = held > 1
        owner, codes, held = owner[shared], codes[shared], held[shared]
        order = np.argsort((owner.astype(np.int64) << 8) | held, kind="stable")  # rarest first, then by value
        codes = codes[order]
        count = np.bincount(owner, minlength=len(sizes))
        end = np.cumsum(count)
        able = (count > 0) & (100 * count >= percent * sizes)
        found = [codes[b - c : b].tobytes() if ok else None for ok, b, c in zip(able, end.tolist(), count.tolist())]
        return pa.table({"id": block.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                         "set_id": pa.array(name, pa.int64()), "n_bytes": pa.array(8 * count, pa.int64()),
                         "shared": pa.array(found, pa.binary())})

    return exchange(docs, [["u8", "u1"]], [["u1"]], ask, answer, finish,
                    "id long, n_shingles long, set_id long, n_bytes long, shared binary")


def _blocks_linked(sets: DataFrame, heads: DataFrame, link, percent: int, group_bytes: int) -> DataFrame:
    """(set_id, linked) inside groups too large for one task.

    ``sets`` carry their group's ``root`` and into how many ``cells`` it is
    dealt. Similar sets differ in size by one band at most, so a block holds
    two neighbouring bands.
    """
    kind = "set_id long, linked long"
    sets = saved(sets, "large-groups")
    near = None
    for turn in range(2):
        dealt = sets.withColumn("cell", F.pmod(F.xxhash64("set_id", F.lit(turn)), "cells"))
        found = dealt.groupBy("root", "cell").applyInArrow(link, kind)
        near = found if near is None else near.unionAll(found)
    near = saved(near, "links-in-cells")
    cluster = components(near.toDF("a", "b")).toDF("set_id", "cluster")
    own = (heads.join(sets.select("set_id"), "set_id").join(cluster, "set_id", "left")
           .withColumn("cluster", F.coalesce("cluster", "set_id")))
    mixed = own.groupBy("gram").agg(F.min("cluster").alias("a"), F.max("cluster").alias("z")).where("a < z")
    open_ = own.join(mixed, "gram", "left_semi").select("set_id").distinct()
    band = F.floor(F.log("n_shingles") / math.log(100 / percent * 1.001))
    zones = sets.join(open_, "set_id").withColumn("zone", F.explode(F.array(band, band - 1)))
    parts = zones.groupBy("root", "zone").agg(F.ceil(2 * F.sum("n_bytes") / group_bytes).alias("parts"))
    pairs = (zones.join(parts, ["root", "zone"]).withColumn("own", F.pmod(F.xxhash64("set_id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
    far = pairs.groupBy("root", "zone", "low", "high").applyInArrow(link, kind)
    return components(near.unionAll(saved(far, "links-between-cells")).toDF("a", "b")).toDF("set_id", "linked")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5,
                    percent: int = 80, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Each document with its n-gram count and component_id, the smallest id reachable over links.

    Two documents link when their sets of distinct lower-cased word n-grams
    satisfy 100 * intersection >= percent * union. A text of fewer than n
    words is one n-gram; a text without words (or null) has an empty set
    and links with nothing. Rows without an id take part and get the
    component of the others. Other columns are ignored. ``group_bytes``
    bounds what one task compares; it does not change the result.
    """

    def prefixes(batches):
        for batch in batches:
            name, size = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            sets = [np.frombuffer(x.as_py(), np.int64) for x in batch.column(2)]
            heads = [s[: max(0, k - (percent * k + 99) // 100 + 1 - (k - len(s)))] for s, k in zip(sets, size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*heads, np.zeros(0, np.int64)])), pa.array(np.repeat(name, [len(h) for h in heads]))],
                ["gram", "set_id"])

    def link(table):
        table = table.sort_by("set_id")  # the same links whatever order the rows arrive in
        sets = [np.frombuffer(x.as_py(), np.int64) for x in table["shared"]]
        name, size = table["set_id"].to_numpy(), table["n_shingles"].to_numpy()
        return pa.table({"set_id": name, "linked": name[similar_groups(sets, size, percent)]})

    every = saved(_sets_with_partners(docs.select(F.col(doc_id).cast("long"), F.col(text)), n, percent), "shingle-sets")
    able = every.where("shared IS NOT NULL")
    sets = able.select("set_id", "n_shingles", "shared", "n_bytes").dropDuplicates(["set_id"])
    heads = sets.mapInArrow(prefixes, "gram long, set_id long")
    leader = heads.groupBy("gram").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z")).where("a < z")
    links = heads.join(leader, "gram").select("a", F.col("set_id").alias("b"))
    groups = components(links).withColumnRenamed("node", "set_id")
    weights = able.groupBy("set_id").agg(F.max("n_bytes").alias("n_bytes")).join(groups, "set_id")
    large = saved(weights.groupBy("root").agg(F.ceil(F.sum("n_bytes") / group_bytes).alias("cells")).where("cells > 1"),
                  "large-group-sizes")
    if large.isEmpty():
        linked = sets.join(groups, "set_id").groupBy("root").applyInArrow(link, "set_id long, linked long")
    else:
        linked = (sets.join(groups.join(large, "root", "left_anti"), "set_id").groupBy("root")
                  .applyInArrow(link, "set_id long, linked long")
                  .unionAll(_blocks_linked(sets.join(groups.join(large, "root"), "set_id"), heads, link, percent, group_bytes)))
    rows = (every.select("id", "n_shingles", "set_id").join(linked, "set_id", "left")
            .withColumn("linked", F.when(F.col("n_shingles") > 0, F.coalesce("linked", "set_id"))))
    rows = cut_narrow(rows)
    least = rows.where("linked IS NOT NULL").groupBy("linked").agg(F.min("id").alias("least"))
    return (rows.join(least, "linked", "left")
            .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("least", "id").alias("component_id")))


def cut_narrow(rows: DataFrame) -> DataFrame:
    """Store the short rows that two later steps read."""
    return saved(rows, "linked-documents")
