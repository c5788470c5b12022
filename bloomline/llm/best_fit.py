"""Best-fit-decreasing packing of a whole table into bins of one capacity.

Items go from the largest down, each into the open bin with the least room
that still holds it; a segment tree over room sizes finds that bin. Items
of equal size are interchangeable, and so are bins with equal room. The
packing is therefore worked out on the count of each size alone, whole
rows of bins at a time, and the items then look up their places by their
rank. The result is that of packing every item in turn, while the driver
holds no more than one entry per size.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ..operators.ordering import global_positions
from .exchange import saved, slices
from .packing import RoomTree
from .tokens import pieces, vocabulary_tokens
from .words import Words


def packing_plan(sizes: list[tuple[int, int]], capacity: int) -> np.ndarray:
    """Where items go that are ranked by falling size: rows (rank, bin, offset).

    ``sizes`` holds (size, count) by falling size. Each row of the plan says
    where the item of that rank goes; those after it, up to the next row,
    go to the bins after it at the same offset.
    """
    tree, open_ = RoomTree(capacity), defaultdict(list)
    plan, rank, bins = [], 0, 0

    def fill(first, n, room, size, each):
        """Put ``each`` items into every one of ``n`` bins and leave them open with the rest of their room."""
        nonlocal rank
        if n:
            for k in range(each):
                plan.append((rank, first, capacity - room + k * size))
                rank += n
            if room - each * size:
                open_[room - each * size].append((first, n))
                tree.add(room - each * size, 1)

    for size, left in sizes:
        while left:
            room = tree.at_least(size)
            if room < 0:
                room = capacity
                first, n = bins, -(-left // (capacity // size))
                bins += n
            else:
                first, n = open_[room].pop()
                tree.add(room, -1)
            each = room // size  # after one item, the same bin has the tightest room for the next
            full = min(n, left // each)
            left -= full * each
            fill(first, full, room, size, each)
            if full < n:
                part = min(left, 1)
                fill(first + full, part, room, size, left)
                fill(first + full + part, n - full - part, room, size, 0)
                left = 0
    return np.array(plan, np.int64).reshape(-1, 3)


def pack_best_fit(items: DataFrame, size: str = "length", capacity: int = 1024) -> DataFrame:
    """``items`` with the sequence_id and offset of each in as few sequences as best fit decreasing needs.

    Sequences hold at most ``capacity``; their items lie side by side from
    offset 0. Rows are packed one by one, equal rows too. Those whose size is
    null, under 1 or over ``capacity`` belong to no sequence and get nulls.
    """
    fits = F.when(F.col(size).between(1, capacity), F.col(size))
    rows = saved(items.withColumn("__size", fits), "items").withColumn("__row", F.monotonically_increasing_id())
    counts = rows.where("__size > 0").groupBy("__size").count().collect()  # at most ``capacity`` rows
    plan = packing_plan(sorted(((int(r[0]), r[1]) for r in counts), reverse=True), capacity)
    total = sum(r[1] for r in counts)
    names = [*items.columns, "sequence_id", "offset"]
    plan = items.sparkSession.sparkContext.broadcast(plan)
    placed = global_positions(rows, [F.col("__size").desc_nulls_last(), F.col("__row")], "__rank").select(*items.columns, "__rank")

    def look_up(batches):
        ranks, first, offset = plan.value.T
        for batch in batches:
            rank = batch.column(batch.num_columns - 1).to_numpy()
            at = np.searchsorted(ranks, rank, "right") - 1
            none = rank >= total
            at[none] = 0
            if none.all():
                own = [pa.nulls(len(rank), pa.int64())] * 2
            else:
                own = [pa.array(x, mask=none) for x in (first[at] + rank - ranks[at], offset[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *own], names)

    return placed.mapInArrow(look_up, StructType([*items.schema.fields]).add("sequence_id", LongType()).add("offset", LongType()))


def token_pieces(docs: DataFrame, length: int = 1024, doc_id: str = "doc_id", text: str = "text",
                 vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut where they exceed ``length``.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file (default:
    byte_bpe_50k.json in the folder TOKENIZER_DIR names). All pieces of a cut
    document have ``length`` ids but the first, which may be shorter. Returns
    the id, piece (from 0), start (ids of the document before it), length and
    ids (little-endian unsigned 32-bit). A null text is an empty one: a
    single ``end_id``. Other columns are ignored.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        for batch in batches:
            for block in slices(batch):
                words = Words(block.column(1))
                starts, ends, owner = pieces(words)
                ids, size = vocabulary_tokens(model.value).of(words, starts, ends)
                n = np.bincount(owner, size, words.n_docs).astype(np.int64)
                flat = np.full(len(ids) + len(n), end_id, "<u4")
                flat[np.arange(len(ids)) + np.repeat(np.arange(len(n)), n)] = ids
                n += 1
                parts = -(-n // length)
                doc = np.repeat(np.arange(len(n)), parts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
                end = n[doc] - (parts[doc] - 1 - piece) * length
                start = np.where(piece, end - length, 0)
                cut = np.append(0, np.cumsum(end - start) * 4)
                if cut[-1] >= 1 << 31:
                    data = pa.array([flat[a // 4 : b // 4].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())
                else:
                    data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(cut.astype(np.int32)), pa.py_buffer(flat)])
                yield pa.RecordBatch.from_arrays([block.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
                                                  pa.array(end - start), data], ["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text))
    return (rows.mapInArrow(encode, f"id {dict(rows.dtypes)['id']}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", doc_id))
