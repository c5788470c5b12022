"""Pack token ids of documents into fixed-length training sequences.

Best fit decreasing: pieces from the longest down go to the open sequence
with the least room that still holds them. A segment tree over room sizes
finds it in a few steps. Each task packs its own documents block by block,
so nothing is shuffled and a lost task is simply packed again.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exchange import slices
from .tokens import rank_tokens
from .words import Words


class RoomTree:
    """Counts of open sequences by free room, with a search for the least room that suffices."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, n: int) -> None:
        i = room + self.leaves
        while i:
            self.count[i] += n
            i >>= 1

    def at_least(self, room: int) -> int:
        """The smallest room >= ``room`` of any open sequence, or -1."""
        count, i = self.count, room + self.leaves
        while not count[i]:  # climb to the nearest subtree on the right that holds one
            while i & 1:
                i >>= 1
            if not i:
                return -1
            i += 1
        while i < self.leaves:
            i = 2 * i if count[2 * i] else 2 * i + 1
        return i - self.leaves


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Sequences as lists of piece numbers; every size is at most ``length``."""
    tree, open_, out = RoomTree(length), {}, []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        room = tree.at_least(size)
        if room < 0:
            room = length
            out.append([])
            bin_ = len(out) - 1
        else:
            tree.add(room, -1)
            bin_ = open_[room].pop()
        out[bin_].append(i)
        if room - size:
            tree.add(room - size, 1)
            open_.setdefault(room - size, []).append(bin_)
    return out


def token_ids(texts, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and how many each has."""
    words = Words(texts)
    last = words.offsets[1:] - 1  # without the space that ends each text in the buffer
    size = words.counts + 1  # each word with the white space before it, then what follows the last
    ends = np.empty(size.sum(), np.int64)
    tail = np.cumsum(size) - 1
    ends[np.arange(len(words.doc)) + words.doc] = words.ends
    ends[tail] = last
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    starts[tail - words.counts] = words.offsets[:-1]
    full = ends > starts
    owner = np.repeat(np.arange(words.n_docs), size)[full]
    ids, n = rank_tokens(ranks).of(words, starts[full], ends[full])
    return ids, np.bincount(owner, n, words.n_docs).astype(np.int64)


def pack_documents(docs: DataFrame, length: int = 2048, doc_id: str = "doc_id", text: str = "text",
                   ranks: str | None = None, end_id: int = 50256) -> DataFrame:
    """Token sequences of ``length`` ids with the segments that fill them.

    ``ranks`` is the path of a byte-level BPE rank file (default:
    byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names). Every document
    becomes its ids and one ``end_id``; those longer than a sequence are cut
    into full sequences and a rest, so nothing is lost. One row per sequence:

    - sequence: unique number; n_tokens: ids before the padding
    - input_ids: ``length`` little-endian unsigned 32-bit ids, or 16-bit if
      all fit, padded with ``end_id``; rows form the id matrix
    - cumulative_lengths: 0 and the end of each segment
    - position_resets: where position ids start again from 0
    - doc_ids, doc_starts: document of each segment and where it starts in
      that document's ids

    Null or empty texts are one ``end_id``; repeated rows are packed each;
    rows without an id keep a null in doc_ids.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        data = f.read()
    table = docs.sparkSession.sparkContext.broadcast(data)
    top = max(end_id, max(int(line.split()[1]) for line in data.splitlines()))
    kind = "<u2" if top < 1 << 16 else "<u4"

    def pack(batches):
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for block in slices(batch):
                ids, n = token_ids(block.column(1), table.value)
                flat = np.full(len(ids) + len(n), end_id, kind)
                flat[np.arange(len(ids)) + np.repeat(np.arange(len(n)), n)] = ids
                n = n + 1
                pieces = -(-n // length)
                doc = np.repeat(np.arange(len(n)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                size = np.minimum(n[doc] - start, length)
                begin = (np.cumsum(n) - n)[doc] + start
                bins = best_fit(size, length)
                matrix, ends = np.full((len(bins), length), end_id, kind), []
                for row, own in zip(matrix, bins):
                    at = [0]
                    for i in own:
                        row[at[-1] : at[-1] + size[i]] = flat[begin[i] : begin[i] + size[i]]
                        at.append(at[-1] + int(size[i]))
                    ends.append(at)
                order = np.array([i for own in bins for i in own], np.int64)
                cut = np.cumsum([0, *map(len, bins)]).astype(np.int32)
                lists = lambda values: pa.ListArray.from_arrays(cut, values)
                yield pa.RecordBatch.from_arrays([
                    pa.array(number + np.arange(len(bins))), pa.array([e[-1] for e in ends], pa.int32()),
                    pa.array([r.tobytes() for r in matrix], pa.binary()), pa.array(ends, pa.list_(pa.int32())),
                    pa.array([e[:-1] for e in ends], pa.list_(pa.int32())), lists(block.column(0).take(pa.array(doc[order]))),
                    lists(pa.array(start[order], pa.int64()))],
                    ["sequence", "n_tokens", "input_ids", "cumulative_lengths", "position_resets", "doc_ids", "doc_starts"])
                number += len(bins)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        pack, "sequence long, n_tokens int, input_ids binary, cumulative_lengths array<int>, position_resets array<int>, "
        "doc_ids array<long>, doc_starts array<long>")
