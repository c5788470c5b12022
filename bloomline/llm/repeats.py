"""Remove passages that an earlier document already holds.

Every suffix of a document that is at least ``window`` words long goes to
the subtree of its prefix. Prefixes have variable length: a prefix runs up
to the first long word, since short words are the frequent ones, so that
common openings are split further and groups stay of similar size. In a
subtree the suffixes that agree on ``window`` words hang below one deep
internal node; each such node is a repeat, and adjoining ones join into the
maximal repeated span when the answers come back to the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exchange import exchange
from .words import Words, chain, runs

LONG_WORD = 5
LONGEST_PREFIX = 6
_LAST = np.iinfo(np.int64).max


def prefix_codes(words: Words, hashes: np.ndarray, longest: int) -> np.ndarray:
    """Fingerprint of each suffix's prefix: through its first long word, at most ``longest`` words."""
    long = words.ends - words.starts >= LONG_WORD
    out, open_ = chain(hashes, 1), ~long
    for n in range(2, longest + 1):
        deeper = chain(hashes, n)
        out = np.where(open_, deeper, out)
        open_ &= ~np.concatenate([long[n - 1 :], np.ones(min(n - 1, len(long)), bool)])
    return out


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Each document without the words of passages found in a document of smaller id.

    A word goes when some run of ``window`` words that covers it also
    starts in a document with a smaller id (as the input has them, not
    what is left of them). Returns the id, n_words, n_removed, spans (the
    maximal removed runs as word positions from, to) and kept_text, the
    remaining words joined by single spaces.

    Null text counts as empty. Rows with equal ids never remove each other;
    rows without an id come after all others. Other columns are ignored.
    Runs are compared by 64-bit fingerprints.
    """

    def ask(block):
        ids = block.column(0).fill_null(_LAST).to_numpy(zero_copy_only=False)
        words = Words(block.column(1))
        hashes = words.hashes()
        first, codes = words.windows(window, hashes)
        owner = ids[words.doc[first]]
        order = np.argsort(codes)
        start = runs(codes[order])
        least = np.minimum.reduceat(owner[order], start) if len(start) else owner
        group = np.empty(len(order), np.int64)
        group[order] = np.repeat(np.arange(len(start)), np.diff([*start, len(order)]))
        prefix = prefix_codes(words, hashes, min(LONGEST_PREFIX, window))
        route = (prefix[first[order[start]]] >> np.uint64(32)).astype(np.uint32)
        return (words, first, owner, group, least), [(route, [codes[order[start]], least])]

    def answer(columns, _sources):
        codes, ids = columns[0]
        order = np.argsort(codes)  # leaves in tree order: equal suffixes side by side
        start = runs(codes[order])
        earlier = np.zeros(len(codes), np.uint8)
        if len(start):
            least = np.repeat(np.minimum.reduceat(ids[order], start), np.diff([*start, len(codes)]))
            earlier[order] = least < ids[order]
        return [[earlier]], []

    def finish(block, state, replies, _totals):
        words, first, owner, group, least = state
        hit = first[(replies[0][0][group] > 0) | (owner > least[group])] if len(first) else first
        depth = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(depth, hit, 1)
        np.add.at(depth, hit + window, -1)
        gone = np.cumsum(depth[:-1]) > 0
        removed = np.bincount(words.doc[gone], minlength=words.n_docs)
        kept, spans, raw = [], [], words.raw.tobytes()
        for d in range(words.n_docs):
            own = raw[words.offsets[d] : words.offsets[d + 1]].split()
            runs_ = []
            if removed[d]:
                mask = gone[words.bounds[d] : words.bounds[d + 1]]
                edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0)).tolist()
                runs_ = [{"from": a, "to": b} for a, b in zip(edges[0::2], edges[1::2])]
                own = [x for a, b in zip([0, *edges[1::2]], [*edges[0::2], len(own)]) for x in own[a:b]]
            spans.append(runs_)
            kept.append(b" ".join(own))
        return pa.table({"id": block.column(0), "n_words": pa.array(words.counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    out = exchange(docs.select(F.col(doc_id).cast("long"), F.col(text)), [["u8", "i8"]], [["u1"]], ask, answer, finish,
                   "id long, n_words long, n_removed long, spans array<struct<from:int,to:int>>, kept_text string")
    return out.withColumnRenamed("id", doc_id)
