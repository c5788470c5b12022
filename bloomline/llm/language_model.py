"""Score texts with a word n-gram model learned from the corpus itself.

The model is a trie with one level for each length of context, up to the
order less one. Each level is sharded by its contexts. A shard keeps it
Elias-Fano coded with quantised smoothed probabilities and answers every
block's questions about its contexts: the context's place first, then the
successor relative to that context.
Counting and scoring share one exchange, so the corpus is never gathered
and the model grows with it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .elias_fano import EliasFano, mapped
from .exchange import exchange
from .words import Words, mix, runs

U64 = np.uint64
_END = U64(0x5E0F7E27A3B1C9D5)
_STEPS = 4000  # quantisation steps per factor of ten
# Bits of a 64-bit key that name the successor; the others name the context.
# There are more contexts of several words than words, with fewer successors each.
_AFTER_WORD, _AFTER_WORDS = 32, 24


def quantise(p: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit codes of their logarithm; 0 stands for none."""
    return np.minimum(1 + np.rint(-np.log10(p) * _STEPS), 65535).astype(np.uint16)


def restore(code: np.ndarray) -> np.ndarray:
    return np.where(code > 0, np.power(10.0, (1 - code.astype(np.float64)) / _STEPS), 0.0)


def discount(ones: float, twos: float) -> float:
    """Absolute discount from how many entries were seen once and twice."""
    return ones / (ones + 2 * twos) if ones and twos else 0.5


def contexts(tokens: np.ndarray, longest: int) -> list[np.ndarray]:
    """Fingerprint of the 1, 2, ... ``longest`` tokens before each token; an end has nothing before it."""
    before, out = np.full(len(tokens), _END), []
    for n in range(1, longest + 1):
        shifted = np.concatenate([np.full(min(n, len(tokens)), _END), tokens[:-n]])
        before = shifted if n == 1 else np.where(before == _END, _END, shifted)
        out.append(before if n == 1 else mix(out[-1] * U64(3) + before))
    return out


class SuccessorTrie:
    """Contexts and their successors (fingerprints) with smoothed probabilities."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, bits: int = _AFTER_WORD):
        """``pairs``: ascending context << ``bits`` | successor; ``counts``: how often each was seen."""
        self.bits, self.after = U64(bits), U64((1 << bits) - 1)
        context = pairs >> self.bits
        start = runs(context)
        size = np.diff(start, append=len(pairs))
        seen = np.add.reduceat(counts, start) if len(start) else counts
        d = discount(np.count_nonzero(counts == 1), np.count_nonzero(counts == 2))
        self.contexts = EliasFano(context[start], 1 << 64 - bits)
        self.pointers = EliasFano(np.concatenate([start, [len(pairs)]]), len(pairs) + 1)
        rank = np.repeat(np.arange(len(start), dtype=U64), size)
        self.successors = EliasFano((rank << self.bits) | (pairs & self.after), max(1, len(start)) << bits)
        self.share = mapped(quantise((counts - d) / np.repeat(seen, size)))
        self.unit = mapped(quantise(d / seen))

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the discounted share of each pair and of what its context leaves to single words."""
        context = pairs >> self.bits
        start = runs(context)  # neighbours with one context share its search
        rank = self.contexts.find(context[start])
        back, known = np.ones(len(start), np.uint16), np.flatnonzero(rank >= 0)
        if len(known):
            kinds = self.pointers[rank[known] + 1] - self.pointers[rank[known]]
            back[known] = quantise(np.minimum(restore(self.unit[rank[known]]) * kinds, 1.0))
        size = np.diff(start, append=len(pairs))
        rank, own = np.repeat(rank, size), np.zeros(len(pairs), np.uint16)
        known = np.flatnonzero(rank >= 0)
        if len(known):
            at = self.successors.find((rank[known].astype(U64) << self.bits) | (pairs[known] & self.after))
            own[known[at >= 0]] = self.share[at[at >= 0]]
        return own, np.repeat(back, size)


def _grouped(keys: np.ndarray, weights: np.ndarray):
    """Distinct keys, the weight of each, and every row's place among them."""
    order = np.argsort(keys)
    start = runs(keys[order])
    group = np.empty(len(keys), np.int64)
    group[order] = np.repeat(np.arange(len(start)), np.diff(start, append=len(keys)))
    total = np.add.reduceat(weights[order], start) if len(start) else weights
    return keys[order[start]], total, group


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folds: int = 7, held_fold: int = 2,
                order: int = 3) -> DataFrame:
    """log10 probability of every text under an n-gram model of the texts outside the held-out fold.

    A document is held out when crc32(id as text) mod ``folds`` is
    ``held_fold``. Tokens are lower-cased words plus one end per text; all
    words not seen in training are one unknown word. base_score uses single
    words with one added to each count, score smoothed runs of up to ``order``
    words. Null or
    empty texts are one end token; without training texts both scores are 0.
    Rows without an id are scored and used for training. Runs are counted
    by 64-bit fingerprints. Other columns are ignored.
    """
    widths = [_AFTER_WORD, *[_AFTER_WORDS] * (order - 2)][: order - 1]

    def ask(block):
        held = np.array([i.is_valid and zlib.crc32(str(i.as_py()).encode()) % folds == held_fold for i in block.column(0)], bool)
        words = Words(block.column(1), lower=True)
        size = words.counts + 1
        owner = np.repeat(np.arange(words.n_docs), size)
        token = np.full(len(owner), _END)
        token[np.arange(len(words.doc)) + words.doc] = words.hashes()
        weight = (~held[owner]).astype(np.int64)
        single, n_single, place = _grouped(token, weight)
        top = lambda x: (x >> U64(32)).astype(np.uint32)
        asked, places = [(top(single), [single, n_single.astype(np.uint32)])], []
        for context, bits in zip(contexts(token, order - 1), widths):
            after = U64((1 << bits) - 1)
            key, n_key, own = _grouped((context & ~after) | (token >> U64(64 - bits)), weight)
            asked.append((top(key), [key, n_key.astype(np.uint32)]))
            places.append(own)
        return (held, size, owner, place, places), asked

    def answer(columns, _sources):
        single, n_single = columns[0]
        _, seen, place = _grouped(single, n_single.astype(np.int64))
        said = [[seen[place].astype(np.uint64)]]
        for (key, n_key), bits in zip(columns[1:], widths):
            known, counts, own = _grouped(key, n_key.astype(np.int64))
            codes = SuccessorTrie(known[counts > 0], counts[counts > 0], bits).look_up(known)
            said.append([c[own] for c in codes])
        return said, [seen.sum(), np.count_nonzero(seen), np.count_nonzero(seen == 1), np.count_nonzero(seen == 2)]

    def finish(block, state, replies, totals):
        held, size, owner, place, places = state
        tokens, kinds, ones, twos = totals
        seen = replies[0][0][place].astype(np.float64)
        d = discount(ones, twos)
        chance = np.where(seen > 0, seen - d, d * kinds) / tokens if tokens else np.ones(len(seen))
        for codes, own in zip(replies[1:], places):  # from short contexts to long ones
            share, back = (restore(c)[own] for c in codes)
            chance = np.minimum(share + back * chance, 1.0)
        n = len(size)
        add = lambda x: np.bincount(owner, x, n)
        return pa.table({
            "id": block.column(0), "held_out": pa.array(held), "n_tokens": pa.array(size, pa.int64()),
            "n_known": pa.array(np.bincount(owner[seen > 0], minlength=n), pa.int64()),
            "train_tokens": pa.array(np.full(n, int(tokens)), pa.int64()),
            "base_score": add(np.log10(seen + 1)) - size * np.log10(tokens + kinds + 1),
            "score": add(np.log10(chance))})

    out = exchange(docs.select(F.col(doc_id).cast("long"), F.col(text)), [["u8", "u4"]] * order,
                   [["u8"], *[["u2", "u2"]] * (order - 1)], ask, answer, finish,
                   "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
                   totals=4, compact=True)
    return out.withColumnRenamed("id", doc_id)
