"""Words of Arrow text columns and their 64-bit fingerprints, computed on whole buffers."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BARE = _LOWER.copy()  # also without punctuation and symbols
_BARE[list(b".,;:!?'\"()#*$%&|<>")] = 0x20
_SEGMENT = 1 << 20
_STEP = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE = mix(np.arange(1, 257, dtype=U64) * U64(_STEP))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of every text (null counts as empty).

    ``lower`` folds A-Z; ``bare`` does too and takes punctuation and symbols for space.
    ``starts``/``ends`` are byte positions in ``raw``; document d has the
    words ``bounds[d]:bounds[d + 1]``; ``doc`` names each word's document.
    """

    def __init__(self, texts, lower: bool = False, bare: bool = False):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        kind = pa.large_binary()
        texts = pc.fill_null(texts.cast(kind), pa.scalar(b"", kind))
        texts = pc.binary_join_element_wise(texts, pa.scalar(b"", kind), pa.scalar(b" ", kind))
        self.n_docs = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64, self.n_docs + 1, texts.offset * 8) if self.n_docs \
            else np.zeros(1, np.int64)
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        self.offsets, self.raw = offsets, _BARE[raw] if bare else _LOWER[raw] if lower else raw
        inside = ~_SPACE[self.raw]
        edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edge = np.concatenate([[0], edge])
        self.starts, self.ends = edge[0::2], edge[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        self.doc = np.repeat(np.arange(self.n_docs), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit fingerprint of each word."""
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit fingerprint of the bytes of each span; ends ascend."""
        out = np.empty(len(starts), U64)
        i, power, back = 0, _powers(_STEP, _SEGMENT), _powers(pow(_STEP, -1, 1 << 64), _SEGMENT)
        while i < len(out):  # whole words, about one segment of bytes at a time
            a = starts[i]
            j = max(i + 1, int(np.searchsorted(ends, a + _SEGMENT, "right")))
            size = int(ends[j - 1] - a)
            if size > len(power):
                power, back = _powers(_STEP, size), _powers(pow(_STEP, -1, 1 << 64), size)
            total = np.zeros(size + 1, U64)
            np.cumsum(_BYTE[self.raw[a : a + size]] * power[:size], out=total[1:])
            s = starts[i:j] - a
            out[i:j] = (total[ends[i:j] - a] - total[s]) * back[s]
            i = j
        return mix(out)

    def windows(self, n: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``n`` words within a document: index of its first word, fingerprint."""
        h = self.hashes() if hashes is None else hashes
        first = np.flatnonzero(np.arange(len(h)) + n <= np.repeat(self.bounds[1:], self.counts))
        return first, chain(h, n)[first] if len(first) else np.zeros(0, U64)


def chain(h: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of the ``n`` values from each place on (the last n-1 places are not full runs)."""
    out = h.copy()
    for k in range(1, min(n, len(h))):
        out[:-k] = out[:-k] * U64(_STEP) + h[k:]
    return mix(out + U64(n))


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Index of the first of each run of equal values."""
    if not len(sorted_values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]]))


def kept_texts(words: Words, gone: np.ndarray) -> pa.Array:
    """Each document's words but those marked ``gone``, joined by single spaces."""
    raw, out = words.raw.tobytes(), []
    touched = np.bincount(words.doc[gone], minlength=words.n_docs) > 0
    for d in range(words.n_docs):
        own = raw[words.offsets[d] : words.offsets[d + 1]].split()
        if touched[d]:
            own = compress(own, (~gone[words.bounds[d] : words.bounds[d + 1]]).tolist())
        out.append(b" ".join(own))
    return pa.array(out, pa.binary()).cast(pa.string())
