"""Elias-Fano coding: sorted integers in little more than their entropy, searchable in place."""

from __future__ import annotations

import mmap

import numpy as np

U64 = np.uint64


def mapped(values: np.ndarray) -> np.ndarray:
    """A read-only copy in its own memory map, outside the interpreter's heap."""
    if not values.nbytes:
        return values
    area = mmap.mmap(-1, values.nbytes)
    area.write(values.tobytes())
    return np.frombuffer(area, values.dtype)


def _place(word: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position of the k-th set bit (from 0) in each 64-bit word."""
    at = np.zeros(len(word), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(word & U64((1 << half) - 1))
        up = k >= below
        k = k - np.where(up, below, 0)
        word = np.where(up, word >> U64(half), word)
        at += up * half
    return at


class EliasFano:
    """``n`` ascending integers below ``universe``: low bits packed, high bits as unary gaps."""

    def __init__(self, values: np.ndarray, universe: int):
        n = self.n = len(values)
        values = values.astype(U64)
        self.width = max(0, (universe // max(n, 1)).bit_length() - 1)
        self.mask = U64((1 << self.width) - 1)
        bits = np.zeros(-(-(n + (universe >> self.width) + 2) // 64) * 64, bool)
        bits[(values >> U64(self.width)).astype(np.int64) + np.arange(n)] = True
        self.high = mapped(np.packbits(bits, bitorder="little").view(U64))
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        self.ones = mapped(np.concatenate([[0], ones[:-1]]).astype(np.int64))
        self.zeros = mapped(np.arange(len(ones)) * 64 - self.ones)
        packed = np.packbits(((values[:, None] >> np.arange(self.width, dtype=U64)) & U64(1)).astype(bool), bitorder="little")
        low = mapped(np.concatenate([packed, np.zeros(8, np.uint8)]))
        self.low = np.ndarray(len(low) - 7, "<u8", low, strides=(1,))  # eight bytes from any byte on

    def _low(self, i: np.ndarray) -> np.ndarray:
        bit = i * self.width
        return (self.low[bit >> 3] >> (bit & 7).astype(U64)) & self.mask

    def _zero(self, k: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.zeros, k, "right") - 1
        return word * 64 + _place(~self.high[word], k - self.zeros[word])

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, i, "right") - 1
        high = word * 64 + _place(self.high[word], i - self.ones[word]) - i
        return (high.astype(U64) << U64(self.width)) | self._low(i)

    def find(self, x: np.ndarray) -> np.ndarray:
        """Index of each value, -1 where it is absent."""
        x = x.astype(U64)
        high, low = (x >> U64(self.width)).astype(np.int64), x & self.mask
        at = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) + 1 - high, 0)
        end = self._zero(high) - high
        last, open_ = end.copy(), np.flatnonzero(at < end)
        while len(open_):  # halve the run of values that share the high bits
            middle = (at[open_] + end[open_]) >> 1
            under = self._low(middle) < low[open_]
            at[open_] = np.where(under, middle + 1, at[open_])
            end[open_] = np.where(under, end[open_], middle)
            open_ = open_[at[open_] < end[open_]]
        here = np.flatnonzero(at < last)
        out = np.full(len(x), -1)
        here = here[self._low(at[here]) == low[here]]
        out[here] = at[here]
        return out
