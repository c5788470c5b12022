"""Find benchmark items inside documents, allowing for edits.

Windows as long as an item are compared with it in three steps. Only
windows that share enough short word runs with the item can lie within the
allowed edits. A random walk then stretches window and item so that edits
become differing places (CGK embedding), and repeated samples of a few
places pick the likely pairs at the wanted recall. Word edit distance
settles each of them exactly.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exchange import saved, slices
from .rows import ROW, with_row_keys, without_rows
from .words import Words, chain, mix

U64 = np.uint64
RUN = 3  # words in the runs that window and item must share
LEAST_WORDS = 6  # shorter items must be found word for word: with edits, any prose would hold them
TRIALS, LONGEST_TRIAL = 400, 60  # random copies to measure recall on, and their words
PAIRS, MOST_WALKS = 32, 12
PART_BYTES = 16 << 20  # benchmark text that travels to the tasks at once


class Items:
    """Benchmark items prepared for search."""

    def __init__(self, table, edits: float, least_words: int, recall: float):
        words = Words(table.column(1), lower=True)
        own = words.hashes()
        use = np.flatnonzero(words.counts >= max(least_words, RUN))
        self.names = [table.column(0)[int(i)].as_py() for i in use]
        self.size = words.counts[use]
        self.most = np.floor(self.size * edits).astype(np.int64)
        self.words = [own[words.bounds[i] : words.bounds[i + 1]] for i in use]
        grams = [chain(w, RUN)[: len(w) - RUN + 1] for w in self.words]
        item = np.repeat(np.arange(len(use)), [len(g) for g in grams])
        code = np.concatenate([*grams, np.zeros(0, U64)])
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])
        order = np.argsort(code, kind="stable")
        self.code, self.item, self.place = code[order], item[order], place[order]
        self.shift = U64(64 - min(26, max(10, (32 * len(code)).bit_length())))
        self.near = np.zeros(1 << (64 - int(self.shift)), bool)
        self.near[code >> self.shift] = True
        usual = np.minimum(self.size, LONGEST_TRIAL)  # longer copies agree in more places
        self.walks = [walks_needed(int(n), int(n * edits), recall) for n in usual]
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words: the items with these words
        for i in np.flatnonzero((words.counts > 0) & (words.counts < max(least_words, RUN))).tolist():
            code = int(chain(own[words.bounds[i] : words.bounds[i + 1]], int(words.counts[i]))[0])
            self.short.setdefault(int(words.counts[i]), {}).setdefault(code, []).append(table.column(0)[i].as_py())


def places(size: int, turn: int) -> np.ndarray:
    """Pairs of places to compare in one walk, all before its end, where unrelated texts differ."""
    return np.random.default_rng(turn).integers(0, max(1, 3 * size // 2), (2, PAIRS))


def alike(windows: np.ndarray, items: np.ndarray, turn: int) -> np.ndarray:
    """Whether the embeddings of each window and its item (or the one item) agree in some sampled pair of places."""
    size = windows.shape[1]
    walks = [walk(x, np.full(len(x), size), 2 * size, turn) for x in (windows, items)]
    same = walks[0] == walks[1]
    pick = places(size, turn)
    return (same[:, pick[0]] & same[:, pick[1]]).any(axis=1)


@lru_cache(None)
def walks_needed(size: int, edits: int, recall: float) -> int | None:
    """How many independent embeddings find ``recall`` of the copies with that many edits.

    Measured on random items with edits at random, looked at from every place
    where a shared run says the item may start. None if even ``MOST_WALKS``
    miss too many; then every candidate is compared word by word.
    """
    rng, fresh = np.random.default_rng(size), count(1)
    windows, items, first = [], [], []
    for _ in range(TRIALS):
        item = [next(fresh) for _ in range(size)]
        own, place = list(item), {w: i for i, w in enumerate(item)}
        for _ in range(edits):
            at, kind = int(rng.integers(len(own))), int(rng.integers(3))
            own[at : at + (kind != 0)] = [next(fresh)] * (kind != 1)
        own = [next(fresh) for _ in range(edits)] + own + [next(fresh) for _ in range(edits)]
        at = [place.get(w, -RUN * (j + 1)) for j, w in enumerate(own)]
        begins = {j - at[j] for j in range(len(own) - RUN + 1) if at[j] >= 0 and all(at[j + r] == at[j] + r for r in range(RUN))}
        first.append(len(windows))
        for j in sorted(begins) or [edits]:
            windows.append(([0] * max(-j, 0) + own[max(j, 0) : j + size] + [0] * size)[:size])
            items.append(item)
    windows, items = (np.array(x, U64) for x in (windows, items))
    windows, items = np.where(windows > 0, mix(windows), U64(0)), mix(items)
    met = np.zeros(len(windows), bool)
    for turn in range(MOST_WALKS):
        met |= alike(windows, items, turn)
        if np.logical_or.reduceat(met, first).mean() >= (1 + recall) / 2:  # half the loss allowed is left to chance
            return turn + 1
    return None


def walk(words: np.ndarray, size: np.ndarray, steps: int, turn: int = 0) -> np.ndarray:
    """CGK embedding of each row of words: at every step write the current word, then move on or stay by its coin.

    Each ``turn`` has coins of its own.
    """
    out, at, rows = np.zeros((len(words), steps), U64), np.zeros(len(words), np.int64), np.arange(len(words))
    coins = mix(np.arange(1, steps + 1, dtype=U64) + U64(turn << 32)) | U64(1)
    for j in range(steps):
        word = np.where(at < size, words[rows, np.minimum(at, words.shape[1] - 1)], U64(0))
        out[:, j] = word
        at += ((word * coins[j]) >> U64(63)).astype(np.int64)
    return out


def edit_distance(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Word edits between an item and the best-fitting part of each row of ``text`` (0 fits nothing)."""
    step = np.arange(text.shape[1] + 1)
    row = np.zeros((len(text), len(step)), np.int64)
    for k, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[:, 0] = k
        new[:, 1:] = np.minimum(row[:, :-1] + (text != word), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - step, axis=1) + step
    return row.min(axis=1)


def _search(block, items: Items) -> pa.RecordBatch:
    words = Words(block.column(1), lower=True)
    own = words.hashes()
    first, codes = words.windows(RUN, own)
    maybe = np.flatnonzero(items.near[codes >> items.shift])
    low, high = (np.searchsorted(items.code, codes[maybe], side) for side in ("left", "right"))
    n = high - low
    entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
    item = items.item[entry]
    doc = np.repeat(words.doc[first[maybe]], n)
    begin = np.repeat(first[maybe], n) - items.place[entry]  # where the item would start
    found: dict[tuple[int, int], tuple[int, int]] = {}
    key = np.unique((item.astype(np.int64) << 34) | (begin + (1 << 24)), return_index=True, return_counts=True)
    key, place, times = key
    item, doc, begin = item[place], doc[place], begin[place]
    total = np.concatenate([[0], np.cumsum(times)])
    near = total[np.searchsorted(key, key + items.most[item], "right")] - total[np.searchsorted(key, key - items.most[item])]
    enough = near >= np.maximum(1, items.size[item] - RUN + 1 - RUN * items.most[item])
    item, doc, begin = item[enough], doc[enough], begin[enough]
    padded = np.concatenate([own, np.zeros(1, U64)])
    edge = np.flatnonzero(np.diff(item, prepend=-1, append=-1))
    for a, b in zip(edge, edge[1:]):
        i = int(item[a])
        size, most = int(items.size[i]), int(items.most[i])
        for c in range(a, b, 4096):
            d, at = doc[c : min(b, c + 4096)], begin[c : min(b, c + 4096)]
            inside = lambda x: np.where((x >= words.bounds[d][:, None]) & (x < words.bounds[d + 1][:, None]), x, len(own))
            if items.walks[i] is not None:
                window = padded[inside(at[:, None] + np.arange(size))]
                likely = np.zeros(len(window), bool)
                for turn in range(items.walks[i]):
                    left = np.flatnonzero(~likely)
                    likely[left] = alike(window[left], items.words[i][None, :], turn)
                d, at = d[likely], at[likely]
            if not len(d):
                continue
            far = edit_distance(items.words[i], padded[inside(at[:, None] + np.arange(-most, size + most))])
            for k in np.flatnonzero(far <= most).tolist():
                new = (int(far[k]), max(0, int(at[k] - words.bounds[d[k]])))
                found[int(d[k]), i] = min(found.get((int(d[k]), i), new), new)
    rows = [(d, items.names[i], at, edits, int(items.size[i])) for (d, i), (edits, at) in sorted(found.items())]
    for n, known in items.short.items():
        first, codes = words.windows(n, own)
        hit = np.flatnonzero(np.isin(codes, np.array(list(known), U64)))
        _, once = np.unique(np.stack([words.doc[first[hit]].astype(U64), codes[hit]]), axis=1, return_index=True)
        rows += [(int(words.doc[first[k]]), name, int(first[k] - words.bounds[words.doc[first[k]]]), 0, n)
                 for k in hit[once].tolist() for name in known[int(codes[k])]]
    doc, *rest = zip(*rows) if rows else ((),) * 5
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([block.column(0).take(pa.array(doc, pa.int64())), *map(pa.array, rest, kinds)],
                                      ["id", "item_id", "start_word", "edits", "item_words"])


def benchmark_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", edits: float = 0.2, least_words: int = LEAST_WORDS, recall: float = 0.99) -> DataFrame:
    """One row for each document and benchmark item found in it.

    An item is found where some part of the document differs from it by at
    most ``edits`` word insertions, deletions or replacements per item word
    (letters A-Z in either case). Returns the ids, start_word (of the
    closest place), edits and item_words. Items under ``least_words`` words
    are found word for word only, at their first place. Unedited items are
    always found, edited ones with chance ``recall`` or more. Items without
    words are found nowhere. Null or empty texts
    hold nothing; repeated rows are reported each. The benchmark is searched
    in parts of bounded size, each over all documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text))
    items = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("item_text"))
    size = items.agg(F.sum(F.octet_length("item_text") + 16)).first()[0] or 0
    parts, out = max(1, -(-size // PART_BYTES)), None
    if parts > 1:
        items = saved(items, "benchmark")
    for k in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "item_text"), F.lit(parts)) == k)
        ready = spark.sparkContext.broadcast(Items(own.toArrow(), edits, least_words, recall))

        def search(batches, ready=ready):
            for batch in batches:
                for block in slices(batch):
                    yield _search(block, ready.value)

        found = rows.mapInArrow(search, "id long, item_id long, start_word long, edits int, item_words int")
        out = found if out is None else out.unionAll(found)
    return out.withColumnRenamed("id", doc_id)


def without_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows that hold no benchmark item of ``least_words`` or more, judged row by row whatever their ids."""
    keyed = with_row_keys(docs)
    found = benchmark_leaks(keyed, items, doc_id=ROW, **options)
    return without_rows(keyed, found.where(F.col("item_words") >= options.get("least_words", LEAST_WORDS)))
