"""Find stretches of text that repeat themselves over and over, and keep one round of each.

Every factor (run of words) of length 1, 2, 4, ... gets a name from the
names of its two halves, so equal names mean equal words. Where a factor at
least as long as a period lies inside a periodic stretch, its next
occurrence is exactly one period on. Neighbouring places with the same
distance to their next occurrence therefore outline one stretch, with its
smallest period, and each period belongs to one factor length only.
Factors that occur once are dropped before the length doubles, so ordinary
text costs little more than two sorts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exchange import slices
from .words import Words, kept_texts, mix

RUNS = "array<struct<start:long,length:long,period:long>>"


def periodic_runs(words: Words, least_words: int, least_rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (index into all words), length and period of every run, by start, then period."""
    n, size = len(words.starts), 1
    place = np.arange(n)
    key = mix(words.hashes() + mix(words.doc.astype(np.uint64) + np.uint64(1)))
    found = [np.zeros((3, 0), np.int64)]
    while len(place):
        order = np.argsort(key, kind="stable")
        place, key = place[order], key[order]
        twin = key[1:] == key[:-1]
        ahead = np.zeros(n, np.int64)  # distance to the next occurrence, 0: none
        ahead[place[:-1][twin]] = np.diff(place)[twin]
        at = np.flatnonzero((ahead > size // 2) & (ahead <= size))
        period = ahead[at]
        first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        last = np.append(first[1:], len(at))[: len(first)] - 1
        length = at[last] - at[first] + size + period[first]
        found.append(np.stack([at[first], length, period[first]])[:, length >= np.maximum(least_words, least_rounds * period[first])])
        name = np.full(n + size, -1)
        again = np.append(twin, False) | np.append(False, twin)
        name[place[again]] = np.cumsum(np.append(True, ~twin))[again]
        place = np.flatnonzero((name[:n] >= 0) & (name[size:] >= 0))
        place = place[words.doc[place] == words.doc[place + size]]
        key = name[place] * (n + 1) + name[place + size]
        size *= 2
    runs = np.concatenate(found, axis=1)
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 6, least_rounds: int = 4) -> DataFrame:
    """Every periodic run of each text, and the text with one round of each.

    A run is a stretch of words in which words one (smallest) period apart
    are equal and that no neighbouring word continues. It counts from
    ``least_words`` words and ``least_rounds`` (3 or more) periods on.
    Returns the id, n_words, runs (start word, length and period in words,
    by start, then period) and kept_text: the words joined by single
    spaces, without those that some run holds after its first period.

    Null and empty texts have no words and no runs. Rows are judged one by
    one, so repeated rows and rows without an id each get their own result;
    other columns are ignored. Words are compared by 64-bit fingerprints.
    """
    if least_rounds < 3:
        raise ValueError("least_rounds must be 3 or more")

    def search(batches):
        for batch in batches:
            for block in slices(batch):
                words = Words(block.column(1))
                start, length, period = periodic_runs(words, least_words, least_rounds)
                depth = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(depth, start + period, 1)
                np.add.at(depth, start + length, -1)
                doc = words.doc[start]
                cut = np.searchsorted(doc, np.arange(words.n_docs + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(start - words.bounds[doc]), pa.array(length), pa.array(period)],
                                                  ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(cut, runs),
                     kept_texts(words, np.cumsum(depth[:-1]) > 0)], ["id", "n_words", "runs", "kept_text"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text))
    return rows.mapInArrow(search, f"id {dict(rows.dtypes)['id']}, n_words long, runs {RUNS}, kept_text string").withColumnRenamed("id", doc_id)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, its longest one, and digests of all runs and of the kept text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    return (find_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
                    F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                    F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                    F.sha2("kept_text", 256).alias("collapsed_sha256"), "n_words"))
