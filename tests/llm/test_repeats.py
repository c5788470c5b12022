"""Removal of repeated passages against a brute-force version."""

import hashlib
import random
import re

import pytest

from bloomline.llm.repeats import remove_repeats


def brute(rows, n):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k : k + n]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - n + 1):
            if first[tuple(w[k : k + n])] < i:
                gone.update(range(k, k + n))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("window", [3, 13])
def test_matches_brute_force(spark, window):
    rnd = random.Random(window)
    vocab = ["a", "of", "Été", "thereby", "x y", "The", "the", "|", "conclusion"]
    passage = " ".join(rnd.choice(vocab) for _ in range(40))
    rows = [(i * 7 % 101, "\t ".join(rnd.choice(vocab) for _ in range(rnd.randrange(60)))) for i in range(80)]
    rows += [(200 + i, f"{i} start\n{passage} end {i}") for i in range(6)]
    rows += [(300, None), (301, ""), (302, " \n "), (303, rows[3][1]), (304, "word " * 3000), (305, "word " * 20)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(df, window=window).collect()}
    assert got == brute(rows, window)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = [(None, text), (4, text), (4, text), (9, text)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 99, r.n_removed) for r in got) == [(4, 0), (4, 0), (9, 30), (99, 30)]
    assert {tuple(s) for r in got for s in r.spans} == {(0, 30)}
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
