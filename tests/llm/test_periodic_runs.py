"""Periodic runs against a brute-force version on made-up texts."""

import random
import re

import pytest

from bloomline.llm.periodic_runs import find_runs, run_report


def brute(text, least_words=6, least_rounds=4):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs = len(w), []
    for p in range(1, n // least_rounds + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and w[j] == w[j + p]:
                j += 1
            if j + p - i >= max(least_words, least_rounds * p) and not any(
                    all(w[x] == w[x + q] for x in range(i, j + p - q)) for q in range(1, p)):
                runs.append((i, j + p - i, p))
            i = j + 1
    gone = {x for s, length, p in runs for x in range(s + p, s + length)}
    return len(w), sorted(runs), " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("rounds", [3, 4])
def test_matches_brute_force(spark, rounds):
    rnd = random.Random(rounds)
    rows = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "word " * 3000, "ab\tab\nab ab  ab ab", "x " + "Été ja nein " * 4 + "Été y",
            "a b a b a b a b b b b b b b b a b b a b b a b b", "a a b " * 9 + "a a c " * 5, "b " + "a " * 7 + "b " + "a " * 7]
    for _ in range(300):
        vocab = "abcd"[: rnd.randrange(1, 5)]
        parts = [" ".join(rnd.choice(vocab) for _ in range(rnd.randrange(1, 14))) + " " for _ in range(4)]
        rows.append("".join(p * rnd.choice([1, 1, 3, 4, 5, 9]) for p in parts))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.kept_text) for r in find_runs(df, least_rounds=rounds).collect()}
    assert got == {i: brute(t, least_rounds=rounds) for i, t in enumerate(rows)}


def test_report_names_the_longest_run(spark):
    rows = [(1, "a a a a a a b b b b b b"), (None, "c d " * 5), (None, "c d " * 5), (4, None)]
    got = run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 2, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got), key=str) == [
        (1, 2, 0, 6, 1, 6000), (2, 1, 0, 10, 2, 5000), (2, 1, 0, 10, 2, 5000), (4, 0, None, None, None, None)]
    assert got[3].runs_sha256 == got[3].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_too_few_rounds(spark):
    with pytest.raises(ValueError):
        find_runs(spark.createDataFrame([], "doc_id long, text string"), least_rounds=2)
