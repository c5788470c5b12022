"""Near-duplicate groups against all pairs compared directly."""

import random
import re

from bloomline.llm.components import components
from bloomline.llm.near_duplicates import near_duplicates


def brute(rows, n=5, percent=80):
    sets = {}
    for i, t in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_matches_all_pairs(spark):
    rnd = random.Random(5)
    vocab = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(12):
        text = [rnd.choice(vocab) for _ in range(rnd.choice([6, 40, 150]))]
        for _ in range(rnd.choice([1, 4, 25])):
            copy = list(text)
            for _ in range(rnd.randrange(6)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocab)
            rows.append((len(rows), " ".join(copy)))
    passage = " ".join(rnd.choice(vocab) for _ in range(30))
    rows += [(500 + i, f"{passage} {' '.join(rnd.choice(vocab) for _ in range(i))}") for i in range(20)]
    rows += [(600, None), (601, ""), (602, "one two"), (603, "One  TWO\n"), (604, "two one"), (605, " "), (606, "ab " * 4000)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, set_id int").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()}
    assert got == brute(rows)
    for group_bytes in (3000, 20_000):  # so small that groups are split over tasks
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, group_bytes=group_bytes).collect()}
        assert got == brute(rows)


def test_empty_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (7, "x")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.component_id for r in got) == [3, 3, 3, 7]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 91: 90}
