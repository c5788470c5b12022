"""The n-gram model: coding, counts against a plain version, and total probability."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from bloomline.llm.elias_fano import EliasFano
from bloomline.llm.language_model import score_texts


@pytest.mark.parametrize("n,universe", [(0, 10), (1, 1), (50, 60), (3000, 1 << 40), (5000, 5001)])
def test_elias_fano_round_trip(n, universe):
    values = np.array(sorted(random.Random(n).sample(range(universe), n)), np.uint64)
    coded = EliasFano(values, universe)
    assert (coded[np.arange(n)] == values).all()
    assert (coded.find(values) == np.arange(n)).all()
    absent = np.array(sorted(set(range(min(universe, 9000))) - set(values.tolist())), np.uint64)
    assert (coded.find(absent) == -1).all()


def held(i):
    return zlib.crc32(str(i).encode()) % 7 == 2


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


def test_base_scores_and_gain(spark):
    rnd = random.Random(1)
    follow = {w: [rnd.choice("abcdefghij") for _ in range(2)] for w in "abcdefghij"}
    rows = []
    for i in range(150):
        w = [rnd.choice("abcdefghij")]
        while rnd.random() > 0.05:
            w.append(rnd.choice(follow[w[-1]]))
        rows.append((i, " ".join(w).upper() if i % 2 else "\n".join(w)))
    rows += [(200, None), (201, ""), (202, "Élan unseen" + str(9)), (203, "z" * 3_000_000), (None, "a b")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string").repartition(4)
    got = {r.doc_id: r for r in score_texts(df).collect()}
    seen = Counter(t for i, x in rows if i is None or not held(i) for t in tokens(x))
    total = sum(seen.values())
    for i, x in rows:
        t, r = tokens(x), got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i is not None and held(i), len(t), sum(seen[w] > 0 for w in t), total)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t), rel_tol=1e-9)
    away = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in away) > 0.8 * sum(r.base_score for r in away)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_probabilities_of_all_texts_add_up_to_one(spark, order):
    texts = [" ".join(x) for n in range(8) for x in itertools.product("abu", repeat=n)]
    ids = (i for i in itertools.count() if held(i))
    rows = [(next(ids), t) for t in texts]
    train = [i for i in range(60) if not held(i)]
    rows += [(i, ["a", "b", "a b", "", "b b a"][i % 5]) for i in train]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), order=order).where("held_out").collect()
    assert 0.97 < sum(10**r.score for r in got) < 1.001


def plain_scores(rows, order):
    """log10 probabilities by dictionaries: absolute discounting, each level falling back to the next shorter one."""
    counts = [Counter() for _ in range(order)]
    grams = lambda t: [[tuple(([None] * order + t)[i + order - n : i + order]) + (w,) for n in range(order)] for i, w in enumerate(t)]
    for i, x in rows:
        if not held(i):
            for own in grams(tokens(x)):
                for n, g in enumerate(own):
                    counts[n][g] += 1
    d = []
    for c in counts:
        ones, twos = (sum(v == k for v in c.values()) for k in (1, 2))
        d.append(ones / (ones + 2 * twos) if ones and twos else 0.5)
    after = [{} for _ in range(order)]
    for n, c in enumerate(counts):
        for g, v in c.items():
            after[n].setdefault(g[:-1], []).append(v)
    out = {}
    for i, x in rows:
        score = 0
        for own in grams(tokens(x)):
            total, kinds = sum(counts[0].values()), len(counts[0])
            p = (counts[0][own[0]] - d[0] if counts[0][own[0]] else d[0] * kinds) / total
            for n in range(1, order):
                seen = after[n].get(own[n][:-1])
                if seen:
                    p = (max(counts[n][own[n]] - d[n], 0) + d[n] * len(seen) * p) / sum(seen)
            score += math.log10(p)
        out[i] = score
    return out


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_plain_counts(spark, monkeypatch, order):
    monkeypatch.setattr("bloomline.llm.exchange.BLOCK_BYTES", 200)
    rnd = random.Random(order)
    rows = [(i, " ".join(rnd.choice("a b c d e f Gg hh".split()) for _ in range(rnd.randrange(12)))) for i in range(120)]
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")  # discounts are worked out per shard
    try:
        got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), order=order).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    for i, want in plain_scores(rows, order).items():
        assert math.isclose(got[i], want, rel_tol=0.02, abs_tol=0.02)


def test_nothing_to_learn_from(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    i = next(i for i in itertools.count() if held(i))
    row = score_texts(spark.createDataFrame([(i, "a b")], "doc_id long, text string")).first()
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0, 0)
