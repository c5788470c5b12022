"""Source targets, copies and their totals."""

import math
import random
from collections import Counter, defaultdict

from bloomline.llm.mixing import mix, mix_copies


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, cap=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        left = total - sum(cap * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        out = {s: cap * sizes[s] if s in full else left * weight[s] / free for s in names}
        over = {s for s in names if s not in full and out[s] > cap * sizes[s]}
        if not over:
            return out
        full |= over


def test_targets_and_copies(spark):
    rnd = random.Random(3)
    rows = []
    for source, n in [("b", 300), ("a", 30), ("Z", 120), ("é", 5), (None, 40), ("", 60), ("c", 700)]:
        rows += [(len(rows) + i, source, " ".join("w" * rnd.randrange(1, 60))) for i in range(n)]
    rows += [(9001, "a", None), (9002, "empty", ""), (9003, "c", "\t \n")]
    df = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, source string, text string, rate double").repartition(7)
    got = mix_copies(df).collect()
    assert len(got) == len(rows)
    source, size = {r[0]: r[1] for r in rows}, {r[0]: len((r[2] or "").split()) for r in rows}
    sizes, taken, most = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, s in source.items():
        sizes[s] += size[i]
        most[s] = max(most[s], size[i])
    targets = plain_targets(dict(sizes))
    for r in got:
        assert r.size == size[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert abs(r.target - targets[source[r.doc_id]]) < 1e-6 and 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 2 for s in sizes), (taken, targets)  # there are documents of a few words
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in mix_copies(df.repartition(3)).collect())
    copies = {r.doc_id: r.copies for r in got}
    out = mix(df)
    assert out.columns == df.columns
    kind = lambda ids: Counter((source[i], size[i]) for i in ids)  # which of equally long documents is open
    assert kind(r.doc_id for r in out.collect()) == kind(i for i, n in copies.items() for _ in range(n))


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_copies(df).count() == 0 and mix(df).count() == 0
    blank = spark.createDataFrame([(1, "a", None), (2, None, "")], "doc_id long, source string, text string")
    assert [r.taken for r in mix_copies(blank).collect()] == [0, 0]


def test_short_documents_make_up_for_a_long_one(spark):
    rows = [(0, "a", "w " * 100_000)] + [(i, "a", "w " * 100) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for share, cap in ((1.25, 2.0), (0.75, 2.0), (0.1, 2.0)):
        got = mix_copies(df, share=share, cap=cap).collect()
        assert abs(sum(r.taken for r in got) - share * 200_000) <= 50 and max(r.copies for r in got) <= 2


def test_rates_solve_the_dual(spark):
    """Rates are exponentials of log length times one multiplier per source, capped, and meet the target."""
    rnd = random.Random(4)
    rows = [(i, "ab"[i % 2], "w " * int(rnd.expovariate(1 / 90) + 1)) for i in range(3000)]
    got = mix_copies(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    for source in "ab":
        own = [r for r in got if rows[r.doc_id][1] == source]
        assert abs(sum(r.rate * r.size for r in own) / own[0].target - 1) < 1e-4
        tilts = {round(math.log(r.rate) / (round(64 * math.log1p(r.size)) / 64), 4) for r in own if r.rate < 2 and r.size > 20}
        assert len(tilts) <= 2


def test_equal_rows_are_taken_one_by_one(spark):
    rows = [(7, "a", "one two three")] * 100 + [(None, "b", f"w{i} x y z") for i in range(100)]
    df = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, source string, text string, row_key string")
    out = mix(df, weights=(1, 3)).collect()
    words = lambda s: sum(len(r.text.split()) for r in out if r.source == s)
    assert {r.row_key for r in out} == {"kept"} and abs(words("a") - 262.5) <= 3 and abs(words("b") - 787.5) <= 4
