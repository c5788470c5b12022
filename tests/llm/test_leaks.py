"""Benchmark items planted in made-up documents."""

import random

import numpy as np
import pyarrow as pa

from bloomline.llm.leaks import Items, _search, benchmark_leaks, edit_distance, without_leaks


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_edit_distance():
    rnd = np.random.default_rng(0)
    text = rnd.integers(0, 4, (50, 14)).astype(np.uint64)
    item = rnd.integers(0, 4, 9).astype(np.uint64)
    assert edit_distance(item, text).tolist() == [plain_distance(item.tolist(), t) for t in text.tolist()]


def test_finds_planted_items_only(spark):
    rnd = random.Random(8)
    vocab = [f"v{i}" for i in range(300)] + ["the", "of", "and"] * 60
    prose = lambda n: [rnd.choice(vocab) for _ in range(n)]
    items = [prose(rnd.choice([6, 12, 30, 60])) for _ in range(60)]
    rows, planted = [], {}
    for i in range(400):
        text = prose(rnd.randrange(200))
        if i % 2:
            k = rnd.randrange(len(items))
            item = list(items[k])
            for _ in range(rnd.randrange(len(item) // 8 + 1)):
                at = rnd.randrange(len(item))
                item[at : at + rnd.randrange(2)] = prose(rnd.randrange(2))
            at = rnd.randrange(len(text) + 1)
            text[at:at] = item
            planted[i] = k, plain_distance(items[k], text)
        rows.append((i, " ".join(text).upper() if i % 3 else "\n ".join(text)))
    rows += [(900, None), (901, ""), (902, "the of and"), (None, " ".join(items[0]))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int").repartition(3)
    bench = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)] + [(98, None), (99, "the of"), (None, "")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_leaks(docs, bench).collect()}
    short = {i for i, k in got if k == 99}  # an item of two words is found word for word
    assert short == {i for i, t in rows if "the of" in " ".join((t or "").lower().split())}
    got = {pair: n for pair, n in got.items() if pair[1] != 99}
    assert got.pop((None, 0)) == 0
    missed = [i for i, (k, _) in planted.items() if (i, k) not in got]
    assert len(missed) <= 2 and not [i for i in missed if planted[i][1] == 0]
    text = {i: (t or "").lower().split() for i, t in rows}
    for (i, k), edits in got.items():
        assert edits == plain_distance(items[k], text[i]) <= 0.2 * len(items[k])
    left = {r.doc_id for r in without_leaks(docs, bench).collect()}
    assert left == {r[0] for r in rows if r[0] is not None} - {i for i, _ in got}  # short items remove nothing
    unnamed = spark.createDataFrame([(None, " ".join(items[1])), (None, "clean text"), (None, None)], "doc_id long, text string")
    assert sorted(r.text or "" for r in without_leaks(unnamed, bench).collect()) == ["", "clean text"]
    assert benchmark_leaks(docs.limit(0), bench).count() == 0 and benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_recall_at_the_edit_limit():
    """Copies with as many edits as allowed are found at every length, with one word in five edited at random."""
    rnd = random.Random(11)
    for size in (6, 10, 15, 20, 40):
        items = [[f"i{size}-{k}-{j}" for j in range(size)] for k in range(40)]
        table = pa.table({"id": list(range(40)), "text": [" ".join(x) for x in items]})
        texts, owner = [], []
        for t in range(1000):
            own = list(items[t % 40])
            for n in range(size // 5):
                at, kind = rnd.randrange(len(own)), rnd.randrange(3)
                own[at : at + (kind != 0)] = [f"new{t}-{n}"] * (kind != 1)
            texts.append(" ".join([f"before{t}-{j}" for j in range(9)] + own + [f"after{t}-{j}" for j in range(9)]))
            owner.append(t % 40)
        block = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(texts)], ["id", "text"])
        found = _search(block, Items(table, 0.2, 6, 0.99))
        hits = set(zip(found.column(0).to_pylist(), found.column(1).to_pylist()))
        assert len(hits & set(enumerate(owner))) >= 985, size
