"""Best-fit packing against packing every item in turn, and token pieces against whole texts."""

import os
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
from tokenizers import Tokenizer

from bloomline.llm.best_fit import pack_best_fit, packing_plan, token_pieces
from bloomline.llm.tokens import _joined_ids


def one_by_one(sizes, capacity):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fits = [r for r in rooms if r >= size]
        if fits:
            rooms.remove(min(fits))
        rooms.append(min(fits, default=capacity) - size)
    return sorted(rooms)


def test_plan_equals_packing_in_turn():
    rnd = random.Random(2)
    for capacity in (1, 7, 16, 64, 100) * 8:
        sizes = [min(capacity, 1 + int(rnd.expovariate(1 / (1 + rnd.random() * capacity)))) for _ in range(rnd.randrange(1, 400))]
        plan = packing_plan(sorted(Counter(sizes).items(), reverse=True), capacity)
        bins = defaultdict(list)
        for rank, size in enumerate(sorted(sizes, reverse=True)):
            first, bin_, offset = plan[np.searchsorted(plan[:, 0], rank, "right") - 1]
            bins[bin_ + rank - first].append((offset, size))
        for own in bins.values():
            assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:])) and min(own)[0] == 0
        assert sorted(capacity - sum(n for _, n in own) for own in bins.values()) == one_by_one(sizes, capacity)
    assert len(packing_plan([], 8)) == 0


def test_packs_every_row(spark):
    rnd = random.Random(3)
    rows = [(i % 50, rnd.randrange(1, 17), "x") for i in range(700)] + [(None, 5, None)] * 9 + [(1, None, ""), (2, 0, ""), (3, 17, "")]
    df = spark.createDataFrame(rows, "id long, length int, sequence string").repartition(3)
    got = pack_best_fit(df, capacity=16).collect()
    assert Counter(tuple(r)[:3] for r in got) == Counter(rows)
    assert sum(r.sequence_id is None and r.offset is None for r in got) == 3
    bins = defaultdict(list)
    for r in got:
        if r.sequence_id is not None:
            bins[r.sequence_id].append((r.offset, r.length))
    for own in bins.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
    assert sorted(16 - sum(n for _, n in own) for own in bins.values()) == one_by_one([r[1] for r in rows if r[1] and r[1] < 17], 16)
    assert pack_best_fit(df.limit(0)).count() == 0 == pack_best_fit(df.where("length IS NULL")).where("offset IS NOT NULL").count()


def test_pieces_join_to_the_ids_of_the_text(spark):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rnd = random.Random(4)
    spaces = [" ", "  ", "\n\n ", "\t", "\u00a0", "\u3000", "\u2003", "\u0085", "\r\n", "\u2028 ", "\x1c"]
    texts = ["".join(rnd.choice(["the", "été", "don't", "12", "日本", "x", ".", "\U0001F600", *spaces, *spaces[:4]])
                     for _ in range(rnd.randrange(150))) for _ in range(300)]
    texts += ["", None, " ", "word " * 5000, " lead", "trail  ", "a<|endoftext|> b"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(4)
    parts = defaultdict(list)
    for r in token_pieces(df, length=64).collect():
        parts[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist(), r.length))
    for i, t in enumerate(texts):
        joined = []
        for k, (piece, start, ids, length) in enumerate(sorted(parts[i])):
            assert (piece, start, length) == (k, len(joined), len(ids)) and (length == 64 or k == 0)
            joined += ids
        assert joined == [*coder.encode(t or "", add_special_tokens=False).ids, 2], repr(t)[:80]


def test_many_pieces_share_a_call_of_the_tokeniser():
    calls = []

    class Letters:
        """Each byte is an id of its own."""

        def encode(self, text, add_special_tokens):
            calls.append(text)
            return SimpleNamespace(ids=list(text.encode()))

    texts = ["lead", *[f" word{i}" for i in range(1000)], " é", "tail ", " after"]
    ids, sizes = _joined_ids(Letters(), np.ones(256, np.int64), texts)
    assert bytes(ids.tolist()).decode() == "".join(texts) and sizes.tolist() == [len(t.encode()) for t in texts]
    assert len(calls) < 20 and calls[-1] == " after"
    assert _joined_ids(Letters(), np.full(256, 3), texts) is None
