"""Packed sequences give every document's token ids back."""

import base64
import os
import random
from collections import defaultdict

import numpy as np
import tiktoken

from bloomline.llm.packing import best_fit, pack_documents
from bloomline.llm.tokens import SPLIT


def coder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_round_trip(spark):
    rnd = random.Random(6)
    texts = ["".join(rnd.choice(["the ", "  ", "\n\n ", "été", "don't ", "12 3", " \t", " ", "日本 ", "x", ".", " \r\n", "\U0001F600"])
                     for _ in range(rnd.randrange(120))) for _ in range(150)]
    texts += ["", None, " ", "word " * 5000, " lead", "trail  ", "<|endoftext|>"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(4)
    parts, plain = defaultdict(dict), coder()
    rows = pack_documents(df, length=128).collect()
    assert len({r.sequence for r in rows}) == len(rows)
    for r in rows:
        ids, ends = np.frombuffer(r.input_ids, "<u2"), r.cumulative_lengths
        assert len(ids) == 128 and ends[0] == 0 and ends[-1] == r.n_tokens and r.position_resets == ends[:-1]
        for a, b, doc, start in zip(ends, ends[1:], r.doc_ids, r.doc_starts):
            parts[doc][start] = ids[a:b].tolist()
    for i, t in enumerate(texts):
        joined = []
        for start in sorted(parts[i]):
            assert start == len(joined)
            joined += parts[i][start]
        assert joined == [*plain.encode_ordinary(t or ""), 50256], repr(t)[:60]
    assert pack_documents(df.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_room():
    rnd = random.Random(1)
    sizes = np.array([rnd.randrange(1, 65) for _ in range(500)])
    got = best_fit(sizes, 64)
    assert sorted(i for b in got for i in b) == list(range(500))
    rooms, used = [], 0
    for size in sorted(sizes.tolist(), reverse=True):
        fits = [r for r in rooms if r >= size]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - size)
        else:
            rooms.append(64 - size)
            used += 1
    assert len(got) == used and sorted(64 - sum(sizes[b]) for b in got) == sorted(rooms)
