"""Shard sizes, groups and slots."""

import random
import zlib
from collections import defaultdict

from bloomline.llm.sharding import assign_shards, schedule, sharded


def test_sizes_groups_and_slots(spark):
    rnd = random.Random(2)
    rows = [(i, "é" * rnd.randrange(1, 300) + str(rnd.random())) for i in range(3000)]
    rows += [(4000 + i, "a copy of one text") for i in range(50)] + [(5000, None), (5001, ""), (5002, "x" * 9000), (5002, "x" * 9000)]
    df = spark.createDataFrame([(*r, -1) for r in rows], "doc_id long, text string, shard int").repartition(6)
    got = assign_shards(df, 8).collect()
    assert len(got) == len(rows)
    loads, slots, places, text = defaultdict(int), defaultdict(list), defaultdict(set), dict(rows)
    for r in got:
        raw = (text[r.doc_id] or "").encode()
        assert r["size"] == len(raw) + 8 and r.text_crc32 == zlib.crc32(raw)
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        places[raw].add(r.shard)
    assert set(loads) == set(range(8)) and max(loads.values()) < 1.01 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    whole = sharded(df, 8).collect()
    assert {(r.doc_id, r.shard) for r in whole} == {(r.doc_id, r.shard) for r in got} and len(whole) == len(rows)


def test_classes_fill_up_to_a_level():
    placed, quotas = schedule([("a", 5000), ("b", 100)], [(7, 100_003, 10.5), (8, 11, 1.0)], 5)
    load = [10.5 * a + b for a, b in zip(quotas[7], quotas[8])]
    load[placed["a"]] += 5000
    load[placed["b"]] += 100
    assert sum(quotas[7]) == 100_003 and sum(quotas[8]) == 11 and max(load) - min(load) < 11


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
