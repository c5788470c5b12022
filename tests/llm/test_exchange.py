"""What blocks and buckets send each other: nothing lost, little on disk."""

import time

import numpy as np

from bloomline.llm import exchange as ex


def test_compact_messages_round_trip():
    rnd = np.random.default_rng(1)
    for n in (0, 1, 5000):
        keys, counts = np.sort(rnd.integers(0, 1 << 64, n, np.uint64)), rnd.integers(0, 9, n).astype(np.uint32)
        got = ex.unpack_sorted(ex.pack_sorted([keys, counts]), ["u8", "u4"])
        assert (got[0] == keys).all() and (got[1] == counts).all()
        codes = [rnd.integers(0, 1 << 16, n).astype(np.uint16) for _ in range(2)]
        assert all((a == b).all() for a, b in zip(ex.unpack_rows(ex.pack_rows(codes), ["u2", "u2"]), codes))


def test_compact_messages_are_smaller():
    rnd = np.random.default_rng(2)
    keys, counts = np.sort(rnd.integers(0, 1 << 64, 500_000, np.uint64))[:5000], np.ones(5000, np.uint32)
    assert len(ex.pack_sorted([keys, counts])) < 0.97 * len(ex.squeeze(ex.pack([keys, counts])))
    place = rnd.integers(0, 40, 5000)
    codes = [rnd.integers(0, 1 << 16, 40).astype(np.uint16)[place] for _ in range(2)]
    assert len(ex.pack_rows(codes)) < 0.9 * len(ex.squeeze(ex.pack(codes)))


def test_a_saved_table_leaves_no_shuffle_behind(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffled()
    assert ex.saved(spark.range(1000).repartition(3), "rows", last=True).count() == 1000
    end = time.monotonic() + 20
    own = lambda: {f for f in shuffled() - before if f.endswith(".data")}
    while len(own()) > 1 and time.monotonic() < end:  # the count has a small one of its own
        time.sleep(0.1)
    assert len({f.split("_")[1] for f in own()}) <= 1
