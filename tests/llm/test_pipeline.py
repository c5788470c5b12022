"""The whole chain on made-up documents with one of each kind of fault."""

import random

import pytest

import corpus_pipeline
from bloomline.llm.exchange import saved


def test_each_stage_takes_effect(spark, tmp_path):
    rnd = random.Random(9)
    vocab = [a + b for a in ("river", "stone", "light", "water", "under", "walk") for b in ("", "s", "ing", "ed", "er", "ly")]
    prose = lambda n: " ".join(rnd.choice(vocab) for _ in range(n))
    item = prose(20)
    rows = [(i, prose(120), "en", f"s{i % 3}", 1) for i in range(120)]
    rows += [(200, rows[5][1] + " more", "en", "s0", 1), (201, rows[5][1], "en", "s1", 1), (202, prose(50) + " " + item, "en", "s0", 1),
             (203, None, "en", "s0", 1), (204, "x y", None, None, None), (205, prose(9) + " spam" * 200, "en", "s2", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema == spark.createDataFrame([], schema).schema
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["quality_rules"] == set(range(120)) | {200, 201, 202}
    assert kept["near_duplicates"] == set(range(120)) | {202}
    assert kept["benchmark_decontamination"] == set(range(120))
    out = corpus_pipeline.run(spark, str(tmp_path))
    words = sum(len(r.text.split()) for r in out.collect())
    assert words == pytest.approx(1.5 * 120 * 120, rel=0.02)
    assert out.columns == [*docs.columns, "shard"] and out.select("shard").distinct().count() == 24


def test_rows_without_or_with_equal_ids(spark, tmp_path):
    """Made-up rows: no clean text is lost for want of an id, one of each copy stays, and odd columns pass through."""
    rnd = random.Random(2)
    vocab = [a + b for a in ("river", "stone", "light", "water", "under", "walk") for b in ("", "s", "ing", "ed", "er", "ly")]
    prose = lambda n: " ".join(rnd.choice(vocab) for _ in range(n))
    texts, item = [prose(100) for _ in range(60)], prose(20)
    rows = [(None, t) for t in texts[:50]] + [(5, texts[50])] * 5 + [(6, t) for t in texts[51:]] + [(None, texts[0])] * 3
    rows += [(None, "too short"), (None, None), (6, prose(40) + " " + item + " " + prose(40))]
    schema = "doc_id long, text string, lang string, source string, n_chars int, row_key string, component_id string"
    docs = spark.createDataFrame([(i, t, "en", f"s{k % 2}", 1, "kept", "too") for k, (i, t) in enumerate(rows)], schema)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = saved(stage(spark, docs, str(tmp_path)), name)
    assert sorted(r.text for r in docs.collect()) == sorted(texts)
    mixed = corpus_pipeline.source_mix(spark, docs, str(tmp_path)).collect()
    assert sum(len(r.text.split()) for r in mixed) == pytest.approx(1.5 * 6000, abs=200)
    assert {(r.row_key, r.component_id) for r in mixed} == {("kept", "too")}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
