"""Held-out accuracy of the co-trained quality score."""

import os

from pyspark.sql import functions as F

from bloomline.llm import cotraining
from bloomline.llm.cotraining import quality_scores


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", (F.expr("quality = 1 AND toxic = 0")).alias("good"))
    away = F.xxhash64("doc_id") % 4 == 0
    got = quality_scores(docs, labels.where(~away))
    assert got.count() == docs.count()
    row = got.join(labels.where(away), "doc_id").agg(
        F.avg((F.col("kept") == F.col("good")).cast("int")).alias("right"),
        F.avg(F.when(F.col("good"), F.col("kept").cast("int"))).alias("clean_kept")).first()
    assert row.right > 0.95 and row.clean_kept > 0.97, row


def test_odd_rows(spark):
    rows = [(1, "a b", "s", "en"), (1, "a b", "s", "en"), (2, None, None, None), (None, "", "s", "fr"), (3, "w " * 9000, "t", "de")]
    docs = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, text string, source string, lang string, score double")
    labels = spark.createDataFrame([(1, True), (1, False), (2, None), (7, True)], "doc_id long, good boolean")
    assert quality_scores(docs, labels).count() == 5
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_repeated_ids_reach_the_fit_once(spark, monkeypatch):
    docs = spark.range(300).selectExpr("7L AS doc_id", "concat('same id ', id) AS text", "'s' AS source", "'en' AS lang")
    seen, fit = [], cotraining.co_train
    monkeypatch.setattr(cotraining, "co_train", lambda doc, code, pages, label, rounds: seen.append(len(label)) or fit(doc, code, pages, label, rounds))
    labels = spark.createDataFrame([(9, True)], "doc_id long, good boolean")
    assert quality_scores(docs, labels).count() == 300 and seen == [1]
