"""Label review and backtest: who trains on what, and figures recomputed in plain Python."""

import math
from collections import Counter
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from bloomline.operators.training import TrainSettings
from bloomline.plans import reviews
from bloomline.schema import MEASUREMENTS
from bloomline.tables import read_table

SHORT = TrainSettings(steps=8)


def test_own_labels_do_not_count(spark, sf0001):
    features, labels = (read_table(spark, sf0001, f"specimen_{t}") for t in ("features", "targets"))
    got = {(r.specimen_id, r.target): r for r in reviews.review_labels(features, labels, settings=SHORT).collect()}
    good = {r.specimen_id for r in features.collect() if all(r[c] is not None and math.isfinite(r[c]) for c in MEASUREMENTS)}
    assert got.keys() == {tuple(r) for r in labels.collect() if r.target in (0, 1, 2) and r.specimen_id in good}
    for (i, target), r in got.items():
        assert r.fold == i % 5 and r.suspect == (r.predicted != target) and 0 <= r.label_probability <= 1
    # Other labels for one fold leave its predictions as they are.
    turned = labels.withColumn("target", F.when(F.col("specimen_id") % 5 == 2, (F.col("target") + 1) % 3).otherwise(F.col("target")))
    again = {r.specimen_id: r.predicted for r in reviews.review_labels(features, turned, settings=SHORT).where("fold = 2").collect()}
    assert again == {i: r.predicted for (i, _), r in got.items() if r.fold == 2}


def test_review_table_starts_with_the_least_probable(spark, sf0001, tmp_path):
    judged = reviews.label_review_job(spark, sf0001, str(tmp_path / "review"))
    rows = judged.collect()
    assert sum(not r.suspect for r in rows) >= 0.9 * len(rows)
    listed = spark.read.parquet(str(tmp_path / "review")).collect()
    assert {tuple(r) for r in listed} == {tuple(r) for r in rows if r.suspect}
    per_label = Counter(r.specimen_id for r in rows)
    suspects = Counter(r.specimen_id for r in listed)
    assert all(suspects[i] >= n - 1 for i, n in per_label.items())


def test_backtest_periods(spark, sf0001):
    staging = read_table(spark, sf0001, "staging_rows")
    got = {(r.trained_until, r.period_start): r for r in reviews.backtest(staging, settings=SHORT).collect()}
    starts = [date(2026, m, 1) for m in (4, 7, 10)]
    assert sorted(got) == [(a, b) for a in starts for b in starts if a <= b]
    train, test = Counter(), Counter()
    for r in staging.select("*", F.date_format("timestamp", "yyyy-MM-dd").alias("day")).collect():
        x = [r[c] for c in MEASUREMENTS]
        if r.day is None or r.target not in (0, 1, 2) or any(v is None or not math.isfinite(v) for v in x):
            continue
        total = ((x[0] + x[1]) + x[2] + x[3]) * 100
        held = math.floor(abs(total) + 0.5) * np.sign(total) % 5 == 0
        day = date.fromisoformat(r.day)
        if held:
            test[max((s for s in starts if s <= day), default=None)] += 1
        else:
            train.update(s for s in starts if day < s)
    for (until, start), r in got.items():
        assert (r.train_rows, r.test_rows) == (train[until], test[start]) and 0 <= r.accuracy <= 1


def test_later_rows_do_not_reach_earlier_versions(spark, sf0001):
    staging = read_table(spark, sf0001, "staging_rows")
    cut = reviews.QUARTERS[1]
    tests = lambda df: {(r.trained_until, r.period_start): r.accuracy for r in reviews.backtest(df, [cut], SHORT).collect()}
    held = reviews.prepare.is_heldout()
    changed = staging.withColumn("target", F.when((F.col("timestamp") >= F.lit(cut)) & ~held, 0).otherwise(F.col("target")))
    assert tests(changed) == tests(staging)
    empty = reviews.backtest(staging.limit(0), [cut], SHORT).collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, None)]
