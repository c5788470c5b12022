"""Classifiers for tables of other widths and class counts, on small made-up tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bloomline.functions import wide_network
from bloomline.functions.network import Network
from bloomline.operators import models, prepare
from bloomline.operators.training import TrainSettings, init_layers
from bloomline.plans import custom_tables
from bloomline.schema import layer_shapes


def made_up(spark, names=("a.b", "size (cm)"), odd=True):
    """Two features and four classes, one per quadrant, with unusable rows."""
    rnd, rows = random.Random(5), []
    for _ in range(600):
        x, y = rnd.uniform(-3, 3), rnd.uniform(-3, 3)
        rows.append((x, y, int(x > 0) + 2 * int(y > 0)))
    if odd:
        rows += [(None, 1.0, 1), (float("nan"), 1.0, 1), (1.0, 1.0, None), (1e300, 1.0, 3), (-1e300, -1e300, 0), (float("inf"), 0.0, 3), (1.0, 1.0, -1)]
    return spark.createDataFrame(rows, f"`{names[0]}` double, `{names[1]}` double, kind long")


def test_trains_stores_and_scores(spark, tmp_path):
    store, catalog = f"{tmp_path}/weights", f"{tmp_path}/catalog"
    table = made_up(spark)
    stored, accuracy = custom_tables.train_table(table, "kind", store, catalog, "quadrants", 7)
    assert stored.count() == sum(n_out * (n_in + 1) for n_out, n_in in layer_shapes(2, 4)) and accuracy > 0.9
    entry = spark.read.parquet(catalog).first()
    assert (entry.feature_names, entry.labels, entry.widths) == (["a.b", "size (cm)"], list("0123"), [2, 4, 4, 2, 4])
    assert entry.heldout_accuracy == accuracy
    scored = custom_tables.score_table(table, table.columns[:2], stored, "quadrants", 7, entry.widths).collect()
    assert len(scored) == table.count() and [r["class"] for r in scored if r[0] is None] == [None]
    other, _ = custom_tables.train_table(made_up(spark, ("p", "q")), "kind", f"{tmp_path}/w2", f"{tmp_path}/c2", "quadrants", 7)
    values = lambda df: [r.value for r in df.orderBy("layer", "out_idx", "in_idx").collect()]
    assert values(other) == pytest.approx(values(stored), rel=1e-6)


def test_wide_and_inline_scoring_agree(spark, monkeypatch):
    net = Network.from_matrices("m", 1, init_layers(3, layer_shapes(5, 3)))
    weights = models.network_rows(spark, net)
    rnd = random.Random(1)
    rows = [tuple(rnd.gauss(0, 2) for _ in range(5)) for _ in range(400)]
    rows += rows[:9] + [(None, 1.0, 2.0, 3.0, 4.0), (float("nan"), 0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, a double, b double, c double, d double, e double").repartition(3)
    inline = {r.id: r for r in custom_tables.score_table(df, list("abcde"), weights, "m", 1, keep=["id"]).collect()}
    monkeypatch.setattr(custom_tables, "INLINE_PARAMETERS", 0)
    wide = {r.id: r for r in custom_tables.score_table(df, list("abcde"), weights, "m", 1, keep=["id"]).collect()}
    assert wide[409].logits is inline[409].logits is None and np.isnan(wide[410].logits).all() and wide[410]["class"] == inline[410]["class"]
    for i in range(409):
        assert wide[i].logits == pytest.approx(inline[i].logits, rel=1e-12) and wide[i]["class"] == inline[i]["class"]
    assert all(wide[i].logits == wide[400 + i].logits for i in range(9))
    with pytest.raises(ValueError, match="reads 5 features"):
        custom_tables.score_table(df, list("abcd"), weights, "m", 1)


def test_broken_versions_are_refused(spark):
    whole = models.network_rows(spark, Network.from_matrices("m", 1, init_layers(3, layer_shapes(3, 2))))
    last = (F.col("layer") == 3) & (F.col("out_idx") == 1)
    for broken, why in ((whole.where(~last), "registered"), (whole.where(~last | (F.col("in_idx") != 0)), "missing or conflicting"),
                        (whole.where("layer != 1"), "follow"), (whole.unionAll(whole.withColumn("value", F.lit(1.5))), "conflicting"),
                        (whole.withColumn("value", F.lit(float("nan"))), "finite"), (whole.limit(0), "not stored")):
        with pytest.raises(ValueError, match=why):
            models.fetch_layers(broken, "m", 1, [3, 6, 6, 3, 2])
    assert len(models.fetch_layers(whole.unionAll(whole), "m", 1)) == 4


def test_equal_width_blocks():
    layers = init_layers(1, ((4, 3), (2, 4)))
    x = np.random.default_rng(0).normal(size=(wide_network.ROWS_AT_ONCE + 9, 3))
    expected = np.maximum(x @ layers[0][0].T + layers[0][1], 0) @ layers[1][0].T + layers[1][1]
    assert wide_network.forward(layers, x) == pytest.approx(expected)


def test_heldout_rule_takes_any_number(spark):
    df = spark.createDataFrame([(1e300, 1.0), (0.05, 0.0), (0.01, 0.0), (-0.05, 0.0)], "a double, b double")
    assert [r[0] for r in df.select(prepare.is_heldout(["a", "b"])).collect()][1:] == [True, False, True]


def test_ablation(spark, sf0001):
    rows = {r.left_out: r for r in custom_tables.feature_ablation(spark, sf0001, TrainSettings(steps=60)).collect()}
    assert len(rows) == 5 and rows["none"].features == 4 and rows["petal_width_cm"].features == 3
    assert all(r.heldout_accuracy >= 0.85 and r.accuracy_lost == rows["none"].heldout_accuracy - r.heldout_accuracy for r in rows.values())
