"""Edge cases of the operators on small frames built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bloomline.functions.network import Network, argmax, decode
from bloomline.operators import prepare, scoring
from bloomline.operators import requests as req
from bloomline.operators import training as tr
from bloomline.operators.sampling import assign_batches, shard_rows
from bloomline.schema import LAYER_SHAPES


def fixed_network() -> Network:
    """Parameters given by a closed-form rule (all exact in binary)."""
    params = {}
    for layer, (n_out, n_in) in enumerate(LAYER_SHAPES):
        for j in range(n_out):
            params[(layer, j, -1)] = ((layer + j) % 3 - 1) / 16
            for i in range(n_in):
                params[(layer, j, i)] = ((10 * layer + 2 * j + 5 * i + i * j) % 11 - 5) / 8
    return Network("fixed", 1, params)


MEAS = "a double, b double, c double, d double"


def test_drop_null_rows_keeps_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    kept = sorted(r.x for r in prepare.drop_null_rows(df).collect())
    assert kept[0] == 1.0 and math.isnan(kept[1]) and len(kept) == 2
    assert prepare.drop_null_rows(df, drop_nan=True).count() == 1


def test_null_timestamp_alone_keeps_row(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 1, None)],
                               "sepal_length_cm double, sepal_width_cm double, petal_length_cm double, "
                               "petal_width_cm double, target bigint, timestamp timestamp")
    assert prepare.clean_staging(df).count() == 1


def test_names_with_dots_and_spaces(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0)], "`sepal length (cm)` double, `a.b` double, target bigint")
    assert prepare.drop_null_rows(df).count() == 1
    assert prepare.split_features_target(df).first().features == [1.0, 2.0]
    assert prepare.drop_columns(df, ["A.B"]).columns == ["sepal length (cm)", "target"]


def test_encode_categories_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("a",), ("b",)], "s string")
    df = df.withColumn("i", F.monotonically_increasing_id())
    codes = [r.s for r in prepare.encode_categories(df, "s").orderBy("i").collect()]
    assert codes == [2, 0, -1, 1, 2]


def test_encode_with_saved_dictionary_marks_unseen(spark):
    d = spark.createDataFrame([("x", 0), ("y", 1)], "s string, code bigint")
    df = spark.createDataFrame([("y",), ("z",)], "s string")
    assert sorted(r.s for r in prepare.encode_categories(df, "s", d).collect()) == [-1, 1]


def test_union_by_name_fills_null(spark):
    a = spark.createDataFrame([(1,)], "a int")
    b = spark.createDataFrame([(2, 3)], "a int, b int")
    rows = sorted(tuple(r) for r in prepare.union_by_name(a, b).collect())
    assert rows == [(1, None), (2, 3)]


def test_shard_rows_pads_with_first_rows(spark):
    df = spark.range(5).select(F.col("id").cast("double").alias("x"))
    out = shard_rows(df, 2).collect()
    assert len(out) == 6
    by_pos = {r.pos: r.x for r in out}
    assert by_pos[5] == by_pos[0]
    assert sorted({r.x for r in out}) == [0.0, 1.0, 2.0, 3.0, 4.0]


def test_batches_of_64_and_11(spark):
    df = spark.range(150).select(F.col("id").cast("double").alias("x"))
    out = assign_batches(shard_rows(df, 2), 2, 64)
    sizes = sorted(tuple(r) for r in out.groupBy("shard", "batch").count().collect())
    assert sizes == [(0, 0, 64), (0, 1, 11), (1, 0, 64), (1, 1, 11)]


def test_fixed_network_logits(spark):
    net = fixed_network()
    df = spark.createDataFrame([(5.0, 3.5, 1.5, 0.25), (0.0, 0.0, 0.0, 0.0), (1.0, -2.0, 1.0, -1.0),
                                (None, 1.0, 1.0, 1.0)], MEAS)
    out = scoring.score(df, net, ["a", "b", "c", "d"]).collect()
    got = {(r.a, r.b): (r.logits, r["class"]) for r in out}
    assert got[(5.0, 3.5)] == ([0.6566162109375, -1.79779052734375, -0.29705810546875], 0)
    assert got[(0.0, 0.0)] == ([-0.0419921875, -0.03173828125, 0.03759765625], 2)
    assert got[(1.0, -2.0)] == ([-0.0467529296875, 0.0262451171875, 0.04150390625], 2)
    assert got[(None, 1.0)] == (None, None)


def test_several_networks_agree_with_one(spark):
    a = fixed_network()
    b = Network("fixed", 2, {k: v * 0.5 for k, v in a.params.items()})
    df = spark.createDataFrame([(5.0, 3.5, 1.5, 0.25), (1.0, -2.0, 1.0, -1.0)], MEAS)
    many = scoring.score_versions(df, [a, b], ["a", "b", "c", "d"])
    for net in (a, b):
        one = {(r.a, tuple(r.logits)) for r in scoring.score(df, net, ["a", "b", "c", "d"]).collect()}
        got = {(r.a, tuple(r.logits)) for r in many.where(F.col("version") == net.version).collect()}
        assert one == got


def test_argmax_rules(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([1.0, float("nan"), 9.0],), ([],), (None,)], "l array<double>")
    assert [r.c for r in df.select(argmax(F.col("l")).alias("c")).collect()] == [1, 1, None, None]


def test_decode_unknown_index_fails(spark):
    df = spark.createDataFrame([(5,)], "c bigint")
    with pytest.raises(Exception, match="unknown class index 5"):
        df.select(decode(F.col("c"))).collect()


def test_accuracy_of_no_rows(spark):
    df = spark.createDataFrame([], "target bigint, class bigint")
    r = scoring.accuracy(df).first()
    assert r.total == 0 and r.accuracy is None


def test_loss_without_overflow(spark):
    df = spark.createDataFrame([([1000.0, 1000.0, 1000.0], 1)], "logits array<double>, target bigint")
    assert scoring.loss(df).first().loss == pytest.approx(math.log(3))


def test_parse_request_shapes_and_errors(spark):
    # Made-up request bodies covering each accepted shape and each error kind.
    rows = [
        (1, '[{"body": {"instances": [[1, 2, 3, 4], [5, 6, 7, 8]]}}]'),
        (2, '[{"body": null, "data": {"instances": [[1.5, 2, 3, 4]]}}]'),
        (3, '[[1, 2, 3, 4]]'),
        (4, None),
        (5, '[[1, 2, 3, 4]'),
        (6, '{"a": 1}'),
        (7, '[]'),
        (8, '[[1, 2, 3]]'),
        (9, '[[1, "2", 3, 4]]'),
        (10, '[[1, 2, 3, 4], 7]'),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, payload string")
    out = {(r.request_id, r.instance_idx): (r.features, r.error) for r in req.parse_requests(df).collect()}
    assert out[(1, 0)] == ([1.0, 2.0, 3.0, 4.0], None) and out[(1, 1)][0] == [5.0, 6.0, 7.0, 8.0]
    assert out[(2, 0)] == ([1.5, 2.0, 3.0, 4.0], None)
    assert out[(3, 0)] == ([1.0, 2.0, 3.0, 4.0], None)
    errors = {k[0]: v[1] for k, v in out.items() if v[1] is not None}
    assert errors == {4: "missing", 5: "invalid_json", 6: "bad_shape", 7: "empty", 8: "wrong_width",
                      9: "non_numeric", 10: "bad_shape"}


def test_spark_gradient_matches_numpy_and_finite_differences(spark):
    net = fixed_network()
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 4)).astype(np.float32).astype(np.float64)
    y = rng.integers(0, 3, size=40)
    df = spark.createDataFrame([tuple(map(float, row)) + (int(t),) for row, t in zip(x, y)],
                               "sepal_length_cm double, sepal_width_cm double, petal_length_cm double, "
                               "petal_width_cm double, target bigint").repartition(3)
    g_spark, loss, n = tr.batch_gradient(df, net)
    layers = net.matrices()
    _, g_np = tr.loss_and_gradient(layers, x, y, np.ones(len(y)))
    assert n == 40
    assert np.allclose(g_spark, g_np / 40, atol=1e-12)
    theta = tr.flatten(layers)
    for k in (0, 7, 60, 150):
        e = np.zeros_like(theta)
        e[k] = 1e-6
        up = tr.loss_and_gradient(tr.unflatten(theta + e), x, y, np.ones(40))[0]
        down = tr.loss_and_gradient(tr.unflatten(theta - e), x, y, np.ones(40))[0]
        assert (up - down) / 2e-6 / 40 == pytest.approx(g_spark[k], abs=1e-6)


def test_adam_matches_update_rule():
    adam = tr.Adam(lr=0.1)
    theta = adam.run(np.array([1.0]), lambda t: np.array([2.0]), 1)
    assert theta[0] == pytest.approx(1.0 - 0.1 * 1.0 / (1.0 + 1e-8))


def test_standardising_folds_back_exactly():
    layers = tr.init_layers(3)
    centre, scale = np.array([1.0, 2.0, 3.0, 4.0]), np.array([0.5, 2.0, 1.0, 4.0])
    back = tr.unstandardise(tr.standardise(layers, centre, scale), centre, scale)
    for (w1, b1), (w2, b2) in zip(layers, back):
        assert np.allclose(w1, w2) and np.allclose(b1, b2)


def test_top_per_group_matches_single_window(spark):
    from pyspark.sql import Window

    rows = [(m, f"c{i:03d}", (i * 7919 + m) % 13) for m in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "month int, client_id string, instances bigint")
    order = [F.col("instances").desc(), F.col("client_id").cast("binary")]
    got = req.top_per_group(df, "month", 10, order, "client_id").select("month", "rank", "client_id")
    w = Window.partitionBy("month").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 10").select("month", "rank", "client_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_version_scorecard_agrees_with_reports(spark, sf0001):
    from bloomline.plans import model_reports as mr

    card = {(r.model, r.version): r for r in mr.version_scorecard(spark, sf0001).collect()}
    for r in mr.accuracy_by_version(spark, sf0001).collect():
        assert card[(r.model, r.version)].correct == r.correct
        assert card[(r.model, r.version)].loadable
    six = mr.cross_entropy_loss(spark, sf0001).first()
    assert card[("flower-mlp", 6)].loss == pytest.approx(six.loss, rel=1e-12)
    assert card[("flower-mlp", 6)].serving and card[("flower-mlp", 6)].promotions == 2
    assert not card[("flower-mlp", 9)].loadable and card[("flower-mlp", 9)].accuracy is None


def test_minibatch_schedule_runs_and_learns(spark):
    # Made-up, well separated classes: the class is the index of the largest of the first three values.
    rng = np.random.default_rng(7)
    x = rng.normal(size=(150, 4))
    y = x[:, :3].argmax(axis=1)
    df = spark.createDataFrame([tuple(map(float, r)) + (int(t),) for r, t in zip(x, y)],
                               "sepal_length_cm double, sepal_width_cm double, petal_length_cm double, "
                               "petal_width_cm double, target bigint")
    settings = tr.TrainSettings(learning_rate=0.05, batch_size=64, shards=2, epochs=15)
    net = tr.train(df, settings)
    assert all(math.isfinite(v) for v in net.params.values())
    acc = scoring.accuracy(scoring.score(df, net)).first().accuracy
    assert acc >= 0.8
