"""What keeps large tables cheap: compact shuffles, examples in blocks, compiled metrics."""

import math
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from bloomline.functions.network import Network, cross_entropy
from bloomline.operators import scoring
from bloomline.operators import training as tr
from bloomline.operators.ordering import exact_partitions
from bloomline.operators.prepare import attach_labels, is_heldout, training_rows
from bloomline.schema import DATA_COLUMNS, MEASUREMENTS


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_even_parts_shuffle_their_number_not_positions(spark):
    parts = exact_partitions(spark.range(0, 103, 1, 5), 4)
    assert sorted(r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()) == [25, 26, 26, 26]
    dealt = [line for line in plan(parts).splitlines() if "Repartition" in line]
    assert dealt and "pmod" not in dealt[0]


def test_training_reads_blocks_not_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(*map(float, rng.normal(size=4)), k % 3, float(k % 5)) for k in range(200)]
    examples = spark.createDataFrame(rows, "x0 double, x1 double, x2 double, x3 double, y int, w double").coalesce(2)
    blocks = tr.Blocks.of(examples).kept()
    assert blocks.frame.count() <= 4
    layers = tr.init_layers(1)
    values = np.array(rows)
    loss, gradient = tr.loss_and_gradient(layers, values[:, :4], values[:, 4].astype(int), values[:, 5])
    for source in (blocks, examples):
        g, own, n = tr.gradient_job(source, tr.flatten(layers))
        assert g == pytest.approx(gradient) and own == pytest.approx(loss) and n == values[:, 5].sum()


def test_metrics_are_compiled_and_exact(spark):
    rows = [(0, [1.0, 2.0, 0.5], 1), (2, [1.0, 1.0, 3.0], 2), (5, [0.0, 1.0, 2.0], 2), (None, [0.0, 1.0, 2.0], 2),
            (1, [math.nan, 0.0, 1.0], 0), (1, [0.0, math.inf, 1.0], 1), (1, None, None)]
    scored = spark.createDataFrame(rows, "target bigint, logits array<double>, class bigint").withColumn("version", F.lit(1))
    metrics = scoring.version_metrics(scored, ["version"])
    assert "lambda" not in plan(metrics)
    losses = scored.where("target IN (0, 2)").select(cross_entropy(F.col("logits"), F.col("target"))).collect()
    row = metrics.first()
    assert (row.correct, row.total) == (2, 7)
    assert row.loss == pytest.approx(sum(r[0] for r in losses) / 2)


def test_gradient_sums_need_no_more_memory_for_longer_blocks():
    rng = np.random.default_rng(5)
    x, y, weight = rng.normal(size=(4, 100_000)), rng.integers(0, 3, 100_000), rng.random(100_000)
    layers = tr.init_layers(1)
    whole = tr.GradientSum(layers)
    tracemalloc.start()
    whole.add(x, y, weight)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1 << 20  # one layer's values for all examples take 6 MB
    parts = [tr.loss_and_gradient(layers, x[:, i:i + 999].T, y[i:i + 999], weight[i:i + 999]) for i in range(0, 100_000, 999)]
    assert whole.loss == pytest.approx(sum(p[0] for p in parts))
    assert tr.flatten(whole.sums) == pytest.approx(sum(p[1] for p in parts))


def test_heldout_rule_rounds_halves_up_without_decimal_text(spark):
    values = [i / 200 for i in range(-1000, 1000)] + [0.145, 1e300, -1e300, 45035996273704.975, float("nan"), float("inf"), None]
    rows = spark.createDataFrame([(v, 0.0, 0.0, 0.0) for v in values], ", ".join(f"{m} double" for m in MEASUREMENTS))
    rounded = F.pmod(F.round(sum((F.col(m) for m in MEASUREMENTS[1:]), F.col(MEASUREMENTS[0])) * 100.0), F.lit(5.0)) == 0
    assert rows.where(~rounded.eqNullSafe(is_heldout())).count() == 0
    assert "round(" not in plan(rows.where(is_heldout())).lower()


def test_labels_are_attached_without_joins_of_bare_keys(spark):
    features = spark.createDataFrame([(1, 0.1), (2, 0.2), (3, math.nan), (4, None)], "specimen_id bigint, width double")
    labels = spark.createDataFrame([(2, 0), (2, 0), (2, 1), (3, None), (5, 2), (None, 1)], "specimen_id bigint, target bigint")
    joined = attach_labels(features, labels)
    whole = features.join(labels, "specimen_id", "full")
    assert joined.columns == whole.columns and joined.count() == whole.count() == 8
    assert joined.exceptAll(whole).count() == 0
    joins = [line for line in plan(joined).splitlines() if "Join " in line]
    assert len(joins) == 2


def test_scoring_compiles_to_methods_that_java_optimises(spark, tmp_path, capsys):
    """Java only interprets methods of more than 8000 bytes."""
    path = str(tmp_path / "rows")
    spark.range(9).select(*[F.col("id").cast("bigint" if c == "target" else "double").alias(c) for c in DATA_COLUMNS]).write.parquet(path)
    rows = training_rows(spark.read.parquet(path))
    net = Network.from_matrices("m", 1, tr.init_layers(1))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else no code is made before the query runs
    try:
        scoring.accuracy(scoring.score(rows.where(is_heldout()), net)).explain("codegen")
        scoring.accuracy(scoring.score_versions(rows, [net]), ["model", "version"]).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert len([n for n in sizes if n > 4000]) == 2 and max(sizes) < 8000
