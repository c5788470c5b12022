"""Jobs that run again and again on the tables they keep, and inputs that once went wrong."""

import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F
from bloomline.functions.numbers import parse_decimal
from bloomline.functions.requests import parse_payload
from bloomline.operators import models, scoring
from bloomline.operators.quality import stratified_sample
from bloomline.operators.sampling import assign_batches, shard_rows
from bloomline.operators.training import TrainSettings
from bloomline.plans import jobs
from bloomline.plans.common import processed_rows
from bloomline.schema import DATA_COLUMNS, MEASUREMENTS
from bloomline.tables import read_table

STAGING = ", ".join(f"{c} double" for c in MEASUREMENTS) + ", target bigint, timestamp timestamp"
DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def staging(spark, rows):
    return spark.createDataFrame([(float(v), 1.0, math.nan, 1.0, 1, t) for v, t in rows], STAGING)


def test_incremental_processing_loses_and_repeats_nothing(spark, tmp_path):
    lake = str(tmp_path / "lake")
    run = lambda rows: jobs.incremental_processing_job(spark, staging(spark, rows), lake).count()
    held = lambda: sorted(r[0] for r in spark.read.parquet(lake).select(MEASUREMENTS[0]).collect())
    next_day = DAY + dt.timedelta(days=1)
    # NULL stamps are dropped with the column, not with the row
    rows = [(1, DAY), (1, DAY), (2, None)]
    assert run(rows) == 3 and run(rows) == 0
    rows += [(3, DAY), (2, None), (4, next_day)]  # late rows of a known run, one more unstamped row
    assert run(rows) == 3 and run(rows) == 0
    assert held() == [1, 1, 2, 2, 3, 4]
    # a run stopped half way left some of its rows
    rows += [(5, next_day), (6, next_day)]
    staging(spark, [(5, None)]).select(*DATA_COLUMNS).write.mode("append").parquet(lake)
    assert run(rows) == 1 and held() == [1, 1, 2, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("partitions", ["3", "16"])
def test_positions_are_dense(spark, sf001, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = shard_rows(processed_rows(spark, sf001), 2, 0, 0)
        n, distinct, low, high = rows.agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
        assert (distinct, low, high) == (n, 0, n - 1)
        assert assign_batches(rows, 2, 64).count() == n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_sample_does_not_depend_on_partitions(spark, sf001):
    rows = processed_rows(spark, sf001)
    take = lambda n: sorted(map(str, stratified_sample(rows.repartition(n), {0: 0.1, 1: 0.1, 2: 0.1}).collect()))
    assert take(4) == take(9) and len(take(4)) > 0


def test_second_daily_run_finds_nothing_new(spark, sf0001, tmp_path):
    table = lambda name: read_table(spark, sf0001, name)
    run = lambda: jobs.retrain(spark, table("specimen_features"), table("specimen_targets"), table("staging_rows").limit(500),
                               table("model_weights"), table("model_catalog"), table("model_promotions"), str(tmp_path / "daily"),
                               min_accuracy=0.0, max_drop=1.0, settings=TrainSettings(steps=5)).first()
    first = run()
    assert first.new_rows > 0 and first.promoted
    history = spark.read.parquet(str(tmp_path / "daily" / "promotions"))
    assert history.count() == table("model_promotions").count() + 1
    assert models.current_versions(history).where(F.col("model") == first.model).first().version == first.version
    again = run()
    assert (again.new_rows, again.status) == (0, "nothing_new")


def test_promotion_and_gate_keep_their_history(spark, sf0001, tmp_path):
    store, gates = str(tmp_path / "promotions"), str(tmp_path / "gate")
    first = {r.model: r for r in jobs.promote_model(spark, sf0001, promotions_store=store).collect()}
    size = spark.read.parquet(store).count()
    assert size == read_table(spark, sf0001, "model_promotions").count() + sum(r.promoted for r in first.values())
    again = jobs.promote_model(spark, sf0001, promotions_store=store).collect()
    assert not any(r.promoted for r in again) and {r.model: r.version for r in again} == {m: r.version for m, r in first.items()}
    assert spark.read.parquet(store).count() == size
    for n in (1, 2):
        assert jobs.validation_gate(spark, sf0001, gate_store=gates).count() == 1
        assert spark.read.parquet(gates).count() == n


def test_edges_of_typed_and_json_text(spark):
    texts = ["5.1", " 5.1 ", "5.1\n", "5.1\u0085", "1e3", "5,1"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal(F.col("t")).alias("v")).collect()
    assert [r.v for r in got] == [5.1, 5.1, None, None, 1000.0, None]
    texts = ["[[1,2,3,4]]", "[[1,2,3,4]] junk", "[1] [2]", "1,2", "", "[[1", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_payload(F.col("t")).isNotNull().alias("v")).collect()
    assert [r.v for r in got] == [True] + [False] * 6


def test_numeric_model_names_and_many_versions(spark, sf0001, tmp_path):
    net = models.fetch_network(read_table(spark, sf0001, "model_weights"), "flower-mlp", 6)
    one = models.network_rows(spark, net).drop("model", "version")
    copies = spark.range(1, 301).select(F.lit("007").alias("model"), F.col("id").alias("version")).crossJoin(F.broadcast(one))
    models.save_weights(copies.where("version = 1"), str(tmp_path / "weights"))
    assert models.read_weights(spark, str(tmp_path / "weights")).first().model == "007"
    nets = models.fetch_networks(copies)
    assert len(nets) == 300
    row = spark.createDataFrame([(5.0, 3.0, 1.5, 0.2)], ", ".join(f"{c} double" for c in MEASUREMENTS))
    assert scoring.score_versions(row, nets).select("version", "class").distinct().count() == 300
