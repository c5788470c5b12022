"""The daily chain, stopped after every step and taken up again."""

import pytest
from pyspark.sql import functions as F

from bloomline.operators import prepare
from bloomline.operators.training import TrainSettings
from bloomline.plans import jobs
from bloomline.plans.journal import Journal
from bloomline.schema import DATA_COLUMNS
from bloomline.tables import read_table

STEPS = ["staged", "processed", "numbered", "trained", "validated", "promoted", "finished"]


class Stopped(Exception):
    pass


def test_every_stop_is_made_good(spark, sf0001, tmp_path, monkeypatch):
    table = lambda name: read_table(spark, sf0001, name)
    kept = lambda name: spark.read.parquet(str(tmp_path / "daily" / name))
    staging = table("staging_rows").limit(400)
    run = lambda features: jobs.retrain(
        spark, features, table("specimen_targets"), staging, table("model_weights"), table("model_catalog"), table("model_promotions"),
        str(tmp_path / "daily"), min_accuracy=0.0, max_drop=1.0, settings=TrainSettings(steps=1)).first()
    source = prepare.attach_labels(table("specimen_features"), table("specimen_targets"))
    expected = prepare.detect_new_rows(source, staging).count()
    note, stops = Journal.note, list(STEPS)

    def stopping(self, name, outcome):
        if name == stops[0]:  # the work is done, its note is not
            stops.pop(0)
            raise Stopped(name)
        note(self, name, outcome)

    monkeypatch.setattr(Journal, "note", stopping)
    for step in STEPS:
        with pytest.raises(Stopped, match=step):
            run(table("specimen_features"))
        stops = stops or [None]
    first = run(table("specimen_features"))
    assert (first.new_rows, first.status, first.promoted) == (expected, "valid", True)
    assert kept("staging").count() == 400 + expected
    clean = prepare.clean_staging(kept("staging").drop("run"))
    assert kept("lake").select(*DATA_COLUMNS).exceptAll(clean.select(*DATA_COLUMNS)).isEmpty() and kept("lake").count() == clean.count()
    assert kept("promotions").count() == table("model_promotions").count() + 1
    assert kept("weights").where((F.col("model") == first.model) & (F.col("version") >= first.version)).count() == 163
    # the next day: nothing new, then one specimen more, of which only its own rows reach the lake
    assert run(table("specimen_features")).status == "nothing_new"
    more = spark.createDataFrame([(10**12, 9.5, 3.5, 1.5, 0.5)], table("specimen_features").schema)
    second = run(table("specimen_features").unionAll(more))
    assert (second.new_rows, second.version) == (1, first.version + 1)
    assert kept("staging").count() == 401 + expected and kept("lake").count() == clean.count()


def test_half_written_tables_start_anew(spark, tmp_path):
    first = spark.createDataFrame([(1, 0), (2, 0)], "x int, run bigint")
    path = str(tmp_path / "table")
    first.where("x = 1").write.partitionBy("run").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert jobs._kept(first, path, "run").count() == 2
    jobs._replace_parts(spark.createDataFrame([(3, 1)], "x int, run bigint"), path, "run")
    assert sorted(map(tuple, jobs._kept(first, path, "run").collect())) == [(1, 0), (2, 0), (3, 1)]
