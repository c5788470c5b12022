"""Merging small files: no row is lost or repeated, whatever happens meanwhile."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from bloomline.plans.jobs import compact_lake_job
from bloomline.sources import merging

from .compare import normalise, spark_rows


def add(spark, lake, first, last, files):
    rows = spark.range(first, last, numPartitions=files).select("id", F.when(F.col("id") % 3 > 0, F.col("id") / 2)
                                                                .otherwise(float("nan")).alias("x"))
    rows.write.mode("append").parquet(lake)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_rows_files_and_appends(spark, tmp_path):
    lake = str(tmp_path / "lake")
    add(spark, lake, 0, 50, 9)
    add(spark, os.path.join(lake, "run=1"), 40, 60, 3)
    before = normalise(spark_rows(merging.read_lake(spark, lake)))
    started = merging.read_lake(spark, lake)  # a reader from before the merge
    merged = compact_lake_job(spark, lake, 2)
    assert normalise(spark_rows(merged)) == normalise(spark_rows(started)) == before
    assert merged.dtypes == [("id", "bigint"), ("x", "double")] and len(merged.inputFiles()) <= 2
    assert not merging.merge_files(spark, lake, 2)
    add(spark, lake, 100, 110, 5)
    assert ids(merging.read_lake(spark, lake)) == sorted([*range(50), *range(40, 60), *range(100, 110)])
    again = compact_lake_job(spark, lake, 2)
    assert len(again.inputFiles()) <= 2 and again.count() == 80


def test_a_merge_without_combining_shuffles_nothing(spark, tmp_path):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    lake = str(tmp_path / "lake")
    add(spark, lake, 0, 30, 6)
    before = shuffled()
    assert merging.merge_files(spark, lake, 2) and shuffled() <= before
    merged = merging.read_lake(spark, lake)
    assert ids(merged) == list(range(30)) and len(merged.inputFiles()) <= 2


@pytest.mark.parametrize("after", ["rows", "covered"])
def test_a_stopped_merge_changes_nothing(spark, tmp_path, monkeypatch, after):
    lake = str(tmp_path / "lake")
    add(spark, lake, 0, 30, 6)

    class Stop(Exception):
        pass

    def stop(*args):
        raise Stop

    if after == "rows":
        monkeypatch.setattr(type(spark), "createDataFrame", stop)
    else:
        monkeypatch.setattr(merging, "repartition_even", stop)
    with pytest.raises(Stop):
        merging.merge_files(spark, lake, 2)
    monkeypatch.undo()
    assert ids(merging.read_lake(spark, lake)) == list(range(30))
    merged = compact_lake_job(spark, lake, 2)
    assert ids(merged) == list(range(30)) and len(merged.inputFiles()) <= 2


def test_two_merges_at_once(spark, tmp_path, monkeypatch):
    lake = str(tmp_path / "lake")
    add(spark, lake, 0, 30, 6)
    plain = merging.read_files

    def slow(*args, **options):  # another merge starts and ends while this one reads
        monkeypatch.setattr(merging, "read_files", plain)
        merging.merge_files(spark, lake, 2)
        add(spark, lake, 30, 35, 2)
        return plain(*args, **options)

    monkeypatch.setattr(merging, "read_files", slow)
    merging.merge_files(spark, lake, 2)
    assert ids(merging.read_lake(spark, lake)) == list(range(35))


def test_merging_beside_a_stream(spark, tmp_path):
    source, lake = str(tmp_path / "in"), str(tmp_path / "lake")
    stream = lambda: (spark.readStream.schema("id long, x double").parquet(source).writeStream.format("parquet")
                      .option("checkpointLocation", str(tmp_path / "log")).trigger(availableNow=True).start(lake).awaitTermination())
    add(spark, source, 0, 20, 5)
    stream()
    assert len(compact_lake_job(spark, lake, 2).inputFiles()) <= 2
    add(spark, source, 20, 30, 3)
    stream()
    assert ids(merging.read_lake(spark, lake)) == ids(spark.read.parquet(lake)) == list(range(30))
    assert ids(compact_lake_job(spark, lake, 2)) == list(range(30))
