"""Lakes whose files disagree on number types and column names."""

import math

import pytest

from bloomline.plans.jobs import combined_training_table


def put(spark, path, schema, *rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(path))


def test_both_ingest_routes(spark, tmp_path):
    put(spark, tmp_path / "db", "sepal_length_cm double, sepal_width_cm double, petal_length_cm double, petal_width_cm double, target bigint",
        (5.1, math.nan, 1.4, 0.2, 0), (5.1, math.nan, 1.4, 0.2, 0), (6.0, 3.0, 5.0, 2.0, -1))
    names = "sepal_width double, petal_length double, petal_width double, species string"
    put(spark, tmp_path / "csv", f"sepal_length double, {names}", (4.5, None, 1.0, 0.1, "setosa"), (4.5, 2.0, 1.0, 0.1, "Setosa"), (None,) * 5)
    put(spark, tmp_path / "csv", f"sepal_length int, {names}", (5, 2.0, 4.0, 1.3, "versicolor"), (6, 2.0, 5.5, 2.1, "virginica"))
    df = combined_training_table(spark, str(tmp_path))
    assert [t for _, t in df.dtypes] == ["double"] * 4 + ["bigint"]
    assert sorted(map(str, map(tuple, df.collect()))) == sorted(map(str, [
        (5.1, math.nan, 1.4, 0.2, 0), (5.1, math.nan, 1.4, 0.2, 0), (6.0, 3.0, 5.0, 2.0, -1), (4.5, None, 1.0, 0.1, 0),
        (4.5, 2.0, 1.0, 0.1, -1), (None, None, None, None, -1), (5.0, 2.0, 4.0, 1.3, 1), (6.0, 2.0, 5.5, 2.1, 2)]))
