"""Field sheets in every spelling; the lines are made up for the test."""

import pytest

from bloomline.operators.sizing import broadcast_if_small
from bloomline.tables import read_table


@pytest.mark.parametrize("rows,bytes_,hinted", [(10, 10**6, True), (2, 10**6, False), (10, 50, False)])
def test_broadcast_bounds(spark, rows, bytes_, hinted):
    df = spark.createDataFrame([("x" * 20,)] * 5, "t string")
    assert ("broadcast" in broadcast_if_small(df, rows, bytes_)._jdf.queryExecution().toString().lower()) == hinted
