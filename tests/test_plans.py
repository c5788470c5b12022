"""Physical-plan properties: JVM-only scoring, filter pushdown and column pruning."""

from bloomline.plans import model_reports
from bloomline.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_processed_rows_push_null_filters_and_prune(spark, sf0001):
    plan = plan_of(model_reports.validation_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(sepal_length_cm)" in plan
    assert "timestamp" not in plan.split("ReadSchema:")[1].split("\n")[0]
