"""New rows found by checksums against the full multiset difference."""

import random

import pytest

from bloomline.operators import prepare

NAN = float("nan")


def table(spark, rows):
    return spark.createDataFrame(rows, "sepal_length_cm double, sepal_width_cm double, petal_length_cm double, "
                                       "petal_width_cm double, target bigint")


def content(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("fresh", [0, 3, 400])
def test_equals_the_full_difference(spark, fresh):
    rnd = random.Random(fresh)
    value = lambda: rnd.choice([None, NAN, 0.0, -0.0, 1.5, 2.5])
    old = [(value(), value(), value(), value(), rnd.choice([None, 0, 1])) for _ in range(500)]
    new = [(float(i), None, 1.0, NAN, 2) for i in range(fresh)]
    # Copies beyond those already held are new; rows that only the old table holds are not.
    source, seen = table(spark, old[20:] + old[30:33] + new + new[:2]), table(spark, old)
    want = content(prepare.detect_new_rows(source, seen))
    for buckets in (1 << 16, 256, 1):
        assert content(prepare.detect_few_new_rows(source, seen, buckets=buckets)) == want
    assert len(want) >= fresh


def test_nulls_in_other_places_and_empty_tables(spark):
    a, b = table(spark, [(None, 1.0, 1.0, 1.0, 0)]), table(spark, [(1.0, None, 1.0, 1.0, 0)])
    assert prepare.detect_few_new_rows(a, b).count() == 1
    assert prepare.detect_few_new_rows(a, a).count() == 0
    assert prepare.detect_few_new_rows(a.limit(0), a).count() == 0
    assert prepare.detect_few_new_rows(a, a.limit(0)).count() == 1


def test_only_rows_of_changed_buckets_are_compared(spark):
    old = [(float(i), 1.0, 1.0, 1.0, 0) for i in range(2000)]
    source, seen = table(spark, old + [(-1.0, 1.0, 1.0, 1.0, 0)]), table(spark, old)
    plan = prepare.detect_few_new_rows(source, seen)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan
    assert "LeftSemi" not in prepare.detect_few_new_rows(source, seen, buckets=1)._jdf.queryExecution().executedPlan().toString()
