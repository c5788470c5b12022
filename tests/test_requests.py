"""Checks of scoring requests; all payloads are made up for the test."""

import pytest

from bloomline.functions.requests import instance_features
from bloomline.operators.requests import parse_requests

ROW = "[1, 2.5, -3e2, 0.1]"
CASES = [
    (f"[{ROW}]", None), (f'[{{"body": {{"instances": [{ROW}]}}}}, 5]', None),
    (f'[{{"body": {{}}, "data": {{"instances": [{ROW}]}}}}]', None),
    (f'[{{"body": {{"other": 1}}, "data": {{"instances": [{ROW}]}}}}]', "bad_shape"),
    (f'[{{"data": {{"instances": [{ROW}]}}}}]', "bad_shape"), (f"[{ROW}, null]", "bad_shape"),
    (f"[{ROW}] x", "invalid_json"), ("[]", "empty"), (f"[{ROW}, [1, 2]]", "wrong_width"),
    ('[[1, 2, 3, "4"]]', "non_numeric"), ("[[1, 2, 3, null]]", "non_numeric"), ("[[1, 2, 3, true]]", "non_numeric"), (None, "missing"),
]


def test_every_shape_and_error(spark):
    requests = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "request_id long, payload string")
    got = {r.request_id: r for r in parse_requests(requests).collect()}
    for i, (_, error) in enumerate(CASES):
        assert got[i].error == error and (got[i].instance_idx is None) == (error is not None)
        assert error or got[i].features == pytest.approx([1, 2.5, -300, 0.1])


def test_numbers_are_read_as_a_whole(spark):
    """One conversion per request, not one per number."""
    requests = spark.createDataFrame([(1, f"[{ROW}]")], "request_id long, payload string").selectExpr("parse_json(payload) v")
    plan = requests.select(instance_features(requests.v))._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan
