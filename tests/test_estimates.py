"""Estimates against exact figures, and optimiser steps against the update rule written out."""

import math

import numpy as np
import pytest

from bloomline.operators import prepare
from bloomline.plans import jobs, table_reports
from bloomline.plans.common import processed_rows
from bloomline.schema import DATA_COLUMNS, MEASUREMENTS
from bloomline.tables import read_table


def test_quantiles_lie_within_a_hundredth_of_their_rank(spark, sf001):
    rows = processed_rows(spark, sf001).select(*MEASUREMENTS).toPandas()
    got = table_reports.feature_quantiles_approx(spark, sf001).collect()
    assert {(r.feature, r.q) for r in got} == {(m, q) for m in MEASUREMENTS for q in (0.01, 0.25, 0.5, 0.75, 0.99)}
    for r in got:
        values = rows[r.feature].to_numpy()
        values = values[np.isfinite(values)]
        assert r.value in values
        assert (values <= r.value).mean() >= r.q - 0.01 and (values >= r.value).mean() >= 1 - r.q - 0.01


def test_distinct_rows_within_five_percent(spark, sf001):
    exact = read_table(spark, sf001, "staging_rows").select(*DATA_COLUMNS).distinct().count()
    assert table_reports.distinct_rows_approx(spark, sf001).first().distinct_rows == pytest.approx(exact, rel=0.05)


def test_every_learning_rate_is_reported_and_the_best_is_good(spark, sf0001):
    got = {r.learning_rate: r.heldout_accuracy for r in jobs.learning_rate_sweep(spark, sf0001).collect()}
    assert got.keys() == {0.001, 0.01, 0.05}
    assert all(0 <= a <= 1 for a in got.values()) and max(got.values()) >= 0.90


def mean_gradient(layers, x, y):
    """Gradient of the mean cross-entropy for [(weights, biases)] by the chain rule, layer by layer."""
    inputs = [x]
    for k, (w, b) in enumerate(layers):
        z = inputs[-1] @ w.T + b
        inputs.append(np.maximum(z, 0) if k < len(layers) - 1 else z)
    p = np.exp(inputs[-1] - inputs[-1].max(axis=1, keepdims=True))
    back = (p / p.sum(axis=1, keepdims=True) - np.eye(3)[y]) / len(y)
    out = []
    for k in reversed(range(len(layers))):
        out.insert(0, (back.T @ inputs[k], back.sum(axis=0)))
        back = back @ layers[k][0] * (inputs[k] > 0)
    return out


def test_thirty_adam_steps_follow_the_update_rule(spark, sf0001):
    rows = prepare.training_rows(processed_rows(spark, sf0001)).toPandas()
    x = rows[list(MEASUREMENTS)].to_numpy(np.float32).astype(np.float64)
    y = rows["target"].to_numpy(int)
    stored = {(r.layer, r.out_idx, r.in_idx): r.value for r in read_table(spark, sf0001, "model_weights").where(
        "model = 'flower-mlp' AND version = 1").collect()}
    shapes = [(8, 4), (8, 8), (4, 8), (3, 4)]
    theta = [[np.array([[stored[k, j, i] for i in range(n)] for j in range(m)]), np.array([stored[k, j, -1] for j in range(m)])]
             for k, (m, n) in enumerate(shapes)]
    first = [[np.zeros_like(p) for p in layer] for layer in theta]
    second = [[np.zeros_like(p) for p in layer] for layer in theta]
    still = [[np.zeros(p.shape, bool) for p in layer] for layer in theta]
    for t in range(1, 31):
        for k, layer in enumerate(mean_gradient(theta, x, y)):
            for part, g in enumerate(layer):
                still[k][part] |= np.abs(g) < 1e-12
                m = first[k][part] = 0.9 * first[k][part] + 0.1 * g
                s = second[k][part] = 0.999 * second[k][part] + 0.001 * g * g
                theta[k][part] = theta[k][part] - 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.999 ** t)) + 1e-8)
    got = jobs.adam_steps_fixed_start(spark, sf0001).collect()
    assert len(got) == 163 and {(r.model, r.version) for r in got} == {("adam-check", 1)}
    compared = 0
    for r in got:
        part, at = (1, r.out_idx) if r.in_idx < 0 else (0, (r.out_idx, r.in_idx))
        if not still[r.layer][part][at]:
            assert math.isclose(r.value, theta[r.layer][part][at], rel_tol=1e-6), r
            compared += 1
    assert compared > 80
