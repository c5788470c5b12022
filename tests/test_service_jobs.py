"""Jobs around the versions in service against plain Python over the same tables."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bloomline.operators import models
from bloomline.operators.requests import parse_requests
from bloomline.plans import service_jobs
from bloomline.schema import LABEL_NAMES, MEASUREMENTS
from bloomline.tables import read_table


@pytest.fixture(scope="module")
def known(spark, sf0001):
    """Layers by (model, version) and promotions by model in order of time."""
    nets = {(n.model, n.version): n.matrices() for n in models.fetch_networks(read_table(spark, sf0001, "model_weights"))}
    history = defaultdict(list)
    for r in read_table(spark, sf0001, "model_promotions").orderBy("promoted_at").collect():
        history[r.model].append(r)
    return nets, history


def predicted(layers, x):
    h = np.float32(x).astype(float)
    for k, (w, b) in enumerate(layers):
        h = w @ h + b
        h = h if k == len(layers) - 1 else np.maximum(h, 0)
    return int(np.argmax(h))  # NaN counts as largest here too


def serving(history, at):
    past = [r for r in history if r.promoted_at <= at]
    return past[-1].version if past else None


def test_labels_for_unlabelled_specimens(spark, sf0001, known):
    nets, history = known
    usable = {r.specimen_id for r in read_table(spark, sf0001, "specimen_targets").collect() if r.target in (0, 1, 2)}
    version = history["flower-mlp"][-1].version
    expected = {}
    for r in read_table(spark, sf0001, "specimen_features").collect():
        if r.specimen_id not in usable:
            x = [r[c] for c in MEASUREMENTS]
            code = predicted(nets["flower-mlp", version], x) if all(v is not None and math.isfinite(v) for v in x) else None
            expected[r.specimen_id] = (code, None if code is None else LABEL_NAMES[code], "flower-mlp", version)
    got = service_jobs.label_specimens_job(spark, sf0001).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r)[1:] for r in got} == expected


def test_accuracy_in_service(spark, sf0001, known, tmp_path):
    nets, history = known
    total, right = defaultdict(int), defaultdict(int)
    for r in read_table(spark, sf0001, "staging_rows").collect():
        if r.timestamp is not None:
            x = [r[c] for c in MEASUREMENTS]
            kept = None not in x and r.target is not None
            total[r.timestamp] += kept
            layers = nets.get(("flower-mlp", serving(history["flower-mlp"], r.timestamp)))
            right[r.timestamp] += bool(kept and layers and predicted(layers, x) == r.target)
    got = {r.timestamp: r for r in service_jobs.served_accuracy_by_run(spark, sf0001, str(tmp_path / "alerts")).collect()}
    assert got.keys() == total.keys()
    for at, r in got.items():
        version = serving(history["flower-mlp"], at)
        correct = right[at] if ("flower-mlp", version) in nets else None
        share = None if correct is None or not total[at] else correct / total[at]
        weak = share is not None and share < 0.9 or version is not None and correct is None
        assert tuple(r)[1:] == (version, total[at], correct, share, "alert" if weak else None if share is None else "valid")
    assert spark.read.parquet(str(tmp_path / "alerts")).count() == sum(r.status == "alert" for r in got.values()) > 0


def test_corrections_after_rollbacks(spark, sf0001, known):
    nets, history = known
    gone = [(model, b.version, a.version, b.promoted_at, a.promoted_at) for model, own in history.items()
            for b, a in zip(own, own[1:]) if a.action == "rollback" and {(model, b.version), (model, a.version)} <= nets.keys()]
    requests = read_table(spark, sf0001, "inference_requests")
    expected = set()
    for r in parse_requests(requests, keep=("request_id", "client_id", "model", "received_at")).where(F.col("error").isNull()).collect():
        for model, old, new, since, until in gone:
            if r.model == model and since <= r.received_at < until:
                a, b = (predicted(nets[model, v], r.features) for v in (old, new))
                if a != b:
                    expected.add((r.request_id, r.instance_idx, r.client_id, model, old, new, LABEL_NAMES[a], LABEL_NAMES[b]))
    got = service_jobs.rollback_corrections_job(spark, sf0001).collect()
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == expected
