"""Mini-batch training on replicas against the same steps taken one by one."""

import numpy as np
import pyarrow as pa

from bloomline.operators import models, prepare
from bloomline.operators import training as tr
from bloomline.plans import jobs
from bloomline.plans.common import processed_rows
from bloomline.schema import LAYER_SHAPES


def examples(n):
    # Made-up measurements; the class is the index of the largest of the first three.
    x = np.random.default_rng(n).normal(size=(n, 4))
    return np.column_stack([x, x[:, :3].argmax(axis=1)])


def stepped(state, rows, size):
    own = tr.AdamState(state.adam, state.theta, state.m, state.s, state.t)
    for a in range(0, len(rows), size):
        part = rows[a:a + size]
        _, g = tr.loss_and_gradient(tr.unflatten(own.theta), part[:, :4], part[:, 4].astype(int), np.ones(len(part)))
        own.step(g / len(part))
    return own


def test_minibatches_run_across_arrow_batches():
    rows = np.arange(23.0)
    batches = [pa.RecordBatch.from_arrays([pa.array(part)], ["x"]) for part in np.split(rows, [1, 1, 9, 20])]
    parts = [p[:, 0].tolist() for p in tr.minibatches(iter(batches), ["x"], 5)]
    assert [len(p) for p in parts] == [5, 5, 5, 5, 3] and sum(parts, []) == rows.tolist()
    assert list(tr.minibatches(iter([]), ["x"], 5)) == []


def test_an_epoch_averages_what_the_replicas_reach(spark):
    rows = examples(90)
    own = [rows[:60], rows[60:], rows[:0]]
    data = [(k, i, *map(float, r[:4]), int(r[4])) for k, part in enumerate(own) for i, r in enumerate(part)]
    df = spark.createDataFrame(data, "shard int, pos int, x0 double, x1 double, x2 double, x3 double, y int")
    df = df.repartitionById(3, df.shard).sortWithinPartitions("pos")
    state = tr.Adam(lr=0.01).start(tr.flatten(tr.init_layers(1)))
    got = tr.replica_epoch(df, state, LAYER_SHAPES, 16)
    first, second = stepped(state, own[0], 16), stepped(state, own[1], 16)
    for name in ("theta", "m", "s"):
        want = (60 * getattr(first, name) + 30 * getattr(second, name)) / 90
        assert np.allclose(getattr(got, name), want, atol=1e-12)
    assert got.t == round((60 * 4 + 30 * 2) / 90)
    assert tr.replica_epoch(df.where("false"), state, LAYER_SHAPES, 16) is state


def test_replicas_learn_to_name_unseen_rows(spark, sf001):
    net = models.fetch_network(jobs.train_on_replicas(spark, sf001), "candidate", 1)
    _, held = jobs.split_heldout(prepare.training_rows(processed_rows(spark, sf001)))
    assert jobs.heldout_accuracy(held, net) >= 0.90
