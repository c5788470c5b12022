"""Synchronous data-parallel training of the ReLU classifier on Spark.

Every full-batch step is one Spark job: the current parameters travel
to the tasks inside the function closure (163 numbers), each task runs
the forward and backward pass over its partition with NumPy on Arrow
batches and emits gradient sums, and a partial-then-final aggregation
adds them up. Only the 163 summed gradients reach the driver, which
applies the Adam update. The examples never leave the executors.

The mini-batch schedule would need a job per mini-batch that way. There each
task is a replica that trains on its own rows for an epoch, and the replicas'
parameters are averaged between epochs, so an epoch is one job.

Equal rows contribute equal gradients, so training rows are first
reduced to distinct rows with a count (the loss is a weighted mean);
this is exact and shrinks staged data, where the same specimen is
re-staged by many runs, several-fold.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.network import Network
from ..schema import LABEL_NAMES, LAYER_SHAPES, MEASUREMENTS, TARGET, col, layer_shapes, parameter_positions
from ..session import cut_lineage
from .sampling import shard_rows

FARTHEST = 1000.0
_GRAD_SCHEMA = "idx int, value double"

# The per-partition gradient code is shipped with the task by value, so
# executors need NumPy and PyArrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------- maths


def flatten(layers) -> np.ndarray:
    """Parameters in ``parameter_positions`` order (per output: bias, then weights)."""
    return np.concatenate([np.column_stack([b, w]).ravel() for w, b in layers])


def unflatten(theta: np.ndarray, shapes=LAYER_SHAPES):
    layers, k = [], 0
    for n_out, n_in in shapes:
        rows = theta[k:k + n_out * (1 + n_in)].reshape(n_out, 1 + n_in)
        layers.append((rows[:, 1:], rows[:, 0]))
        k += rows.size
    return layers


class GradientSum:
    """Weighted sum of cross-entropy losses and of their parameter gradients, added up part by part.

    Values of one feature or unit lie side by side, since networks are narrow
    and batches long: NumPy then runs along the examples. They are taken
    ``PART`` at a time, in arrays made once, because asking for fresh memory
    costs several times the arithmetic.
    """

    PART = 2048

    def __init__(self, layers, most: int = PART):
        self.part = min(most, self.PART)
        self.layers = [(np.ascontiguousarray(w), b[:, None]) for w, b in layers]
        self.values = [np.empty(len(w) * self.part) for w, _ in layers]
        self.deltas = [np.empty(w.shape[1] * self.part) for w, _ in layers]
        self.loss, self.sums = 0.0, [(np.zeros(w.shape), np.zeros(len(b))) for w, b in layers]

    def add(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
        """Add examples; ``x`` has one row per feature."""
        for i in range(0, len(y), self.part):
            part = slice(i, i + self.part)
            self._add(x[:, part], y[part], weight[part])

    def _add(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
        n, inputs, last = len(y), [x], len(self.layers) - 1
        for k, (w, b) in enumerate(self.layers):
            z = np.matmul(w, inputs[-1], out=self.values[k][:len(w) * n].reshape(len(w), n))
            z += b
            inputs.append(np.maximum(z, 0.0, out=z) if k < last else z)
        delta, own = inputs.pop(), (y, np.arange(n))
        delta -= delta.max(axis=0)
        self.loss -= float(weight @ delta[own])
        np.exp(delta, out=delta)
        s = delta.sum(axis=0)
        self.loss += float(weight @ np.log(s))
        delta *= weight / s
        delta[own] -= weight
        for k in range(last, -1, -1):
            w, (to_w, to_b) = self.layers[k][0], self.sums[k]
            to_w += delta @ inputs[k].T
            to_b += delta.sum(axis=1)
            if k > 0:
                delta = np.matmul(w.T, delta, out=self.deltas[k][:w.shape[1] * n].reshape(-1, n))
                delta *= inputs[k] > 0


def loss_and_gradient(layers, x: np.ndarray, y: np.ndarray, weight: np.ndarray):
    """Weighted sum of cross-entropy losses and of its parameter gradients; ``x`` has one row per example."""
    total = GradientSum(layers, max(len(y), 1))
    total.add(x.T, y, weight)
    return total.loss, flatten(total.sums)


def init_layers(seed: int, shapes=LAYER_SHAPES):
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases."""
    rng = np.random.default_rng(seed)
    layers = []
    for n_out, n_in in shapes:
        bound = 1.0 / math.sqrt(n_in)
        layers.append((rng.uniform(-bound, bound, (n_out, n_in)), rng.uniform(-bound, bound, n_out)))
    return layers


@dataclass
class Adam:
    """Adam (Kingma and Ba, 2015) with bias correction and no weight decay."""

    lr: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8

    def start(self, theta: np.ndarray) -> "AdamState":
        return AdamState(self, theta, np.zeros_like(theta), np.zeros_like(theta), 0)

    def run(self, theta: np.ndarray, gradient, steps: int) -> np.ndarray:
        state = self.start(theta)
        for _ in range(steps):
            state.step(gradient(state.theta))
        return state.theta


@dataclass
class AdamState:
    """Parameters and moment estimates between Adam steps."""

    adam: Adam
    theta: np.ndarray
    m: np.ndarray
    s: np.ndarray
    t: int

    def step(self, g: np.ndarray) -> None:
        a = self.adam
        self.t += 1
        self.m = a.beta1 * self.m + (1 - a.beta1) * g
        self.s = a.beta2 * self.s + (1 - a.beta2) * g * g
        m_hat = self.m / (1 - a.beta1 ** self.t)
        s_hat = self.s / (1 - a.beta2 ** self.t)
        self.theta = self.theta - a.lr * m_hat / (np.sqrt(s_hat) + a.eps)


# ---------------------------------------------------------------- Spark side


def weighted_examples(training: DataFrame, features: Sequence[str] = MEASUREMENTS,
                      target: str = TARGET, parts: Sequence[Column] = ()) -> DataFrame:
    """Distinct (float32 features, target) rows with their multiplicity ``w``.

    For each of ``parts``, a condition on the training rows, ``w0``, ``w1``, ...
    count the copies that meet it.

    The result is coalesced to at most a few partitions per core: every
    training step is one task per partition, so this bounds the tasks per
    step by the cluster size rather than the data size.
    """
    xs = [col(c).cast("float").cast("double").alias(f"x{i}") for i, c in enumerate(features)]
    own = [f"w{k}" for k in range(len(parts))]
    examples = (training.select(*xs, col(target).cast("int").alias("y"), *[p.alias(w) for w, p in zip(own, parts)])
                .groupBy(*[f"x{i}" for i in range(len(features))], "y")
                .agg(F.count(F.lit(1)).cast("double").alias("w"), *[F.count_if(w).cast("double").alias(w) for w in own]))
    limit = 4 * training.sparkSession.sparkContext.defaultParallelism
    return examples.coalesce(limit)


def _summed(values: DataFrame, examples: DataFrame) -> list:
    """The (idx, value) rows that the tasks over ``examples`` emit, added up by idx.

    Each task emits a few hundred rows; a handful of reducers (one per 256
    tasks) is enough to add them, and fewer reduce tasks cut the latency of
    every step.
    """
    reducers = max(1, examples.rdd.getNumPartitions() // 256)
    return values.repartition(reducers, "idx").groupBy("idx").agg(F.sum("value").alias("value")).collect()


@dataclass
class Blocks:
    """Examples as matrices: each row of ``frame`` holds the bytes of one, with a matrix row for each of ``columns``.

    Every training step reads all examples, and Python takes a matrix over
    far sooner than as many rows.
    """

    frame: DataFrame
    columns: list[str]

    @staticmethod
    def of(examples: DataFrame) -> "Blocks":
        def pack(batches: Iterator) -> Iterator:
            import pyarrow as pa

            for batch in batches:
                values = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
                yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], ["block"])

        return Blocks(examples.mapInArrow(pack, "block binary"), examples.columns)

    def kept(self) -> "Blocks":
        """The same blocks, computed once and held in memory."""
        return Blocks(cut_lineage(self.frame, keep_in_memory=True), self.columns)

    def unpersist(self) -> None:
        self.frame.unpersist()


def gradient_jobs(examples: DataFrame | Blocks, thetas: Sequence[np.ndarray], shapes: Sequence | None = None,
                  inputs: Sequence[Sequence[int]] | None = None,
                  counts: Sequence[str] | None = None) -> list[tuple[np.ndarray, float, float]]:
    """Summed gradient, loss and weight for several parameter vectors in one Spark job.

    Each task reads its rows once and evaluates every network on them, each
    with its own ``shapes`` and on its own ``inputs`` (numbers of the x
    columns; default: the specimen classifier on all four). ``counts`` names
    the column that tells how often each network sees a row (default: w). The
    per-task sums are added up by a partial-then-final aggregation, so only the
    parameters plus two numbers per network reach the driver.
    """
    params = [t.copy() for t in thetas]
    shapes = shapes or [LAYER_SHAPES] * len(params)
    inputs = inputs or [range(s[0][1]) for s in shapes]
    blocks = examples if isinstance(examples, Blocks) else Blocks.of(examples)
    place = {name: k for k, name in enumerate(blocks.columns)}
    columns = [[place[f"x{i}"] for i in own] for own in inputs]
    counts = [place[c] for c in counts or ["w"] * len(params)]
    ends = np.cumsum([len(p) + 2 for p in params])

    def partition_gradients(batches: Iterator) -> Iterator:
        import pyarrow as pa

        nets = [GradientSum(unflatten(p, own)) for p, own in zip(params, shapes)]
        seen = [0.0] * len(nets)
        for block in (b for batch in batches for b in batch.column("block")):
            values = np.frombuffer(block.as_buffer()).reshape(len(place), -1)
            y = values[place["y"]].astype(np.int64)
            for k, (net, own, count) in enumerate(zip(nets, columns, counts)):
                net.add(values[own], y, values[count])
                seen[k] += values[count].sum()
        total = np.concatenate([[*flatten(net.sums), net.loss, n] for net, n in zip(nets, seen)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["idx", "value"])

    rows = _summed(blocks.frame.mapInArrow(partition_gradients, _GRAD_SCHEMA), blocks.frame)
    sums = np.zeros(ends[-1])
    for r in rows:
        sums[r.idx] = r.value
    return [(own[:-2], own[-2], own[-1]) for own in np.split(sums, ends[:-1])]


def gradient_job(examples: DataFrame | Blocks, theta: np.ndarray, shapes=LAYER_SHAPES) -> tuple[np.ndarray, float, float]:
    """Summed gradient, summed loss and total weight over the examples (one Spark job)."""
    return gradient_jobs(examples, [theta], [shapes])[0]


def minibatches(batches: Iterator, names: Sequence[str], size: int) -> Iterator[np.ndarray]:
    """Rows of ``size`` at a time, in order and across Arrow batches; the last part may be shorter."""
    rest = np.empty((0, len(names)))
    for batch in batches:
        rest = np.concatenate([rest, np.column_stack([batch.column(n).to_numpy(zero_copy_only=False) for n in names])])
        whole = len(rest) // size * size
        yield from np.split(rest[:whole], whole // size) if whole else ()
        rest = rest[whole:]
    if len(rest):
        yield rest


def replica_epoch(replicas: DataFrame, state: AdamState, shapes, batch_size: int) -> AdamState:
    """One pass over all rows in one Spark job: the mean of the optimiser states that the replicas reach.

    Each partition is a replica. It starts from ``state`` and takes one Adam
    step per ``batch_size`` of its rows, which it streams and never holds
    whole. Replicas count by their rows, so an empty one has no say.
    """
    names = [*[f"x{i}" for i in range(shapes[0][1])], "y"]
    adam, begin = state.adam, np.concatenate([state.theta, state.m, state.s, [state.t]])

    def take_steps(batches: Iterator) -> Iterator:
        import pyarrow as pa

        own = AdamState(adam, *np.split(begin[:-1], 3), int(begin[-1]))
        n = 0
        for rows in minibatches(batches, names, batch_size):
            _, g = loss_and_gradient(unflatten(own.theta, shapes), rows[:, :-1], rows[:, -1].astype(np.int64), np.ones(len(rows)))
            own.step(g / len(rows))
            n += len(rows)
        reached = n * np.concatenate([own.theta, own.m, own.s, [own.t, 1.0]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(reached), dtype=np.int32)), pa.array(reached)], ["idx", "value"])

    sums = np.zeros(len(begin) + 1)
    for r in _summed(replicas.select(*names).mapInArrow(take_steps, _GRAD_SCHEMA), replicas):
        sums[r.idx] = r.value
    if sums[-1] == 0:
        return state
    mean = sums[:-1] / sums[-1]
    return AdamState(adam, *np.split(mean[:-1], 3), round(mean[-1]))


def batch_gradient(training: DataFrame, net: Network) -> tuple[np.ndarray, float, float]:
    """Mean-loss gradient of ``net`` over the training rows, the mean loss and row count."""
    examples = weighted_examples(training)
    theta = flatten(net.matrices())
    g, loss, n = gradient_job(examples, theta)
    if n == 0:
        return np.full_like(theta, np.nan), float("nan"), 0.0
    return g / n, loss / n, n


def gradient_rows(spark, gradient: np.ndarray) -> DataFrame:
    """The gradient as (layer, out_idx, in_idx, grad) rows."""
    data = [(l, j, i, float(v)) for (l, j, i), v in zip(parameter_positions(), gradient)]
    return spark.createDataFrame(data, "layer int, out_idx int, in_idx int, grad double")


def standardise(layers, centre: np.ndarray, scale: np.ndarray):
    """Express raw-input weights in standardised-input coordinates."""
    (w0, b0), rest = layers[0], layers[1:]
    return [(w0 * scale, b0 + w0 @ centre)] + list(rest)


def unstandardise(layers, centre: np.ndarray, scale: np.ndarray):
    """Fold input standardisation back into the first layer (raw-input weights)."""
    (w0, b0), rest = layers[0], layers[1:]
    w = w0 / scale
    return [(w, b0 - w @ centre)] + list(rest)


def feature_scaling(training: DataFrame, features: Sequence[str] = MEASUREMENTS):
    """Robust centre (median) and scale (interquartile range) of each feature."""
    aggs = [F.percentile_approx(col(c), [0.25, 0.5, 0.75], 10_000).alias(f"q{i}") for i, c in enumerate(features)]
    row = training.agg(*aggs).collect()[0]
    centre, scale = [], []
    for i in range(len(features)):
        q = row[f"q{i}"]
        if q is None:
            centre.append(0.0)
            scale.append(1.0)
            continue
        centre.append(float(q[1]))
        iqr = float(q[2]) - float(q[0])
        scale.append(iqr if iqr > 0 else 1.0)
    return np.asarray(centre), np.asarray(scale)


@dataclass
class TrainSettings:
    """Optimisation settings.

    ``batch_size`` None trains on the full batch every step (one Spark job
    per step); a number follows the sharded mini-batch schedule: the rows are
    dealt to ``shards`` replicas, each takes a step per ``batch_size`` of its
    own rows, and the replicas average their parameters after every epoch
    (one Spark job). Take as many shards as tasks run at once on large tables.
    """

    learning_rate: float = 0.05
    steps: int = 60
    epochs: int = 100
    batch_size: int | None = None
    shards: int = 2
    seed: int = 0
    standardise_inputs: bool = True


def train(training: DataFrame, settings: TrainSettings, start: Network | None = None,
          model: str = "candidate", version: int = 1, features: Sequence[str] = MEASUREMENTS,
          target: str = TARGET, classes: int = len(LABEL_NAMES)) -> Network:
    """Fit the classifier to the training rows and return the trained network.

    Its width follows the number of ``features``; ``target`` holds class
    codes below ``classes``.
    """
    if settings.batch_size is None:
        return train_many(training, [settings], start, model, version, features, target, classes)[0]
    shapes = layer_shapes(len(features), classes)
    centre, scale = _scaling(training, settings, features)
    theta = _initial(settings, start, centre, scale, shapes)
    xs = [col(c).cast("float").cast("double").alias(f"x{i}") for i, c in enumerate(features)]
    dealt = shard_rows(training.select(*xs, col(target).cast("int").alias("y")), settings.shards, settings.seed)
    replicas = dealt.repartitionById(settings.shards, F.col("shard")).sortWithinPartitions("pos")
    replicas = cut_lineage(_scaled(replicas, centre, scale), keep_in_memory=True)
    try:
        state = Adam(lr=settings.learning_rate).start(theta)
        for _ in range(settings.epochs):
            state = replica_epoch(replicas, state, shapes, settings.batch_size)
    finally:
        replicas.unpersist()
    return Network.from_matrices(model, version, unstandardise(unflatten(state.theta, shapes), centre, scale))


def train_many(training: DataFrame, settings: Sequence[TrainSettings], start: Network | None = None,
               model: str = "candidate", version: int = 1, features: Sequence[str] = MEASUREMENTS, target: str = TARGET,
               classes: int = len(LABEL_NAMES), inputs: Sequence[Sequence[str]] | None = None) -> list[Network]:
    """Train one network per full-batch setting, all in lock step.

    Every step is a single Spark job that evaluates all networks on each
    task's rows, so k settings cost the jobs of one. ``inputs`` names the
    features that each network reads (default: all).
    """
    if any(s.batch_size is not None for s in settings):
        raise ValueError("lock-step training needs full-batch settings")
    features = list(features)
    columns = [[features.index(c) for c in own] for own in inputs or [features] * len(settings)]
    shapes = [layer_shapes(len(own), classes) for own in columns]
    centre, scale = _scaling(training, settings[0], features)
    examples = Blocks.of(_scaled(weighted_examples(training, features, target), centre, scale)).kept()
    try:
        states = [Adam(lr=s.learning_rate).start(_initial(s, start, centre[own], scale[own], shape))
                  for s, own, shape in zip(settings, columns, shapes)]
        for step in range(max(s.steps for s in settings)):
            active = [k for k, s in enumerate(settings) if step < s.steps]
            results = gradient_jobs(examples, [states[k].theta for k in active], [shapes[k] for k in active],
                                    [columns[k] for k in active])
            for k, (g, _, n) in zip(active, results):
                states[k].step(g / max(n, 1.0))
    finally:
        examples.unpersist()
    return [Network.from_matrices(model, version, unstandardise(unflatten(st.theta, shape), centre[own], scale[own]))
            for st, shape, own in zip(states, shapes, columns)]


def train_parts(training: DataFrame, parts: Sequence[Column], settings: TrainSettings | None = None,
                model: str = "candidate") -> list[Network]:
    """One specimen classifier per condition, each trained on the rows that meet it alone.

    Every step is one Spark job for all of them. Rows outside its condition
    have no influence on a network, not even on how its inputs are scaled.
    The networks get the versions 0, 1, ...
    """
    settings, d = settings or TrainSettings(), len(MEASUREMENTS)
    names = [f"part{k}_{c}" for k in range(len(parts)) for c in MEASUREMENTS]
    own = training.select(*[F.when(p, col(c)).alias(f"part{k}_{c}") for k, p in enumerate(parts) for c in MEASUREMENTS])
    centre, scale = _scaling(own, settings, names)
    examples = weighted_examples(training, parts=parts).withColumns({f"x{i}": F.col(f"x{i % d}") for i in range(d, len(names))})
    examples = Blocks.of(_scaled(examples, centre, scale)).kept()
    inputs = [range(k * d, (k + 1) * d) for k in range(len(parts))]
    try:
        start = flatten(init_layers(settings.seed))
        states = [Adam(lr=settings.learning_rate).start(start) for _ in parts]
        for _ in range(settings.steps):
            results = gradient_jobs(examples, [s.theta for s in states], [LAYER_SHAPES] * len(parts), inputs,
                                    [f"w{k}" for k in range(len(parts))])
            for state, (g, _, n) in zip(states, results):
                state.step(g / max(n, 1.0))
    finally:
        examples.unpersist()
    return [Network.from_matrices(model, k, unstandardise(unflatten(s.theta), centre[list(i)], scale[list(i)]))
            for k, (s, i) in enumerate(zip(states, inputs))]


def _scaling(training: DataFrame, settings: TrainSettings, features: Sequence[str]):
    if settings.standardise_inputs:
        return feature_scaling(training, features)
    return np.zeros(len(features)), np.ones(len(features))


def _initial(settings: TrainSettings, start: Network | None, centre, scale, shapes) -> np.ndarray:
    if start is None:
        return flatten(init_layers(settings.seed, shapes))
    if start.shapes != shapes:
        raise ValueError(f"the stored version has layers {start.shapes}, the table needs {shapes}")
    return flatten(standardise(start.matrices(), centre, scale))


def _scaled(examples: DataFrame, centre: np.ndarray, scale: np.ndarray) -> DataFrame:
    """Standardised inputs; values beyond ``FARTHEST`` scales count as that far, so one absurd number cannot steer the fit."""
    def scaled(i):
        x = (F.col(f"x{i}") - F.lit(float(centre[i]))) / F.lit(float(scale[i]))
        return F.greatest(F.least(x, F.lit(FARTHEST)), F.lit(-FARTHEST))

    return examples.withColumns({f"x{i}": scaled(i) for i in range(len(centre))})


def adam_from(training: DataFrame, start: Network, steps: int = 30, lr: float = 0.05,
              model: str = "adam-check", version: int = 1) -> Network:
    """Exactly ``steps`` full-batch Adam steps from ``start`` in raw input space."""
    examples = Blocks.of(weighted_examples(training)).kept()
    try:
        def gradient(t):
            g, _, n = gradient_job(examples, t)
            return g / max(n, 1.0)

        theta = Adam(lr=lr).run(flatten(start.matrices()), gradient, steps)
    finally:
        examples.unpersist()
    return Network.from_matrices(model, version, unflatten(theta))
