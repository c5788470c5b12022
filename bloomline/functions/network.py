"""Column maths of the dense ReLU classifier.

A model version is a handful of parameters (163 for 4 -> 8 -> 8 -> 4 -> 3),
so scoring inlines them as literals: each layer is one projection of
multiply-adds, which whole-stage code generation compiles, and no Python
runs per row. Inputs are rounded to single precision first (the network
was trained on float32 features); the arithmetic itself runs in double.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import LABEL_NAMES, LAYER_SHAPES
from .numbers import float32


@dataclass(frozen=True)
class Network:
    """Parameters of one stored model version.

    ``params`` maps (layer, out_idx, in_idx) to the value; in_idx -1 is the
    bias of that output.
    """

    model: str
    version: int
    params: dict = field(hash=False, compare=False)
    shapes: tuple = LAYER_SHAPES

    def weight(self, layer: int, j: int, i: int) -> float:
        return float(self.params[(layer, j, i)])

    def matrices(self):
        """Weights and biases as NumPy arrays, layer by layer."""
        import numpy as np

        out = []
        for layer, (n_out, n_in) in enumerate(self.shapes):
            w = np.array([[self.weight(layer, j, i) for i in range(n_in)] for j in range(n_out)])
            b = np.array([self.weight(layer, j, -1) for j in range(n_out)])
            out.append((w, b))
        return out

    @staticmethod
    def from_matrices(model: str, version: int, layers) -> "Network":
        params, shapes = {}, tuple(w.shape for w, _ in layers)
        for layer, (w, b) in enumerate(layers):
            for j in range(w.shape[0]):
                params[(layer, j, -1)] = float(b[j])
                for i in range(w.shape[1]):
                    params[(layer, j, i)] = float(w[j, i])
        return Network(model, version, params, shapes)


def relu(t: Column) -> Column:
    """max(t, 0); NaN passes through.

    ``greatest`` skips NULL, so a NULL input would become 0 here; callers
    mask the final logits with the inputs' NULL flag instead.
    """
    return F.greatest(t, F.lit(0.0))


def _field(layer: int, j: int, i: int) -> str:
    return f"p{layer}_{j}_{'b' if i < 0 else i}"


def sql_double(v: float) -> str:
    """A SQL literal of type DOUBLE that round-trips ``v`` exactly."""
    v = float(v)
    if v != v:
        return "CAST('NaN' AS DOUBLE)"
    if v in (float("inf"), float("-inf")):
        return f"CAST('{'-' if v < 0 else ''}Infinity' AS DOUBLE)"
    return repr(v) + "D"


def parameter_table_sql(nets: Sequence[Network], index_sql: str) -> str:
    """SQL selecting network ``index`` (0-based) as one struct of parameters.

    The array of all networks' structs is a constant, so selecting a row's
    network costs one lookup, and each parameter is then a field read:
    the generated code stays the size of a single network.
    """
    positions = sorted(nets[0].params)
    structs = ", ".join(
        "named_struct(" + ", ".join(f"'{_field(*pos)}', {sql_double(n.weight(*pos))}" for pos in positions) + ")"
        for n in nets)
    return f"element_at(array({structs}), CAST({index_sql} AS INT) + 1)"


def with_logits(df: DataFrame, inputs: Sequence[Column], nets: Sequence[Network],
                name: str = "logits", index: Column | None = None,
                tag: str = "__nn") -> DataFrame:
    """Add an ``array<double>`` column of logits.

    With one network its parameters are literals. With several, ``index``
    (0-based, per row) selects the network of each row: its parameters are
    looked up once per row as a struct (see ``parameter_table_sql``), so the
    generated code has the size of one network however many are scored.
    A NULL input gives NULL logits (never a ReLU-made zero); NaN
    propagates. One projection per layer keeps expressions linear in the
    parameter count. Layer expressions are handed to Spark as SQL text,
    which keeps building the plan cheap.
    """
    if index is None and len(nets) != 1:
        raise ValueError("several networks need a per-row index column")
    shapes = nets[0].shapes
    if any(n.shapes != shapes for n in nets):
        raise ValueError("networks scored together must share one shape")
    x_names = [f"{tag}x{i}" for i in range(len(inputs))]
    any_null = None
    for x in inputs:
        any_null = x.isNull() if any_null is None else (any_null | x.isNull())
    # Inputs without NULL need no checks in the generated code; the logits are masked below.
    cols = {n: F.coalesce(float32(x), F.lit(0.0)) for n, x in zip(x_names, inputs)}
    cols[f"{tag}null"] = any_null
    if index is not None:
        cols[f"{tag}k"] = index
    df = df.withColumns(cols)
    temp = list(cols.keys())
    if index is not None:
        df = df.withColumn(f"{tag}w", F.expr(parameter_table_sql(nets, f"{tag}k")))
        temp.append(f"{tag}w")

        def param(layer, j, i):
            return f"{tag}w.{_field(layer, j, i)}"
    else:
        def param(layer, j, i):
            return sql_double(nets[0].weight(layer, j, i))

    prev = list(x_names)
    for layer, (n_out, n_in) in enumerate(shapes):
        last = layer == len(shapes) - 1
        new = {}
        for j in range(n_out):
            terms = " + ".join(f"{prev[i]} * {param(layer, j, i)}" for i in range(n_in))
            affine = f"{terms} + {param(layer, j, -1)}"
            new[f"{tag}{layer}_{j}"] = F.expr(affine if last else f"greatest({affine}, 0.0D)")
        df = df.withColumns(new)
        temp.extend(new.keys())
        prev = list(new.keys())
    missing = F.col(f"{tag}null") | (F.col(f"{tag}k").isNull() if index is not None else F.lit(False))
    logits = F.when(missing, F.lit(None).cast("array<double>")).otherwise(F.array(*[F.col(c) for c in prev]))
    # The logits leave through a one-element explode: a filter on them (or
    # on anything derived from them) cannot be pushed below a generator, so
    # the optimizer never substitutes the layer expressions into predicates,
    # which would multiply their size with every layer.
    out = df.select("*", F.explode(F.array(logits)).alias(name))
    return out.drop(*temp)


def argmax(logits: Column) -> Column:
    """0-based position of the largest element; first wins ties.

    NaN counts as larger than any number; NULL or empty arrays give NULL.
    """
    pos = F.array_position(logits, F.array_max(logits))
    return F.when(pos > 0, pos - 1).cast("bigint")


def decode(class_idx: Column, labels: Sequence[str] = LABEL_NAMES) -> Column:
    """Class name of an index; an index outside the label list fails the job."""
    names = F.array(*[F.lit(x) for x in labels])
    return (
        F.when(class_idx.isNull(), F.lit(None).cast("string"))
        .when((class_idx >= 0) & (class_idx < len(labels)), F.element_at(names, (class_idx + 1).cast("int")))
        .otherwise(F.raise_error(F.concat(F.lit("unknown class index "), class_idx.cast("string"))))
    )


def logsumexp(logits: Column) -> Column:
    """ln(sum(exp(l))) computed after subtracting the maximum (no overflow)."""
    m = F.array_max(logits)
    total = F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    return m + F.log(total)


def cross_entropy(logits: Column, target: Column) -> Column:
    """Per-row loss ln(sum exp(l)) - l[target]."""
    return logsumexp(logits) - F.element_at(logits, (target + 1).cast("int"))


def all_finite(values: Column) -> Column:
    """True when an array holds only finite numbers."""
    return F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def top_two_margin(logits: Column) -> Column:
    """Largest minus second largest element (0 on a tie)."""
    s = F.sort_array(logits, asc=False)
    return F.element_at(s, 1) - F.element_at(s, 2)
