"""Logits of networks too wide to be written out as expressions.

The matrices go to every task once; tasks multiply them with Arrow batches
of rows. Small networks are faster as generated code (see ``network``).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from ..schema import col

ROWS_AT_ONCE = 256

# Executors need NumPy and PyArrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def forward(layers, x: np.ndarray) -> np.ndarray:
    """Logits of each row of ``x``, worked out in blocks of one size so that equal rows get equal results."""
    out = np.empty((len(x), len(layers[-1][1])))
    for a in range(0, len(x), ROWS_AT_ONCE):
        own = x[a : a + ROWS_AT_ONCE]
        h = np.zeros((ROWS_AT_ONCE, x.shape[1]))
        h[: len(own)] = own
        for k, (w, b) in enumerate(layers):
            h = h @ w.T + b
            if k < len(layers) - 1:
                np.maximum(h, 0.0, out=h)
        out[a : a + len(own)] = h[: len(own)]
    return out


def with_wide_logits(df: DataFrame, inputs: Sequence[str], layers, keep: Sequence[str], name: str = "logits") -> DataFrame:
    """The ``keep`` columns and an ``array<double>`` of logits for every row.

    ``layers`` holds a weight matrix and bias vector per layer; inputs are
    rounded to single precision first. A row with a NULL input gets NULL
    logits; NaN propagates.
    """
    if len(inputs) != layers[0][0].shape[1]:
        raise ValueError(f"the network reads {layers[0][0].shape[1]} features, the table has {len(inputs)}")
    model = df.sparkSession.sparkContext.broadcast(layers)
    classes, names = len(layers[-1][1]), [*keep, name]

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            rows = batch.column(len(keep))
            known = rows.is_valid().to_numpy(zero_copy_only=False)
            x = rows.flatten().to_numpy(zero_copy_only=False).reshape(known.sum(), len(inputs)).astype(np.float64)
            with np.errstate(all="ignore"):
                flat = pa.array(forward(model.value, x).reshape(-1))
            at = pa.array(np.append(0, np.cumsum(known) * classes), pa.int32(), mask=np.append(~known, False))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(at, flat)], names)

    x = F.array(*[col(c).cast("float") for c in inputs])
    rows = df.select(*[col(c) for c in keep], F.when(~F.exists(x, F.isnull), x).alias("__x"))
    schema = StructType([df.schema[c] for c in keep]).add(name, ArrayType(DoubleType()))
    return rows.mapInArrow(score, schema)
