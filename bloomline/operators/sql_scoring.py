"""A table function that scores rows from SQL, with steps that can be replaced.

    SELECT * FROM classify(TABLE(SELECT request_id, instance_idx, features FROM parsed))

Each Arrow batch passes three steps: ``parse`` reads the inputs of a row,
``score`` turns them into logits and ``label`` names the class. A team that
serves its own kind of request, or another model, replaces one step and keeps
the others. Rows are scored where they lie; nothing is shuffled.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udtf
from pyspark.sql.types import StructType

from ..functions.network import Network
from ..functions.wide_network import forward
from ..schema import LABEL_NAMES

# Executors need NumPy and PyArrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_features(batch: pa.RecordBatch) -> list[Sequence[float] | None]:
    """The numbers in each row's ``features`` list; None where it or one of its numbers is missing."""
    rows = batch.column("features").to_pylist()
    return [None if row is None or None in row else row for row in rows]


def register_scorer(spark: SparkSession, name: str, net: Network, keep: str, labels: Sequence[str] = LABEL_NAMES,
                    parse: Callable = read_features, score: Callable | None = None, label: Callable | None = None) -> None:
    """Make ``name`` callable from SQL on any table; it returns the columns ``keep`` and ``label``.

    ``keep`` lists columns of the table with their types, as in
    ``"request_id bigint, instance_idx int"``.

    * parse(Arrow batch) -> one list of inputs per row, or None for a row that has none; its label is NULL
    * score(matrix of inputs in single precision) -> matrix of logits; by default ``net``
    * label(matrix of logits) -> one text per row; by default the name of the largest, the first of equal ones
    """
    layers, names = net.matrices(), np.array(labels, dtype=object)
    score = score or (lambda x: forward(layers, x))
    label = label or (lambda logits: names[logits.argmax(axis=1)])
    kept = StructType.fromDDL(keep).names

    class Scorer:
        def eval(self, batch: pa.RecordBatch):
            inputs = parse(batch)
            known = [k for k, row in enumerate(inputs) if row is not None]
            out = np.full(len(inputs), None, dtype=object)
            if known:
                x = np.array([inputs[k] for k in known], dtype=np.float32).astype(np.float64)
                with np.errstate(all="ignore"):
                    out[known] = label(score(x))
            yield pa.table([*[batch.column(c) for c in kept], pa.array(out, pa.string())], names=[*kept, "label"])

    spark.udtf.register(name, arrow_udtf(Scorer, returnType=f"{keep}, label string"))
