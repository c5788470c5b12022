"""Names and shapes shared by every part of the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four measurements of a specimen, in feature order.
MEASUREMENTS = (
    "sepal_length_cm",
    "sepal_width_cm",
    "petal_length_cm",
    "petal_width_cm",
)
TARGET = "target"
DATA_COLUMNS = MEASUREMENTS + (TARGET,)

# Class names in code order: 0 setosa, 1 versicolor, 2 virginica.
LABEL_NAMES = ("setosa", "versicolor", "virginica")


def layer_shapes(features: int, classes: int) -> tuple[tuple[int, int], ...]:
    """Layer shapes (outputs, inputs) of the classifier for a table: d -> 2d -> 2d -> d -> classes."""
    widths = (features, 2 * features, 2 * features, features, classes)
    return tuple(zip(widths[1:], widths))


# The 4 -> 8 -> 8 -> 4 -> 3 classifier of the specimens.
LAYER_SHAPES = layer_shapes(len(MEASUREMENTS), len(LABEL_NAMES))

# Model served by default and the version scored when none is given.
DEFAULT_MODEL = "flower-mlp"
DEFAULT_VERSION = 6

# Texts that mean "no value" in hand-kept exports.
MISSING_MARKERS = ("NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")


def col(name: str) -> Column:
    """Column reference that tolerates dots, spaces and parentheses in names."""
    return F.col("`" + name.replace("`", "``") + "`")


def parameter_positions(shapes=LAYER_SHAPES) -> list[tuple[int, int, int]]:
    """Every (layer, out_idx, in_idx) of a network; in_idx -1 is the bias."""
    out = []
    for layer, (n_out, n_in) in enumerate(shapes):
        for j in range(n_out):
            for i in range(-1, n_in):
                out.append((layer, j, i))
    return out


PARAMETER_COUNT = len(parameter_positions())
