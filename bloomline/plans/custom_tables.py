"""Classifiers for labelled tables of any width and class count.

The table decides the network: d features and k classes give layers
d -> 2d -> 2d -> d -> k. The layout is registered with each stored version,
and scoring takes it from there.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.network import Network, argmax, with_logits
from ..functions.wide_network import with_wide_logits
from ..operators import models, prepare, scoring
from ..operators import training as tr
from ..operators.sizing import spread
from ..schema import MEASUREMENTS, TARGET, col
from ..session import cut_lineage
from .common import processed_rows, workspace
from .jobs import register_version, save_model, split_heldout

# Networks up to this many parameters are scored by generated code.
INLINE_PARAMETERS = 2000


def score_table(table: DataFrame, features: Sequence[str], weights: DataFrame, model: str, version: int,
                widths: Sequence[int] | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Logits and class of every row of ``table`` under a stored version of any layout.

    ``features`` are the input columns in the order the version was trained
    with; ``keep`` names the columns to carry along (default: all).
    """
    keep = table.columns if keep is None else keep
    layers = models.fetch_layers(weights, model, version, widths)
    if len(features) != layers[0][0].shape[1]:
        raise ValueError(f"version {version} of {model!r} reads {layers[0][0].shape[1]} features, not {len(features)}")
    if sum(w.size + b.size for w, b in layers) > INLINE_PARAMETERS:
        scored = with_wide_logits(spread(table), features, layers, keep)
    else:
        scored = with_logits(table, [col(c) for c in features], [Network.from_matrices(model, version, layers)])
        scored = scored.select(*[col(c) for c in keep], "logits")
    return scoring.add_class(scored)


def train_table(table: DataFrame, target: str, store: str, catalog: str, model: str, version: int = 1,
                heldout: Column | None = None, settings: tr.TrainSettings | None = None) -> tuple[DataFrame, float | None]:
    """Train on a labelled table, store and register the version, reload and score it.

    Every column but ``target`` is a feature; targets are class codes from 0.
    Rows without a target or with a feature that is not finite are left out.
    ``heldout`` tells the rows kept back for scoring (default: by the sum of
    all features, about one in five). Returns the stored parameter rows as
    read back and the held-out accuracy, which the catalog keeps too.
    """
    spark = table.sparkSession
    features = [c for c in table.columns if c != target]
    top = table.agg(F.max(col(target))).first()[0]
    if top is None or not features:
        raise ValueError("the table needs a feature and a row with a target")
    classes = int(top) + 1
    rows = cut_lineage(prepare.training_rows(table, classes, features, target))
    heldout = F.coalesce(prepare.is_heldout(features) if heldout is None else heldout, F.lit(False))
    net = tr.train(rows.where(~heldout), settings or tr.TrainSettings(steps=120), model=model, version=version,
                   features=features, target=target, classes=classes)
    stored = save_model(models.network_rows(spark, net), store)
    widths = [len(features), *(n_out for n_out, _ in net.shapes)]
    scored = score_table(rows.where(heldout), features, stored, model, version, widths, keep=[target])
    accuracy = scoring.accuracy(scored, target=target).first()["accuracy"]
    register_version(spark, catalog, model, version, settings or tr.TrainSettings(steps=120), [str(k) for k in range(classes)],
                     features, accuracy)
    return stored.where((F.col("model") == model) & (F.col("version") == version)), accuracy


def feature_ablation(spark: SparkSession, root: str, settings: tr.TrainSettings | None = None) -> DataFrame:
    """Held-out accuracy of the specimen classifier with all measurements and without each of them.

    All networks train in lock step on the same rows. Columns: left_out
    ('none' for the full network), features, heldout_accuracy and
    accuracy_lost against the full one.
    """
    rows = cut_lineage(prepare.training_rows(processed_rows(spark, root)))
    fit, held = split_heldout(rows)
    left_out = ["none", *MEASUREMENTS]
    inputs = [[m for m in MEASUREMENTS if m != gone] for gone in left_out]
    nets = tr.train_many(fit, [settings or tr.TrainSettings()] * len(inputs), inputs=inputs)
    scored = held
    for k, (own, net) in enumerate(zip(inputs, nets)):
        scored = with_logits(scored, [col(c) for c in own], [net], f"logits{k}", tag=f"__nn{k}_")
    hits = [F.count_if(argmax(F.col(f"logits{k}")) == col(TARGET)) for k in range(len(nets))]
    share = F.transform(F.array(*hits), lambda n: F.try_divide(n.cast("double"), F.count(F.lit(1))))
    names = F.array(*[F.struct(F.lit(gone).alias("left_out"), F.lit(len(own)).alias("features")) for gone, own in zip(left_out, inputs)])
    row = scored.agg(share.alias("share")).select("share", F.posexplode(names).alias("k", "name"))
    own = F.col("share")[F.col("k")]
    return row.select("name.*", own.alias("heldout_accuracy"), (F.col("share")[0] - own).alias("accuracy_lost"))


def train_table_in_workspace(table: DataFrame, target: str, model: str, version: int = 1, heldout: Column | None = None) -> DataFrame:
    """``train_table`` into stores of its own; returns the stored parameter rows."""
    space = workspace(table.sparkSession, "custom")
    stored, _ = train_table(table, target, os.path.join(space, "weights"), os.path.join(space, "catalog"), model, version, heldout)
    return stored
