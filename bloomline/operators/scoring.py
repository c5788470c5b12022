"""Scoring rows with stored networks and measuring the predictions.

Scoring is a narrow projection (no shuffle, no Python): the logits of one
or several versions are computed in the same pass over the rows, and
several versions are turned into rows with one ``explode`` of an array
whose length is the number of versions (bounded by the weights table).
Metrics are partial-then-final aggregations over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.network import (Network, all_finite, argmax, cross_entropy, decode,
                                 top_two_margin, with_logits)
from ..schema import DATA_COLUMNS, LABEL_NAMES, MEASUREMENTS, TARGET, col


def add_logits(df: DataFrame, net: Network, inputs: Sequence[str] = MEASUREMENTS,
               name: str = "logits") -> DataFrame:
    """Append the network's logits (``array<double>``) for every row."""
    return with_logits(df, [col(c) for c in inputs], [net], name)


# Networks whose parameters go into one plan together.
VERSIONS_PER_PASS = 256


def add_class(df: DataFrame, logits: str = "logits", name: str = "class") -> DataFrame:
    """Append the index of the largest logit."""
    return df.withColumn(name, argmax(F.col(logits)))


def add_label(df: DataFrame, class_col: str = "class", name: str = "label",
              labels: Sequence[str] = LABEL_NAMES) -> DataFrame:
    """Append the class name; an index outside the labels fails the job."""
    return df.withColumn(name, decode(F.col(class_col), labels))


def score(df: DataFrame, net: Network, inputs: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Logits and class of every row under one network."""
    return add_class(add_logits(df, net, inputs))


def score_versions(df: DataFrame, nets: Sequence[Network], inputs: Sequence[str] = MEASUREMENTS,
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per (input row, network) with model, version, logits and class.

    Rows are paired with the versions by an ``explode`` of a constant array
    (its length is the number of versions, bounded by the weights table);
    one network expression indexed by the version then scores every pair.
    More than ``VERSIONS_PER_PASS`` networks take several passes.
    """
    if len(nets) > VERSIONS_PER_PASS:
        parts = [score_versions(df, nets[i : i + VERSIONS_PER_PASS], inputs, keep)
                 for i in range(0, len(nets), VERSIONS_PER_PASS)]
        return reduce(DataFrame.unionAll, parts)
    keep = list(df.columns) if keep is None else list(keep)
    carry = keep + [c for c in inputs if c not in keep]
    if not nets:
        return (df.select(*[col(c) for c in keep]).where(F.lit(False))
                .withColumns({"model": F.lit(None).cast("string"),
                              "version": F.lit(None).cast("bigint"),
                              "logits": F.lit(None).cast("array<double>"),
                              "class": F.lit(None).cast("bigint")}))
    versions = F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(n.model).alias("model"),
                 F.lit(int(n.version)).cast("bigint").alias("version"))
        for k, n in enumerate(nets)
    ])
    pairs = df.select(*[col(c) for c in carry], F.explode(versions).alias("__v"))
    pairs = pairs.select(*[col(c) for c in carry], "__v.k", "__v.model", "__v.version")
    # A single network's parameters go into the compiled code, which takes a tenth of the time of looking them up.
    scored = with_logits(pairs, [col(c) for c in inputs], nets, "logits", index=F.col("k") if len(nets) > 1 else None)
    return scored.select(*[col(c) for c in keep], "model", "version", "logits").withColumn(
        "class", argmax(F.col("logits")))


def accuracy(scored: DataFrame, by: Sequence[str] = (), target: str = TARGET,
             class_col: str = "class") -> DataFrame:
    """correct, total and accuracy (NULL when total is 0); a NULL class is wrong."""
    agg = [F.count_if(F.col(class_col) == col(target)).cast("bigint").alias("correct"),
           F.count(F.lit(1)).cast("bigint").alias("total")]
    grouped = scored.groupBy(*by).agg(*agg) if by else scored.agg(*agg)
    return grouped.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total")))


def loss(scored: DataFrame, by: Sequence[str] = (), target: str = TARGET,
         n_classes: int = 3) -> DataFrame:
    """Mean cross-entropy over rows with a target in range and finite logits."""
    usable = scored.where(col(target).between(0, n_classes - 1) & all_finite(F.col("logits")))
    per_row = usable.withColumn("__loss", cross_entropy(F.col("logits"), col(target)))
    agg = [F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("__loss").alias("loss")]
    return per_row.groupBy(*by).agg(*agg) if by else per_row.agg(*agg)


def confusion(scored: DataFrame, by: Sequence[str] = (), target: str = TARGET) -> DataFrame:
    """Row counts by (target, class)."""
    return scored.groupBy(*by, col(target).alias("target"), "class").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def per_class_metrics(scored: DataFrame, by: Sequence[str] = (), labels: Sequence[str] = LABEL_NAMES,
                      target: str = TARGET) -> DataFrame:
    """Precision, recall and F1 of every class, in one aggregation pass."""
    aggs = []
    for k in range(len(labels)):
        aggs += [F.count_if((F.col("class") == k) & (col(target) == k)).alias(f"tp{k}"),
                 F.count_if(F.col("class") == k).alias(f"pred{k}"),
                 F.count_if(col(target) == k).alias(f"true{k}")]
    counts = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("label"),
                 F.try_divide(F.col(f"tp{k}").cast("double"), F.col(f"pred{k}")).alias("precision"),
                 F.try_divide(F.col(f"tp{k}").cast("double"), F.col(f"true{k}")).alias("recall"))
        for k, name in enumerate(labels)
    ])
    out = counts.select(*by, F.explode(rows).alias("__m")).select(*by, "__m.*")
    p, r = F.col("precision"), F.col("recall")
    f1 = (F.when(p.isNull() | r.isNull(), F.lit(None).cast("double"))
          .when((p + r) == 0, F.lit(0.0))
          .otherwise(2 * p * r / (p + r)))
    return out.withColumn("f1", f1)


def low_margin(scored: DataFrame, eps: float = 0.001) -> DataFrame:
    """Rows with finite logits whose top two logits differ by less than ``eps``."""
    finite = scored.where(all_finite(F.col("logits")))
    return finite.withColumn("margin", top_two_margin(F.col("logits"))).where(F.col("margin") < eps)


def misclassified(scored: DataFrame, columns: Sequence[str] = DATA_COLUMNS,
                  target: str = TARGET) -> DataFrame:
    """Distinct wrongly classified rows with how often each occurs."""
    wrong = scored.where(F.col("class").isNull() | (F.col("class") != col(target)))
    return wrong.groupBy(*[col(c) for c in columns], "class").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"))


def version_metrics(scored: DataFrame, by: Sequence[str] = ("model", "version"), target: str = TARGET,
                    n_classes: int = 3) -> DataFrame:
    """correct, total, accuracy and mean loss per group in one aggregation pass.

    The loss is spelled out over the ``n_classes`` logits: plain arithmetic is
    compiled, functions over arrays run once per element and row.
    """
    logits = [F.get("logits", F.lit(k)) for k in range(n_classes)]
    top = F.greatest(*logits)
    loss = top + F.log(reduce(Column.__add__, [F.exp(x - top) for x in logits])) - F.get("logits", col(target).cast("int"))
    usable = reduce(Column.__and__, [F.abs(x) < float("inf") for x in logits], col(target).between(0, n_classes - 1))
    return scored.groupBy(*by).agg(
        F.count_if(F.col("class") == col(target)).cast("bigint").alias("correct"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.avg(F.when(usable, loss)).alias("loss"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total")))
