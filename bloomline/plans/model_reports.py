"""Reports that score the processed rows with stored model versions.

Each function takes a session and the folder holding the tables and
returns a DataFrame; nothing is collected except model parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models, scoring
from ..operators.sizing import spread
from ..schema import DATA_COLUMNS, DEFAULT_MODEL, DEFAULT_VERSION, LABEL_NAMES
from ..tables import read_table
from .common import processed_rows, weights


def load_model(spark: SparkSession, root: str) -> DataFrame:
    """Parameters of every loadable stored version."""
    return models.loadable_weights(weights(spark, root))


def model_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Completeness, conflicts and bad values of every stored or registered version."""
    return models.integrity(weights(spark, root), read_table(spark, root, "model_catalog"))


def weight_change_by_layer(spark: SparkSession, root: str) -> DataFrame:
    """Per-layer L2 change between consecutive loadable versions of each model."""
    return models.layer_change(weights(spark, root))


def serving_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Serving interval of every promotion row."""
    return models.serving_intervals(read_table(spark, root, "model_promotions"))


def mlp_forward(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                version: int = DEFAULT_VERSION) -> DataFrame:
    """Logits of one version for every processed row."""
    net = models.fetch_network(weights(spark, root), model, version)
    return scoring.add_logits(processed_rows(spark, root), net)


def argmax_class(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                 version: int = DEFAULT_VERSION) -> DataFrame:
    """Predicted class of every processed row."""
    return scoring.add_class(mlp_forward(spark, root, model, version)).drop("logits")


def decode_labels(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                  version: int = DEFAULT_VERSION) -> DataFrame:
    """Predicted species name of every processed row."""
    return scoring.add_label(argmax_class(spark, root, model, version)).drop("class")


def accuracy(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
             version: int = DEFAULT_VERSION) -> DataFrame:
    """Correct and total predictions per true class."""
    scored = argmax_class(spark, root, model, version)
    return scoring.accuracy(scored, by=["target"])


def cross_entropy_loss(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                       version: int = DEFAULT_VERSION) -> DataFrame:
    """Mean cross-entropy of one version on the processed rows."""
    scored = mlp_forward(spark, root, model, version)
    return scoring.loss(scored).select(F.lit(model).alias("model"),
                                       F.lit(int(version)).cast("bigint").alias("version"), "rows", "loss")


def validation_job(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                   version: int = DEFAULT_VERSION) -> DataFrame:
    """Overall accuracy of one loadable version on the processed rows."""
    scored = argmax_class(spark, root, model, version)
    return scoring.accuracy(scored).select(
        F.lit(model).alias("model"), F.lit(int(version)).cast("bigint").alias("version"),
        "correct", "total", "accuracy")


def _all_versions(spark: SparkSession, root: str) -> DataFrame:
    nets = models.fetch_networks(weights(spark, root))
    return scoring.score_versions(spread(processed_rows(spark, root)), nets, keep=list(DATA_COLUMNS))


def accuracy_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of every loadable version, in one pass over the rows (NULL when there are none)."""
    found = scoring.accuracy(_all_versions(spark, root), by=["model", "version"])
    every = models.loadable_versions(weights(spark, root))
    return every.join(found, ["model", "version"], "left").fillna(0, ["correct", "total"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows by (target, class) for every loadable version."""
    return scoring.confusion(_all_versions(spark, root), by=["model", "version"]).select(
        "model", "version", "target", "class", "rows")


def class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 per class for every loadable version."""
    found = scoring.per_class_metrics(_all_versions(spark, root), by=["model", "version"])
    labels = F.explode(F.array(*[F.lit(x) for x in LABEL_NAMES])).alias("label")
    every = models.loadable_versions(weights(spark, root)).select("model", "version", labels)
    return every.join(found, ["model", "version", "label"], "left")


def low_margin_predictions(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                           version: int = DEFAULT_VERSION, eps: float = 0.001) -> DataFrame:
    """Processed rows whose top two logits are within ``eps``."""
    scored = scoring.add_class(mlp_forward(spark, root, model, version))
    return scoring.low_margin(scored, eps).select(*DATA_COLUMNS, "class", "margin")


def misclassified_rows(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                       version: int = DEFAULT_VERSION) -> DataFrame:
    """Distinct processed rows the version gets wrong, with their copies."""
    return scoring.misclassified(argmax_class(spark, root, model, version))


# Expected-result SQL (DuckDB dialect) for the model-table reports.

SERVING_INTERVALS_SQL = """
SELECT model, version, action, promoted_at AS valid_from,
       lead(promoted_at) OVER (PARTITION BY model ORDER BY promoted_at) AS valid_to
FROM model_promotions
"""

_SHAPE_SQL = """
(layer = 0 AND out_idx BETWEEN 0 AND 7 AND in_idx BETWEEN -1 AND 3)
 OR (layer = 1 AND out_idx BETWEEN 0 AND 7 AND in_idx BETWEEN -1 AND 7)
 OR (layer = 2 AND out_idx BETWEEN 0 AND 3 AND in_idx BETWEEN -1 AND 7)
 OR (layer = 3 AND out_idx BETWEEN 0 AND 2 AND in_idx BETWEEN -1 AND 3)
"""

MODEL_INTEGRITY_CHECK_SQL = f"""
WITH w AS (SELECT *, coalesce({_SHAPE_SQL}, false) AS ok FROM model_weights),
pos AS (SELECT model, version, count(*) AS positions,
               count(*) FILTER (WHERE nv > 1) AS conflicting
        FROM (SELECT model, version, layer, out_idx, in_idx, count(DISTINCT value) AS nv
              FROM w WHERE ok GROUP BY ALL) GROUP BY ALL),
tot AS (SELECT model, version, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS extra_rows,
               count(*) FILTER (WHERE isnan(value) OR isinf(value)) AS non_finite
        FROM w GROUP BY ALL),
dis AS (SELECT model, version, count(*) AS distinct_rows FROM (SELECT DISTINCT * EXCLUDE (ok) FROM w) GROUP BY ALL),
st AS (SELECT tot.model, tot.version, coalesce(positions, 0) AS positions, extra_rows,
              coalesce(conflicting, 0) AS conflicting, rows - distinct_rows AS repeated_rows, non_finite
       FROM tot JOIN dis USING (model, version) LEFT JOIN pos USING (model, version)),
cat AS (SELECT DISTINCT model, version FROM model_catalog)
SELECT coalesce(st.model, cat.model) AS model, coalesce(st.version, cat.version) AS version,
       st.model IS NOT NULL AS in_weights, cat.model IS NOT NULL AS in_catalog,
       coalesce(positions, 0)::INTEGER AS positions, coalesce(extra_rows, 0)::BIGINT AS extra_rows,
       coalesce(conflicting, 0)::INTEGER AS conflicting, coalesce(repeated_rows, 0)::BIGINT AS repeated_rows,
       coalesce(non_finite, 0)::BIGINT AS non_finite,
       coalesce(st.model IS NOT NULL AND positions = 163 AND extra_rows = 0 AND conflicting = 0
                AND non_finite = 0, false) AS loadable
FROM st FULL OUTER JOIN cat ON st.model = cat.model AND st.version = cat.version
"""

LOAD_MODEL_SQL = f"""
WITH chk AS ({MODEL_INTEGRITY_CHECK_SQL})
SELECT DISTINCT w.model, w.version, w.layer, w.out_idx, w.in_idx, w.value
FROM model_weights w JOIN chk ON w.model = chk.model AND w.version = chk.version
WHERE chk.loadable
"""


def version_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored or registered version: whether it can be used, how
    well it scores the processed rows, and its serving history.

    Columns: model, version, loadable, correct, total, accuracy, loss,
    promotions, first_promoted, last_promoted, serving (in service now).
    Scoring covers every loadable version in one pass over the rows.
    """
    w = weights(spark, root)
    promotions = read_table(spark, root, "model_promotions")
    health = models.integrity(w, read_table(spark, root, "model_catalog")).select("model", "version", "loadable")
    metrics = scoring.version_metrics(_all_versions(spark, root))
    history = promotions.groupBy("model", "version").agg(
        F.count(F.lit(1)).cast("bigint").alias("promotions"),
        F.min("promoted_at").alias("first_promoted"), F.max("promoted_at").alias("last_promoted"))
    current = models.current_versions(promotions).withColumn("serving", F.lit(True))
    return (health.join(metrics, ["model", "version"], "left")
            .join(history, ["model", "version"], "left")
            .join(current, ["model", "version"], "left")
            .select("model", "version", "loadable", "correct", "total", "accuracy", "loss",
                    F.coalesce("promotions", F.lit(0)).cast("bigint").alias("promotions"),
                    "first_promoted", "last_promoted",
                    F.coalesce("serving", F.lit(False)).alias("serving")))

WEIGHT_CHANGE_BY_LAYER_SQL = f"""
WITH lw AS ({LOAD_MODEL_SQL}),
v AS (SELECT model, version, lag(version) OVER (PARTITION BY model ORDER BY version) AS previous_version
      FROM (SELECT DISTINCT model, version FROM lw))
SELECT v.model, v.version, n.layer, v.previous_version, sqrt(sum((n.value - o.value) ^ 2)) AS l2
FROM v JOIN lw n ON n.model = v.model AND n.version = v.version
JOIN lw o ON o.model = v.model AND o.version = v.previous_version
 AND o.layer = n.layer AND o.out_idx = n.out_idx AND o.in_idx = n.in_idx
GROUP BY v.model, v.version, n.layer, v.previous_version
"""

SAVE_MODEL_SQL = """
SELECT DISTINCT 'saved-copy' AS model, CASE version WHEN 6 THEN 1 ELSE 2 END::BIGINT AS version,
       layer, out_idx, in_idx, value
FROM model_weights WHERE model = 'flower-mlp' AND version IN (6, 3)
"""
