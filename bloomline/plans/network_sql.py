"""Expected-result SQL (DuckDB dialect) for scoring the processed rows with stored versions.

The SQL is written out once from the network shape: loadable versions
are found from the weights table, their parameters pivoted to one row
per version, and each layer is one SELECT of multiply-adds in the same
term order as the Spark expressions (inputs rounded to float32 first).
"""

from __future__ import annotations

from ..schema import LAYER_SHAPES
from .model_reports import MODEL_INTEGRITY_CHECK_SQL
from .table_reports import PROCESSED_ROWS_SQL


def _p(layer: int, j: int, i: int) -> str:
    return f"w_{layer}_{j}_{'b' if i < 0 else i}"


def _network_ctes(rows_sql: str, weights_join: str, version_filter: str, tag: str = "") -> list[str]:
    """CTEs scoring ``rows_sql`` (columns f0..f3 plus any others) into ``{tag}scored``.

    ``weights_join`` pairs rows with pivoted parameters ``wp`` (one row per
    loadable version); the forward pass keeps every input column and adds
    l0..l2 and class.
    """
    pivot = ", ".join(
        f"max(value) FILTER (WHERE layer = {l} AND out_idx = {j} AND in_idx = {i}) AS {_p(l, j, i)}"
        for l, (n_out, n_in) in enumerate(LAYER_SHAPES) for j in range(n_out) for i in range(-1, n_in))
    x = ", ".join(f"CAST(CAST(f{k} AS FLOAT) AS DOUBLE) AS a0_{k}" for k in range(4))
    ctes = [
        f"{tag}wts AS (SELECT DISTINCT w.model AS wmodel, w.version AS wversion, w.layer, w.out_idx, w.in_idx, "
        f"w.value FROM model_weights w JOIN chk ON w.model = chk.model AND w.version = chk.version "
        f"WHERE chk.loadable AND ({version_filter}))",
        f"{tag}wp AS (SELECT wmodel, wversion, {pivot} FROM {tag}wts GROUP BY wmodel, wversion)",
        f"{tag}s0 AS (SELECT p.*, wp.*, {x} FROM ({rows_sql}) p JOIN {tag}wp wp ON {weights_join})",
    ]
    for l, (n_out, n_in) in enumerate(LAYER_SHAPES):
        outs = []
        for j in range(n_out):
            terms = " + ".join(f"a{l}_{i} * {_p(l, j, i)}" for i in range(n_in))
            expr = f"{terms} + {_p(l, j, -1)}"
            last = l == len(LAYER_SHAPES) - 1
            outs.append(f"{expr} AS z{l}_{j}" if last else f"greatest({expr}, 0.0) AS a{l + 1}_{j}")
        ctes.append(f"{tag}s{l + 1} AS (SELECT *, {', '.join(outs)} FROM {tag}s{l})")
    n = len(LAYER_SHAPES)
    ctes.append(
        f"{tag}scored AS (SELECT *, z3_0 AS l0, z3_1 AS l1, z3_2 AS l2, "
        f"CASE WHEN z3_0 >= z3_1 AND z3_0 >= z3_2 THEN 0 WHEN z3_1 >= z3_2 THEN 1 ELSE 2 END::BIGINT AS class "
        f"FROM {tag}s{n})")
    return ctes


_PROCESSED_FEATURES = ("SELECT *, sepal_length_cm AS f0, sepal_width_cm AS f1, petal_length_cm AS f2, "
                       f"petal_width_cm AS f3 FROM ({PROCESSED_ROWS_SQL})")


def _scored_sql(version_filter: str) -> str:
    ctes = [f"chk AS ({MODEL_INTEGRITY_CHECK_SQL})"]
    ctes += _network_ctes(_PROCESSED_FEATURES, "TRUE", version_filter)
    ctes.append("scored2 AS (SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target, "
                "wmodel AS model, wversion AS version, l0, l1, l2, class FROM scored)")
    return "WITH " + ",\n".join(ctes) + "\n"


_ONE = "w.model = 'flower-mlp' AND w.version = 6"
_ALL = "TRUE"

VALIDATION_JOB_SQL = _scored_sql(_ONE) + """
SELECT 'flower-mlp' AS model, 6::BIGINT AS version, count(*) FILTER (WHERE class = target)::BIGINT AS correct,
       count(*)::BIGINT AS total, count(*) FILTER (WHERE class = target) / count(*) AS accuracy FROM scored2
"""

ACCURACY_SQL = _scored_sql(_ONE) + """
SELECT target, count(*) FILTER (WHERE class = target)::BIGINT AS correct, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE class = target) / count(*) AS accuracy FROM scored2 GROUP BY target
"""

ARGMAX_CLASS_SQL = _scored_sql(_ONE) + """
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target, class FROM scored2
"""

DECODE_LABELS_SQL = _scored_sql(_ONE) + """
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target,
       ['setosa', 'versicolor', 'virginica'][class + 1] AS label FROM scored2
"""

CROSS_ENTROPY_LOSS_SQL = _scored_sql(_ONE) + """
, used AS (SELECT *, greatest(l0, l1, l2) AS m FROM scored2
           WHERE target BETWEEN 0 AND 2 AND isfinite(l0) AND isfinite(l1) AND isfinite(l2))
SELECT 'flower-mlp' AS model, 6::BIGINT AS version, count(*)::BIGINT AS rows,
       avg(m + ln(exp(l0 - m) + exp(l1 - m) + exp(l2 - m))
           - CASE target WHEN 0 THEN l0 WHEN 1 THEN l1 ELSE l2 END) AS loss FROM used
"""

MISCLASSIFIED_ROWS_SQL = _scored_sql(_ONE) + """
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target, class, count(*)::BIGINT AS copies
FROM scored2 WHERE class IS NULL OR class <> target GROUP BY ALL
"""

ACCURACY_BY_VERSION_SQL = _scored_sql(_ALL) + """
SELECT model, version, count(*) FILTER (WHERE class = target)::BIGINT AS correct, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE class = target) / count(*) AS accuracy FROM scored2 GROUP BY model, version
"""

CONFUSION_MATRIX_SQL = _scored_sql(_ALL) + """
SELECT model, version, target, class, count(*)::BIGINT AS rows FROM scored2 GROUP BY ALL
"""

CLASS_METRICS_SQL = _scored_sql(_ALL) + """
, k AS (SELECT * FROM (VALUES (0, 'setosa'), (1, 'versicolor'), (2, 'virginica')) t(k, label)),
c AS (SELECT s.model, s.version, k.k, k.label,
             count(*) FILTER (WHERE s.class = k.k AND s.target = k.k) AS tp,
             count(*) FILTER (WHERE s.class = k.k) AS pred,
             count(*) FILTER (WHERE s.target = k.k) AS act
      FROM scored2 s CROSS JOIN k GROUP BY ALL),
r AS (SELECT model, version, label,
             CASE WHEN pred = 0 THEN NULL ELSE tp / pred END AS precision,
             CASE WHEN act = 0 THEN NULL ELSE tp / act END AS recall FROM c)
SELECT model, version, label, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r
"""


# Valid request instances with the version serving their model at received_at.
def _served_instances_sql() -> tuple[str, str]:
    from .request_reports import _REQUEST_CHECKS_SQL

    checks = _REQUEST_CHECKS_SQL.strip()[len("WITH "):]
    return checks, f"""
, iv AS (SELECT model, version, promoted_at AS valid_from,
                lead(promoted_at) OVER (PARTITION BY model ORDER BY promoted_at) AS valid_to FROM model_promotions),
inst AS (
  SELECT q.request_id, q.received_at, q.model, iv.version, u.x,
         json_extract(u.x, '$[0]')::DOUBLE AS f0, json_extract(u.x, '$[1]')::DOUBLE AS f1,
         json_extract(u.x, '$[2]')::DOUBLE AS f2, json_extract(u.x, '$[3]')::DOUBLE AS f3
  FROM r3 q JOIN r4 e ON q.request_id = e.request_id
  JOIN iv ON q.model = iv.model AND q.received_at >= iv.valid_from
         AND (iv.valid_to IS NULL OR q.received_at < iv.valid_to)
  CROSS JOIN unnest(q.items) AS u(x)
  WHERE e.error IS NULL)"""


def _prediction_mix_sql() -> str:
    checks, served = _served_instances_sql()
    net = ",\n".join(_network_ctes("SELECT * FROM inst", "p.model = wp.wmodel AND p.version = wp.wversion", "TRUE"))
    return f"""WITH {checks}
{served},
chk AS ({MODEL_INTEGRITY_CHECK_SQL}),
{net}
SELECT CAST(date_trunc('day', received_at AT TIME ZONE 'UTC') AS DATE) AS day, model,
       ['setosa', 'versicolor', 'virginica'][class + 1] AS label, count(*)::BIGINT AS instances
FROM scored GROUP BY ALL
"""


PREDICTION_MIX_DAILY_SQL = _prediction_mix_sql()


def _agreement_sql(first_rows: str, first_join: str, second_join: str, second_filter: str,
                   extra: str = "") -> str:
    checks, served = _served_instances_sql()
    a = ",\n".join(_network_ctes(first_rows, first_join, "TRUE"))
    b = ",\n".join(_network_ctes(
        "SELECT received_at, class AS class_a, f0, f1, f2, f3, second_model, second_version FROM scored",
        second_join, second_filter, tag="b_"))
    return f"""WITH {checks}
{served}{extra},
chk AS ({MODEL_INTEGRITY_CHECK_SQL}),
{a},
{b}
SELECT CAST(date_trunc('day', received_at AT TIME ZONE 'UTC') AS DATE) AS day, count(*)::BIGINT AS instances,
       count(*) FILTER (WHERE class_a = class)::BIGINT AS agree,
       count(*) FILTER (WHERE class_a = class) / count(*) AS agreement
FROM b_scored GROUP BY 1
"""


SHADOW_COMPARE_SQL = _agreement_sql(
    "SELECT *, 'flower-mlp' AS second_model, 8 AS second_version FROM inst WHERE model = 'flower-mlp'",
    "p.model = wp.wmodel AND p.version = wp.wversion",
    "p.second_model = wp.wmodel AND p.second_version = wp.wversion",
    "w.model = 'flower-mlp' AND w.version = 8")

CANARY_AGREEMENT_DAILY_SQL = _agreement_sql(
    "SELECT c.*, c.version_a AS version, 'flower-mlp' AS model_a, 'flower-mlp-canary' AS second_model, "
    "c.version_b AS second_version FROM canary c",
    "p.model_a = wp.wmodel AND p.version = wp.wversion",
    "p.second_model = wp.wmodel AND p.second_version = wp.wversion",
    "TRUE",
    extra="""
, canary AS (
  SELECT q.request_id, q.received_at, a.version AS version_a, b.version AS version_b,
         json_extract(u.x, '$[0]')::DOUBLE AS f0, json_extract(u.x, '$[1]')::DOUBLE AS f1,
         json_extract(u.x, '$[2]')::DOUBLE AS f2, json_extract(u.x, '$[3]')::DOUBLE AS f3
  FROM r3 q JOIN r4 e ON q.request_id = e.request_id
  JOIN iv a ON a.model = 'flower-mlp' AND q.received_at >= a.valid_from
           AND (a.valid_to IS NULL OR q.received_at < a.valid_to)
  JOIN iv b ON b.model = 'flower-mlp-canary' AND q.received_at >= b.valid_from
           AND (b.valid_to IS NULL OR q.received_at < b.valid_to)
  CROSS JOIN unnest(q.items) AS u(x)
  WHERE e.error IS NULL AND q.model IN ('flower-mlp', 'flower-mlp-canary'))""")


def _instances_with_index_sql() -> str:
    """Valid instances (with their 0-based index) and error rows of every request."""
    from .request_reports import _REQUEST_CHECKS_SQL

    return _REQUEST_CHECKS_SQL.strip()[len("WITH "):] + """
, inst_all AS (
  SELECT q.request_id, q.received_at, (u.i - 1)::INTEGER AS instance_idx,
         json_extract(q.items[u.i], '$[0]')::DOUBLE AS f0, json_extract(q.items[u.i], '$[1]')::DOUBLE AS f1,
         json_extract(q.items[u.i], '$[2]')::DOUBLE AS f2, json_extract(q.items[u.i], '$[3]')::DOUBLE AS f3
  FROM r3 q JOIN r4 e ON q.request_id = e.request_id
  CROSS JOIN generate_series(1, len(q.items)) AS u(i)
  WHERE e.error IS NULL)"""


SCORE_STREAM_SQL = "WITH " + _instances_with_index_sql() + ",\n" + f"chk AS ({MODEL_INTEGRITY_CHECK_SQL}),\n" + \
    ",\n".join(_network_ctes("SELECT * FROM inst_all", "TRUE", "w.model = 'flower-mlp' AND w.version = 6")) + """
SELECT request_id, instance_idx, ['setosa', 'versicolor', 'virginica'][class + 1] AS label,
       CAST(NULL AS VARCHAR) AS error FROM scored
UNION ALL
SELECT request_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), error FROM r4 WHERE error IS NOT NULL
"""

PREDICTION_MIX_STREAM_SQL = PREDICTION_MIX_DAILY_SQL.replace(
    "SELECT CAST(date_trunc('day', received_at AT TIME ZONE 'UTC') AS DATE) AS day, model,",
    "SELECT date_trunc('hour', received_at) AS window_start, model,")

FEATURE_DRIFT_MONTHLY_SQL = "WITH " + _instances_with_index_sql() + f"""
, tr AS (SELECT * FROM ({PROCESSED_ROWS_SQL}) WHERE target BETWEEN 0 AND 2
         AND isfinite(sepal_length_cm) AND isfinite(sepal_width_cm)
         AND isfinite(petal_length_cm) AND isfinite(petal_width_cm)),
ref AS (SELECT * FROM (
  SELECT 'sepal_length_cm' AS feature, avg(sepal_length_cm) AS ref_mean, stddev_pop(sepal_length_cm) AS ref_std FROM tr
  UNION ALL SELECT 'sepal_width_cm', avg(sepal_width_cm), stddev_pop(sepal_width_cm) FROM tr
  UNION ALL SELECT 'petal_length_cm', avg(petal_length_cm), stddev_pop(petal_length_cm) FROM tr
  UNION ALL SELECT 'petal_width_cm', avg(petal_width_cm), stddev_pop(petal_width_cm) FROM tr)),
served AS (
  SELECT received_at, 'sepal_length_cm' AS feature, CAST(CAST(f0 AS FLOAT) AS DOUBLE) AS value FROM inst_all
  UNION ALL SELECT received_at, 'sepal_width_cm', CAST(CAST(f1 AS FLOAT) AS DOUBLE) FROM inst_all
  UNION ALL SELECT received_at, 'petal_length_cm', CAST(CAST(f2 AS FLOAT) AS DOUBLE) FROM inst_all
  UNION ALL SELECT received_at, 'petal_width_cm', CAST(CAST(f3 AS FLOAT) AS DOUBLE) FROM inst_all),
m AS (SELECT CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month, feature,
             count(*)::BIGINT AS instances, avg(value) AS mean, stddev_pop(value) AS stddev
      FROM served GROUP BY ALL)
SELECT month, m.feature, instances, mean, stddev, (mean - ref_mean) / ref_std AS shift,
       abs((mean - ref_mean) / ref_std) > 0.25 AS drifted
FROM m JOIN ref ON m.feature = ref.feature
"""

LOW_MARGIN_PREDICTIONS_SQL = _scored_sql(_ONE) + """
, t AS (SELECT *, list_sort([l0, l1, l2], 'DESC') AS s FROM scored2
        WHERE isfinite(l0) AND isfinite(l1) AND isfinite(l2))
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target, class, s[1] - s[2] AS margin
FROM t WHERE s[1] - s[2] < 0.001
"""

RECORD_MODEL_METRICS_SQL = _scored_sql(_ONE) + """
, m AS (SELECT *, greatest(l0, l1, l2) AS mx FROM scored2)
SELECT 'flower-mlp' AS model, 6::BIGINT AS version, count(*) FILTER (WHERE class = target)::BIGINT AS correct,
       count(*)::BIGINT AS total, count(*) FILTER (WHERE class = target) / count(*) AS accuracy,
       avg(CASE WHEN target BETWEEN 0 AND 2 AND isfinite(l0) AND isfinite(l1) AND isfinite(l2)
                THEN mx + ln(exp(l0 - mx) + exp(l1 - mx) + exp(l2 - mx))
                     - CASE target WHEN 0 THEN l0 WHEN 1 THEN l1 ELSE l2 END END) AS loss
FROM m
"""

VALIDATION_GATE_SQL = _scored_sql("w.model = 'flower-mlp'") + """
, acc AS (SELECT model, version, count(*) FILTER (WHERE class = target) / count(*) AS accuracy
          FROM scored2 GROUP BY ALL),
cur AS (SELECT version FROM model_promotions WHERE model = 'flower-mlp' ORDER BY promoted_at DESC LIMIT 1),
c AS (SELECT (SELECT accuracy FROM acc WHERE version = 8) AS accuracy,
             (SELECT a.version FROM acc a JOIN cur USING (version)) AS current_version,
             (SELECT a.accuracy FROM acc a JOIN cur USING (version)) AS current_accuracy)
SELECT 'flower-mlp' AS model, 8::BIGINT AS version, accuracy, current_version, current_accuracy,
       CASE WHEN accuracy IS NULL OR accuracy < 0.90 OR coalesce(current_accuracy - accuracy > 0.01, false)
            THEN 'alert' ELSE 'valid' END AS status
FROM c
"""

PROMOTE_MODEL_SQL = _scored_sql(_ALL) + """
, acc AS (SELECT model, version, count(*) FILTER (WHERE class = target) / count(*) AS accuracy
          FROM scored2 GROUP BY ALL),
cur AS (SELECT model, version FROM (
          SELECT *, row_number() OVER (PARTITION BY model ORDER BY promoted_at DESC) AS r FROM model_promotions)
        WHERE r = 1),
cur_acc AS (SELECT cur.model, cur.version, acc.accuracy FROM cur LEFT JOIN acc USING (model, version)),
cand AS (SELECT a.model, a.version, a.accuracy, c.accuracy AS current_accuracy
         FROM acc a JOIN cur_acc c ON a.model = c.model AND a.version > c.version),
ok AS (SELECT model, max(version) AS best FROM cand
       WHERE accuracy >= 0.90 AND NOT coalesce(current_accuracy - accuracy > 0.01, false) GROUP BY model)
SELECT cur.model, coalesce(ok.best, cur.version)::BIGINT AS version,
       (ok.best IS NOT NULL AND ok.best <> cur.version) AS promoted
FROM cur LEFT JOIN ok USING (model)
"""

FEATURE_PSI_MONTHLY_SQL = FEATURE_DRIFT_MONTHLY_SQL[:FEATURE_DRIFT_MONTHLY_SQL.index("m AS (SELECT CAST(")] + """
refv AS (SELECT 'sepal_length_cm' AS feature, sepal_length_cm AS value FROM tr
         UNION ALL SELECT 'sepal_width_cm', sepal_width_cm FROM tr
         UNION ALL SELECT 'petal_length_cm', petal_length_cm FROM tr
         UNION ALL SELECT 'petal_width_cm', petal_width_cm FROM tr),
hist AS (SELECT feature, value, count(*) AS n FROM refv GROUP BY ALL),
cum AS (SELECT feature, value, sum(n) OVER (PARTITION BY feature ORDER BY value) AS c,
               sum(n) OVER (PARTITION BY feature) AS total FROM hist),
edges AS (SELECT feature, list_distinct(list_sort([
            min(value) FILTER (WHERE c * 10 >= total * 1), min(value) FILTER (WHERE c * 10 >= total * 2),
            min(value) FILTER (WHERE c * 10 >= total * 3), min(value) FILTER (WHERE c * 10 >= total * 4),
            min(value) FILTER (WHERE c * 10 >= total * 5), min(value) FILTER (WHERE c * 10 >= total * 6),
            min(value) FILTER (WHERE c * 10 >= total * 7), min(value) FILTER (WHERE c * 10 >= total * 8),
            min(value) FILTER (WHERE c * 10 >= total * 9)])) AS e
          FROM cum GROUP BY feature),
rb AS (SELECT r.feature, len(list_filter(e, lambda q: q < r.value)) AS bin, count(*) AS ref_n
       FROM refv r JOIN edges USING (feature) GROUP BY ALL),
rt AS (SELECT feature, sum(ref_n) AS ref_total FROM rb GROUP BY ALL),
mb AS (SELECT CAST(date_trunc('month', s.received_at AT TIME ZONE 'UTC') AS DATE) AS month, s.feature,
              len(list_filter(e, lambda q: q < s.value)) AS bin, count(*) AS n
       FROM served s JOIN edges USING (feature) GROUP BY ALL),
mt AS (SELECT month, feature, sum(n) AS instances FROM mb GROUP BY ALL),
grid AS (SELECT mt.month, mt.feature, mt.instances, b.bin
         FROM mt JOIN edges USING (feature) CROSS JOIN LATERAL (SELECT unnest(range(0, len(edges.e) + 1)) AS bin) b),
full_ AS (SELECT g.month, g.feature, g.instances,
                 greatest(coalesce(mb.n, 0) / g.instances, 0.0001) AS p,
                 greatest(coalesce(rb.ref_n, 0) / rt.ref_total, 0.0001) AS r
          FROM grid g LEFT JOIN mb ON mb.month = g.month AND mb.feature = g.feature AND mb.bin = g.bin
          LEFT JOIN rb ON rb.feature = g.feature AND rb.bin = g.bin
          JOIN rt ON rt.feature = g.feature)
SELECT month, feature, any_value(instances)::BIGINT AS instances, sum((p - r) * ln(p / r)) AS psi
FROM full_ GROUP BY month, feature
"""
