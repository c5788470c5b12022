"""Preparation steps and data-quality reports over the stored tables.

Each function takes a session and the folder of tables and returns a
DataFrame; jobs that must write (quarantine, lake) write under a fresh
workspace folder and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import prepare, quality
from ..sources.parquet import repartition_even as even, sink_parquet as write_lake
from ..schema import DATA_COLUMNS
from ..tables import read_table
from .common import processed_rows, workspace

FIELD_NUMBERS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def staging(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staging_rows")


def stamp_ingest_time(spark: SparkSession, root: str, at=None) -> DataFrame:
    return prepare.stamp_ingest_time(staging(spark, root), at)


def drop_columns(spark: SparkSession, root: str, names=("timestamp",)) -> DataFrame:
    return prepare.drop_columns(staging(spark, root), names)


def drop_null_rows(spark: SparkSession, root: str, columns=None, drop_nan: bool = False) -> DataFrame:
    return prepare.drop_null_rows(staging(spark, root), columns, drop_nan)


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The staging rows without their ingest time stacked on the full staging rows."""
    full = staging(spark, root)
    return prepare.union_by_name(full.drop("timestamp"), full).select(*full.columns)


def rename_column(spark: SparkSession, root: str) -> DataFrame:
    return prepare.rename_column(read_table(spark, root, "field_sheets"), "species", "target")


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    return prepare.encode_categories(read_table(spark, root, "field_sheets"), "species")


def category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return prepare.category_dictionary(read_table(spark, root, "field_sheets"), "species")


def split_features_target(spark: SparkSession, root: str) -> DataFrame:
    return prepare.split_features_target(processed_rows(spark, root))


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    return prepare.attach_labels(read_table(spark, root, "specimen_features"),
                                 read_table(spark, root, "specimen_targets"))


def dataset_shape(spark: SparkSession, root: str) -> DataFrame:
    return prepare.dataset_shape(processed_rows(spark, root))


def labelled_source(spark: SparkSession, root: str) -> DataFrame:
    """Data columns of the labelled table built from the feature and label frames."""
    return attach_labels(spark, root).select(*DATA_COLUMNS)


def detect_new_rows(spark: SparkSession, root: str) -> DataFrame:
    return prepare.detect_new_rows(labelled_source(spark, root), staging(spark, root))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.label_conflicts(read_table(spark, root, "specimen_targets"))


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.label_coverage(read_table(spark, root, "specimen_features"),
                                  read_table(spark, root, "specimen_targets"))


def field_sheet_rejects(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Unusable lines of the field sheets, written to a quarantine table and read back."""
    rejects = quality.field_sheet_rejects(read_table(spark, root, "field_sheets"), FIELD_NUMBERS)
    path = quarantine or os.path.join(workspace(spark, "quarantine"), "field_sheets")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_run_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.ingest_run_profile(staging(spark, root))


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.feature_profile(staging(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return quality.class_balance(processed_rows(spark, root))


def staging_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.staging_duplicates(staging(spark, root))


def distinct_labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_rows(processed_rows(spark, root))


def first_seen_rows_by_run(spark: SparkSession, root: str) -> DataFrame:
    return quality.first_seen_rows_by_run(staging(spark, root))


def feature_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return quality.feature_quantiles(processed_rows(spark, root))


def distinct_rows_approx(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_rows_estimate(staging(spark, root))


def stratified_sample(spark: SparkSession, root: str, fractions: dict | None = None, seed: int = 0) -> DataFrame:
    return quality.stratified_sample(processed_rows(spark, root), fractions, seed)


def repartition_even(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """The staging rows spread over ``n`` equal partitions."""
    return even(staging(spark, root), n)


def sink_parquet(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the processed rows to a lake folder (replacing it) and read the folder back."""
    path = path or os.path.join(workspace(spark, "lake"), "processed")
    rows = processed_rows(spark, root)
    write_lake(rows, path)
    return spark.read.parquet(path)


# Expected-result SQL (DuckDB dialect) stating what some of the reports return,
# over the tables registered as views under their own names.

DROP_NULL_ROWS_SQL = """
SELECT * FROM staging_rows
WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL
  AND petal_width_cm IS NOT NULL AND target IS NOT NULL AND "timestamp" IS NOT NULL
"""

PROCESSED_ROWS_SQL = """
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target FROM staging_rows
WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL
  AND petal_width_cm IS NOT NULL AND target IS NOT NULL
"""

DATASET_SHAPE_SQL = f"SELECT count(*)::BIGINT AS rows, 4::INTEGER AS features FROM ({PROCESSED_ROWS_SQL})"

CLASS_BALANCE_SQL = f"""
SELECT target, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share
FROM ({PROCESSED_ROWS_SQL}) GROUP BY target
"""

DISTINCT_LABELLED_ROWS_SQL = f"SELECT DISTINCT * FROM ({PROCESSED_ROWS_SQL})"

ATTACH_LABELS_SQL = """
SELECT coalesce(f.specimen_id, t.specimen_id) AS specimen_id, f.sepal_length_cm, f.sepal_width_cm,
       f.petal_length_cm, f.petal_width_cm, t.target
FROM specimen_features f FULL OUTER JOIN specimen_targets t ON f.specimen_id = t.specimen_id
"""

LABEL_CONFLICTS_SQL = """
SELECT specimen_id, list_sort(list(DISTINCT target) FILTER (WHERE target BETWEEN 0 AND 2)) AS targets,
       count(*)::BIGINT AS label_rows
FROM specimen_targets GROUP BY specimen_id
HAVING count(DISTINCT target) FILTER (WHERE target BETWEEN 0 AND 2) >= 2
"""

LABEL_COVERAGE_SQL = """
WITH f AS (SELECT DISTINCT specimen_id FROM specimen_features),
     t AS (SELECT DISTINCT specimen_id FROM specimen_targets)
SELECT (SELECT count(*) FROM f JOIN t USING (specimen_id))::BIGINT AS matched,
       (SELECT count(*) FROM f ANTI JOIN t USING (specimen_id))::BIGINT AS features_only,
       (SELECT count(*) FROM t ANTI JOIN f USING (specimen_id))::BIGINT AS labels_only,
       ((SELECT count(*) FROM specimen_targets)
        - (SELECT count(*) FROM (SELECT DISTINCT specimen_id, target FROM specimen_targets)))::BIGINT
         AS repeated_label_rows
"""

INGEST_RUN_PROFILE_SQL = """
WITH g AS (
  SELECT "timestamp", sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target,
         count(*) AS n,
         count(*) FILTER (WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL
                          AND petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL
                          AND target IS NOT NULL) AS c,
         count(*) FILTER (WHERE coalesce(isnan(sepal_length_cm), false) OR coalesce(isnan(sepal_width_cm), false)
                          OR coalesce(isnan(petal_length_cm), false)
                          OR coalesce(isnan(petal_width_cm), false)) AS nn
  FROM staging_rows GROUP BY ALL)
SELECT "timestamp", sum(n)::BIGINT AS rows, sum(c)::BIGINT AS complete_rows, sum(nn)::BIGINT AS nan_rows,
       count(*)::BIGINT AS distinct_rows
FROM g GROUP BY "timestamp"
"""

STAGING_DUPLICATES_SQL = """
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target,
       count(*)::BIGINT AS copies, count(DISTINCT "timestamp")::BIGINT AS runs,
       min("timestamp") AS first_run, max("timestamp") AS last_run
FROM staging_rows GROUP BY ALL HAVING count(*) >= 2
"""

FIRST_SEEN_ROWS_BY_RUN_SQL = """
WITH s AS (SELECT * FROM staging_rows WHERE "timestamp" IS NOT NULL),
     first AS (SELECT min("timestamp") AS "timestamp" FROM s
               GROUP BY sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target)
SELECT r."timestamp", r.rows, coalesce(f.new_rows, 0)::BIGINT AS new_rows
FROM (SELECT "timestamp", count(*)::BIGINT AS rows FROM s GROUP BY 1) r
LEFT JOIN (SELECT "timestamp", count(*) AS new_rows FROM first GROUP BY 1) f USING ("timestamp")
"""

DETECT_NEW_ROWS_SQL = f"""
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target FROM ({ATTACH_LABELS_SQL})
EXCEPT ALL
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target FROM staging_rows
"""

CATEGORY_DICTIONARY_SQL = """
SELECT species, (row_number() OVER (ORDER BY species COLLATE "binary") - 1)::BIGINT AS code
FROM (SELECT DISTINCT species FROM field_sheets WHERE species IS NOT NULL)
"""

FIELD_SHEET_REJECTS_SQL = r"""
WITH t AS (
  SELECT *,
    [sepal_length, sepal_width, petal_length, petal_width] AS nums
  FROM field_sheets),
m AS (
  SELECT *,
    list_bool_or([x IS NULL OR trim(x, ' ') = '' OR trim(x, ' ') IN ('NA','N/A','n/a','NaN','nan','null','NULL','None')
                  FOR x IN nums]) AS any_missing,
    list_bool_or([NOT (x IS NULL OR trim(x, ' ') = '' OR trim(x, ' ') IN ('NA','N/A','n/a','NaN','nan','null','NULL','None'))
                  AND NOT regexp_full_match(trim(x, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                  FOR x IN nums]) AS any_bad,
    (species IS NULL OR trim(species, ' ') = ''
     OR trim(species, ' ') IN ('NA','N/A','n/a','NaN','nan','null','NULL','None')) AS no_species
  FROM t)
SELECT sepal_length, sepal_width, petal_length, petal_width, species,
       CASE WHEN any_bad THEN 'bad_number' WHEN any_missing THEN 'missing_value' ELSE 'missing_species' END AS reason
FROM m WHERE any_bad OR any_missing OR no_species
"""

STAGING_WITHOUT_TIME_SQL = """
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target FROM staging_rows
"""

STAGING_NAN_AS_NULL_SQL = """
SELECT CASE WHEN isnan(sepal_length_cm) THEN NULL ELSE sepal_length_cm END AS sepal_length_cm,
       CASE WHEN isnan(sepal_width_cm) THEN NULL ELSE sepal_width_cm END AS sepal_width_cm,
       CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END AS petal_length_cm,
       CASE WHEN isnan(petal_width_cm) THEN NULL ELSE petal_width_cm END AS petal_width_cm,
       target, "timestamp"
FROM staging_rows
"""

UNION_BY_NAME_SQL = """
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target,
       CAST(NULL AS TIMESTAMPTZ) AS "timestamp" FROM staging_rows
UNION ALL SELECT * FROM staging_rows
"""

RENAME_COLUMN_SQL = """
SELECT sepal_length, sepal_width, petal_length, petal_width, species AS target FROM field_sheets
"""

ENCODE_CATEGORIES_SQL = """
WITH d AS (SELECT species, (row_number() OVER (ORDER BY species COLLATE "binary") - 1)::BIGINT AS code
           FROM (SELECT DISTINCT species FROM field_sheets WHERE species IS NOT NULL))
SELECT f.sepal_length, f.sepal_width, f.petal_length, f.petal_width, coalesce(d.code, -1)::BIGINT AS species
FROM field_sheets f LEFT JOIN d ON f.species = d.species
"""

# Typing of the hand-kept export: numbers by the decimal pattern, missing markers to NULL.
_TYPED_FIELD_SHEETS_SQL = r"""
SELECT
""" + ",\n".join(
    f"""  CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
       THEN CAST(trim({c}, ' ') AS DOUBLE) END AS {c}""" for c in FIELD_NUMBERS) + """,
  CASE WHEN species IS NULL OR species = '' OR species IN ('NA','N/A','n/a','NaN','nan','null','NULL','None')
       THEN NULL ELSE species END AS species
FROM field_sheets
"""

SCAN_CSV_SQL = _TYPED_FIELD_SHEETS_SQL

CSV_TO_LAKE_JOB_SQL = f"""
WITH t AS ({_TYPED_FIELD_SHEETS_SQL}),
d AS (SELECT species, (row_number() OVER (ORDER BY species COLLATE "binary") - 1)::BIGINT AS code
      FROM (SELECT DISTINCT species FROM t WHERE species IS NOT NULL))
SELECT t.sepal_length, t.sepal_width, t.petal_length, t.petal_width, coalesce(d.code, -1)::BIGINT AS target
FROM t LEFT JOIN d ON t.species = d.species
"""

INCREMENTAL_PROCESSING_JOB_SQL = """
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target FROM staging_rows
WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL
  AND petal_width_cm IS NOT NULL AND target IS NOT NULL
  AND ("timestamp" IS NULL OR "timestamp" >= TIMESTAMPTZ '2026-07-01 00:00:00+00')
"""

FEATURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls,
       {f"count(*) FILTER (WHERE isnan({c}))::BIGINT" if c != "target" else "0::BIGINT"} AS nans,
       min({v}) AS min, max({v}) AS max, avg({v}) AS mean, stddev_samp({v}) AS stddev
FROM staging_rows"""
    for c, v in [(m, f"CASE WHEN NOT isnan({m}) THEN {m} END") for m in
                 ("sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm")]
    + [("target", "CAST(target AS DOUBLE)")])
