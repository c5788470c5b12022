"""From raw documents to a training mix in shards.

Each stage takes what its predecessor kept, stored as Parquet, and returns
the documents it keeps with their columns unchanged; the last one adds the
shard. ``run`` chains them over the ``documents`` table of a folder.

Rows are judged one by one: ids may be null or repeated, and an empty table
stays empty. Other columns pass through, whatever their names, but for
``shard``, which the last stage sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomline.llm.exchange import saved
from bloomline.llm.fertility import fertility_rules
from bloomline.llm.leaks import without_leaks
from bloomline.llm.mixing import mix
from bloomline.llm.near_duplicates import near_duplicates
from bloomline.llm.rows import ROW, with_row_keys, without_rows
from bloomline.llm.sharding import sharded
from bloomline.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or oddly broken up by a public tokeniser; null texts are too short."""
    keyed = with_row_keys(docs)
    return without_rows(keyed, fertility_rules(keyed, doc_id=ROW).where("NOT kept"))


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that of smallest id, or one without an id if none has any."""
    keyed = with_row_keys(docs)
    groups = near_duplicates(keyed, doc_id=ROW).join(keyed.select(ROW, "doc_id"), ROW)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW))[ROW].alias(ROW))
    return keyed.join(first.select(ROW), ROW, "left_semi").drop(ROW)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table, edited or not."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their shares."""
    return mix(docs)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its shard of 24, near equal in bytes, equal texts together."""
    return sharded(docs, 24)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", unique_documents),
    ("benchmark_decontamination", decontaminated),
    ("source_mix", source_mix),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
