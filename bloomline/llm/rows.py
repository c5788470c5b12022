"""A name for every stored row, for verdicts that come back to it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .exchange import saved

ROW = "__row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a distinct number per row in column ``__row``, the same each time the rows are read.

    The number comes from the row's file and its place in it, so neither the
    columns nor the cluster's size have a say, and ids may be null or
    repeated. Rows that don't come straight from files are stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = saved(docs, "rows")
    names = docs.select(F.col("_metadata.file_path").alias("__file")).distinct().orderBy("__file")
    names = [(r[0], i) for i, r in enumerate(names.toLocalIterator())]  # one per file
    files = cut_lineage(docs.sparkSession.createDataFrame(names, "__file string, __number long"))
    own = docs.select("*", F.col("_metadata.file_path").alias("__path"), F.col("_metadata.row_index").alias("__index"))
    return (own.join(F.broadcast(files), F.col("__path") == F.col("__file"))
            .withColumn(ROW, F.shiftleft("__number", 40) + F.col("__index")).drop("__path", "__file", "__number", "__index"))


def without_rows(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose ``__row`` is not in ``rejected``, without that column."""
    return keyed.join(rejected.select(ROW).distinct(), ROW, "left_anti").drop(ROW)
