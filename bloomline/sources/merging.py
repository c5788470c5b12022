"""Merge a lake's many small files while readers and writers go on.

A merge deletes and changes no file. It writes the merged rows to a new
folder under ``_merged`` in the lake, then the list of the files that they
came from. The finished merge of highest number is in force: ``read_lake``
reads its rows and the files that it does not cover. A merge that stops
early never finishes, so the one before it stays in force. Plain readers of
the folder skip ``_merged`` and still see the small files.

Covered files and earlier merges are read by no later ``read_lake``; the
lake's owner may delete them once no reader of before the merge is left.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .parquet import FILES, data_files, repartition_even, stack_widened

MERGES = "_merged"


def finished_merge(spark: SparkSession, lake: str) -> str | None:
    """The folder of the merge in force, or None."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(os.path.join(lake, MERGES))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True)
    done = (os.path.join(lake, MERGES, n) for n in names
            if fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(lake, MERGES, n, "covered", "_SUCCESS"))))
    return next(done, None)


def current_files(spark: SparkSession, lake: str) -> tuple[str | None, set[str], list[str]]:
    """The merge in force, the files it covers, and the data files written since."""
    merge = finished_merge(spark, lake)
    covered = set()
    if merge:
        covered = {r.path for r in spark.read.schema("path string").parquet(os.path.join(merge, "covered")).toLocalIterator()}
    return merge, covered, [f for f in data_files(spark, lake) if f not in covered]


def read_files(spark: SparkSession, merge: str | None, files: list[str], **options) -> DataFrame:
    """Rows of a merge and of single files; ``options`` go to the reader of the files."""
    parts = [spark.read.parquet(os.path.join(merge, "rows"))] if merge else []
    if files:
        parts.append(spark.read.options(**(options or FILES), mergeSchema="true").parquet(*files))
    if not parts:
        raise ValueError("the lake holds no data files")
    return stack_widened(parts)


def read_lake(spark: SparkSession, lake: str, **options) -> DataFrame:
    """The lake's rows, each as often as it was written, from merged files where there are any."""
    merge, _, files = current_files(spark, lake)
    return read_files(spark, merge, files, **options)


def merge_files(spark: SparkSession, lake: str, n: int = 4, combine: Callable[[DataFrame], DataFrame] | None = None,
                **options) -> bool:
    """Bring the lake's rows into at most ``n`` files; tells whether there was anything to merge.

    Choose about one file per gigabyte. Files that appear meanwhile are left
    for the next merge. ``combine`` may reduce the rows, for tables in which
    newer rows replace older ones.
    """
    merge, covered, files = current_files(spark, lake)
    if not files or merge is None and combine is None and len(files) <= n:
        return False
    number = int(os.path.basename(merge).split("-")[0]) + 1 if merge else 1
    target = os.path.join(lake, MERGES, f"{number:09d}-{uuid.uuid4().hex[:12]}")
    rows = read_files(spark, merge, files, **options)
    # Without ``combine``, each task reads its share straight from the files, which are far smaller than shuffled rows.
    parts = repartition_even(combine(rows) if combine else rows, n, combine is not None)
    parts.write.parquet(os.path.join(target, "rows"))
    listed = spark.createDataFrame([(f,) for f in sorted(covered.union(files))], "path string")
    listed.coalesce(1).write.parquet(os.path.join(target, "covered"))
    return True
