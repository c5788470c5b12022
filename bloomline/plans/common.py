"""Table access shared by the jobs and reports over a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.prepare import clean_staging
from ..session import ensure_checkpoint_dir
from ..tables import read_table


def processed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The processed rows of the staging table stored under ``root``."""
    return clean_staging(read_table(spark, root, "staging_rows"))


def weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_weights")


def workspace(spark: SparkSession, name: str) -> str:
    """A new folder for a job's outputs under the shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
