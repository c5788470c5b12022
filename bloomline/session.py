"""Session helpers: a configured SparkSession and reliable checkpoints."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "bloomline",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    On a cluster leave ``master`` unset so spark-submit decides; set
    ``shuffle_partitions`` to roughly the total executor cores times 2-3.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode).
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring it if needed.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that is
    used as is. Only a local-mode session without that setting gets a
    private temporary folder (tests and single-machine runs).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder on this cluster")
    path = tempfile.mkdtemp(prefix="bloomline-ckpt-")
    sc.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame, keep_in_memory: bool = False) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder (survives executor loss).

    With ``keep_in_memory`` the checkpointed rows are also cached, for data
    read many times (an iterative loop); a lost executor's blocks are then
    re-read from the checkpoint files, not recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    saved = df.checkpoint(eager=True)
    if keep_in_memory:
        from pyspark import StorageLevel

        saved = saved.persist(StorageLevel.MEMORY_AND_DISK)
        saved.count()
    return saved


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder for intermediate tables under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
