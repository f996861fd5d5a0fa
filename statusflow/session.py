"""Where a job keeps its intermediate tables, and how it snapshots a frame.

Intermediate tables live under the session's ``spark.checkpoint.dir``: on a
cluster that is a shared folder every executor can reach, so a lost executor
never takes a snapshot with it. Only where the setting is missing (a local
session, a test) does the library pick a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_MADE: set[str] = set()  # folders that this process named


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from the session."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="statusflow-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder name under the work dir that no other run uses."""
    path = f"{work_dir(spark)}/statusflow/{name}-{uuid.uuid4().hex}"
    _MADE.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that nothing needs any more. One that
    another process made stays."""
    if path in _MADE:
        _MADE.remove(path)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def snapshot(df: DataFrame, name: str = "snapshot") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the work folder and read it
    back, cutting its lineage.

    A cached frame is not a snapshot: writing to a table it reads refreshes
    the cache. A written table keeps the rows as they were, survives the
    loss of the executor that computed them, is computed exactly once (an
    RDD checkpoint computes its input a second time unless persisted), and
    reads back columnar, with pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
