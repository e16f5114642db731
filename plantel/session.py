"""Session helpers: a configured session and work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI.

    ``shuffle_partitions`` is for small local runs; a cluster's own setting
    stands when it is not given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("plantel")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and the tables jobs write.

    This is the folder the cluster names in ``spark.checkpoint.dir``, or else
    the context's checkpoint folder.  A session on one machine
    (``local[...]``) may name it in the environment variable
    ``PLANTEL_WORK_DIR`` instead.  Without any of them jobs cannot store
    their tables where every executor sees them, so this raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        root = os.environ.get("PLANTEL_WORK_DIR")
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/plantel/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back.

    The folder is this run's own and goes when the session's JVM ends.
    """
    path = work_folder(spark, job)
    df.write.parquet(path)
    drop_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def drop_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove ``path``, a folder this run made, when the JVM ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
