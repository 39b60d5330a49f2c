"""Session construction and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera",
                  checkpoint: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Adaptive execution is on so shuffle partition counts and skewed joins are
    re-planned at run time; the session time zone is UTC because the tables
    carry UTC timestamps. ``checkpoint`` sets ``spark.checkpoint.dir`` only if
    the cluster has not named one already.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint)
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for cut lineage, as named by ``spark.checkpoint.dir``.

    The cluster names this folder; it must be visible to every executor. Only
    a single-machine session (master ``local``) without one gets a fresh
    folder of its own, since there the machine's disk is shared by all tasks.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; iterative operators need a shared folder")
        path = tempfile.mkdtemp(prefix="tessera-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame, name: str = "cut") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The result depends on no earlier stage, so a lost executor never forces a
    recomputation of the loop that produced it, and its size statistics come
    from the written files (a plain checkpoint keeps the statistics of the
    plan it replaced, which compound over the rounds of a loop).
    """
    spark = df.sparkSession
    path = scratch_table_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def scratch_table_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for an intermediate table."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
