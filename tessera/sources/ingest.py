"""Batch ingest of raw student exports into a current-record table and a quarantine table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir
from tessera.sources.enrollments import outcome


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows whose outcome is missing or not one of the three labels, with a reason."""
    reason = F.when(F.col("target").isNull(), F.lit("target is null")).otherwise(F.lit("unknown target value"))
    return raw.where(outcome("target").isNull()).withColumn("reason", reason)


def write_current_and_quarantine(spark: SparkSession, raw: DataFrame, out_root: str | None = None) -> tuple[str, str]:
    """Write the current table and the quarantine table; return their paths.

    Each run writes below a fresh folder, so a rerun never overwrites or
    deletes earlier output; the content is a pure function of the input, so a
    rerun on the same input yields the same table.
    """
    from tessera.plans.students import current_valid_table

    root = out_root or checkpoint_dir(spark)
    run = os.path.join(root, f"enrollments-ingest-{uuid.uuid4().hex}")
    current_path = os.path.join(run, "current")
    quarantine_path = os.path.join(run, "quarantine")
    # Hash-partitioned by the key so the table is keyed by student_id on disk too.
    current_valid_table(raw).repartition("student_id").write.parquet(current_path)
    quarantine_rows(raw).write.parquet(quarantine_path)
    return current_path, quarantine_path
