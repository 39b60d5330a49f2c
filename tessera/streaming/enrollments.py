"""Streaming upserts of student exports and incrementally maintained outcome counts.

Exports arrive as Parquet files, in any order and any batch split; a row may
arrive months late. Two Structured Streaming queries run over the same
source with a declared schema:

* a stateful aggregation keeps, per student, the latest valid row (by
  ``recorded_at``, ties broken by every other column) and emits the students
  whose latest row changed (update mode). Each micro-batch's changes are
  written under ``updates/batch=<id>``; for the students in it, the previous
  latest row is looked up in the earlier batches and a count delta is written
  under ``count_deltas/batch=<id>`` (-1 for the old group, +1 for the new);
* a stateless pass writes invalid rows under ``quarantine/batch=<id>``.

Writes are keyed by batch id and overwrite, so a micro-batch replayed after a
restart rewrites the same files: a stop and restart at any point ends in the
same tables as one uninterrupted run. The keyed table is the latest update
per student; the counts are the sums of the deltas.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.enrollments import TIE_BREAK, outcome
from tessera.sources.tables import ENROLLMENT_SCHEMA

# Columns kept by the current-record table.
KEPT = ["student_id", "course", "academic_year", "admission_grade", "previous_qualification_grade",
        "cu1_approved", "cu2_approved", "target", "recorded_at"]


def _order_key() -> F.Column:
    """Sort key of a row among a student's rows: later recorded_at wins, then the tie-break columns."""
    return F.struct(F.col("recorded_at"), *[F.col(c) for c in TIE_BREAK])


def _latest(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("student_id").orderBy(F.col("batch").desc(), *[F.col(c).desc() for c in ("recorded_at",)])
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def start(spark: SparkSession, source: str, out_root: str, max_files: int | None = None):
    """Start both queries over ``source`` (files of enrollment rows), run until the input
    available now is consumed, and return ``out_root``. Checkpoints live in ``out_root``."""
    reader = spark.readStream.schema(ENROLLMENT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.parquet(source)
    label = outcome("target")
    valid = raw.where(label.isNotNull()).withColumn("target", label)
    # Null timestamps sort first inside the struct, so they never replace a dated row.
    latest = (valid.groupBy("student_id")
              .agg(F.max_by(F.struct(*KEPT), _order_key()).alias("r"))
              .select("r.*"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = os.path.join(out_root, "updates")
        batch.write.mode("overwrite").parquet(os.path.join(updates, f"batch={batch_id}"))
        changed = batch.select("student_id", "course", "academic_year", F.col("target").alias("outcome"))
        plus = changed.select("course", "academic_year", "outcome", F.lit(1).alias("delta"))
        earlier = _earlier_latest(spark, updates, batch_id)
        if earlier is not None:
            old = earlier.join(changed.select("student_id"), "student_id", "left_semi")
            minus = old.select("course", "academic_year", F.col("target").alias("outcome"), F.lit(-1).alias("delta"))
            plus = plus.unionByName(minus)
        deltas = plus.groupBy("course", "academic_year", "outcome").agg(F.sum("delta").alias("delta"))
        deltas.write.mode("overwrite").parquet(os.path.join(out_root, "count_deltas", f"batch={batch_id}"))

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        reason = F.when(F.col("target").isNull(), "target is null").otherwise("unknown target value")
        (batch.where(outcome("target").isNull()).withColumn("reason", reason)
         .write.mode("overwrite").parquet(os.path.join(out_root, "quarantine", f"batch={batch_id}")))

    q1 = (latest.writeStream.outputMode("update").foreachBatch(upsert)
          .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "upserts"))
          .trigger(availableNow=True).start())
    q2 = (raw.writeStream.foreachBatch(quarantine)
          .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "quarantine"))
          .trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    return out_root


def _earlier_latest(spark: SparkSession, updates: str, batch_id: int) -> DataFrame | None:
    """Latest row per student over the updates of batches before ``batch_id`` (every batch
    writes its folder, so the earlier ones exist)."""
    if batch_id == 0:
        return None
    prev = spark.read.parquet(updates).where(F.col("batch") < batch_id)
    return _latest(prev)


def current_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The keyed table: each student's row from its latest update."""
    ups = spark.read.parquet(os.path.join(out_root, "updates"))
    return _latest(ups).select(*KEPT)


def outcome_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Students per (course, academic_year, outcome) after all batches: the summed deltas."""
    deltas = spark.read.parquet(os.path.join(out_root, "count_deltas"))
    return (deltas.groupBy("course", "academic_year", "outcome").agg(F.sum("delta").alias("n"))
            .where(F.col("n") > 0).select("course", "academic_year", "outcome", F.col("n").cast("long")))
