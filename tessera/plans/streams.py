"""Streaming jobs over the enrollment exports: the upserted current table and maintained counts."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_table_path
from tessera.sources.enrollments import TIE_BREAK
from tessera.sources.tables import table_path
from tessera.streaming import enrollments as stream


def stream_source(path: str) -> str:
    """A file source reads a folder or a glob of files; a single file is named by a glob that matches only it."""
    if path.endswith("/") or "." not in path.rsplit("/", 1)[-1]:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _run(spark: SparkSession, base: str) -> str:
    out_root = scratch_table_path(spark, "enrollment-stream")
    return stream.start(spark, stream_source(table_path(base, "enrollments")), out_root)


def stream_enrollment_upserts(spark: SparkSession, base: str) -> DataFrame:
    """Each student's latest valid row after streaming the whole export (restart-safe)."""
    return stream.current_table(spark, _run(spark, base))


def stream_programme_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current students per course, academic year and outcome, maintained by count deltas."""
    return stream.outcome_counts(spark, _run(spark, base))


_OUTCOME = ("CASE lower(trim(target, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'dropout' THEN 'Dropout' "
            "WHEN 'graduate' THEN 'Graduate' WHEN 'enrolled' THEN 'Enrolled' END")
_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in TIE_BREAK if c != "target")
_LATEST_VALID = f"""latest AS (
  SELECT * FROM (
    SELECT student_id, course, academic_year, admission_grade, previous_qualification_grade, cu1_approved, cu2_approved,
           {_OUTCOME} AS target, recorded_at,
           row_number() OVER (PARTITION BY student_id ORDER BY recorded_at DESC NULLS LAST, {_TIES},
                              {_OUTCOME} DESC, academic_year DESC) AS _r
    FROM enrollments WHERE {_OUTCOME} IS NOT NULL) WHERE _r = 1)"""
STREAM_ENROLLMENT_UPSERTS_SQL = f"WITH {_LATEST_VALID} SELECT * EXCLUDE (_r) FROM latest"
STREAM_PROGRAMME_OUTCOME_COUNTS_SQL = (f"WITH {_LATEST_VALID} SELECT course, academic_year, target AS outcome, count(*) AS n "
                                       "FROM latest GROUP BY ALL")

