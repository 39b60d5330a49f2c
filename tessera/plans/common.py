"""Shared pieces of the query plans: table loading and the current-record step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.enrollments import (
    FEATURES,
    TIE_BREAK,
    current_records,
)
from tessera.sources.tables import read_table


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def current_students(spark: SparkSession, base: str, columns: Sequence[str], students: DataFrame | None = None) -> DataFrame:
    """``student_id`` and ``columns`` of each student's current record.

    A study that has them at hand passes its own table as ``students``.
    """
    if students is not None:
        return students.select("student_id", *columns)
    return current_records(load(spark, base, "enrollments"), columns)


# DuckDB twin of the current-record step, used by the SQL statements of the plans.
_TIE_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in TIE_BREAK)
_OUTCOME_SQL = ("CASE lower(trim(target, ' ' || chr(9) || chr(10) || chr(13))) "
                "WHEN 'dropout' THEN 'Dropout' WHEN 'graduate' THEN 'Graduate' "
                "WHEN 'enrolled' THEN 'Enrolled' END")
CURRENT_RECORDS_SQL = f"""current_records AS (
  SELECT * EXCLUDE (_pick),
         {_OUTCOME_SQL} AS label,
         CASE {_OUTCOME_SQL} WHEN 'Dropout' THEN 0 WHEN 'Graduate' THEN 1 WHEN 'Enrolled' THEN 2 END AS label_index
  FROM (SELECT *, row_number() OVER (PARTITION BY student_id
                                     ORDER BY recorded_at DESC NULLS LAST, {_TIE_SQL}) AS _pick
        FROM enrollments)
  WHERE _pick = 1)"""

FEATURE_LIST_SQL = ", ".join(FEATURES)
