"""The current record of a student: latest export, ties, repeats and undated rows."""

from datetime import datetime

from tessera.sources.enrollments import current_records, latest_valid_records
from tessera.sources.tables import ENROLLMENT_SCHEMA


def _exports(spark, rows):
    names = ENROLLMENT_SCHEMA.names
    return spark.createDataFrame([[r.get(c) for c in names] for r in rows], ENROLLMENT_SCHEMA)


def _on(day):
    return datetime(2024, 1, day)


def test_latest_row_wins(spark):
    rows = _exports(spark, [
        {"student_id": 1, "course": 5, "target": "Dropout", "recorded_at": _on(1)},
        {"student_id": 1, "course": 7, "target": " graduate\t", "recorded_at": _on(2)},
        {"student_id": 1, "course": 7, "target": " graduate\t", "recorded_at": _on(2)},
        {"student_id": 1, "course": 1, "target": "Enrolled", "recorded_at": None},
        {"student_id": 2, "course": 9, "target": "left", "recorded_at": None},
        {"student_id": 3, "course": 4, "gdp": 1.0, "target": "Enrolled", "recorded_at": _on(3)},
        {"student_id": 3, "course": 4, "gdp": None, "target": "Enrolled", "recorded_at": _on(3)},
        {"student_id": 3, "course": 6, "gdp": None, "target": "Enrolled", "recorded_at": _on(3)},
    ])
    got = current_records(rows, ["label_index", "course", "gdp", "label"]).orderBy("student_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 7, None, "Graduate"), (2, None, 9, None, None), (3, 2, 4, None, "Enrolled")]


def test_versions_count_distinct_valid_rows(spark):
    rows = _exports(spark, [
        {"student_id": 1, "course": 5, "target": "Dropout", "recorded_at": _on(1)},
        {"student_id": 1, "course": 7, "target": "graduate", "recorded_at": _on(2)},
        {"student_id": 1, "course": 7, "target": "graduate", "recorded_at": _on(2)},
        {"student_id": 1, "course": 8, "target": "unknown", "recorded_at": _on(3)},
        {"student_id": 2, "course": 8, "target": None, "recorded_at": _on(3)},
    ])
    got = latest_valid_records(rows).select("student_id", "course", "target", "recorded_at", "versions").collect()
    assert [tuple(r) for r in got] == [(1, 7, "Graduate", _on(2), 2)]


def test_only_the_named_columns_are_read(spark, small):
    from tessera.plans.common import current_students

    plan = current_students(spark, small, ["course"])._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<student_id:bigint,course:int,recorded_at:timestamp>" in plan
