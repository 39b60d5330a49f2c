"""Student records: outcome normalisation and the current record per student.

Exports are re-sent: a student may appear several times, newer ``recorded_at``
wins, and about one row in a hundred is an exact repeat. The current record of
a student is its row with the latest ``recorded_at``. Ordering equal times by
the other columns makes the choice deterministic, and exact repeats collapse on
their own, so one shuffle on ``student_id`` does both the de-duplication and the
selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 36 feature columns of a student record, in table order (marital_status through gdp).
FEATURES = [
    "marital_status", "application_mode", "application_order", "course", "daytime_attendance",
    "previous_qualification", "previous_qualification_grade", "nationality",
    "mothers_qualification", "fathers_qualification", "mothers_occupation", "fathers_occupation",
    "admission_grade", "displaced", "educational_special_needs", "debtor",
    "tuition_fees_up_to_date", "gender", "scholarship_holder", "age_at_enrollment",
    "international", "cu1_credited", "cu1_enrolled", "cu1_evaluations", "cu1_approved",
    "cu1_grade", "cu1_without_evaluations", "cu2_credited", "cu2_enrolled", "cu2_evaluations",
    "cu2_approved", "cu2_grade", "cu2_without_evaluations", "unemployment_rate",
    "inflation_rate", "gdp",
]

# Regression target and its 35 predictors.
GRADE_TARGET = "previous_qualification_grade"
GRADE_FEATURES = [c for c in FEATURES if c != GRADE_TARGET]

# Categorical code columns recoded by dense rank.
CODE_COLUMNS = [
    "marital_status", "application_mode", "application_order", "course", "previous_qualification",
    "nationality", "mothers_qualification", "fathers_qualification", "mothers_occupation",
    "fathers_occupation",
]

# Canonical outcome labels with their fixed class index.
OUTCOME_LABELS = ["Dropout", "Graduate", "Enrolled"]
OUTCOME_INDEX = {label: i for i, label in enumerate(OUTCOME_LABELS)}

# Characters stripped from both ends of a raw outcome value.
OUTCOME_TRIM = " \t\n\r"

# Tie-break order among rows of one student that share the latest recorded_at.
TIE_BREAK = FEATURES + ["target", "academic_year"]


def outcome(raw: Column | str = "target") -> Column:
    """Canonical outcome label, or NULL when the raw value is not one of the three."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    key = F.lower(F.trim(raw, F.lit(OUTCOME_TRIM)))
    expr = F.lit(None).cast("string")
    for label in reversed(OUTCOME_LABELS):
        expr = F.when(key == label.lower(), F.lit(label)).otherwise(expr)
    return expr


def outcome_index(label: Column | str) -> Column:
    """Fixed integer index of a canonical label: Dropout 0, Graduate 1, Enrolled 2."""
    label = F.col(label) if isinstance(label, str) else label
    expr = F.lit(None).cast("int")
    for name, idx in reversed(list(OUTCOME_INDEX.items())):
        expr = F.when(label == name, F.lit(idx)).otherwise(expr)
    return expr


def _by_date(columns: Sequence[str]) -> Column:
    """A row as a struct whose minimum is the current one: dated before undated, latest first, then by its other columns."""
    ts = F.col("recorded_at")
    return F.struct(ts.isNull().alias("_undated"), (-F.unix_micros(ts)).alias("_age"), *columns)


def current_records(enrollments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``student_id`` and the named columns of each student's latest export, whatever its outcome value.

    ``label`` and ``label_index`` may be named too: the canonical outcome or NULL. Only these columns are read. The minimum is
    combined before the shuffle, so a student with very many rows is no burden to one task. Different rows with the same latest
    time are settled by the smallest values in table order, NULL first, of the columns read.
    """
    derived = {"label": outcome("target"), "label_index": outcome_index(outcome("target"))}
    read = [c for c in TIE_BREAK if c in columns or (c == "target" and derived.keys() & set(columns))]
    latest = enrollments.groupBy("student_id").agg(F.min(_by_date(read)).alias("_row")).select("student_id", "_row.*")
    return latest.select("student_id", *[derived[c].alias(c) if c in derived else c for c in columns])


def latest_valid_records(enrollments: DataFrame) -> DataFrame:
    """One row per student among rows with a valid outcome: the latest valid export.

    ``target`` is rewritten in its canonical spelling and ``versions`` counts the distinct valid rows of the student.
    """
    versions = enrollments.where(outcome("target").isNotNull()).distinct()
    latest = versions.groupBy("student_id").agg(F.min(_by_date([*TIE_BREAK, "recorded_at"])).alias("_row"),
                                                F.count("*").cast("int").alias("versions"))
    return latest.select("student_id", "_row.*", "versions").drop("_undated", "_age").withColumn("target", outcome("target"))


def undisputed_outcomes(enrollments: DataFrame) -> DataFrame:
    """(student_id, outcome) of the students whose latest exports name one outcome between them."""
    named = enrollments.groupBy("student_id", "recorded_at").agg(F.min(outcome("target")).alias("low"), F.max(outcome("target")).alias("high"))
    latest = named.groupBy("student_id").agg(F.max(F.struct("recorded_at", "low", "high")).alias("last"))
    return latest.where("last.low = last.high").select("student_id", F.col("last.low").alias("outcome"))
