"""Parquet table access with declared schemas.

Tables live as ``<base>/<name>.parquet``. Reading with a declared schema keeps
a malformed or drifting file from silently changing column types, and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Student record: key, the 36 feature columns in table order, outcome, year and export time.
ENROLLMENT_SCHEMA = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("marital_status", T.IntegerType()),
    T.StructField("application_mode", T.IntegerType()),
    T.StructField("application_order", T.IntegerType()),
    T.StructField("course", T.IntegerType()),
    T.StructField("daytime_attendance", T.IntegerType()),
    T.StructField("previous_qualification", T.IntegerType()),
    T.StructField("previous_qualification_grade", T.DoubleType()),
    T.StructField("nationality", T.IntegerType()),
    T.StructField("mothers_qualification", T.IntegerType()),
    T.StructField("fathers_qualification", T.IntegerType()),
    T.StructField("mothers_occupation", T.IntegerType()),
    T.StructField("fathers_occupation", T.IntegerType()),
    T.StructField("admission_grade", T.DoubleType()),
    T.StructField("displaced", T.IntegerType()),
    T.StructField("educational_special_needs", T.IntegerType()),
    T.StructField("debtor", T.IntegerType()),
    T.StructField("tuition_fees_up_to_date", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("scholarship_holder", T.IntegerType()),
    T.StructField("age_at_enrollment", T.IntegerType()),
    T.StructField("international", T.IntegerType()),
    T.StructField("cu1_credited", T.IntegerType()),
    T.StructField("cu1_enrolled", T.IntegerType()),
    T.StructField("cu1_evaluations", T.IntegerType()),
    T.StructField("cu1_approved", T.IntegerType()),
    T.StructField("cu1_grade", T.DoubleType()),
    T.StructField("cu1_without_evaluations", T.IntegerType()),
    T.StructField("cu2_credited", T.IntegerType()),
    T.StructField("cu2_enrolled", T.IntegerType()),
    T.StructField("cu2_evaluations", T.IntegerType()),
    T.StructField("cu2_approved", T.IntegerType()),
    T.StructField("cu2_grade", T.DoubleType()),
    T.StructField("cu2_without_evaluations", T.IntegerType()),
    T.StructField("unemployment_rate", T.DoubleType()),
    T.StructField("inflation_rate", T.DoubleType()),
    T.StructField("gdp", T.DoubleType()),
    T.StructField("target", T.StringType()),
    T.StructField("academic_year", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
])

CAR_LISTING_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in
       ("mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration",
        "model_year", "origin", "car_name")]
)

DECLARED = {"enrollments": ENROLLMENT_SCHEMA, "car_listings_raw": CAR_LISTING_SCHEMA}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``, with the declared schema where one exists.

    The jobs' plans carry dozens of aliased, null-filtered feature columns;
    Catalyst's constraint propagation grows combinatorially with them and adds
    no useful filter here, so reading a table switches it off for the session.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(base, name))
