"""Car listing jobs: parse the messy tab-separated export into a typed table and profile its gaps.

The export arrives as strings. A line is data only when ``cylinders`` reads as
an integer, which drops repeated header lines and title lines without looking
at any other field. ``mpg`` and ``displacement`` use 0 for "unknown".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clean
from tessera.plans.common import load
from tessera.session import cut_lineage

INT_FIELDS = ("cylinders", "model_year", "origin")
NUMERIC_FIELDS = ("mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin")
FIELDS = NUMERIC_FIELDS + ("car_name",)
# Fields where the value 0 is a missing marker.
ZERO_MEANS_MISSING = ("mpg", "displacement")


def parse_listings(raw: DataFrame) -> DataFrame:
    """Typed car table from the raw string export, non-data lines dropped."""
    cols = [F.col("line_id")]
    for c in NUMERIC_FIELDS:
        v = clean.parse_number(c, "int" if c in INT_FIELDS else "double")
        if c in ZERO_MEANS_MISSING:
            v = clean.sentinel_to_null(v, [0])
        cols.append(v.alias(c))
    cols.append(F.col("car_name"))
    is_data = clean.strip("cylinders").try_cast("int").isNotNull()
    return raw.where(is_data).select(*cols)


def clean_car_listings(spark: SparkSession, base: str) -> DataFrame:
    """Typed car listings, one row per data line, missing markers as NULL; written as a table and read back."""
    return cut_lineage(parse_listings(load(spark, base, "car_listings_raw")), "car-listings")


def _num_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    kind = "INTEGER" if c in INT_FIELDS else "DOUBLE"
    v = f"TRY_CAST(CASE WHEN {t} IN ('?', '') THEN NULL ELSE replace(replace({t}, '''', ''), ',', '.') END AS {kind})"
    if c in ZERO_MEANS_MISSING:
        v = f"nullif({v}, 0)"
    return f"{v} AS {c}"


CLEAN_CAR_LISTINGS_SQL = (
    "SELECT line_id, " + ", ".join(_num_sql(c) for c in NUMERIC_FIELDS) + ", car_name FROM car_listings_raw "
    "WHERE TRY_CAST(regexp_replace(cylinders, '^\\s+|\\s+$', '', 'g') AS INTEGER) IS NOT NULL")


def car_missing_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per cleaned column, with the data line count and the share."""
    return clean.missing_profile(clean_car_listings(spark, base), FIELDS)


CAR_MISSING_PROFILE_SQL = f"WITH c AS ({CLEAN_CAR_LISTINGS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{f}' AS column_name, count(*) FILTER (WHERE {f} IS NULL) AS n_missing, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {f} IS NULL) / count(*) AS missing_share FROM c" for f in FIELDS)


def car_complete_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per data line: NULL count, complete, and complete once displacement is dropped."""
    cars = clean_car_listings(spark, base)
    others = [c for c in FIELDS if c != "displacement"]
    return cars.select("line_id", clean.null_count(FIELDS).alias("n_missing"),
                       (clean.null_count(FIELDS) == 0).alias("complete"),
                       (clean.null_count(others) == 0).alias("complete_without_displacement"))


_NULLS_SQL = " + ".join(f"CAST({f} IS NULL AS INTEGER)" for f in FIELDS)
_NULLS_NO_DISP_SQL = " + ".join(f"CAST({f} IS NULL AS INTEGER)" for f in FIELDS if f != "displacement")
CAR_COMPLETE_ROWS_SQL = (f"WITH c AS ({CLEAN_CAR_LISTINGS_SQL}) SELECT line_id, CAST({_NULLS_SQL} AS INTEGER) AS n_missing, "
                         f"({_NULLS_SQL}) = 0 AS complete, ({_NULLS_NO_DISP_SQL}) = 0 AS complete_without_displacement "
                         "FROM c")


def car_impute_median(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned listings with every numeric gap filled by its column's exact median."""
    return clean.impute_median(clean_car_listings(spark, base), NUMERIC_FIELDS)


CAR_IMPUTE_MEDIAN_SQL = (
    f"WITH c AS ({CLEAN_CAR_LISTINGS_SQL}), m AS (SELECT "
    + ", ".join(f"median({f}::DOUBLE) AS m_{f}" for f in NUMERIC_FIELDS)
    + " FROM c) SELECT line_id, "
    + ", ".join(f"coalesce({f}::DOUBLE, m_{f}) AS {f}" for f in NUMERIC_FIELDS)
    + ", car_name FROM c, m")
