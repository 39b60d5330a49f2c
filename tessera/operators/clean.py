"""Cleaning: dirty-number parsing, missing markers, missing profiles, imputation, range filters.

All of these are column expressions or one aggregate pass, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_medians

# Raw strings that mean "no value" in a delimited export.
MISSING_MARKERS = ("?", "")


def strip(raw: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.regexp_replace(raw, r"^\s+|\s+$", "")


def parse_number(raw: Column | str, kind: str = "double") -> Column:
    """Read a dirty numeric string: trim, '?' or empty to NULL, drop apostrophe grouping,
    decimal comma to point, then a cast that yields NULL instead of failing."""
    trimmed = strip(raw)
    s = F.regexp_replace(F.regexp_replace(trimmed, "'", ""), ",", ".")
    s = F.when(trimmed.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(s)
    return s.try_cast(kind)


def sentinel_to_null(column: Column, sentinels: Sequence) -> Column:
    """NULL where the value is one of ``sentinels``; the value otherwise."""
    return F.when(column.isin(*sentinels), F.lit(None)).otherwise(column)


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, n_missing, n_rows, missing_share)`` from one aggregate pass."""
    spark = df.sparkSession
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    n = int(row["_n"])
    rows = [(c, int(row[f"m{i}"]), n, (row[f"m{i}"] / n) if n else None) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "column_name string, n_missing long, n_rows long, missing_share double")


def null_count(columns: Sequence[str]) -> Column:
    """Number of NULLs among ``columns`` in a row."""
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULLs by the exact column median; the columns become doubles.

    The medians are a handful of numbers, so they enter the plan as literals.
    """
    med = exact_medians(df, columns)
    out = []
    for f in df.schema.fields:
        if f.name in columns:
            m = med.get(f.name)
            fill = F.lit(m).cast("double") if m is not None else F.lit(None).cast("double")
            out.append(F.coalesce(F.col(f.name).cast("double"), fill).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def drop_above_limits(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Keep rows where no column is strictly above its limit; a NULL never violates."""
    violation = F.lit(False)
    for c, lim in limits.items():
        violation = violation | F.coalesce(F.col(c) > F.lit(lim), F.lit(False))
    return df.where(~violation)


def normalise_words(df: DataFrame, column: str) -> DataFrame:
    """Distinct trimmed, lower-cased words; lines that end up empty are dropped."""
    w = F.lower(strip(column))
    return df.select(w.alias("word")).where(F.length("word") > 0).distinct()

