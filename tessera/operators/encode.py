"""Encodings: dense-rank codes, one-hot indicators, standardisation, median splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_medians, long_values
from tessera.operators.running import running_sums
from tessera.session import cut_lineage

# Largest number of levels an indicator encoding expands inline; beyond it the
# levels would not be a small lookup list any more.
MAX_LEVELS = 10_000


def dense_rank_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Code table ``(column_name, value, code, n)``: code is the 1-based dense rank.

    The window runs over distinct values after a partial aggregate, so its
    size is the number of distinct codes, not the number of rows.
    """
    long = long_values(df, columns)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    rank = F.dense_rank().over(Window.partitionBy("column_name").orderBy("value"))
    return counts.select("column_name", F.col("value").cast("int").alias("value"),
                         rank.cast("int").alias("code"), "n")


def distinct_levels(df: DataFrame, column: str, limit: int = MAX_LEVELS) -> list:
    """Sorted distinct non-null values of a categorical column, checked against ``limit``."""
    levels = df.where(F.col(column).isNotNull()).select(column).distinct().limit(limit + 1).collect()
    if len(levels) > limit:
        raise ValueError(f"{column} has more than {limit} levels; use a sparse encoding")
    return sorted(r[0] for r in levels)


def one_hot(column: str, levels: Sequence) -> Column:
    """Array of 0/1 indicators, one per level in the given order, none dropped."""
    return F.array(*[(F.col(column) == F.lit(v)).cast("int") for v in levels])


def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each column over its non-null values."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def zscore_column(column: str, mean: float | None, std: float | None) -> Column:
    """``(x - mean) / std``; NULL stays NULL and a constant column gives 0."""
    x = F.col(column).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)


def zscore(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Standardising expressions for ``columns`` fitted on ``df``."""
    m = moments(df, columns)
    return [zscore_column(c, *m[c]).alias(c) for c in columns]


def median_bits(df: DataFrame, columns: Sequence[str]) -> tuple[Column, dict[str, float | None]]:
    """Array of 1 (strictly above the column's exact median), 0, or NULL per column."""
    med = exact_medians(df, columns)
    bits = []
    for c in columns:
        m = med.get(c)
        x = F.col(c)
        bits.append(F.when(x.isNull() | F.lit(m is None), F.lit(None).cast("int"))
                    .otherwise((x > F.lit(m if m is not None else 0.0)).cast("int")))
    return F.array(*bits), med


def median_items(df: DataFrame, columns: Sequence[str]) -> tuple[Column, dict[str, float | None]]:
    """Named half-range items: all ``'<col> high'`` items in column order, then all ``'<col> low'``."""
    med = exact_medians(df, columns)
    highs, lows = [], []
    for c in columns:
        m = med.get(c)
        x = F.col(c)
        if m is None:
            continue
        highs.append(F.when(x > F.lit(m), F.lit(f"{c} high")))
        lows.append(F.when(x <= F.lit(m), F.lit(f"{c} low")))
    return F.filter(F.array(*highs, *lows), lambda v: v.isNotNull()), med


def rank_codes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key`` and ``columns``, each value replaced by its rank among the column's distinct values, from 1; nulls stay null.

    ``key`` must be unique. The ranks of all columns come from one sort of their distinct values, dealt to many tasks.
    """
    numbers = F.array(*[F.col(c).cast("double") for c in columns])
    cells = df.select(key, F.posexplode(numbers).alias("place", "value"))
    levels = cells.where("value IS NOT NULL").select("place", "value").distinct().withColumn("one", F.lit(1))
    codes = cut_lineage(running_sums(levels, "value", ["one"], ["place"]).select("place", "value", "one_upto"), "codes")
    return cells.join(codes, ["place", "value"], "left").groupBy(key).agg(
        *[F.max(F.when(F.col("place") == i, F.col("one_upto"))).alias(c) for i, c in enumerate(columns)])
