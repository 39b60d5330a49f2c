"""Seeded, repeatable splits: folds, stratified folds, holdouts and bootstrap draws.

Row identity is an explicit id column, because Spark rows have no order. A
row's position in a seeded random order is its hash. Fold sizes that differ
by at most one need a global rank of that hash; the ordered-prefix kernel gets
it without a single-partition window: rows are spread over hash buckets, the
per-bucket counts (a few hundred numbers) give each bucket's offset, and a
window per bucket ranks within it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def row_hash(id_col: str, seed: int) -> Column:
    """A seeded 64-bit hash of the id, the row's place in a random order."""
    return F.xxhash64(F.lit(seed), F.col(id_col))


def global_rank(df: DataFrame, id_col: str, seed: int, strata: Sequence[str] = (),
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_rank`` (0-based) of each row in a seeded random order within its stratum."""
    strata = list(strata)
    h = row_hash(id_col, seed)
    tagged = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = tagged.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per stratum and bucket: a bounded table that fixes where each bucket starts.
    before = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*strata, "_b", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*strata, "_b").orderBy("_h", id_col)
    keys = strata + ["_b"]
    joined = tagged.join(offsets, keys)
    return joined.withColumn("_rank", F.col("_off") + F.row_number().over(within) - 1).drop("_h", "_b", "_off")


def assign_folds(df: DataFrame, id_col: str, k: int, seed: int = 42, strata: Sequence[str] = (),
                 name: str = "fold", base: int = 0) -> DataFrame:
    """Add a fold number (``base`` .. ``base + k - 1``); sizes differ by at most one per stratum."""
    ranked = global_rank(df, id_col, seed, strata)
    return ranked.withColumn(name, (F.pmod(F.col("_rank"), F.lit(k)) + base).cast("int")).drop("_rank")


def hash_folds(id_col: str, k: int, seed: int) -> Column:
    """A fold number from the hash alone: balanced in expectation, no extra pass."""
    return F.pmod(row_hash(id_col, seed), F.lit(k)).cast("int")


def stratified_holdout(df: DataFrame, id_col: str, label: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """``part`` is 'test' for the first round(test_size * class count) rows of each class in hash order."""
    ranked = global_rank(df, id_col, seed, [label])
    # Class sizes are a few numbers; counting them with an aggregate (not a window over
    # the label) keeps a class from being gathered in one task.
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    ranked = ranked.join(sizes, label)
    cut = F.round(F.col("_n") * F.lit(test_size))
    return ranked.withColumn("part", F.when(F.col("_rank") < cut, "test").otherwise("train")).drop("_rank", "_n")
