"""One-dimensional densities: equal-width histograms and Gaussian kernel density on a grid.

The grid is a fixed, caller-sized list of points, so it travels to executors
inside the task closure. Each task sums kernel values for its rows at every
grid point with NumPy and emits one partial row per point; a ``groupBy``
adds the partials, so the shuffle carries ``tasks x points`` numbers and never
pairs rows with grid points in a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest grid a kernel density evaluates in one pass; beyond it use a histogram.
MAX_GRID = 100_000


def value_stats(df: DataFrame, column: str) -> dict:
    """n, min, max, mean and sample deviation of the non-null values of ``column``."""
    x = F.col(column).cast("double")
    r = df.where(x.isNotNull()).agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"),
                                    F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd")).first()
    return r.asDict()


def equal_width_bins(df: DataFrame, column: str, bins: int, lo: float, hi: float) -> DataFrame:
    """Counts per bin 1..bins over [lo, hi], last bin closed, empty bins included."""
    spark = df.sparkSession
    x = F.col(column).cast("double")
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select("bin", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def gaussian_kde_on_grid(df: DataFrame, column: str, grid: Sequence[float], bandwidth: float) -> DataFrame:
    """``(x, density)``: mean over values of the normal density with deviation ``bandwidth`` at each x."""
    if len(grid) > MAX_GRID:
        raise ValueError(f"grid of {len(grid)} points is above {MAX_GRID}")
    spark = df.sparkSession
    g = np.asarray(grid, dtype=float)
    h = float(bandwidth)
    norm = 1.0 / (h * math.sqrt(2 * math.pi))

    def partial(batches):
        acc = np.zeros(len(g))
        for pdf in batches:
            v = pdf["v"].to_numpy(dtype=float)
            # Bounded block of rows at a time: memory is block x grid, not rows x grid.
            for s in range(0, len(v), 4096):
                d = (g[None, :] - v[s:s + 4096, None]) / h
                acc += np.exp(-0.5 * d * d).sum(axis=0)
        yield pd.DataFrame({"i": np.arange(len(g), dtype=np.int32), "s": acc * norm})

    x = F.col(column).cast("double")
    vals = df.where(x.isNotNull()).select(x.alias("v"))
    n = vals.count()
    sums = vals.mapInPandas(partial, "i int, s double").groupBy("i").agg(F.sum("s").alias("s"))
    pts = spark.createDataFrame([(i, float(v)) for i, v in enumerate(g)], "i int, x double")
    return (pts.join(sums, "i", "left")
            .select("x", (F.coalesce("s", F.lit(0.0)) / F.lit(max(n, 1))).alias("density")))
