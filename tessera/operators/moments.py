"""Moments kernel: sums and cross-products of feature columns in one scan.

Each Spark partition reduces its rows to a small matrix with NumPy (Arrow
batches in, a few hundred numbers out); a ``groupBy`` adds the partial
matrices, so the shuffle carries model-sized rows only. Values are shifted by
a rough mean first, which keeps the cross-products well conditioned.

Everything a linear model, covariance, correlation or PCA needs follows from
these matrices: training moments of a fold are the total minus that fold, and
the test error of any linear predictor ``v`` on a fold is ``v' G v``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTIAL_SCHEMA = "g long, k int, v double"


def column_means(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Mean of each column over its non-null values (0 for an all-null column)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return np.array([0.0 if row[i] is None else float(row[i]) for i in range(len(columns))])


def _sum_partials(partials: DataFrame) -> dict[int, np.ndarray]:
    rows = partials.groupBy("g", "k").agg(F.sum("v").alias("v")).collect()
    out: dict[int, dict[int, float]] = {}
    for r in rows:
        out.setdefault(r["g"], {})[r["k"]] = r["v"]
    dense = {}
    for g, cells in out.items():
        size = max(cells) + 1
        arr = np.zeros(size)
        for k, v in cells.items():
            arr[k] = v
        dense[g] = arr
    return dense


def complete_gram(df: DataFrame, columns: Sequence[str], group: str | None = None,
                  shift: np.ndarray | None = None) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Per-group Gram matrix of ``z = [1, x - shift]`` over the rows given.

    The caller removes rows with NULLs. Returns ``({group: G}, shift)`` where
    ``G`` is ``(p+1) x (p+1)``; ``G[0, 0]`` is the row count. ``group`` must be
    an integer column; without it every row is group 0.
    """
    p = len(columns)
    if shift is None:
        shift = column_means(df, columns)
    shift = np.asarray(shift, dtype=float)
    d = p + 1
    iu = np.triu_indices(d)

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[list(columns)].to_numpy(dtype=float) - shift
            z = np.hstack([np.ones((len(x), 1)), x])
            gs = pdf["_g"].to_numpy() if "_g" in pdf else np.zeros(len(x), dtype=np.int64)
            for g in np.unique(gs):
                zg = z[gs == g]
                m = zg.T @ zg
                acc[int(g)] = acc.get(int(g), 0) + m[iu]
        if acc:
            parts = [pd.DataFrame({"g": g, "k": np.arange(len(v), dtype=np.int32), "v": v}) for g, v in acc.items()]
            yield pd.concat(parts, ignore_index=True)

    gcol = F.col(group).cast("long") if group else F.lit(0).cast("long")
    src = df.select(*[F.col(c).cast("double").alias(c) for c in columns], gcol.alias("_g"))
    sums = _sum_partials(src.mapInPandas(partial, _PARTIAL_SCHEMA))
    out = {}
    for g, flat in sums.items():
        m = np.zeros((d, d))
        full = np.zeros(len(iu[0]))
        full[: len(flat)] = flat
        m[iu] = full
        m = m + np.triu(m, 1).T
        out[g] = m
    return out, shift


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, np.ndarray]:
    """Moments over pairwise non-null rows, for correlation with missing values.

    Returns ``n[a, b]`` (rows where both are non-null), ``sa[a, b]`` (sum of a
    over those rows), ``saa[a, b]`` (sum of a squared over them) and
    ``sab[a, b]``, all on values shifted by the column means, plus ``shift``.
    """
    p = len(columns)
    shift = column_means(df, columns)

    def partial(batches):
        acc = np.zeros((4, p, p))
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf[list(columns)].to_numpy(dtype=float) - shift
            mask = ~np.isnan(x)
            x0 = np.where(mask, x, 0.0)
            mf = mask.astype(float)
            acc[0] += mf.T @ mf
            acc[1] += x0.T @ mf
            acc[2] += (x0 * x0).T @ mf
            acc[3] += x0.T @ x0
        if seen:
            flat = acc.ravel()
            yield pd.DataFrame({"g": np.zeros(len(flat), dtype=np.int64),
                                "k": np.arange(len(flat), dtype=np.int32), "v": flat})

    src = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    sums = _sum_partials(src.mapInPandas(partial, _PARTIAL_SCHEMA))
    flat = sums.get(0, np.zeros(4 * p * p))
    full = np.zeros(4 * p * p)
    full[: len(flat)] = flat
    acc = full.reshape(4, p, p)
    return {"n": acc[0], "sa": acc[1], "saa": acc[2], "sab": acc[3], "shift": shift}


def centered_scatter(gram: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """From ``G`` of ``[1, x]`` return ``(n, mean offsets, centred scatter matrix)``."""
    n = gram[0, 0]
    if n <= 0:
        p = gram.shape[0] - 1
        return 0.0, np.zeros(p), np.zeros((p, p))
    s = gram[0, 1:]
    mu = s / n
    scatter = gram[1:, 1:] - np.outer(s, s) / n
    return float(n), mu, scatter


def array_gram(df: DataFrame, column: str, dim: int, shift: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Gram matrix of ``[1, v - shift]`` for a fixed-length ``array<double>`` column.

    Each task stacks its Arrow batch into a matrix and adds ``Z' Z``; the
    partial matrices (``(dim + 1)^2`` numbers per task) are summed by key.
    ``shift`` defaults to the column-wise mean, found in a first cheap pass.
    """
    if shift is None:
        means = df.select(F.posexplode(column).alias("k", "v")).groupBy("k").agg(F.avg("v").alias("m")).collect()
        shift = np.zeros(dim)
        for r in means:
            shift[r["k"]] = r["m"]
    shift = np.asarray(shift, dtype=float)
    d = dim + 1
    iu = np.triu_indices(d)

    def partial(batches):
        acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf[column].to_numpy()).astype(float) - shift
            z = np.hstack([np.ones((len(x), 1)), x])
            m = (z.T @ z)[iu]
            acc = m if acc is None else acc + m
        if acc is not None:
            yield pd.DataFrame({"g": np.zeros(len(acc), dtype=np.int64), "k": np.arange(len(acc), dtype=np.int32),
                                "v": acc})

    sums = _sum_partials(df.select(column).mapInPandas(partial, _PARTIAL_SCHEMA))
    flat = np.zeros(len(iu[0]))
    got = sums.get(0, np.zeros(0))
    flat[: len(got)] = got
    m = np.zeros((d, d))
    m[iu] = flat
    return m + np.triu(m, 1).T, shift
