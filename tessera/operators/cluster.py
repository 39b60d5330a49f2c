"""Cluster validity measures from one contingency table of (class, cluster) counts.

The table has one row per class and cluster pair present, so every pair
count and entropy follows from it on the driver without touching the rows
again: pair counts are sums of ``n (n - 1) / 2``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs(n: float) -> float:
    return n * (n - 1) / 2.0


def external_validity(df: DataFrame, label: str, cluster: str) -> tuple:
    """``(rand, jaccard, nmi, purity, entropy)``; a NULL label is a class of its own."""
    cells = df.groupBy(F.col(label).alias("a"), F.col(cluster).alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    n = sum(r["n"] for r in cells)
    by_a, by_b = {}, {}
    for r in cells:
        by_a[r["a"]] = by_a.get(r["a"], 0) + r["n"]
        by_b[r["b"]] = by_b.get(r["b"], 0) + r["n"]
    total = _pairs(n)
    f11 = sum(_pairs(r["n"]) for r in cells)
    same_a = sum(_pairs(v) for v in by_a.values())
    same_b = sum(_pairs(v) for v in by_b.values())
    f10, f01 = same_a - f11, same_b - f11
    f00 = total - f11 - f10 - f01
    rand = (f00 + f11) / total if total else None
    jac = f11 / (f01 + f10 + f11) if (f01 + f10 + f11) else None
    h_a = -sum(v / n * math.log(v / n) for v in by_a.values())
    h_b = -sum(v / n * math.log(v / n) for v in by_b.values())
    mi = sum(r["n"] / n * math.log(r["n"] * n / (by_a[r["a"]] * by_b[r["b"]])) for r in cells)
    nmi = mi / ((h_a + h_b) / 2) if (h_a + h_b) > 0 else 1.0
    purity = sum(max(r["n"] for r in cells if r["b"] == b) for b in by_b) / n
    entropy = 0.0
    for b, nb in by_b.items():
        h = -sum(r["n"] / nb * math.log(r["n"] / nb) for r in cells if r["b"] == b)
        entropy += nb / n * h
    return rand, jac, nmi, purity, entropy
