"""Multinomial naive Bayes over one-hot features given in long form ``(row, label, feature)``.

Training reduces the rows to counts per (fold, class, feature): a table whose
size is the number of folds x classes x features, independent of the row
count. Cross-validation takes each fold's model as the total minus the fold,
so every fold is fitted from the same single aggregate. Scoring is a join of
the feature rows with the small table of log probabilities and a sum.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest (fold, class, feature) table scored by a broadcast join.
MAX_MODEL_ROWS = 5_000_000


@dataclass
class CountModel:
    counts: dict  # (fold, label, feature) -> count
    rows: dict    # (fold, label) -> number of rows
    features: list
    labels: list
    folds: list


def fit_counts(rows: DataFrame, id_col: str, fold: str, label: str, feature: str) -> CountModel:
    per_feat = rows.groupBy(fold, label, feature).agg(F.count(F.lit(1)).alias("c"))
    if per_feat.count() > MAX_MODEL_ROWS:
        raise ValueError("feature table too large for a broadcast model")
    counts = {(r[fold], r[label], r[feature]): r["c"] for r in per_feat.collect()}
    per_row = rows.groupBy(fold, label).agg(F.countDistinct(id_col).alias("n"))
    n_rows = {(r[fold], r[label]): r["n"] for r in per_row.collect()}
    feats = sorted({k[2] for k in counts})
    labels = sorted({k[1] for k in counts})
    folds = sorted({k[0] for k in counts})
    return CountModel(counts, n_rows, feats, labels, folds)


def _log_table(model: CountModel, train_all: bool) -> list[tuple]:
    """``(fold, label, feature, log theta, log prior)`` of the model used to score each fold."""
    out = []
    nf = len(model.features)
    for f in model.folds:
        def keep(g):
            return True if train_all else g != f
        n = {c: sum(v for (g, lab), v in model.rows.items() if lab == c and keep(g)) for c in model.labels}
        total_n = sum(n.values())
        for c in model.labels:
            cnt = {ft: 0 for ft in model.features}
            for (g, lab, ft), v in model.counts.items():
                if lab == c and keep(g):
                    cnt[ft] += v
            denom = sum(cnt.values()) + nf
            prior = math.log(n[c] / total_n) if n[c] > 0 else float("-inf")
            for ft in model.features:
                out.append((f, c, ft, math.log((cnt[ft] + 1) / denom), prior))
    return out


def predict(rows: DataFrame, model: CountModel, id_col: str, fold: str, label: str, feature: str,
            train_all: bool) -> DataFrame:
    """``(id, label, predicted, p_label<last>)`` per row; ties go to the lower label."""
    spark = rows.sparkSession
    table = spark.createDataFrame(_log_table(model, train_all),
                                  f"{fold} int, _class int, {feature} string, _lt double, _lp double")
    scored = (rows.join(F.broadcast(table), [fold, feature])
              .groupBy(id_col, label, "_class").agg((F.sum("_lt") + F.first("_lp")).alias("_s")))
    best = F.max_by(F.struct((-F.col("_s")).alias("neg"), F.col("_class")), F.struct(F.col("_s"), -F.col("_class")))
    last = model.labels[-1]
    per_row = scored.groupBy(id_col, label).agg(
        best.alias("_best"), F.max("_s").alias("_m"),
        F.max(F.when(F.col("_class") == last, F.col("_s"))).alias("_sl"),
        F.collect_list(F.col("_s")).alias("_all"))
    denom = F.aggregate("_all", F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("_m")))
    return per_row.select(id_col, label, F.col("_best._class").cast("int").alias("predicted"),
                          (F.exp(F.col("_sl") - F.col("_m")) / denom).alias(f"p_label{last}"))
