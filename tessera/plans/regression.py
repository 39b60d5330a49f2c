"""Prior-grade regression jobs: ridge fit and penalty path, cross-validated least squares,
forward selection and the nested ridge / least squares / no-feature comparison.

Every job makes one pass over the current student records to get the Gram
matrix of ``[1, x, y]`` per fold (or per outer and inner fold), and solves all
models from those matrices on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import linear, moments, split
from tessera.plans.common import current_students
from tessera.sources.enrollments import GRADE_FEATURES, GRADE_TARGET

COLUMNS = GRADE_FEATURES + [GRADE_TARGET]
SEED = 42
INNER_SEED = 4242


def grade_rows(spark: SparkSession, base: str) -> DataFrame:
    """Current students with the target and all 35 predictors present."""
    return current_students(spark, base, COLUMNS).na.drop(subset=COLUMNS)


def fold_grams(rows: DataFrame, k: int = 10, seed: int = SEED) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Gram of ``[1, x, y]`` per fold (folds 1..k of near-equal size), in one pass."""
    folded = split.assign_folds(rows, "student_id", k, seed, base=1)
    return moments.complete_gram(folded, COLUMNS, group="fold")


def ridge_fit(spark: SparkSession, base: str, lam: float = 10.0) -> DataFrame:
    """Ridge weights on standardised features plus the intercept, fitted on all kept rows."""
    grams, shift = moments.complete_gram(grade_rows(spark, base), COLUMNS)
    m = linear.Moments.from_gram(grams[0])
    ft = linear.fit(m, lam, standardise=True)
    rows = [(f, float(w)) for f, w in zip(GRADE_FEATURES, ft.weights)]
    rows.append(("intercept", float(m.mean[-1] + shift[-1])))
    return spark.createDataFrame(rows, "feature string, weight double")


def ridge_lambda_path(spark: SparkSession, base: str, lo: float = 1e-2, hi: float = 1e7, count: int = 50) -> DataFrame:
    """Ten-fold train and test MSE and mean weight norm per penalty; first best marked."""
    grams, _ = fold_grams(grade_rows(spark, base))
    lambdas = linear.lambda_grid(lo, hi, count)
    res = linear.cv_path(grams, lambdas)
    train, test, norm = (res[k].mean(axis=0) for k in ("train_mse", "test_mse", "weight_norm"))
    best = int(np.argmin(test))
    rows = [(float(lam), float(train[j]), float(test[j]), float(norm[j]), j == best) for j, lam in enumerate(lambdas)]
    return spark.createDataFrame(rows, "lambda double, train_mse double, test_mse double, "
                                       "mean_weight_norm double, is_best boolean")


def cv_ols_error(spark: SparkSession, base: str) -> DataFrame:
    """Test MSE of least squares on each of ten folds and their mean."""
    grams, _ = fold_grams(grade_rows(spark, base))
    res = linear.cv_path(grams, [0.0], standardise=False)
    test = res["test_mse"][:, 0]
    cv = float(np.mean(test))
    rows = [(int(f), int(grams[f][0, 0]), float(test[i]), cv) for i, f in enumerate(res["folds"])]
    return spark.createDataFrame(rows, "fold int, n_test long, test_mse double, cv_mse double")


def forward_feature_selection(spark: SparkSession, base: str) -> DataFrame:
    """Greedy forward selection by ten-fold least-squares error, from the variance of y."""
    grams, _ = fold_grams(grade_rows(spark, base))
    full = linear.Moments.from_gram(linear.total(grams.values()))
    start = full.scatter[-1, -1] / full.n
    steps = linear.forward_selection(grams, start)
    rows = [(i + 1, GRADE_FEATURES[c], float(loss)) for i, (c, loss) in enumerate(steps)]
    return spark.createDataFrame(rows, "step int, feature string, loss double")


def nested_ridge_vs_ols(spark: SparkSession, base: str, lo: float = 1e-2, hi: float = 1e7, count: int = 50,
                        k: int = 10) -> DataFrame:
    """Outer ten-fold test MSE and R-squared of tuned ridge, least squares and the training mean.

    Inner folds are balanced within each outer fold under a second seed, so a
    single pass gives the Gram of every (outer, inner) cell.
    """
    rows = grade_rows(spark, base)
    outer = split.assign_folds(rows, "student_id", k, SEED, name="outer", base=1)
    cells = split.assign_folds(outer, "student_id", k, INNER_SEED, strata=["outer"], name="inner", base=1)
    cell = cells.withColumn("_cell", F.col("outer") * 100 + F.col("inner"))
    grams, _ = moments.complete_gram(cell, COLUMNS, group="_cell")
    lambdas = linear.lambda_grid(lo, hi, count)
    outers = sorted({c // 100 for c in grams})
    out = []
    for o in outers:
        test = linear.total([g for c, g in grams.items() if c // 100 == o])
        inner = {}
        for c, g in grams.items():
            if c // 100 != o:
                inner[c % 100] = inner.get(c % 100, 0) + g
        path = linear.cv_path(inner, lambdas)
        lam = float(lambdas[int(np.argmin(path["test_mse"].mean(axis=0)))])
        train = linear.Moments.from_gram(linear.total(inner.values()))
        n_test = test[0, 0]
        ridge = linear.fit(train, lam, standardise=True).sse(test) / n_test
        ols = linear.fit(train, 0.0, standardise=False).sse(test) / n_test
        none = linear.fit(train.select([]), 0.0, standardise=False).sse(linear.gram_subset(test, [])) / n_test
        for name, mse in (("ridge", ridge), ("ols", ols), ("none", none)):
            out.append((o, name, float(mse), float(1 - mse / none) if none > 0 else None))
    for name in ("ridge", "ols", "none"):
        mses = [r[2] for r in out if r[1] == name]
        nones = [r[2] for r in out if r[1] == "none"]
        out.append((0, name, float(np.mean(mses)), float(1 - sum(mses) / sum(nones))))
    return spark.createDataFrame(out, "fold int, model string, test_mse double, r2 double")


def nested_forward_selection(spark: SparkSession, base: str, outer: int = 5, inner: int = 10) -> DataFrame:
    """Errors of least squares on chosen features, on all and on none over outer folds, and the features that each fold picks.

    Features are chosen by forward selection over inner folds of the training part. All of it follows from one Gram matrix per pair
    of folds, so the rows are read once. Fold 0 holds the averages.
    """
    rows = split.assign_folds(grade_rows(spark, base), "student_id", outer, SEED, name="outer", base=1)
    rows = split.assign_folds(rows, "student_id", inner, INNER_SEED, strata=["outer"], name="inner", base=1)
    grams, _ = moments.complete_gram(rows.withColumn("cell", F.col("outer") * inner + F.col("inner") - 1), COLUMNS, group="cell")
    out = []
    for fold in sorted({cell // inner for cell in grams}):
        test = linear.total(g for cell, g in grams.items() if cell // inner == fold)
        parts: dict[int, np.ndarray] = {}
        for cell, gram in grams.items():
            if cell // inner != fold:
                parts[cell % inner] = parts.get(cell % inner, 0) + gram
        train = linear.total(parts.values())
        spread = [linear.Moments.from_gram(g).scatter[-1, -1] / g[0, 0] for g in (train, test)]  # from each part's own mean
        chosen = [feature for feature, _ in linear.forward_selection(parts, spread[0])]
        for model, features in (("selected", chosen), ("all", [*range(len(GRADE_FEATURES))])):
            fitted = linear.fit(linear.Moments.from_gram(train).select(features), standardise=False)
            errors = [fitted.sse(linear.gram_subset(g, features)) / g[0, 0] for g in (train, test)]
            out.append((fold, model, [GRADE_FEATURES[f] for f in features], *errors, *(1 - e / s for e, s in zip(errors, spread, strict=True))))
        out.append((fold, "none", [], *spread, 0.0, 0.0))
    none = np.mean([r[3:5] for r in out if r[1] == "none"], axis=0)
    for model in ("selected", "all", "none"):
        errors = np.mean([r[3:5] for r in out if r[1] == model], axis=0)
        out.append((0, model, None, *errors.tolist(), *(1 - errors / none).tolist()))
    return spark.createDataFrame([(f, m, c, *map(float, numbers)) for f, m, c, *numbers in out],
                                 "fold int, model string, features array<string>, train_mse double, test_mse double, "
                                 "train_r2 double, test_r2 double")
