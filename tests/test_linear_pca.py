"""Linear models and principal components against direct NumPy solutions on the same rows."""

import numpy as np
import pytest
from oracle import duck

from tessera.operators import linear, split
from tessera.plans import regression, students, wine
from tessera.plans.common import CURRENT_RECORDS_SQL
from tessera.sources.enrollments import FEATURES, GRADE_FEATURES, GRADE_TARGET


@pytest.fixture(scope="module")
def grade_matrix(medium):
    cols = ", ".join(GRADE_FEATURES + [GRADE_TARGET])
    nn = " AND ".join(f"{c} IS NOT NULL" for c in GRADE_FEATURES + [GRADE_TARGET])
    df = duck(medium).execute(f"WITH {CURRENT_RECORDS_SQL} SELECT student_id, {cols} FROM current_records "
                              f"WHERE {nn} ORDER BY student_id").df()
    return df


def _ridge_np(x, y, lam):
    mu, sd = x.mean(0), x.std(0)
    z = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1), 0.0)
    w = np.linalg.solve(z.T @ z + lam * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    return w, y.mean(), mu, sd


def test_ridge_fit_matches_numpy(spark, medium, grade_matrix):
    x = grade_matrix[GRADE_FEATURES].to_numpy(float)
    y = grade_matrix[GRADE_TARGET].to_numpy(float)
    w, b, _, _ = _ridge_np(x, y, 10.0)
    got = {r["feature"]: r["weight"] for r in regression.ridge_fit(spark, medium, 10.0).collect()}
    assert np.allclose([got[f] for f in GRADE_FEATURES], w, rtol=1e-6, atol=1e-8)
    assert got["intercept"] == pytest.approx(b, rel=1e-9)


def test_ridge_path_matches_per_fold_numpy(spark, medium, grade_matrix):
    rows = regression.grade_rows(spark, medium)
    folds = {r["student_id"]: r["fold"] for r in
             split.assign_folds(rows, "student_id", 10, regression.SEED, base=1).select("student_id", "fold").collect()}
    f = grade_matrix["student_id"].map(folds).to_numpy()
    x = grade_matrix[GRADE_FEATURES].to_numpy(float)
    y = grade_matrix[GRADE_TARGET].to_numpy(float)
    lambdas = linear.lambda_grid(1e-2, 1e7, 50)
    path = regression.ridge_lambda_path(spark, medium).orderBy("lambda").collect()
    for j in (0, 17, 33, 49):
        tests, trains, norms = [], [], []
        for k in range(1, 11):
            tr, te = f != k, f == k
            w, b, mu, sd = _ridge_np(x[tr], y[tr], lambdas[j])
            beta = np.where(sd > 0, w / np.where(sd > 0, sd, 1), 0)
            tests.append(np.mean((y[te] - b - (x[te] - mu) @ beta) ** 2))
            trains.append(np.mean((y[tr] - b - (x[tr] - mu) @ beta) ** 2))
            norms.append(np.linalg.norm(w))
        assert path[j]["test_mse"] == pytest.approx(np.mean(tests), rel=1e-6)
        assert path[j]["train_mse"] == pytest.approx(np.mean(trains), rel=1e-6)
        assert path[j]["mean_weight_norm"] == pytest.approx(np.mean(norms), rel=1e-6)
    norms = [r["mean_weight_norm"] for r in path]
    assert all(a >= b - 1e-9 for a, b in zip(norms, norms[1:]))
    assert sum(r["is_best"] for r in path) == 1


def test_forward_selection_loss_decreases(spark, medium):
    steps = regression.forward_feature_selection(spark, medium).orderBy("step").collect()
    losses = [r["loss"] for r in steps]
    assert losses and all(a > b for a, b in zip(losses, losses[1:]))
    assert len({r["feature"] for r in steps}) == len(steps)


def test_nested_summary_none_has_zero_r2(spark, medium):
    rows = regression.nested_ridge_vs_ols(spark, medium).collect()
    assert len(rows) == 33
    none0 = [r for r in rows if r["fold"] == 0 and r["model"] == "none"][0]
    assert none0["r2"] == pytest.approx(0.0, abs=1e-12)


def test_wine_ols_matches_lstsq(spark, medium):
    feats = [c for c in wine.MEASURES if c != "alcohol"]
    nn = " AND ".join(f"{c} IS NOT NULL" for c in wine.MEASURES)
    df = duck(medium).execute(f"SELECT * FROM wine_samples WHERE {nn}").df()
    a = np.hstack([df[feats].to_numpy(float), np.ones((len(df), 1))])
    coef, *_ = np.linalg.lstsq(a, df["alcohol"].to_numpy(float), rcond=None)
    got = {r["feature"]: r["weight"] for r in wine.wine_ols_fit(spark, medium).collect()}
    pred_np = a @ coef
    pred = a @ np.array([got[f] for f in feats] + [got["intercept"]])
    assert np.allclose(pred, pred_np, rtol=1e-6, atol=1e-6)
    res = wine.wine_ols_residuals(spark, medium).toPandas()
    assert abs(res["residual"].sum()) < 1e-6 * len(res)


def test_student_pca_matches_eigh(spark, medium):
    cols = ", ".join(FEATURES)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
    df = duck(medium).execute(f"WITH {CURRENT_RECORDS_SQL} SELECT student_id, {cols} FROM current_records WHERE {nn}").df()
    x = df[FEATURES].to_numpy(float)
    sd = x.std(0)
    z = np.where(sd > 0, (x - x.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    got = students.pca_variance(spark, medium).orderBy("component").toPandas()
    assert np.allclose(got["eigenvalue"], vals, atol=1e-8)
    scores = students.pca_scores(spark, medium).toPandas()
    assert len(scores) == len(df)
    assert np.allclose(scores[["pc1", "pc2", "pc3"]].var(ddof=0), vals[:3], rtol=1e-6)
    load = students.pca_loadings(spark, medium).toPandas()
    v = load.pivot(index="feature", columns="component", values="loading").loc[FEATURES].to_numpy()
    assert np.allclose(v.T @ v, np.eye(len(FEATURES)), atol=1e-8)
