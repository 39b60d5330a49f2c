"""Rank codes, nested feature selection and diagonal mixtures against NumPy and pandas."""

import numpy as np
import pytest

from tessera.operators import encode, mixture
from tessera.plans import regression, students
from tessera.plans.common import current_students
from tessera.sources.enrollments import FEATURES


def test_rank_codes_have_no_gaps(spark):
    rows = [(i, float(i * 7 % 13) if i % 5 else None, -(i % 3)) for i in range(60)]
    found = encode.rank_codes(spark.createDataFrame(rows, "k long, a double, b int").repartition(4), "k", ["a", "b"])
    found = found.toPandas().sort_values("k")
    expected = found.assign(a=[r[1] for r in rows], b=[r[2] for r in rows])
    for c in "ab":
        assert found[c].astype(float).equals(expected[c].astype(float).rank(method="dense"))


def test_collinear_rank_codes_match_pandas(spark, small):
    found = students.collinear_rank_codes(spark, small).toPandas()
    values = current_students(spark, small, FEATURES).toPandas()[FEATURES].astype(float)
    codes = values.rank(method="dense").corr()
    pairs = {(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:] if abs(codes.loc[a, b]) > 0.7}
    assert pairs and set(zip(found["col_a"], found["col_b"])) == pairs and len(found) == len(pairs)
    for r in found.itertuples():
        assert r.r_codes == pytest.approx(codes.loc[r.col_a, r.col_b])
        assert r.r_values == pytest.approx(values[r.col_a].corr(values[r.col_b]))


def test_nested_selection_errors_match_refits(spark, small):
    found = regression.nested_forward_selection(spark, small).toPandas().set_index(["fold", "model"])
    assert len(found) == 18
    rows = regression.split.assign_folds(regression.grade_rows(spark, small), "student_id", 5, regression.SEED, name="outer",
                                         base=1).toPandas()
    for fold in range(1, 6):
        train, test = rows[rows["outer"] != fold], rows[rows["outer"] == fold]
        for model in ("selected", "all"):
            r = found.loc[(fold, model)]
            x, z = (np.c_[np.ones(len(p)), p[list(r["features"])]] for p in (train, test))
            w = np.linalg.lstsq(x, train[regression.GRADE_TARGET], rcond=1e-12)[0]
            assert r["train_mse"] == pytest.approx(((train[regression.GRADE_TARGET] - x @ w) ** 2).mean(), rel=1e-5)
            assert r["test_mse"] == pytest.approx(((test[regression.GRADE_TARGET] - z @ w) ** 2).mean(), rel=1e-4)
        none = found.loc[(fold, "none")]
        assert none["test_mse"] == pytest.approx(test[regression.GRADE_TARGET].var(ddof=0))
        assert found.loc[(fold, "all"), "train_mse"] <= found.loc[(fold, "selected"), "train_mse"] + 1e-9 <= none["train_mse"] + 1e-6
    assert found.loc[(0, "all"), "test_mse"] == pytest.approx(np.mean([found.loc[(f, "all"), "test_mse"] for f in range(1, 6)]))


def plain_em(x, means, passes, reg=1e-6):
    share = np.eye(len(means))[((x[:, None] - means) ** 2).sum(2).argmin(1)]
    for _ in range(passes):
        n = share.sum(0)
        means = share.T @ x / n[:, None]
        var = np.stack([(share[:, k, None] * (x - m) ** 2).sum(0) / n[k] for k, m in enumerate(means)]) + reg
        logs = np.stack([np.log(n[k] / len(x)) - 0.5 * (((x - m) ** 2 / var[k]) + np.log(2 * np.pi * var[k])).sum(1)
                         for k, m in enumerate(means)], 1)
        density = np.log(np.exp(logs - logs.max(1, keepdims=True)).sum(1)) + logs.max(1)
        share = np.exp(logs - density[:, None])
    return density


def test_diagonal_mixture_matches_plain_em(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(c, s, (150, 4)) for c, s in ((0, 1), (3, 0.5), (1, 2))])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, x array<double>").repartition(4)
    centres = x[[0, 200, 400]]
    model = mixture.fit_diagonal(rows, centres, tol=1e-9)
    found = mixture.assign_diagonal(rows, model).toPandas().sort_values("id")
    assert found["log_density"].mean() == pytest.approx(plain_em(x, centres, 400).mean(), abs=1e-5)
    assert found["posterior"].between(1 / 3, 1).all()
    with pytest.raises(RuntimeError):
        mixture.fit_diagonal(rows, centres, tol=1e-9, limit=2)
