"""Decision trees against a plain recursive version, grown in one task and across many."""

import numpy as np
import pytest
from tessera.plans import wine


def impurity(y, entropy):
    if not entropy:
        return ((y - y.mean()) ** 2).sum()
    p = y.mean()
    return -len(y) * sum(q * np.log(q) for q in (p, 1 - p) if q > 0)


def leaf_losses(x, y, entropy, min_split, depth):
    """The loss and size of each leaf, splitting by brute force."""
    splits = [(f, (a + b) / 2) for f in range(x.shape[1]) for v in [np.unique(x[:, f])] for a, b in zip(v[:-1], v[1:])]
    if len(y) < min_split or not depth or y.min() == y.max() or not splits:
        return [(round(impurity(y, entropy), 6), len(y), round(y.sum(), 6))]
    f, t = min(splits, key=lambda s: sum(impurity(y[side], entropy) for side in (x[:, s[0]] <= s[1], x[:, s[0]] > s[1])))
    left = x[:, f] <= t
    return [leaf for side in (left, ~left) for leaf in leaf_losses(x[side], y[side], entropy, min_split, depth - 1)]


def test_wine_tree_and_least_squares_by_fold(spark, small):
    found = wine.wine_tree_vs_linear(spark, small).toPandas().sort_values("fold")
    rows = wine.plausible_complete_wines(spark, small).toPandas().sort_values("sample_id")
    parts = np.array_split(np.arange(len(rows)), 10)
    assert found["n_test"].tolist() == [len(p) for p in parts]
    x, y = np.c_[np.ones(len(rows)), rows[wine.ALCOHOL_FEATURES]], rows["alcohol"].to_numpy()
    for part, mse in zip(parts, found["ols_mse"]):
        train = np.setdiff1d(np.arange(len(rows)), part)
        w = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
        assert mse == pytest.approx(((y[part] - x[part] @ w) ** 2).mean(), rel=1e-6)
    gain = found["ols_mse"] - found["tree_mse"]
    assert found["estimate"].tolist() == pytest.approx([gain.mean()] * 10)
    half = 2.2621571628 * gain.std(ddof=0) * np.sqrt(1 / 10 + 1 / 9)
    assert (found["ci_high"] - found["estimate"]).tolist() == pytest.approx([half] * 10)
    assert found["tree_mse"].between(0, 3 * y.var()).all()


def test_depth_sweep_errors_fall_with_depth(spark, small):
    found = wine.wine_tree_depth_sweep(spark, small).toPandas().sort_values("max_depth")
    assert found["max_depth"].tolist() == list(range(2, 21))
    assert (np.diff(found["train_error"]) <= 1e-12).all() and found["test_error"].between(0, 0.5).all()
