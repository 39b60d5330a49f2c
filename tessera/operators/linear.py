"""Least squares and ridge regression solved from fold moment matrices.

One scan of the data (``moments.complete_gram`` grouped by fold) gives the
Gram matrix of ``[1, x, y]`` for every fold. Training moments of a fold are
the total minus that fold, every penalty value is one small solve on them,
and the test error of a fitted predictor on a fold is ``v' G_fold v`` with
``v`` the residual coefficients. So a whole penalty path, a cross-validation
and a greedy feature search cost one pass over the rows, whatever their
number; only ``(p + 2)^2`` numbers per fold reach the driver.

Ridge follows the textbook convention: minimise the sum of squared errors
plus ``lambda * w.w``, on features standardised by the training part's mean
and population deviation, intercept not penalised.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class Moments:
    """Centred moments of ``[x, y]`` on some set of rows (values shifted by a fixed vector)."""

    n: float
    mean: np.ndarray     # means of x then y, shifted coordinates
    scatter: np.ndarray  # centred cross-product matrix of [x, y]

    @classmethod
    def from_gram(cls, gram: np.ndarray) -> "Moments":
        n = float(gram[0, 0])
        if n <= 0:
            d = gram.shape[0] - 1
            return cls(0.0, np.zeros(d), np.zeros((d, d)))
        s = gram[0, 1:]
        mean = s / n
        return cls(n, mean, gram[1:, 1:] - np.outer(s, s) / n)

    def select(self, idx: Sequence[int]) -> "Moments":
        """Moments restricted to features ``idx`` (y is kept as the last coordinate)."""
        keep = list(idx) + [len(self.mean) - 1]
        return Moments(self.n, self.mean[keep], self.scatter[np.ix_(keep, keep)])


def gram_subset(gram: np.ndarray, idx: Sequence[int]) -> np.ndarray:
    """Gram of ``[1, x[idx], y]`` from the Gram of ``[1, x, y]``."""
    keep = [0] + [i + 1 for i in idx] + [gram.shape[0] - 1]
    return gram[np.ix_(keep, keep)]


def total(grams: Iterable[np.ndarray]) -> np.ndarray:
    grams = list(grams)
    return sum(grams[1:], grams[0].copy())


@dataclass
class Fit:
    """A fitted linear predictor in shifted raw coordinates: ``y = intercept + beta . x``."""

    beta: np.ndarray       # raw-scale slope per feature
    intercept: float       # in shifted coordinates
    weights: np.ndarray    # slopes on the standardised scale (equal to beta when not standardised)
    train_sse: float

    def residual_vector(self) -> np.ndarray:
        """``v`` with ``y - prediction = v . [1, x, y]``."""
        return np.concatenate([[-self.intercept], -self.beta, [1.0]])

    def sse(self, gram: np.ndarray) -> float:
        v = self.residual_vector()
        return float(max(v @ gram @ v, 0.0))


def fit(m: Moments, lam: float = 0.0, standardise: bool = True) -> Fit:
    """Ridge (``lam > 0``) or least squares (``lam == 0``, minimum-norm when singular)."""
    p = len(m.mean) - 1
    cxx, cxy, cyy = m.scatter[:p, :p], m.scatter[:p, p], m.scatter[p, p]
    if standardise and m.n > 0:
        sd = np.sqrt(np.clip(np.diag(cxx) / m.n, 0.0, None))
        scale = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
    else:
        scale = np.ones(p)
    a = cxx * np.outer(scale, scale)
    b = cxy * scale
    if p == 0:
        w = np.zeros(0)
    elif lam > 0:
        w = np.linalg.solve(a + lam * np.eye(p), b)
    else:
        w = np.linalg.pinv(a, rcond=1e-12, hermitian=True) @ b
    beta = w * scale
    intercept = m.mean[p] - float(beta @ m.mean[:p]) if p else m.mean[p]
    train_sse = float(max(cyy - 2 * w @ b + w @ a @ w, 0.0))
    return Fit(beta, float(intercept), w, train_sse)


def lambda_grid(lo: float, hi: float, count: int) -> np.ndarray:
    """``count`` values log-spaced from ``lo`` to ``hi`` inclusive."""
    return np.logspace(np.log10(lo), np.log10(hi), count)


def cv_path(grams: dict[int, np.ndarray], lambdas: Sequence[float], standardise: bool = True,
            idx: Sequence[int] | None = None) -> dict[str, np.ndarray]:
    """Per-fold train and test MSE and weight norm of every penalty, from fold Grams.

    Returns arrays of shape ``(folds, lambdas)`` under ``train_mse``, ``test_mse``
    and ``weight_norm``, plus ``folds`` (the fold keys in order).
    """
    keys = sorted(grams)
    full = total(grams.values())
    if idx is not None:
        full = gram_subset(full, idx)
    out = {k: np.zeros((len(keys), len(lambdas))) for k in ("train_mse", "test_mse", "weight_norm")}
    for i, f in enumerate(keys):
        g_test = grams[f] if idx is None else gram_subset(grams[f], idx)
        m_train = Moments.from_gram(full - g_test)
        n_test = g_test[0, 0]
        for j, lam in enumerate(lambdas):
            ft = fit(m_train, lam, standardise)
            out["train_mse"][i, j] = ft.train_sse / m_train.n if m_train.n else np.nan
            out["test_mse"][i, j] = ft.sse(g_test) / n_test if n_test else np.nan
            out["weight_norm"][i, j] = float(np.linalg.norm(ft.weights))
    out["folds"] = np.array(keys)
    return out


def forward_selection(grams: dict[int, np.ndarray], start_loss: float) -> list[tuple[int, float]]:
    """Greedy forward selection by mean fold test MSE of least squares.

    Returns ``[(feature index, loss after adding it), ...]``; stops when the
    best candidate does not strictly lower the loss.
    """
    p = next(iter(grams.values())).shape[0] - 2
    chosen: list[int] = []
    loss = start_loss
    steps = []
    while len(chosen) < p:
        best = None
        for c in range(p):
            if c in chosen:
                continue
            res = cv_path(grams, [0.0], standardise=False, idx=chosen + [c])
            err = float(np.nanmean(res["test_mse"][:, 0]))
            if best is None or err < best[1]:
                best = (c, err)
        if best is None or not best[1] < loss:
            break
        chosen.append(best[0])
        loss = best[1]
        steps.append(best)
    return steps
