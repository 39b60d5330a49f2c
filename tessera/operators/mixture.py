"""Gaussian mixtures with full covariances, fitted by EM for many models in one loop.

Every EM iteration is one pass over the rows: each task computes, for every
still-running model, the responsibilities of its rows and adds up the
sufficient statistics (row count, weighted sums, weighted cross-products and
the log-likelihood); the driver turns them into new weights, means and
covariances (plus ``reg`` on the diagonal). Models differ in the number of
components, the held-out fold (rows of that fold are not trained on) and the
starting rows, so a whole selection study (K = 1..10, all rows and ten
folds, several starts) shares the same passes. A model stops when its mean
log-likelihood changes by less than ``tol``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.pairs import from_bytes, narrow, to_bytes
from tessera.operators.sums import SCHEMA, array_batch, array_sums

# Rows and components that a task computes at once; together they keep its arrays in the cache.
LOT_ROWS = 512
LOT_COMPONENTS = 64


@dataclass
class Mixture:
    k: int
    held_out: int          # fold left out of training; 0 trains on every row
    start: int
    weights: np.ndarray = field(default=None)
    means: np.ndarray = field(default=None)
    covs: np.ndarray = field(default=None)
    loglik: float = -np.inf
    n: float = 0.0
    iterations: int = 0
    done: bool = False

    def params(self):
        """Cholesky factors of the precision and log normalising terms per component."""
        d = self.means.shape[1]
        prec_chol, log_norm = [], []
        for c in range(self.k):
            chol = np.linalg.cholesky(self.covs[c])
            inv = np.linalg.inv(chol)
            prec_chol.append(inv)
            log_norm.append(math.log(self.weights[c]) - np.log(np.diag(chol)).sum() - 0.5 * d * math.log(2 * math.pi))
        return np.array(prec_chol), np.array(log_norm)


def component_log_densities(x: np.ndarray, means: np.ndarray, prec_chol: np.ndarray, log_norm: np.ndarray) -> np.ndarray:
    """log(pi_c N(x | mu_c, Sigma_c)) for every row and component."""
    out = np.empty((len(x), len(means)))
    for c in range(len(means)):
        z = (x - means[c]) @ prec_chol[c].T
        out[:, c] = log_norm[c] - 0.5 * (z * z).sum(1)
    return out


def _logsumexp(a: np.ndarray) -> np.ndarray:
    m = a.max(axis=1, keepdims=True)
    return (np.log(np.exp(a - m).sum(axis=1, keepdims=True)) + m)[:, 0]


def _initial(models: list[Mixture], rows: DataFrame, d: int, reg: float, cov0: np.ndarray) -> None:
    """Start each model from K distinct training rows taken in a seeded hash order."""
    starts = sorted({m.start for m in models})
    kmax = max(m.k for m in models)
    folds = max(1, len({m.held_out for m in models}))
    picks = {}
    for s in starts:
        got = (rows.orderBy(F.xxhash64(F.lit(s), F.col("id")), "id").limit(kmax * (folds + 1) + 10)
               .select("fold", "x").collect())
        picks[s] = [(r["fold"], np.asarray(r["x"], dtype=float)) for r in got]
    for m in models:
        chosen = [x for f, x in picks[m.start] if f != m.held_out][: m.k]
        m.means = np.resize(chosen, (m.k, d))  # fewer rows than components begin several of them
        m.covs = np.array([cov0 + reg * np.eye(d)] * m.k)
        m.weights = np.full(m.k, 1.0 / m.k)


def fit(rows: DataFrame, d: int, models: list[Mixture], reg: float = 1e-6, tol: float = 1e-3,
        max_iter: int = 100) -> list[Mixture]:
    """Run EM for all models on ``rows`` (``id long, fold int, x array<double>``)."""
    src = rows.select("id", "fold", "x").cache()
    stats = src.select(F.posexplode("x").alias("j", "v")).groupBy("j").agg(F.var_pop("v").alias("s")).collect()
    cov0 = np.diag([r["s"] for r in sorted(stats, key=lambda r: r["j"])])
    _initial(models, src, d, reg, cov0)
    centre = np.mean([m.means.mean(0) for m in models], axis=0)  # products of small values lose less to rounding
    for it in range(1, max_iter + 1):
        running = [m for m in models if not m.done]
        if not running:
            break
        sums = _estep(src, d, running, centre)
        for m, (n, ll, nk, sk, qk) in zip(running, sums):
            mean_ll = ll / n if n else -np.inf
            nk = np.maximum(nk, 10 * np.finfo(float).eps)
            m.weights = nk / nk.sum()
            shifted = sk / nk[:, None]
            m.means = shifted + centre
            m.covs = qk / nk[:, None, None] - np.einsum("ci,cj->cij", shifted, shifted) + reg * np.eye(d)
            m.iterations = it
            if abs(mean_ll - m.loglik / max(m.n, 1)) < tol and np.isfinite(m.loglik):
                m.done = True
            m.loglik, m.n = ll, n
    # Log-likelihood of the final parameters, on each model's training rows.
    for m, (n, ll, *_rest) in zip(models, _estep(src, d, models, centre)):
        m.loglik, m.n = ll, n
    src.unpersist()
    return models


def _lots(models: list[Mixture], centre: np.ndarray) -> list[tuple[list[int], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Models with equally many components, a few at a time: (places, held-out folds, turns, turned means, log normalising terms)."""
    by_k: dict[int, list[int]] = {}
    for i, m in enumerate(models):
        by_k.setdefault(m.k, []).append(i)
    lots = []
    for k, places in by_k.items():
        size = max(1, LOT_COMPONENTS // k)
        for some in (places[at:at + size] for at in range(0, len(places), size)):
            prec, lnorm = (np.stack(part) for part in zip(*(models[i].params() for i in some), strict=True))
            means = np.stack([models[i].means for i in some]) - centre
            lots.append((some, np.array([models[i].held_out for i in some]), prec.reshape(-1, len(centre)),
                         (prec @ means[..., None]).reshape(-1, 1), lnorm))
    return lots


def _chunks(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(folds, columns x rows around ``centre``) of a bounded number of rows."""
    for batch in (b.slice(at, LOT_ROWS) for b in batches for at in range(0, len(b), LOT_ROWS)):
        yield batch["fold"].to_numpy(), np.ascontiguousarray((_matrix(batch) - centre).T)


def _shares(x: np.ndarray, turns: np.ndarray, turned_means: np.ndarray, lnorm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Responsibilities (models x components x rows) and log densities (models x rows); ``x`` is columns x rows."""
    turned = turns @ x
    turned -= turned_means
    np.square(turned, out=turned)
    logs = turned.reshape(*lnorm.shape, *x.shape).sum(2)
    logs *= -0.5
    logs += lnorm[..., None]
    top = logs.max(1)
    logs -= top[:, None]
    np.exp(logs, out=logs)
    total = logs.sum(1)
    logs /= total[:, None]
    return logs, np.log(total) + top


def _estep(src: DataFrame, d: int, models: list[Mixture], centre: np.ndarray):
    """(rows, log-likelihood, weights, weighted sums, weighted products) of each model's training rows, taken around ``centre``."""
    lots = _lots(models, centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(held), 2)) for _, held, *_ in lots]
        products = [np.zeros((lnorm.size, 1 + d + d * d)) for *_, lnorm in lots]
        for fold, x in _chunks(batches, centre):
            powers = np.vstack([np.ones(len(fold)), x, (x[:, None] * x).reshape(d * d, -1)]).T
            for (_, held, *model), total, product in zip(lots, sums, products, strict=True):
                share, density = _shares(x, *model)
                kept = (fold != held[:, None]).astype(float)
                share *= kept[:, None]
                total += np.column_stack([kept.sum(1), (density * kept).sum(1)])
                product += share.reshape(len(product), -1) @ powers
        found = [(i, np.concatenate([own, part.ravel()])) for (places, *_), total, product in zip(lots, sums, products, strict=True)
                 for i, own, part in zip(places, total, np.split(product, len(places)), strict=True)]
        yield array_batch(*zip(*found, strict=True))

    got = array_sums(src.select("fold", "x").mapInArrow(run, SCHEMA))
    out = []
    for i, m in enumerate(models):
        product = got[i][2:].reshape(m.k, -1)
        out.append((*got[i][:2], product[:, 0], product[:, 1:1 + d], product[:, 1 + d:].reshape(m.k, d, d)))
    return out


def free_parameters(k: int, d: int) -> int:
    """Weights, means and full covariances of a k-component mixture in d dimensions."""
    return (k - 1) + k * d + k * d * (d + 1) // 2


def held_out_loglik(rows: DataFrame, d: int, models: list[Mixture]) -> list[float]:
    """Summed log-likelihood of each model's held-out fold rows."""
    centre = np.mean([m.means.mean(0) for m in models], axis=0)
    lots = _lots(models, centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(len(models))
        for fold, x in _chunks(batches, centre):
            for places, held, *model in lots:
                acc[places] += (_shares(x, *model)[1] * (fold == held[:, None])).sum(1)
        yield array_batch([0], [acc])

    return array_sums(rows.select("fold", "x").mapInArrow(run, SCHEMA))[0].tolist()


def assign(rows: DataFrame, d: int, model: Mixture) -> DataFrame:
    """``(id, component, posterior, log_density)`` per row under a fitted mixture (components from 1)."""
    means, (prec, lnorm) = model.means, model.params()

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy()).astype(float)
            lp = component_log_densities(x, means, prec, lnorm)
            lse = _logsumexp(lp)
            post = np.exp(lp - lse[:, None])
            best = post.argmax(axis=1)
            yield pd.DataFrame({"id": pdf["id"].to_numpy(), "component": (best + 1).astype(np.int32),
                                "posterior": post[np.arange(len(x)), best], "log_density": lse})

    return rows.select("id", "x").mapInPandas(run, "id long, component int, posterior double, log_density double")


@dataclass
class DiagonalMixture:
    """Components without correlations: a weight, means and variances each."""

    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def log_densities(self, x: np.ndarray) -> np.ndarray:
        """log(weight * density) for every row and component."""
        precision = 1 / self.variances
        spread = (x * x) @ precision.T - 2 * x @ (self.means * precision).T + (self.means ** 2 * precision).sum(1)
        with np.errstate(divide="ignore"):  # a component may have lost all its rows
            return np.log(self.weights) - 0.5 * (spread + np.log(2 * math.pi * self.variances).sum(1))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def fit_diagonal(rows: DataFrame, centres: np.ndarray, reg: float = 1e-6, tol: float = 1e-6, limit: int = 2000) -> DiagonalMixture:
    """Fit a mixture with diagonal covariances to ``x`` by EM, begun at the clusters around ``centres``.

    Each pass sends three sums per component back: weights, weighted values and weighted squares. It ends once the mean
    log-likelihood changes by less than ``tol``, and fails if ``limit`` passes don't suffice.
    """
    k, d = centres.shape
    shift = centres.mean(0)  # squares of shifted values lose less to rounding

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            values = pa.RecordBatch.from_arrays([pa.array(narrow(_matrix(batch).ravel()))], names=["x"])
            yield pa.RecordBatch.from_arrays([pa.array([to_bytes(values)], pa.binary())], names=["pack"])

    # Every pass reads all vectors, so they are kept as whole matrices, which a task takes without converting rows.
    vectors = rows.select("x").mapInArrow(pack, "pack binary").cache()

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for x in (from_bytes(p.as_buffer())["x"].to_numpy().reshape(-1, d) for batch in batches for p in batch["pack"]):
            yield from (x[at:at + LOT_ROWS] - shift for at in range(0, len(x), LOT_ROWS))

    def sums(model: DiagonalMixture | None) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(2 + k * (1 + 2 * d))
            for x in matrices(batches):
                if model is None:
                    near = ((centres - shift) ** 2).sum(1) - 2 * x @ (centres - shift).T
                    share, density = np.eye(k)[near.argmin(1)], np.zeros(len(x))
                else:
                    logs = model.log_densities(x)
                    density = _logsumexp(logs)
                    share = np.exp(logs - density[:, None])
                total += np.concatenate([[len(x), density.sum()], share.sum(0), (share.T @ x).ravel(), (share.T @ (x * x)).ravel()])
            yield array_batch([0], [total])

        return array_sums(vectors.mapInArrow(add, SCHEMA))[0]

    def update(total: np.ndarray) -> DiagonalMixture:
        weight, first, second = total[2:2 + k], *total[2 + k:].reshape(2, k, d)
        size = np.maximum(weight, 1e-12)[:, None]
        means = first / size
        return DiagonalMixture(weight / weight.sum(), means, np.maximum(second / size - means ** 2, 0) + reg)

    model, before = update(sums(None)), -math.inf
    for _ in range(limit):
        total = sums(model)
        if abs(total[1] / total[0] - before) < tol:
            vectors.unpersist()
            return DiagonalMixture(model.weights, model.means + shift, model.variances)
        model, before = update(total), total[1] / total[0]
    raise RuntimeError(f"the mixture has not settled after {limit} passes")


def assign_diagonal(rows: DataFrame, model: DiagonalMixture) -> DataFrame:
    """``(id, component, posterior, log_density)`` per row; components count from 1, ties go to the lowest."""
    centre = model.means.mean(0)
    shifted = DiagonalMixture(model.weights, model.means - centre, model.variances)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            # One row at a time in the products, so that equal rows get equal results wherever they lie in a batch.
            logs = np.stack([shifted.log_densities(x[None])[0] for x in _matrix(batch) - centre])
            density = _logsumexp(logs)
            best = logs.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(best + 1, pa.int32()), pa.array(np.minimum(np.exp(logs.max(1) - density), 1.0)), pa.array(density)],
                names=["id", "component", "posterior", "log_density"])

    return rows.select("id", "x").mapInArrow(place, "id long, component int, posterior double, log_density double")
