"""Model kernels: batched Newton against MLlib's optimiser, k-means laws, validity against pair counting."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tessera.operators import cluster
from tessera.plans import specimens, wine


def _mllib(rows, feats, label, lam, family):
    n = rows.count()
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(rows)
    return LogisticRegression(labelCol=label, regParam=lam / n, standardization=False, maxIter=2000, tol=1e-12,
                              family=family).fit(data)


def test_kmeans_is_converged(spark, small):
    out = specimens.specimen_kmeans(spark, small).toPandas()
    pts = specimens.complete_specimens(spark, small).toPandas().set_index("specimen_id").loc[out["specimen_id"]]
    x = pts[specimens.MEASURES].to_numpy(float)
    cents = np.array(sorted({tuple(c) for c in out["centroid"]}))
    for c in cents:
        members = np.array([tuple(v) == tuple(c) for v in out["centroid"]])
        assert np.allclose(x[members].mean(0), c, atol=1e-6)
    d = np.sqrt(((x[:, None, :] - np.array([list(v) for v in out["centroid"]])[:, None, :][:, 0][:, None, :]) ** 2).sum(2))[:, 0]
    assert np.allclose(d, out["distance"], atol=1e-9)
    assert out["inertia"].iloc[0] == pytest.approx((out["distance"] ** 2).sum())


def test_validity_measures_match_pair_counting(spark):
    labels = ["a", "a", "b", "b", "b", "c", None, "a"]
    clusters = [1, 1, 1, 2, 2, 2, 3, 3]
    df = spark.createDataFrame(list(zip(labels, clusters)), "species string, cluster int")
    rand, jac, nmi, purity, entropy = cluster.external_validity(df, "species", "cluster")
    f11 = f00 = f10 = f01 = 0
    for (a1, c1), (a2, c2) in itertools.combinations(zip(labels, clusters), 2):
        same_a, same_c = a1 == a2, c1 == c2
        f11 += same_a and same_c
        f00 += not same_a and not same_c
        f10 += same_a and not same_c
        f01 += not same_a and same_c
    assert rand == pytest.approx((f00 + f11) / 28)
    assert jac == pytest.approx(f11 / (f01 + f10 + f11))
    assert purity == pytest.approx((2 + 2 + 1) / 8)
    h = -(2 / 3 * math.log(2 / 3) + 1 / 3 * math.log(1 / 3))
    assert entropy == pytest.approx((3 * h + 3 * h + 2 * math.log(2)) / 8)
    assert 0 <= nmi <= 1


def test_tree_root_split_is_the_exact_best(spark, small):
    df = wine.complete_wines(spark, small).toPandas()
    x, y = df[wine.MEASURES].to_numpy(float), df["is_red"].to_numpy(int)
    n = len(y)

    def gini(c, r):
        return 0.0 if c == 0 else 1 - (r / c) ** 2 - (1 - r / c) ** 2

    best = None
    for j, _ in enumerate(wine.MEASURES):
        vals = np.unique(x[:, j])
        for a, b in zip(vals, vals[1:]):
            t = (a + b) / 2
            left = x[:, j] <= t
            imp = (left.sum() * gini(left.sum(), y[left].sum()) + (~left).sum() * gini((~left).sum(), y[~left].sum())) / n
            if best is None or imp < best[0] - 1e-12:
                best = (imp, wine.MEASURES[j], t)
    nodes = wine.wine_decision_tree(spark, small).toPandas().set_index("node_id")
    root = nodes.loc[0]
    assert root["feature"] == best[1] and root["threshold"] == pytest.approx(best[2])
    assert root["n"] == n and root["n_red"] == y.sum()
    inner = nodes[nodes["feature"].notna()]
    for node_id in inner.index:
        kids = nodes[nodes["parent_id"] == node_id]
        assert kids["n"].sum() == nodes.loc[node_id, "n"]


def test_mixture_k1_is_the_gaussian_fit_and_posteriors_are_valid(spark, small):
    from tessera.operators import mixture

    rows = specimens._mixture_rows(spark, small).cache()
    x = np.array([r["x"] for r in rows.collect()])
    (m,) = mixture.fit(rows, 4, [mixture.Mixture(1, 0, 0)])
    cov = np.cov(x.T, bias=True) + 1e-6 * np.eye(4)
    diff = x - x.mean(0)
    ll = -0.5 * (np.einsum("ni,ij,nj->n", diff, np.linalg.inv(cov), diff).sum()
                 + len(x) * (np.linalg.slogdet(cov)[1] + 4 * math.log(2 * math.pi)))
    assert m.loglik == pytest.approx(ll, rel=1e-9)
    out = specimens.specimen_gaussian_mixture(spark, small).toPandas()
    assert ((out["posterior"] > 0) & (out["posterior"] <= 1 + 1e-12)).all()
    assert len(out) == len(x)


def test_mixtures_fitted_together_equal_their_own_fits_wherever_the_data_lie(spark):
    from tessera.operators import mixture

    rng = np.random.default_rng(3)
    x = np.round(np.vstack([rng.normal(0, 1, (400, 2)), rng.normal(9, 2, (300, 2))]) * 64) / 64  # exact after the move, too
    made = [(i, i % 3 + 1, row.tolist(), (row + 2.0 ** 26).tolist()) for i, row in enumerate(x)]
    table = spark.createDataFrame(made, "id long, fold int, x array<double>, far array<double>")
    near, far = table.select("id", "fold", "x"), table.select("id", "fold", F.col("far").alias("x"))
    kinds = [(1, 0), (2, 0), (2, 3), (1, 2)]
    together = mixture.fit(near, 2, [mixture.Mixture(k, held, 0) for k, held in kinds])
    moved = mixture.fit(far, 2, [mixture.Mixture(k, held, 0) for k, held in kinds])
    for m, other, (k, held) in zip(together, moved, kinds, strict=True):
        (alone,) = mixture.fit(near, 2, [mixture.Mixture(k, held, 0)])
        assert m.n == sum(fold != held for _, fold, *_ in made)
        assert m.loglik == pytest.approx(alone.loglik, rel=1e-9) and m.loglik == pytest.approx(other.loglik, rel=1e-6)
        assert np.allclose(m.means, alone.means) and np.allclose(m.means + 2.0 ** 26, other.means)
    kept = x[[fold == 3 for _, fold, *_ in made]]
    means, params = together[2].means, together[2].params()
    density = np.exp(mixture.component_log_densities(kept, means, *params)).sum(1)
    assert mixture.held_out_loglik(near, 2, [together[2]]) == [pytest.approx(np.log(density).sum(), rel=1e-9)]
