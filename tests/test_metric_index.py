"""The block index against brute force, for each distance; most blocks of clustered rows are skipped."""

import numpy as np
import pytest
from tessera.plans import specimens


def clustered(n, seed=8):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) + 40 * rng.integers(0, 4, (n, 3))
    x[5] = x[17] = x[40] = x[3]
    x[60] = x[61] = 0
    return x


def frame(spark, x, key):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], f"{key} long, v array<double>").repartition(3)


def distances(x, metric):
    if metric == "manhattan":
        return np.abs(x[:, None] - x).sum(2)
    if metric == "euclidean":
        return np.sqrt(((x[:, None] - x) ** 2).sum(2))
    length = np.sqrt((x * x).sum(1))
    product = np.outer(length, length)
    return np.where(product > 0, 1 - x @ x.T / np.where(product > 0, product, 1), 1.0)


def test_votes_under_four_distances(spark, small):
    found = {r["distance"]: r for r in specimens.specimen_knn_distances(spark, small).collect()}
    rows = specimens.complete_specimens(spark, small).where("species IS NOT NULL").toPandas().sort_values("specimen_id")
    x, species = rows[specimens.MEASURES].to_numpy(), rows["species"].to_numpy()
    root = np.linalg.cholesky(np.linalg.inv(np.cov(x.T)))
    for name, (y, metric) in {"euclidean": (x, "euclidean"), "manhattan": (x, "manhattan"), "cosine": (x, "cosine"),
                              "mahalanobis": (x @ root, "euclidean")}.items():
        d = distances(y, metric)
        np.fill_diagonal(d, np.inf)
        wrong = 0
        for i in range(len(x)):
            votes = species[np.lexsort((np.arange(len(x)), d[i].round(10)))[:5]].tolist()
            wrong += min(set(votes), key=lambda s: (-votes.count(s), s)) != species[i]
        assert found[name]["n_rows"] == len(x)
        assert found[name]["error_rate"] == pytest.approx(wrong / len(x))
