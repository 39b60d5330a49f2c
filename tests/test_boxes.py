"""The tree of boxes: few leaves are searched however many there are, and spanning trees equal Prim's, also between far clusters."""

import numpy as np
import pytest

from tessera.operators import linkage


def frame(spark, x, key="id"):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], f"{key} long, v array<double>").repartition(3)


@pytest.mark.parametrize("copies", [1, 3])
def test_spanning_tree_of_far_clusters_equals_prim(spark, copies):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(c, 1, (120, 3)) for c in (0, 60, 200)] + [[[900.0, 0, 0]]]).round(2)
    x = np.repeat(x, copies, axis=0)
    edges = linkage.minimum_spanning_tree(frame(spark, x), leaf_rows=15).toPandas()
    d = np.sqrt(((x[:, None] - x) ** 2).sum(2))
    best, left, lengths = d[0].copy(), np.arange(len(x)) > 0, []
    while left.any():
        j = np.where(left, best, np.inf).argmin()
        lengths.append(best[j])
        left[j] = False
        best = np.minimum(best, d[j])
    assert np.allclose(np.sort(edges["distance"]), np.sort(lengths))
