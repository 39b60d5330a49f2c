"""Softmax fits of many folds and penalties against one fit at a time."""

import numpy as np
import pytest
from tessera.operators.sums import SCHEMA, array_batch, array_sums


def test_array_sums(spark):
    def parts(batches):
        for batch in batches:
            for k in batch["id"].to_pylist():
                yield array_batch([0, k % 3 + 1], [np.ones(2), np.arange(4) * k])

    got = array_sums(spark.range(0, 100, numPartitions=7).mapInArrow(parts, SCHEMA))
    assert got[0].tolist() == [100, 100]
    assert all(got[j + 1].tolist() == (np.arange(4) * sum(range(j, 100, 3))).tolist() for j in range(3))


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 4))
    y = (x @ rng.normal(size=(4, 3)) + rng.gumbel(size=(900, 3))).argmax(axis=1)
    data = [(x[k].tolist(), int(y[k]), k % 3 + 1, k // 3 % 3 + 1) for k in range(900)]
    return spark.createDataFrame(data, "x array<double>, y int, _o int, _i int").repartition(5).cache()
