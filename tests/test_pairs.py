"""Every pair of rows meets once, and a row gets a bounded number of partial results, however many packs there are."""

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import  pairs


def test_every_pair_meets_once(spark):
    def work(own, packs):
        met = np.concatenate([pack["id"].to_numpy() for pack in packs])
        return pa.RecordBatch.from_pydict({"id": own["id"], "n": [len(met)] * len(own), "total": [int(met.sum())] * len(own)})

    left, right = spark.range(45), spark.range(400)
    for order in (None, "id"):
        parts = pairs.across(left, right, work, "id long, n long, total long", order, pack_rows=10).toPandas().groupby("id")
        assert parts["n"].sum().tolist() == [400] * 45 and parts["total"].sum().tolist() == [sum(range(400))] * 45
        assert parts.size().max() <= pairs.STRETCHES
    assert pairs.across(left, right.limit(0), work, "id long, n long, total long").count() == 0


def test_narrow_numbers_are_the_same_numbers():
    for values, kind in ((np.array([3.0, -127.0]), np.int8), (np.array([200.0]), np.int16), (np.arange(-64, 65) / 64, np.float32),
                         (np.array([0.1]), np.float64), (np.array([np.nan, 1.0]), np.float64)):
        packed = pairs.narrow(values)
        assert packed.dtype == kind and np.array_equal(packed.astype(float), values, equal_nan=True)
