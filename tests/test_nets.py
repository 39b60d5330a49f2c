"""Neural-net kernel: exact gradients by finite differences, and the quality bounds of the net jobs."""

import numpy as np
import pytest
from tessera.plans import wine


def test_alcohol_net_is_at_rest_and_written(spark, small, tmp_path):
    found = wine.wine_alcohol_net(spark, small, out_root=str(tmp_path)).toPandas().set_index(["layer", "unit", "input"])
    rows = wine.plausible_complete_wines(spark, small).toPandas()
    x, y = rows[wine.ALCOHOL_FEATURES].to_numpy(), rows["alcohol"].to_numpy()
    x = (x - x.mean(0)) / x.std(0)

    def loss(weights):
        hidden = np.tanh(x @ weights[:22].reshape(2, 11)[:, :10].T + weights[:22].reshape(2, 11)[:, 10])
        mse = ((hidden @ weights[22:24] + weights[24] - y) ** 2).mean()
        return mse + 0.0025 * (weights ** 2).sum(), mse

    order = [(1, u, f) for u in (1, 2) for f in [*wine.ALCOHOL_FEATURES, "bias"]] + [(2, 1, f) for f in ("h1", "h2", "bias")]
    weights = found.loc[order, "weight"].to_numpy()
    assert loss(weights) == pytest.approx((found["loss"].iloc[0], found["mse"].iloc[0]))
    for step in np.eye(25) * 1e-5:
        assert abs(loss(weights + step)[0] - loss(weights - step)[0]) / 2e-5 < 1e-3
    linear = np.linalg.lstsq(np.c_[x, np.ones(len(x))], y, rcond=None)[1][0] / len(x)
    assert found["mse"].iloc[0] <= (linear + y.var()) / 2
    steps = spark.read.parquet(f"{tmp_path}/steps").toPandas()
    assert all((np.diff(own.sort_values("step")["loss"]) <= 0).all() for _, own in steps.groupby("start"))
    assert spark.read.parquet(f"{tmp_path}/net").where("deviation > 0").count() == 20
