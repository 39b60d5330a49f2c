"""Pair kernel and neighbour jobs against brute-force NumPy over the same rows."""

import math

import numpy as np
import pytest
from oracle import duck
from tessera.plans import specimens, wine


def _specimen_matrix(base):
    df = duck(base).execute(
        "SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width, "
        "lower(regexp_replace(species, '^\\s+|\\s+$', '', 'g')) AS species FROM specimens WHERE "
        "sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL "
        "ORDER BY specimen_id").df()
    return df["specimen_id"].to_numpy(), df[specimens.MEASURES].to_numpy(float), df["species"].to_numpy()


def _brute_knn(ids, x, k, qids=None, qx=None, exclude_self=True):
    qids = ids if qids is None else qids
    qx = x if qx is None else qx
    out = {}
    for i, q in enumerate(qids):
        d2 = ((x - qx[i]) ** 2).sum(1)
        keep = ids != q if exclude_self else np.ones(len(ids), bool)
        order = np.lexsort((ids[keep], d2[keep]))[:k]
        out[q] = list(zip(ids[keep][order], np.sqrt(d2[keep][order])))
    return out



def test_outlier_scores_search_for_neighbours_once(spark, monkeypatch):
    searched = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            searched.add(len(batch))
            yield batch

    found = spark.createDataFrame([(q, r, (q + r) % 3, 1.0) for q in range(3) for r in (1, 2)], "qid long, rank int, rid long, distance double")
    monkeypatch.setattr(specimens.metric_index, "nearest", lambda *a, **k: found.mapInPandas(count, found.schema))
    points = spark.createDataFrame([(i, [float(i)]) for i in range(3)], "id long, v array<double>")
    spark.conf.set("spark.sql.exchange.reuse", "false")  # larger plans differ too much for Spark to reuse a part
    try:
        assert len(specimens.knn_outlier_scores(points, 2).collect()) == 3
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert searched.value == 6


def test_knn_loo_sweep_matches_brute_force(spark, small):
    ids, x, sp = _specimen_matrix(small)
    keep = np.array([s is not None for s in sp])
    ids, x, sp = ids[keep], x[keep], sp[keep]
    nn = _brute_knn(ids, x, 40)
    label = dict(zip(ids, sp))
    classes = sorted(set(sp))
    got = {r["k"]: r["error_rate"] for r in specimens.specimen_knn_loo_sweep(spark, small).collect()}
    for k in (1, 2, 7, 40):
        wrong = 0
        for q in ids:
            votes = [label[r] for r, _ in nn[q][:k]]
            best = max(classes, key=lambda c: (votes.count(c), -classes.index(c)))
            wrong += best != label[q]
        assert got[k] == pytest.approx(wrong / len(ids))


def test_outlier_scores_and_loo_kde_match_brute_force(spark, small):
    ids, x, _ = _specimen_matrix(small)
    nn = _brute_knn(ids, x, 5)
    dens = {q: (1 / np.mean([d for _, d in v]) if np.mean([d for _, d in v]) > 0 else None) for q, v in nn.items()}
    got = {r["specimen_id"]: r for r in specimens.specimen_knn_outlier_scores(spark, small).collect()}
    for q in ids[:50]:
        assert got[q]["kth_distance"] == pytest.approx(nn[q][-1][1])
        if dens[q] is None:
            assert got[q]["knn_density"] is None
        else:
            assert got[q]["knn_density"] == pytest.approx(dens[q])
    n, m = x.shape
    v = x.var(0).max()
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(2)
    best = None
    for e in range(-10, 3):
        w = v * 2.0 ** e
        a = -d2 / (2 * w)
        np.fill_diagonal(a, -np.inf)
        mx = a.max(1)
        logd = np.log(np.exp(a - mx[:, None]).sum(1)) + mx - math.log(n - 1) - m / 2 * math.log(2 * math.pi * w)
        if best is None or logd.sum() > best[0]:
            best = (logd.sum(), w, logd)
    kde = {r["specimen_id"]: r for r in specimens.specimen_loo_kde(spark, small).collect()}
    assert kde[ids[0]]["width"] == pytest.approx(best[1])
    assert np.allclose([kde[i]["log_density"] for i in ids], best[2], rtol=1e-9, atol=1e-9)


def test_constant_samples_have_no_correlation(spark, tmp_path):
    measures = wine.SIMILARITY_MEASURES
    rows = [(0, *map(float, range(len(measures)))), *((i, *[i / 1000] * len(measures)) for i in range(1, 400))]
    spark.createDataFrame(rows, ["sample_id", *measures]).write.parquet(str(tmp_path / "wine_samples.parquet"))
    assert wine.wine_similarity_to_query(spark, str(tmp_path)).where("correlation IS NOT NULL").count() == 0


def test_wine_similarity_formulas(spark, small):
    cols = wine.SIMILARITY_MEASURES
    nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    df = duck(small).execute(f"SELECT sample_id, {', '.join(cols)} FROM wine_samples WHERE {nn} ORDER BY sample_id").df()
    x = df[cols].to_numpy(float)
    med = np.median(x, axis=0)
    q = x[0]
    got = {r["sample_id"]: r for r in wine.wine_similarity_to_query(spark, small).collect()}
    for i in range(1, 40):
        y = x[i]
        bx, by = q > med, y > med
        f11, f00 = np.sum(bx & by), np.sum(~bx & ~by)
        r = got[df["sample_id"][i]]
        assert r["smc"] == pytest.approx((f11 + f00) / 5)
        assert r["cosine"] == pytest.approx(q @ y / math.sqrt((q @ q) * (y @ y)))
        assert r["ext_jaccard"] == pytest.approx(q @ y / (q @ q + y @ y - q @ y))
        assert r["correlation"] == pytest.approx(np.corrcoef(q, y)[0, 1])
        if f00 < 5:
            assert r["jaccard"] == pytest.approx(f11 / (5 - f00))


def test_single_linkage_matches_prim_and_kruskal(spark, small):
    ids, x, _ = _specimen_matrix(small)
    n = len(ids)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(2))
    in_tree = np.zeros(n, bool)
    in_tree[0] = True
    best = d[0].copy()
    mst = []
    for _ in range(n - 1):
        j = int(np.argmin(np.where(in_tree, np.inf, best)))
        mst.append(best[j])
        in_tree[j] = True
        best = np.minimum(best, d[j])
    merges = specimens.specimen_single_linkage(spark, small).orderBy("step").toPandas()
    assert len(merges) == n - 1
    assert np.allclose(merges["distance"], np.sort(mst))
    assert merges["size"].iloc[-1] == n
    assert (merges["left_id"] < merges["right_id"]).all()
    cut = specimens.specimen_cut_hierarchy(spark, small, 4).toPandas()
    assert len(cut) == n and cut["cluster"].nunique() <= 4
    # Points joined by a chain of steps no longer than the last kept merge share a cluster.
    h = np.sort(mst)[n - 4 - 1]
    label = dict(zip(cut["specimen_id"], cut["cluster"]))
    close = np.argwhere(d <= h)
    assert all(label[ids[a]] == label[ids[b]] for a, b in close)
