"""Flower specimen jobs: summaries, joint histograms, weighted resampling and class-fitted synthesis.

Four measurements in centimetres; ``species`` arrives with stray case and
white space, so it is normalised before use and a NULL species stays its own
group.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import clean, encode, metric_index, models, moments, profile, resample, split
from tessera.plans.common import load
from tessera.session import cut_lineage

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def specimens(spark: SparkSession, base: str) -> DataFrame:
    """Specimens with ``species`` trimmed and lower-cased."""
    s = load(spark, base, "specimens")
    return s.withColumn("species", F.lower(clean.strip("species")))


def complete_specimens(spark: SparkSession, base: str) -> DataFrame:
    """Specimens with all four measurements present (species may be NULL)."""
    return specimens(spark, base).na.drop(subset=MEASURES)


_SPECIES_SQL = "lower(regexp_replace(species, '^\\s+|\\s+$', '', 'g'))"


def specimen_sample_summary(spark: SparkSession, base: str) -> DataFrame:
    """n, mean, sample deviation, exact median and range of each measurement."""
    return profile.sample_summary(specimens(spark, base), MEASURES)


SPECIMEN_SAMPLE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS measure, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std_samp, "
    f"median({c}) AS median, max({c}) - min({c}) AS value_range FROM specimens" for c in MEASURES)


def specimen_histogram_2d(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Joint bin counts of petal length and width per species, edges shared by all species."""
    s = specimens(spark, base).where(F.col("petal_length").isNotNull() & F.col("petal_width").isNotNull())
    r = s.agg(F.min("petal_length").alias("l0"), F.max("petal_length").alias("l1"),
              F.min("petal_width").alias("w0"), F.max("petal_width").alias("w1")).first()

    def bin_of(c, lo, hi):
        width = (hi - lo) / bins
        if not width:
            return F.lit(1)
        return F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))

    return (s.groupBy("species", bin_of("petal_length", r["l0"], r["l1"]).alias("bin_length"),
                      bin_of("petal_width", r["w0"], r["w1"]).alias("bin_width"))
            .agg(F.count(F.lit(1)).alias("count")))


SPECIMEN_HISTOGRAM_2D_SQL = f"""WITH s AS (SELECT {_SPECIES_SQL} AS species, petal_length AS l, petal_width AS w
  FROM specimens WHERE petal_length IS NOT NULL AND petal_width IS NOT NULL),
r AS (SELECT min(l) AS l0, (max(l) - min(l)) / 20 AS lw, min(w) AS w0, (max(w) - min(w)) / 20 AS ww FROM s)
SELECT species, least(CAST(floor((l - l0) / lw) AS INTEGER) + 1, 20) AS bin_length,
       least(CAST(floor((w - w0) / ww) AS INTEGER) + 1, 20) AS bin_width, count(*) AS count
FROM s, r GROUP BY ALL"""


def weighted_bootstrap_sample(spark: SparkSession, base: str, n: int | None = None, weight: str | None = None,
                              seed: int = 42) -> DataFrame:
    """Exactly ``n`` draws with replacement, probability proportional to ``weight`` (equal by default)."""
    s = load(spark, base, "specimens")
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    rows = s.select("specimen_id", w.alias("_w")).where(F.col("_w").isNotNull())
    return resample.weighted_draws(rows, "specimen_id", "_w", n, seed).select("draw", "specimen_id")


def synthesize_like_class(spark: SparkSession, base: str, n_per_class: int = 1000, seed: int = 42) -> DataFrame:
    """New rows per species from the species' fitted mean and full sample covariance."""
    s = complete_specimens(spark, base).where(F.col("species").isNotNull())
    codes = encode.distinct_levels(s, "species")
    indexed = s.withColumn("_g", F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("species")))
    grams, shift = moments.complete_gram(indexed, MEASURES, group="_g")
    params = []
    for g, gram in sorted(grams.items()):
        n, mu, scatter = moments.centered_scatter(gram)
        cov = scatter / (n - 1) if n > 1 else np.zeros_like(scatter)
        params.append((codes[g - 1], (shift + mu).tolist(), _root(cov).tolist()))
    return resample.gaussian_rows(spark, params, MEASURES, n_per_class, seed).withColumnRenamed("group", "species")


def _root(cov: np.ndarray) -> np.ndarray:
    """A matrix root L with L L' = cov, also for a singular covariance."""
    vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
    return vecs * np.sqrt(np.clip(vals, 0.0, None))


# Neighbours used by the density-based outlier scores.
OUTLIER_K = 5


def _points(spark: SparkSession, base: str) -> DataFrame:
    from tessera.operators.neighbours import vector

    return complete_specimens(spark, base).select(F.col("specimen_id").alias("id"), "species", vector(MEASURES).alias("v"))


def specimen_knn_loo_sweep(spark: SparkSession, base: str, max_k: int = 40) -> DataFrame:
    """Leave-one-out error of k-nearest-neighbour species votes for every k up to 40.

    One neighbour table at the largest k serves every k: running vote counts
    along each row's ordered neighbours give the prediction at each k.
    """
    pts = _points(spark, base).where(F.col("species").isNotNull())
    classes = encode.distinct_levels(pts, "species")
    nn = metric_index.nearest(pts.select(F.col("id").alias("qid"), "v"), pts.select(F.col("id").alias("rid"), "v"),
                              max_k, exclude_self=True)
    lab = pts.select(F.col("id").alias("rid"), F.col("species").alias("_ns"))
    votes = nn.join(lab, "rid")
    upto = Window.partitionBy("qid").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    counted = votes.select("qid", "rank", *[F.sum((F.col("_ns") == c).cast("int")).over(upto).alias(f"_c{i}")
                                            for i, c in enumerate(classes)])
    # Classes are in alphabetical order, and a later class wins only with strictly more votes.
    best = F.lit(classes[0])
    top = F.col("_c0")
    for i in range(1, len(classes)):
        best = F.when(F.col(f"_c{i}") > top, F.lit(classes[i])).otherwise(best)
        top = F.greatest(top, F.col(f"_c{i}"))
    pred = counted.select("qid", F.col("rank").alias("k"), best.alias("_pred"))
    truth = pts.select(F.col("id").alias("qid"), "species")
    return (pred.join(truth, "qid").groupBy("k")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg((F.col("_pred") != F.col("species")).cast("double")).alias("error_rate"))
            .select(F.col("k").cast("int"), "n_rows", "error_rate"))


def whitened(points: DataFrame, column: str, scatter: np.ndarray) -> DataFrame:
    """``points`` with the vectors turned so that their Euclidean distances are Mahalanobis distances under this covariance."""
    turn = np.linalg.inv(np.linalg.cholesky(scatter))
    return points.withColumn(column, F.array(*[
        sum((F.col(column)[j] * F.lit(float(w)) for j, w in enumerate(row)), F.lit(0.0)) for row in turn]))


def specimen_knn_distances(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Leave-one-out error of five-neighbour species votes under four distance measures.

    Equal votes go to the alphabetically first species, and distances that agree to ten decimals to the lower specimen_id. Without an
    invertible covariance there is no Mahalanobis distance, and its error is null.
    """
    points = cut_lineage(_points(spark, base).where("species IS NOT NULL"), "specimens")
    n, _, scatter = moments.centered_scatter(moments.array_gram(points, "v", len(MEASURES))[0])
    covariance = scatter / max(n - 1, 1)
    rows = {name: (points, name) for name in ("euclidean", "manhattan", "cosine")}
    if np.linalg.matrix_rank(covariance, hermitian=True) == len(MEASURES):
        rows["mahalanobis"] = (whitened(points, "v", covariance), "euclidean")
    species = points.select(F.col("id").alias("rid"), F.col("species").alias("vote"))
    errors = spark.createDataFrame([("mahalanobis", int(n), None)] * ("mahalanobis" not in rows),
                                   "distance string, n_rows long, error_rate double")
    for name, (vectors, metric) in rows.items():
        found = metric_index.nearest(vectors.select(F.col("id").alias("qid"), "v"), vectors.select(F.col("id").alias("rid"), "v"), k,
                                     metric, exclude_self=True, decimals=10)
        votes = found.join(species, "rid").groupBy("qid", "vote").count().groupBy("qid").agg(
            F.min_by("vote", F.struct(-F.col("count"), "vote")).alias("predicted"))
        errors = errors.unionByName(
            points.join(votes, F.col("id") == F.col("qid"), "left").agg(
                F.lit(name).alias("distance"), F.count("*").alias("n_rows"),
                F.avg(F.when(F.col("predicted") == F.col("species"), 0.0).otherwise(1.0)).alias("error_rate")))
    return errors


def knn_outlier_scores(points: DataFrame, k: int = OUTLIER_K) -> DataFrame:
    """``(id, knn_density, ard, kth_distance)`` from one leave-one-out neighbour table."""
    nn = cut_lineage(metric_index.nearest(points.select(F.col("id").alias("qid"), "v"), points.select(F.col("id").alias("rid"), "v"), k,
                                          exclude_self=True), "neighbours")  # read twice, searched for once
    dens = nn.groupBy("qid").agg(
        F.when(F.avg("distance") > 0, 1.0 / F.avg("distance")).alias("knn_density"),
        F.max(F.when(F.col("rank") == k, F.col("distance"))).alias("kth_distance"))
    nd = dens.select(F.col("qid").alias("rid"), F.col("knn_density").alias("_nd"))
    ard = (nn.join(nd, "rid").groupBy("qid")
           .agg(F.avg("_nd").alias("_mean"), F.count_if(F.col("_nd").isNull()).alias("_nulls")))
    return (dens.join(ard, "qid", "left")
            .select(F.col("qid").alias("id"), "knn_density",
                    F.when((F.col("_nulls") == 0) & F.col("knn_density").isNotNull() & (F.col("_mean") > 0),
                           F.col("knn_density") / F.col("_mean")).alias("ard"),
                    "kth_distance"))


def specimen_knn_outlier_scores(spark: SparkSession, base: str) -> DataFrame:
    """kNN density, average relative density and 5th-neighbour distance of every specimen."""
    return knn_outlier_scores(_points(spark, base)).withColumnRenamed("id", "specimen_id")


def loo_kde(points: DataFrame, dims: int, exponents=range(-10, 3)) -> DataFrame:
    """Leave-one-out Gaussian density per row with the width chosen by summed log density.

    Candidate widths are V * 2^e with V the largest column variance; all of
    them are scored in one pair pass.
    """
    from tessera.operators import neighbours

    n = points.count()
    var = (points.select(F.posexplode("v").alias("j", "x")).groupBy("j").agg(F.var_pop("x").alias("s"))
           .agg(F.max("s")).first()[0])
    widths = [float(var) * 2.0 ** e for e in exponents]
    sums = neighbours.loo_gaussian_log_sums(points.select("id", "v"), widths)
    w_arr = F.array(*[F.lit(w) for w in widths])
    w = F.element_at(w_arr, F.col("w_index") + 1)
    logd = F.col("log_sum") - F.log(F.lit(float(n - 1))) - F.lit(dims / 2.0) * F.log(F.lit(2 * math.pi) * w)
    scored = sums.select("qid", "w_index", logd.alias("log_density")).cache()
    totals = scored.groupBy("w_index").agg(F.sum("log_density").alias("_t")).collect()
    best = min(totals, key=lambda r: (-r["_t"], r["w_index"]))["w_index"]
    return (scored.where(F.col("w_index") == best)
            .select(F.col("qid").alias("id"), F.exp("log_density").alias("density"), "log_density",
                    F.lit(widths[best]).alias("width")))


def specimen_loo_kde(spark: SparkSession, base: str) -> DataFrame:
    """Leave-one-out kernel density of every specimen, width chosen by held-out likelihood."""
    # Each row has at least one other row, so every row gets a finite log density.
    return loo_kde(_points(spark, base), len(MEASURES)).withColumnRenamed("id", "specimen_id")


def top_by_score(scores: DataFrame, id_col: str, columns: dict, k: int = 20) -> DataFrame:
    """The k most outlying rows per score: ``columns`` maps score name to True when low is outlying."""
    out = None
    for name, low in columns.items():
        v = F.col(name)
        top = (scores.where(v.isNotNull()).select(id_col, v.alias("value")).orderBy(*[
            F.col("value").asc() if low else F.col("value").desc(), F.col(id_col).asc()]).limit(k))
        ranked = top.select(F.lit(name).alias("score"),
                            F.row_number().over(Window.orderBy(F.col("value").asc() if low else F.col("value").desc(),
                                                               F.col(id_col).asc())).cast("int").alias("rank"),
                            id_col, "value")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def specimen_top_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Twenty most outlying specimens by LOO density, kNN density, ARD (low) and 5th-neighbour distance (high)."""
    kde = specimen_loo_kde(spark, base).select("specimen_id", "density")
    knn = specimen_knn_outlier_scores(spark, base)
    both = kde.join(knn, "specimen_id", "full_outer").cache()
    return top_by_score(both, "specimen_id", {"density": True, "knn_density": True, "ard": True, "kth_distance": False})


def _kmeans_assign(pts: DataFrame, centres: np.ndarray) -> DataFrame:
    cluster, dist = models.nearest_centre(MEASURES, centres)
    return pts.select("specimen_id", "species", cluster.alias("cluster"), dist.alias("distance"))


def specimen_kmeans(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """k-means clusters (best of several starts) with each row's centroid, distance and the inertia."""
    pts = complete_specimens(spark, base).cache()
    centres = models.kmeans_grid(pts, "specimen_id", MEASURES, [k])[k]
    assigned = _kmeans_assign(pts, centres).cache()
    inertia = assigned.agg(F.sum(F.col("distance") ** 2)).first()[0]
    cent = F.element_at(F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres]), F.col("cluster"))
    return assigned.select("specimen_id", F.col("cluster").cast("int"), "distance", cent.alias("centroid"),
                           F.lit(float(inertia)).alias("inertia"))


def kmeans_validity_sweep(spark: SparkSession, base: str, ks=range(2, 11)) -> DataFrame:
    """Rand, Jaccard, NMI, purity and entropy of k-means clusters against species for K = 2..10."""
    from tessera.operators import cluster

    pts = complete_specimens(spark, base).cache()
    out = []
    for k, centres in models.kmeans_grid(pts, "specimen_id", MEASURES, ks).items():
        out.append((k, *cluster.external_validity(_kmeans_assign(pts, centres), "species", "cluster")))
    return spark.createDataFrame(out, "k int, rand double, jaccard double, nmi double, purity double, entropy double")


def _mixture_rows(spark: SparkSession, base: str, k_folds: int = 0, seed: int = 42) -> DataFrame:
    from tessera.operators.neighbours import vector

    pts = complete_specimens(spark, base).select(F.col("specimen_id").alias("id"), vector(MEASURES).alias("x"))
    if k_folds:
        return split.assign_folds(pts, "id", k_folds, seed, base=1)
    return pts.withColumn("fold", F.lit(1))


def specimen_gaussian_mixture(spark: SparkSession, base: str, k: int = 3, starts: int = 3) -> DataFrame:
    """Full-covariance Gaussian mixture (best of several starts): component, posterior and log density per row."""
    from tessera.operators import mixture

    rows = _mixture_rows(spark, base).cache()
    fitted = mixture.fit(rows, len(MEASURES), [mixture.Mixture(k, 0, s) for s in range(starts)])
    best = max(fitted, key=lambda m: m.loglik)
    return mixture.assign(rows, len(MEASURES), best).withColumnRenamed("id", "specimen_id")


def mixture_selection(spark: SparkSession, base: str, ks=range(1, 11), folds: int = 10, starts: int = 3) -> DataFrame:
    """BIC, AIC and ten-fold held-out negative log-likelihood of mixtures with K = 1..10 components.

    All 330 fits (K values x (all rows + ten folds) x starts) share each EM pass.
    """
    from tessera.operators import mixture

    d = len(MEASURES)
    rows = _mixture_rows(spark, base, folds).cache()
    n = rows.count()
    models = [mixture.Mixture(k, held, s) for k in ks for held in range(folds + 1) for s in range(starts)]
    fitted = mixture.fit(rows, d, models)
    best = {}
    for m in fitted:
        key = (m.k, m.held_out)
        if key not in best or m.loglik > best[key].loglik:
            best[key] = m
    cv_models = [best[(k, f)] for k in ks for f in range(1, folds + 1)]
    held = mixture.held_out_loglik(rows, d, cv_models)
    cv = {}
    for m, ll in zip(cv_models, held):
        cv[m.k] = cv.get(m.k, 0.0) - ll
    out = []
    for k in ks:
        ll = best[(k, 0)].loglik
        p = mixture.free_parameters(k, d)
        out.append((k, float(-2 * ll + p * math.log(n)), float(-2 * ll + 2 * p), float(cv[k])))
    top = min(out, key=lambda r: (r[1], r[0]))[0]
    return spark.createDataFrame([(k, b, a, c, k == top) for k, b, a, c in out],
                                 "k int, bic double, aic double, cv_neg_ll double, is_best_bic boolean")


def _linkage(spark: SparkSession, base: str, t: int | None = None):
    from tessera.operators import linkage
    from tessera.operators.neighbours import vector

    pts = complete_specimens(spark, base).select(F.col("specimen_id").alias("id"), vector(MEASURES).alias("v"))
    n = pts.count()
    edges = linkage.minimum_spanning_tree(pts)
    return pts, linkage.merge_table(edges, n, t)


def specimen_single_linkage(spark: SparkSession, base: str) -> DataFrame:
    """Single-linkage merge table of specimens: N - 1 merges in order of distance."""
    _, (merges, _) = _linkage(spark, base)
    return merges


def specimen_cut_hierarchy(spark: SparkSession, base: str, t: int = 4) -> DataFrame:
    """Flat clusters after the first N - t single-linkage merges, numbered by their smallest id."""
    pts, (_, cut) = _linkage(spark, base, t)
    # Points never merged by then are clusters of their own.
    member = pts.select("id").join(cut, "id", "left").select("id", F.coalesce("root", "id").alias("root"))
    roots = member.select("root").distinct()
    numbered = roots.select("root", F.dense_rank().over(Window.orderBy("root")).alias("cluster"))
    return member.join(numbered, "root").select(F.col("id").alias("specimen_id"), F.col("cluster").cast("int"))
