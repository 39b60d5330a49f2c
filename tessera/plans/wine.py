"""Wine sample jobs: plausibility filter, median splits, class moments, covariance, densities, splits.

The eleven chemical measures run from ``fixed_acidity`` to ``alcohol`` in
table order; ``is_red`` is the colour label.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clean, density, encode, linear, metrics, moments, nets, profile, running, split, tree
from tessera.plans.common import load
from tessera.session import cut_lineage, scratch_table_path

MEASURES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
            "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]
# Plausibility limits: a sample strictly above any of them is a recording error.
RANGE_LIMITS = {"volatile_acidity": 20.0, "density": 10.0, "alcohol": 200.0}


def wines(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "wine_samples")


def complete_wines(spark: SparkSession, base: str) -> DataFrame:
    """Samples with all eleven measures present."""
    return wines(spark, base).na.drop(subset=MEASURES)


def wine_range_filter(spark: SparkSession, base: str) -> DataFrame:
    """Samples within the plausibility limits; NULLs never violate a limit."""
    return clean.drop_above_limits(wines(spark, base), RANGE_LIMITS)


WINE_RANGE_FILTER_SQL = ("SELECT * FROM wine_samples WHERE NOT (" + " OR ".join(
    f"coalesce({c} > {v}, false)" for c, v in RANGE_LIMITS.items()) + ")")


def wine_median_binarize(spark: SparkSession, base: str) -> DataFrame:
    """Per sample, 1 where a measure is strictly above its exact median, else 0 (NULL stays NULL)."""
    w = wines(spark, base)
    bits, _ = encode.median_bits(w, MEASURES)
    return w.select("sample_id", bits.alias("bits"))


_MEDIANS_SQL = "m AS (SELECT " + ", ".join(f"median({c}) AS m_{c}" for c in MEASURES) + " FROM wine_samples)"
WINE_MEDIAN_BINARIZE_SQL = (f"WITH {_MEDIANS_SQL} SELECT sample_id, ["
                            + ", ".join(f"CAST({c} > m_{c} AS INTEGER)" for c in MEASURES)
                            + "] AS bits FROM wine_samples, m")


def wine_median_items(spark: SparkSession, base: str) -> DataFrame:
    """Per sample, its named half-range items: all highs in measure order, then all lows."""
    w = wines(spark, base)
    items, _ = encode.median_items(w, MEASURES)
    return w.select("sample_id", items.alias("items"))


WINE_MEDIAN_ITEMS_SQL = (f"WITH {_MEDIANS_SQL} SELECT sample_id, list_filter(["
                         + ", ".join([f"CASE WHEN {c} > m_{c} THEN '{c} high' END" for c in MEASURES]
                                     + [f"CASE WHEN {c} <= m_{c} THEN '{c} low' END" for c in MEASURES])
                         + "], lambda v: v IS NOT NULL) AS items FROM wine_samples, m")


def wine_class_moments(spark: SparkSession, base: str) -> DataFrame:
    """n, mean and sample deviation of every measure within each colour."""
    m = profile.class_moments(wines(spark, base), MEASURES, "is_red")
    return m.select("is_red", "measure", "n", "mean", "std_samp")


WINE_CLASS_MOMENTS_SQL = " UNION ALL ".join(
    f"SELECT is_red, '{c}' AS measure, count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std_samp FROM wine_samples GROUP BY is_red"
    for c in MEASURES)


def wine_covariance(spark: SparkSession, base: str) -> DataFrame:
    """Sample covariance of every ordered pair of measures over complete rows (moments kernel)."""
    grams, _ = moments.complete_gram(complete_wines(spark, base), MEASURES)
    n, _, scatter = moments.centered_scatter(grams.get(0, np.zeros((len(MEASURES) + 1,) * 2)))
    cov = scatter / (n - 1) if n > 1 else np.full(scatter.shape, np.nan)
    rows = [(a, b, int(n), None if np.isnan(cov[i, j]) else float(cov[i, j]))
            for i, a in enumerate(MEASURES) for j, b in enumerate(MEASURES)]
    return spark.createDataFrame(rows, "measure_a string, measure_b string, n_rows long, cov double")


WINE_COVARIANCE_SQL = ("WITH c AS (SELECT * FROM wine_samples WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in MEASURES)
                       + ") " + " UNION ALL ".join(
                           f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n_rows, covar_samp({a}, {b}) AS cov FROM c"
                           for a in MEASURES for b in MEASURES))


def alcohol_density_vs_normal(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    """Unit-area histogram of alcohol beside the normal density fitted by mean and sample deviation."""
    w = wines(spark, base)
    st = density.value_stats(w, "alcohol")
    n, lo, hi, mu, sd = st["n"], st["lo"], st["hi"], st["mean"], st["sd"]
    width = (hi - lo) / bins
    counts = density.equal_width_bins(w, "alcohol", bins, lo, hi)
    centre = F.lit(lo) + (F.col("bin") - F.lit(0.5)) * F.lit(width)
    pdf = F.exp(-0.5 * ((centre - F.lit(mu)) / F.lit(sd)) ** 2) / (F.lit(sd) * F.lit(float(np.sqrt(2 * np.pi))))
    dens = F.col("count") / F.lit(n * width) if width > 0 else F.lit(None).cast("double")
    return counts.select("bin", centre.alias("bin_center"), "count", dens.alias("density"), pdf.alias("normal_pdf"))


ALCOHOL_DENSITY_VS_NORMAL_SQL = """WITH v AS (SELECT alcohol AS x FROM wine_samples WHERE alcohol IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w, avg(x) AS mu, stddev_samp(x) AS sd FROM v),
b AS (SELECT least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 50) AS bin FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.range AS INTEGER) AS bin, lo + (g.range - 0.5) * w AS bin_center, coalesce(c.n, 0) AS count,
       coalesce(c.n, 0) / (s.n * w) AS density,
       exp(-0.5 * pow((lo + (g.range - 0.5) * w - mu) / sd, 2)) / (sd * sqrt(2 * pi())) AS normal_pdf
FROM range(1, 51) g CROSS JOIN s LEFT JOIN c ON c.bin = g.range"""


def alcohol_kde(spark: SparkSession, base: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of alcohol on an even grid, bandwidth sd * n^(-1/5)."""
    w = wines(spark, base)
    st = density.value_stats(w, "alcohol")
    h = st["sd"] * st["n"] ** (-0.2)
    grid = np.linspace(st["lo"], st["hi"], points)
    return density.gaussian_kde_on_grid(w, "alcohol", grid, h).select("x", "density", F.lit(h).alias("bandwidth"))


ALCOHOL_KDE_SQL = """WITH v AS (SELECT alcohol AS x FROM wine_samples WHERE alcohol IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT lo + range * (hi - lo) / 99 AS gx FROM s, range(0, 100))
SELECT gx AS x, avg(exp(-0.5 * pow((gx - v.x) / h, 2)) / (h * sqrt(2 * pi()))) AS density, any_value(h) AS bandwidth
FROM g, v, s GROUP BY gx"""


def stratified_holdout_split(spark: SparkSession, base: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Train/test part per sample, keeping each colour's share of test rows."""
    parts = split.stratified_holdout(wines(spark, base).select("sample_id", "is_red"), "sample_id", "is_red",
                                     test_size, seed)
    return parts.select("sample_id", "part")


def _ols(df: DataFrame, features: list[str], target: str):
    cols = features + [target]
    grams, shift = moments.complete_gram(df, cols)
    m = linear.Moments.from_gram(grams[0])
    ft = linear.fit(m, 0.0, standardise=False)
    intercept = ft.intercept + shift[-1] - float(ft.beta @ shift[:-1])
    return ft, intercept, m


def wine_ols_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares weights of alcohol on the ten other raw measures, with intercept."""
    feats = [c for c in MEASURES if c != "alcohol"]
    ft, intercept, m = _ols(complete_wines(spark, base), feats, "alcohol")
    rows = [(f, float(b), int(m.n)) for f, b in zip(feats, ft.beta)] + [("intercept", float(intercept), int(m.n))]
    return spark.createDataFrame(rows, "feature string, weight double, n_rows long")


def wine_ols_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Prediction and residual (alcohol - prediction) of the least-squares fit for every complete sample."""
    feats = [c for c in MEASURES if c != "alcohol"]
    rows = complete_wines(spark, base)
    ft, intercept, _ = _ols(rows, feats, "alcohol")
    pred = F.lit(float(intercept))
    for f, b in zip(feats, ft.beta):
        pred = pred + F.col(f) * F.lit(float(b))
    return rows.select("sample_id", "alcohol", pred.alias("prediction"), (F.col("alcohol") - pred).alias("residual"))


def poly_terms() -> dict:
    """Polynomial and interaction terms of density and residual sugar, in output order."""
    d, s = F.col("density"), F.col("residual_sugar")
    return {"density": d, "density^2": d * d, "density^3": d * d * d,
            "residual_sugar": s, "residual_sugar^2": s * s, "density*residual_sugar": d * s}


def wine_polynomial_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least squares of alcohol on powers of density and residual sugar and their product; training MSE."""
    src = wines(spark, base).na.drop(subset=["alcohol", "density", "residual_sugar"])
    exprs = poly_terms()
    names = [f"t{i}" for i in range(len(exprs))]
    terms = src.select(*[e.alias(n) for n, e in zip(names, exprs.values())], F.col("alcohol"))
    ft, intercept, m = _ols(terms, names, "alcohol")
    mse = ft.train_sse / m.n
    rows = [(t, float(b), float(mse)) for t, b in zip(exprs, ft.beta)] + [("intercept", float(intercept), float(mse))]
    return spark.createDataFrame(rows, "term string, weight double, mse double")


def wine_numeric_rules(spark: SparkSession, base: str, min_support: float = 0.3,
                       min_confidence: float = 0.6) -> DataFrame:
    """Association rules over the median-split items of every wine sample."""
    from tessera.operators import rules

    items = wine_median_items(spark, base)
    sets = rules.frequent_itemsets(items, "items", min_support)
    return rules.association_rules(sets, min_confidence)


# Measures compared by wine_similarity_to_query.
SIMILARITY_MEASURES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides"]


def wine_similarity_to_query(spark: SparkSession, base: str, query_id: int | None = None) -> DataFrame:
    """SMC, Jaccard, extended Jaccard, cosine and correlation of every sample with a query sample.

    The binary forms split each measure at its exact median over the kept rows
    (one set of medians for both sides). The query row is a handful of numbers
    and enters every expression as a literal.
    """
    from tessera.operators.quantiles import exact_medians

    cols = SIMILARITY_MEASURES
    kept = wines(spark, base).na.drop(subset=cols)
    if query_id is None:
        query_id = kept.agg(F.min("sample_id")).first()[0]
    q = kept.where(F.col("sample_id") == query_id).select(*cols).first()
    med = exact_medians(kept, cols)
    qx = [float(q[c]) for c in cols]
    qb = [1 if qx[i] > med[c] else 0 for i, c in enumerate(cols)]
    p = len(cols)
    yb = [(F.col(c) > F.lit(med[c])).cast("int") for c in cols]
    f11 = sum((b * F.lit(qb[i]) for i, b in enumerate(yb)), F.lit(0))
    f00 = sum(((1 - b) * F.lit(1 - qb[i]) for i, b in enumerate(yb)), F.lit(0))
    y = [F.col(c) for c in cols]
    xy = sum((v * F.lit(qx[i]) for i, v in enumerate(y)), F.lit(0.0))
    yy = sum((v * v for v in y), F.lit(0.0))
    xx = float(sum(v * v for v in qx))
    qm = sum(qx) / p
    qc = [v - qm for v in qx]
    ym = sum(y, F.lit(0.0)) / p
    cov = sum(((v - ym) * F.lit(qc[i]) for i, v in enumerate(y)), F.lit(0.0))
    yvar = sum(((v - ym) * (v - ym) for v in y), F.lit(0.0))
    qvar = float(sum(v * v for v in qc))
    return kept.where(F.col("sample_id") != query_id).select(
        "sample_id",
        ((f11 + f00) / F.lit(float(p))).alias("smc"),
        F.when(f00 < p, f11 / (F.lit(p) - f00)).alias("jaccard"),
        F.when(F.lit(xx) + yy - xy != 0, xy / (F.lit(xx) + yy - xy)).alias("ext_jaccard"),
        F.when((yy > 0) & F.lit(xx > 0), xy / F.sqrt(yy * F.lit(xx))).alias("cosine"),
        F.when((F.greatest(*y) > F.least(*y)) & F.lit(max(qx) > min(qx)), cov / F.sqrt(yvar * F.lit(qvar))).alias("correlation"))


def _standardised_wines(spark: SparkSession, base: str) -> DataFrame:
    rows = complete_wines(spark, base).cache()
    return rows.select("sample_id", F.col("is_red").cast("double").alias("is_red"), *encode.zscore(rows, MEASURES))


def wine_random_forest(spark: SparkSession, base: str, trees: int = 100) -> DataFrame:
    """Red-wine probability from a forest of 100 bootstrap trees with random feature subsets."""
    from tessera.operators import models

    rows = _standardised_wines(spark, base)
    model = models.random_forest(rows, MEASURES, "is_red", trees)
    p = models.probabilities(model, rows, MEASURES, ["sample_id"])
    return p.select("sample_id", F.col("prob")[1].alias("p_red"), (F.col("prob")[1] > 0.5).cast("int").alias("predicted"))


def wine_logistic_lambda_path(spark: SparkSession, base: str, exponents=range(-8, 3)) -> DataFrame:
    """Holdout train and test error and weight norm of L2 logistic colour models over a penalty grid.

    All penalties are fitted together by the batched Newton kernel: one pass
    over the rows per iteration for the whole grid.
    """
    from tessera.operators import glm

    rows = _standardised_wines(spark, base)
    parts = split.stratified_holdout(rows, "sample_id", "is_red", 1.0 / 3.0, seed=42)
    parts = parts.select("sample_id", "is_red", "part", F.array(*MEASURES).alias("x")).cache()
    lams = [10.0 ** e for e in exponents]
    train = parts.where(F.col("part") == "train")
    model = glm.fit(train, "x", "is_red", len(MEASURES), 1, lams)
    errs = []
    for k in range(len(lams)):
        (p,) = glm.probability_columns("x", model.coef[k, 0:1], model.intercept[k, 0:1])
        errs.append(F.avg(((p > 0.5).cast("double") != F.col("is_red")).cast("double")).alias(f"e{k}"))
    by_part = {r["part"]: r for r in parts.groupBy("part").agg(*errs).collect()}
    out = [(lam, by_part["train"][f"e{k}"], by_part["test"][f"e{k}"] if "test" in by_part else None,
            float(np.linalg.norm(model.coef[k]))) for k, lam in enumerate(lams)]
    best = min(range(len(out)), key=lambda i: (out[i][2], i))
    rows_out = [(lam, tr, te, wn, i == best) for i, (lam, tr, te, wn) in enumerate(out)]
    return spark.createDataFrame(rows_out, "lambda double, train_error double, test_error double, "
                                           "weight_norm double, is_best boolean")


def wine_decision_grid(spark: SparkSession, base: str, resolution: int = 100, lam: float = 1.0) -> DataFrame:
    """Red-wine probability of a two-feature logistic model on a 100 x 100 grid over the data range."""
    from tessera.operators import glm

    feats = ["alcohol", "volatile_acidity"]
    rows = wines(spark, base).na.drop(subset=feats + ["is_red"]).select(*feats, "is_red", F.array(*feats).alias("x"))
    rows = rows.cache()
    model = glm.fit(rows, "x", "is_red", 2, 1, [lam])
    r = rows.agg(*[F.min(c).alias(f"lo_{c}") for c in feats], *[F.max(c).alias(f"hi_{c}") for c in feats]).first()
    w = model.coef[0, 0]
    i = F.floor(F.col("id") / resolution)
    j = F.col("id") % resolution
    a = F.lit(r["lo_alcohol"]) + i * F.lit((r["hi_alcohol"] - r["lo_alcohol"]) / resolution)
    v = F.lit(r["lo_volatile_acidity"]) + j * F.lit((r["hi_volatile_acidity"] - r["lo_volatile_acidity"]) / resolution)
    z = F.lit(float(model.intercept[0, 0])) + a * F.lit(float(w[0])) + v * F.lit(float(w[1]))
    return spark.range(resolution * resolution).select(a.alias("alcohol"), v.alias("volatile_acidity"),
                                                       (1.0 / (1.0 + F.exp(-z))).alias("p_red"))


def wine_decision_tree(spark: SparkSession, base: str, max_depth: int = 10, min_split: int = 100) -> DataFrame:
    """Node table of an exact Gini tree for wine colour (split only nodes of 100+ rows, depth up to 10)."""
    nodes, _ = tree.grow(complete_wines(spark, base), "sample_id", MEASURES, "is_red", min_split=min_split, max_depth=max_depth)
    red = F.col("total") / F.col("n")
    return nodes.select(F.col("node").cast("int").alias("node_id"), F.col("parent").cast("int").alias("parent_id"), "depth",
                        "feature", "threshold", "n", F.col("total").cast("long").alias("n_red"),
                        (1 - red * red - (1 - red) * (1 - red)).alias("gini"), (red > 0.5).cast("int").alias("predicted"))


def wine_tree_depth_sweep(spark: SparkSession, base: str, depths=range(2, 21), k: int = 10, seed: int = 42) -> DataFrame:
    """Ten-fold train and test error of Gini trees limited to each depth from 2 to 20.

    A tree limited to depth d is the top of the tree grown to depth 20: its leaves are the nodes at depth d and the leaves above. So the
    ten fold trees are grown once, and every error follows from the counts in their nodes.
    """
    rows = split.assign_folds(complete_wines(spark, base), "sample_id", k, seed)
    nodes, _ = tree.grow(rows, "sample_id", MEASURES, "is_red", fold="fold", trees=k, max_depth=max(depths))
    red = 2 * F.col("total") > F.col("n")
    wrong = F.when(red, F.col("n") - F.col("total")).otherwise(F.col("total"))
    held_wrong = F.when(red, F.col("held_n") - F.col("held_total")).otherwise(F.col("held_total"))
    limits = F.explode(F.array(*[F.lit(d) for d in depths])).alias("max_depth")
    leaves = nodes.select("*", limits).where("depth = max_depth OR depth < max_depth AND feature IS NULL")
    per_tree = leaves.groupBy("max_depth", "tree").agg((F.sum(wrong) / F.sum("n")).alias("train"),
                                                       (F.sum(held_wrong) / F.sum("held_n")).alias("test"))
    return per_tree.groupBy("max_depth").agg(F.avg("train").alias("train_error"), F.avg("test").alias("test_error"))


ALCOHOL_FEATURES = [c for c in MEASURES if c != "alcohol"]


def plausible_complete_wines(spark: SparkSession, base: str) -> DataFrame:
    """Samples within the plausibility limits that have all eleven measures."""
    return wine_range_filter(spark, base).na.drop(subset=MEASURES)


def contiguous_folds(rows: DataFrame, order: str, k: int) -> DataFrame:
    """Cut ``rows`` in ascending ``order`` into folds 0..k-1 of equal size; the first ones take what is left over."""
    numbered = cut_lineage(running.running_sums(rows.withColumn("one", F.lit(1)), order, ["one"]).drop("one", "next"), "numbered")
    size, extra = divmod(numbered.count(), k)
    at, longer = F.col("one_upto") - 1, extra * (size + 1)
    fold = F.when(at < longer, F.floor(at / (size + 1))).otherwise(extra + F.floor((at - longer) / max(size, 1)))
    return numbered.withColumn("fold", fold.cast("int")).drop("one_upto")


def wine_tree_vs_linear(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Test errors of least squares and a fully grown regression tree for alcohol over ten folds, with a t-test of the difference.

    The t-test allows for the overlap of the folds' training parts.
    """
    rows = contiguous_folds(plausible_complete_wines(spark, base), "sample_id", k)
    grams, _ = moments.complete_gram(rows, [*ALCOHOL_FEATURES, "alcohol"], group="fold")
    linear_mse = linear.cv_path(grams, [0.0], standardise=False)
    ols = spark.createDataFrame([(int(f), int(grams[f][0, 0]), float(e)) for f, e in zip(
        linear_mse["folds"], linear_mse["test_mse"][:, 0], strict=True)], "tree int, n_test long, ols_mse double")
    _, placed = tree.grow(rows, "sample_id", ALCOHOL_FEATURES, "alcohol", fold="fold", trees=k, places="held")
    errors = placed.groupBy("tree").agg(F.avg(F.pow(F.col("y") - F.col("total") / F.col("n"), 2)).alias("tree_mse"))
    folds = cut_lineage(ols.join(errors, "tree"), "folds")
    test = metrics.correlated_ttest(folds.select((F.col("ols_mse") - F.col("tree_mse")).alias("gain")), "gain", 1 / k)
    return folds.crossJoin(F.broadcast(test)).select((F.col("tree") + 1).alias("fold"), "n_test", "ols_mse", "tree_mse",
                                                     "estimate", "ci_low", "ci_high", "p_value")


def wine_alcohol_net(spark: SparkSession, base: str, width: int = 2, starts: int = 3, penalty: float = 0.0025,
                     out_root: str | None = None) -> DataFrame:
    """Weights of a small tanh net for alcohol, trained until its loss has come to rest; the best of several starts.

    ``loss`` is ``mse`` plus ``penalty`` times the sum of all squared weights and biases. The net, with the means and deviations
    that its features are standardised by, is written to ``out_root``/net, and the loss after each step to ``out_root``/steps; by default
    below the checkpoint folder.
    """
    rows = plausible_complete_wines(spark, base)
    grams, shift = moments.complete_gram(rows, ALCOHOL_FEATURES)
    n, offset, scatter = moments.centered_scatter(grams[0])
    mean, deviation = shift + offset, np.sqrt(np.clip(np.diag(scatter) / n, 0, None))
    deviation[deviation <= 1e-9 * np.abs(mean)] = 0
    scale = np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    specs = [nets.NetSpec(width, seed=start, mean=mean, scale=scale) for start in range(starts)]
    data = rows.select(F.col("sample_id").alias("id"), F.array(*ALCOHOL_FEATURES).alias("x"), F.col("alcohol").alias("y"),
                       F.lit(0).alias("_o"), F.lit(0).alias("_i"))
    nets.train_to_rest(data, specs, nets.NetConfig(weight_decay=2 * penalty), len(ALCOHOL_FEATURES), tolerance=2e-4)
    best = min(specs, key=lambda s: s.curve[-1])
    p = best.params
    weights = [(1, unit + 1, name, float(w)) for unit in range(width)
               for name, w in zip([*ALCOHOL_FEATURES, "bias"], [*p["w1"][:, unit], p["b1"][unit]], strict=True)]
    weights += [(2, 1, name, float(w)) for name, w in zip([*[f"h{unit + 1}" for unit in range(width)], "bias"],
                                                         [*p["w2"][:, 0], p["b2"][0]], strict=True)]
    loss = best.curve[-1]
    mse = loss - penalty * sum(w * w for *_, w in weights)
    table = spark.createDataFrame([(*row, mse, loss) for row in weights],
                                  "layer int, unit int, input string, weight double, mse double, loss double")
    out_root = out_root or scratch_table_path(spark, "alcohol-net")
    scales = spark.createDataFrame([*zip(ALCOHOL_FEATURES, mean.tolist(), deviation.tolist(), strict=True)],
                                   "input string, mean double, deviation double")
    table.join(scales, "input", "left").write.parquet(f"{out_root}/net")
    spark.createDataFrame([(start + 1, step + 1, value) for start, s in enumerate(specs) for step, value in enumerate(s.curve)],
                          "start int, step int, loss double").write.parquet(f"{out_root}/steps")
    return table
