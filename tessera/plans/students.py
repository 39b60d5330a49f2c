"""Student-outcome profiling jobs over the enrollment exports.

Each job takes ``(spark, base)`` where ``base`` holds the ``<table>.parquet``
files, and returns a DataFrame. All of them start from the current record of
each student (latest export; exact repeats collapse). SQL statements beside
the jobs state the same results for DuckDB over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import encode, profile
from tessera.operators.quantiles import long_values
from tessera.plans.common import CURRENT_RECORDS_SQL, current_students, load
from tessera.session import cut_lineage
from tessera.sources.enrollments import CODE_COLUMNS, FEATURES, OUTCOME_LABELS, latest_valid_records


def outcome_labels(spark: SparkSession, base: str, students: DataFrame | None = None) -> DataFrame:
    """Outcome code table: canonical label, fixed index, current students with it."""
    cur = current_students(spark, base, ["label", "label_index"], students)
    return (cur.where(F.col("label").isNotNull())
            .groupBy("label", "label_index").agg(F.count(F.lit(1)).alias("n_students"))
            .select("label", F.col("label_index").cast("int"), "n_students"))


OUTCOME_LABELS_SQL = f"""WITH {CURRENT_RECORDS_SQL}
SELECT label, CAST(label_index AS INTEGER) AS label_index, count(*) AS n_students
FROM current_records WHERE label IS NOT NULL GROUP BY label, label_index"""


def outcome_class_counts(spark: SparkSession, base: str, students: DataFrame | None = None) -> DataFrame:
    """Students per outcome class, their share, and the modal class."""
    return profile.class_counts(current_students(spark, base, ["label", "label_index"], students), "label", "label_index")


OUTCOME_CLASS_COUNTS_SQL = f"""WITH {CURRENT_RECORDS_SQL},
c AS (SELECT label, label_index, count(*) AS n FROM current_records WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT label, n, n / sum(n) OVER () AS share,
       row_number() OVER (ORDER BY n DESC, label_index) = 1 AS is_mode
FROM c"""


def dense_rank_codes(spark: SparkSession, base: str, students: DataFrame | None = None) -> DataFrame:
    """Dense-rank code of every distinct value of the categorical student columns."""
    return encode.dense_rank_codes(current_students(spark, base, CODE_COLUMNS, students), CODE_COLUMNS)


_UNPIVOT_CODES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM current_records WHERE {c} IS NOT NULL" for c in CODE_COLUMNS)
DENSE_RANK_CODES_SQL = f"""WITH {CURRENT_RECORDS_SQL},
v AS ({_UNPIVOT_CODES}),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY 1, 2)
SELECT column_name, CAST(value AS INTEGER) AS value,
       CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS code, n
FROM c"""


def course_one_hot(spark: SparkSession, base: str, students: DataFrame | None = None) -> DataFrame:
    """Programme indicators per current student, levels ascending, none dropped."""
    cur = current_students(spark, base, ["course"], students)
    levels = encode.distinct_levels(cur, "course")
    return cur.select("student_id", encode.one_hot("course", levels).alias("indicators"),
                      F.array(*[F.lit(v).cast("int") for v in levels]).alias("levels"))


COURSE_ONE_HOT_SQL = f"""WITH {CURRENT_RECORDS_SQL},
lv AS (SELECT list(DISTINCT course ORDER BY course) AS levels FROM current_records WHERE course IS NOT NULL)
SELECT student_id,
       list_transform(levels, lambda l: CAST(CASE WHEN course = l THEN 1 ELSE 0 END AS INTEGER)) AS indicators,
       CAST(levels AS INTEGER[]) AS levels
FROM current_records, lv"""


def zscore_features(spark: SparkSession, base: str) -> DataFrame:
    """The 36 student features standardised by mean and population deviation."""
    cur = current_students(spark, base, FEATURES)
    return cur.select("student_id", F.array(*encode.zscore(cur, FEATURES)).alias("z"))


def column_profile(spark: SparkSession, base: str, students: DataFrame | None = None) -> DataFrame:
    """Mean, exact median, population deviation, min and max of each student feature; written as a table and read back."""
    if students is None:  # the profile reads the rows three times
        students = cut_lineage(current_students(spark, base, FEATURES), "current-students")
    return cut_lineage(profile.column_profile(students, FEATURES), "student-column-profile")


_PROFILE_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS n_values, avg({c}::DOUBLE) AS mean, "
    f"median({c}::DOUBLE) AS median, stddev_pop({c}::DOUBLE) AS std_pop, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM current_records" for c in FEATURES)
COLUMN_PROFILE_SQL = f"WITH {CURRENT_RECORDS_SQL} {_PROFILE_ROWS}"


def correlation_matrix(spark: SparkSession, base: str, students: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of student features (pairwise non-null)."""
    return profile.correlation_table(current_students(spark, base, FEATURES, students), FEATURES)


def _corr_pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS n_pairs, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) < 2 "
            f"OR var_pop({a}::DOUBLE) FILTER (WHERE {both}) <= 1e-12 * avg({a}::DOUBLE * {a}) FILTER (WHERE {both}) "
            f"OR var_pop({b}::DOUBLE) FILTER (WHERE {both}) <= 1e-12 * avg({b}::DOUBLE * {b}) FILTER (WHERE {both}) "
            f"THEN NULL ELSE corr({a}::DOUBLE, {b}::DOUBLE) END AS r FROM current_records")


CORRELATION_MATRIX_SQL = f"WITH {CURRENT_RECORDS_SQL} " + " UNION ALL ".join(
    _corr_pair_sql(a, b) for a in FEATURES for b in FEATURES)


def collinear_pairs(spark: SparkSession, base: str, students: DataFrame | None = None,
                    threshold: float = 0.7) -> DataFrame:
    """Pairs of student features with |r| above the threshold, each pair once."""
    return profile.collinear_pairs(correlation_matrix(spark, base, students), FEATURES, threshold)


def collinear_rank_codes(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of student features that are collinear once every value is replaced by its rank, beside their plain correlation.

    Ranks don't depend on a feature's scale, so this finds pairs that rise together in any way, not only in a straight line.
    """
    students = cut_lineage(current_students(spark, base, FEATURES), "students")
    codes = cut_lineage(encode.rank_codes(students, "student_id", FEATURES), "rank-codes")
    pairs = profile.collinear_pairs(profile.correlation_table(codes, FEATURES), FEATURES, threshold).withColumnRenamed("r", "r_codes")
    values = profile.correlation_table(students, FEATURES).select("col_a", "col_b", F.col("r").alias("r_values"))
    return pairs.join(values, ["col_a", "col_b"])


def histograms(spark: SparkSession, base: str, students: DataFrame | None = None, bins: int = 30) -> DataFrame:
    """Thirty equal-width bin counts for every student feature, empty bins included."""
    return profile.equal_width_histogram(current_students(spark, base, FEATURES, students), FEATURES, bins)


_HIST_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}::DOUBLE AS value FROM current_records WHERE {c} IS NOT NULL" for c in FEATURES)
HISTOGRAMS_SQL = f"""WITH {CURRENT_RECORDS_SQL},
v AS ({_HIST_LONG}),
r AS (SELECT feature, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 30 AS w FROM v GROUP BY 1),
b AS (SELECT v.feature, CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((value - lo) / w) AS INTEGER) + 1, 30) END AS bin
      FROM v JOIN r USING (feature)),
c AS (SELECT feature, bin, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT feature, lo, w, CAST(range AS INTEGER) AS bin FROM r, range(1, 31))
SELECT g.feature, g.bin, lo + (g.bin - 1) * w AS bin_low, lo + g.bin * w AS bin_high, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.feature = c.feature AND g.bin = c.bin"""


def programme_outcome_rates(spark: SparkSession, base: str, students: DataFrame | None = None) -> DataFrame:
    """Outcome shares and mean admission grade per programme, unmatched codes in a NULL row."""
    cur = current_students(spark, base, ["course", "label", "admission_grade"], students)
    per_course = cur.groupBy("course").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count("label").alias("n_with_outcome"),
        *[F.count_if(F.col("label") == lab).alias(f"n_{lab.lower()}") for lab in OUTCOME_LABELS],
        F.sum("admission_grade").alias("grade_sum"), F.count("admission_grade").alias("grade_n"),
    )
    progs = load(spark, base, "programmes").select("course_code", "title", "faculty")
    # The programme list is a fixed lookup of a few rows; the per-course aggregate is at
    # most one row per distinct code, so the full outer join is between two small sides.
    joined = progs.join(per_course, progs.course_code == per_course.course, "full_outer")
    grouped = joined.groupBy(
        F.col("course_code"), F.col("title"), F.col("faculty")
    ).agg(*[F.sum(c).alias(c) for c in ["n_students", "n_with_outcome", "n_dropout", "n_graduate",
                                        "n_enrolled", "grade_sum", "grade_n"]])
    n_out = F.col("n_with_outcome")

    def share(c):
        return F.when(n_out > 0, F.col(c) / n_out)

    return grouped.select(
        "course_code", "title", "faculty",
        F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students"),
        F.coalesce("n_with_outcome", F.lit(0)).cast("long").alias("n_with_outcome"),
        share("n_dropout").alias("dropout_share"), share("n_graduate").alias("graduate_share"),
        share("n_enrolled").alias("enrolled_share"),
        F.when(F.col("grade_n") > 0, F.col("grade_sum") / F.col("grade_n")).alias("mean_admission_grade"))


PROGRAMME_OUTCOME_RATES_SQL = f"""WITH {CURRENT_RECORDS_SQL},
s AS (SELECT p.course_code, p.title, p.faculty, c.course, c.label, c.admission_grade
      FROM programmes p FULL OUTER JOIN current_records c ON p.course_code = c.course)
SELECT course_code, title, faculty,
       count(course) AS n_students, count(label) AS n_with_outcome,
       CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = 'Dropout') / count(label) END AS dropout_share,
       CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = 'Graduate') / count(label) END AS graduate_share,
       CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = 'Enrolled') / count(label) END AS enrolled_share,
       avg(admission_grade) AS mean_admission_grade
FROM s GROUP BY course_code, title, faculty"""


def admission_box_stats(spark: SparkSession, base: str, students: DataFrame | None = None) -> DataFrame:
    """Box-plot figures of admission grade per outcome class."""
    cur = current_students(spark, base, ["label", "admission_grade"], students).where(F.col("label").isNotNull())
    return profile.box_stats(cur, "admission_grade", "label")


ADMISSION_BOX_STATS_SQL = f"""WITH {CURRENT_RECORDS_SQL},
v AS (SELECT label, admission_grade AS x FROM current_records WHERE label IS NOT NULL AND admission_grade IS NOT NULL),
q AS (SELECT label, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY label),
w AS (SELECT q.label, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM v JOIN q USING (label) GROUP BY q.label)
SELECT q.label, n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM v WHERE v.label = q.label AND (x < whisker_low OR x > whisker_high)) AS n_outliers
FROM q JOIN w USING (label)"""


def outcome_rule_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Confusion table of a fixed second-semester progress rule against the outcome."""
    from tessera.operators.metrics import confusion_matrix

    cur = (current_students(spark, base, ["label", "cu2_approved", "cu2_enrolled"])
           .where(F.col("label").isNotNull() & F.col("cu2_approved").isNotNull() & F.col("cu2_enrolled").isNotNull()))
    rule = (F.when(F.col("cu2_approved") == 0, "Dropout")
            .when((F.col("cu2_enrolled") > 0) & (F.col("cu2_approved") == F.col("cu2_enrolled")), "Graduate")
            .otherwise("Enrolled"))
    return confusion_matrix(cur.select(F.col("label").alias("actual"), rule.alias("predicted")),
                            "actual", "predicted", OUTCOME_LABELS)


OUTCOME_RULE_CONFUSION_SQL = f"""WITH {CURRENT_RECORDS_SQL},
r AS (SELECT label AS actual,
             CASE WHEN cu2_approved = 0 THEN 'Dropout'
                  WHEN cu2_enrolled > 0 AND cu2_approved = cu2_enrolled THEN 'Graduate' ELSE 'Enrolled' END AS predicted
      FROM current_records WHERE label IS NOT NULL AND cu2_approved IS NOT NULL AND cu2_enrolled IS NOT NULL),
l AS (SELECT * FROM (VALUES ('Dropout'), ('Graduate'), ('Enrolled')) t(x)),
c AS (SELECT actual, predicted, count(*) AS n FROM r GROUP BY 1, 2),
acc AS (SELECT 100.0 * count(*) FILTER (WHERE actual = predicted) / count(*) AS a FROM r)
SELECT a.x AS actual, p.x AS predicted, coalesce(c.n, 0) AS n, acc.a AS accuracy_pct, 100 - acc.a AS error_pct
FROM l a CROSS JOIN l p CROSS JOIN acc LEFT JOIN c ON c.actual = a.x AND c.predicted = p.x"""


def grade_error_by_year(spark: SparkSession, base: str) -> DataFrame:
    """MSE, RMSE and R-squared of admission grade as a predictor of prior grade, per year."""
    rows = current_students(spark, base, ["previous_qualification_grade", "admission_grade", "academic_year"]).where(
        F.col("previous_qualification_grade").isNotNull() & F.col("admission_grade").isNotNull())
    y, a = F.col("previous_qualification_grade"), F.col("admission_grade")
    yearly = rows.groupBy("academic_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg((y - a) ** 2).alias("mse"), F.var_pop(y).alias("msd"))
    yearly = yearly.cache()
    per_year = yearly.select("academic_year", "n", "mse", F.sqrt("mse").alias("rmse"),
                             (1 - F.col("mse") / F.col("msd")).alias("r2"))
    summary = yearly.agg(F.sum("n").alias("n"), F.avg("mse").alias("mse"),
                         (1 - F.sum("mse") / F.sum("msd")).alias("r2")).select(
        F.lit(None).cast("int").alias("academic_year"), "n", "mse", F.sqrt("mse").alias("rmse"), "r2")
    return per_year.unionByName(summary)


GRADE_ERROR_BY_YEAR_SQL = f"""WITH {CURRENT_RECORDS_SQL},
r AS (SELECT academic_year, previous_qualification_grade AS y, admission_grade AS a FROM current_records
      WHERE previous_qualification_grade IS NOT NULL AND admission_grade IS NOT NULL),
yr AS (SELECT academic_year, count(*) AS n, avg((y - a) * (y - a)) AS mse, var_pop(y) AS msd FROM r GROUP BY 1)
SELECT academic_year, n, mse, sqrt(mse) AS rmse, 1 - mse / msd AS r2 FROM yr
UNION ALL
SELECT NULL, sum(n), avg(mse), sqrt(avg(mse)), 1 - sum(mse) / sum(msd) FROM yr"""


def quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of every student feature in one pass (rank error below n / accuracy)."""
    cur = current_students(spark, base, FEATURES)
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    long = long_values(cur, FEATURES)
    return (long.groupBy("column_name")
            .agg(F.percentile_approx("value", probs, accuracy).alias("vals"))
            .select(F.col("column_name").alias("feature"),
                    F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("vals"))).alias("z"))
            .select("feature", F.col("z.q").alias("q"), F.col("z.vals").alias("value")))


def ingest_enrollments(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Validate raw exports, quarantine bad rows, write one current record per student.

    The current table and the quarantine table are written as Parquet under a
    fresh folder below ``out_root`` (the shared checkpoint folder by default);
    running again on the same input gives the same table. Returns the current
    table as read back from storage.
    """
    from tessera.sources.ingest import write_current_and_quarantine

    raw = load(spark, base, "enrollments")
    current_path, _ = write_current_and_quarantine(spark, raw, out_root)
    return spark.read.parquet(current_path)


def current_valid_table(raw: DataFrame) -> DataFrame:
    """Latest valid record per student with the columns kept by the current table."""
    return latest_valid_records(raw).select(
        "student_id", "course", "academic_year", "admission_grade", "previous_qualification_grade",
        "cu1_approved", "cu2_approved", "target", "recorded_at", "versions")


_VALID_TIE = CURRENT_RECORDS_SQL.split("ORDER BY ")[1].split(") AS _pick")[0]
_VALID_SQL = "lower(trim(target, ' ' || chr(9) || chr(10) || chr(13))) IN ('dropout', 'graduate', 'enrolled')"
INGEST_ENROLLMENTS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM enrollments WHERE {_VALID_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY {_VALID_TIE}) AS _pick,
                  count(*) OVER (PARTITION BY student_id) AS versions FROM d)
SELECT student_id, course, academic_year, admission_grade, previous_qualification_grade, cu1_approved, cu2_approved,
       CASE lower(trim(target, ' ' || chr(9) || chr(10) || chr(13)))
            WHEN 'dropout' THEN 'Dropout' WHEN 'graduate' THEN 'Graduate' WHEN 'enrolled' THEN 'Enrolled' END AS target,
       recorded_at, CAST(versions AS INTEGER) AS versions
FROM ranked WHERE _pick = 1"""


def stratified_kfold_assign(spark: SparkSession, base: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Ten folds (1..10) per current student, balanced within each outcome class.

    NULL and unrecognised outcomes form one class of their own. The table is
    written below the shared checkpoint folder and returned as read back, so
    later jobs reuse one fixed assignment.
    """
    from tessera.operators.split import assign_folds
    from tessera.session import scratch_table_path

    cur = current_students(spark, base, ["label"]).select("student_id", F.coalesce("label", F.lit("")).alias("_class"))
    folds = assign_folds(cur, "student_id", k, seed, strata=["_class"], base=1).select("student_id", "fold")
    path = scratch_table_path(spark, "student-folds")
    folds.write.parquet(path)
    return spark.read.parquet(path)


def _pca(spark: SparkSession, base: str, students: DataFrame | None = None):
    from tessera.operators import moments, pca

    rows = current_students(spark, base, FEATURES, students).na.drop(subset=FEATURES)
    grams, shift = moments.complete_gram(rows, FEATURES)
    return rows, pca.from_gram(grams[0], shift, standardise=True)


def pca_variance(spark: SparkSession, base: str, students: DataFrame | None = None) -> DataFrame:
    """Eigenvalue, variance share and cumulative share of each principal component."""
    _, comps = _pca(spark, base, students)
    return comps.variance_table(spark)


def pca_loadings(spark: SparkSession, base: str, students: DataFrame | None = None) -> DataFrame:
    """Loadings of every principal direction, signed so the largest entry is positive."""
    _, comps = _pca(spark, base, students)
    return comps.loadings_table(spark, FEATURES)


def pca_scores(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Scores of each complete current record on the first three directions."""
    rows, comps = _pca(spark, base)
    return rows.select("student_id", *[c.alias(f"pc{i + 1}") for i, c in enumerate(comps.score_columns(FEATURES, k))])


def profile_study(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """The whole student profiling study: code tables, profile, correlations, components, report.

    Every section is written as a Parquet table below one fresh run folder
    (the shared checkpoint folder by default); the result lists each section
    with its row count and location. The current records are derived once.
    """
    import os

    from tessera.session import scratch_table_path

    run = os.path.join(out_root, "profile-study") if out_root else scratch_table_path(spark, "profile-study")
    sections = [
        ("outcome_labels", outcome_labels), ("outcome_class_counts", outcome_class_counts),
        ("dense_rank_codes", dense_rank_codes), ("course_one_hot", course_one_hot),
        ("column_profile", column_profile), ("correlation_matrix", correlation_matrix),
        ("collinear_pairs", lambda *_: profile.collinear_pairs(spark.read.parquet(os.path.join(run, "correlation_matrix")), FEATURES)),
        ("pca_variance", pca_variance), ("pca_loadings", pca_loadings),
        ("histograms", histograms), ("programme_outcome_rates", programme_outcome_rates),
        ("admission_box_stats", admission_box_stats),
    ]
    students = cut_lineage(current_students(spark, base, ["label", "label_index", *FEATURES]), "current-students")
    written = []
    for name, job in sections:
        path = os.path.join(run, name)
        job(spark, base, students).write.parquet(path)
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "section string, n_rows long, path string")
