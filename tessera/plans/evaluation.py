"""Evaluation jobs for fixed predictors of student outcome and prior grade.

These jobs score simple, fixed rules (no training), so their results are
exact and serve as checks of the metric and test operators on real tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.plans.common import CURRENT_RECORDS_SQL, current_students


def _graded(spark: SparkSession, base: str) -> DataFrame:
    """Rows with prior grade y and admission grade A; B is the mean of y over them."""
    rows = current_students(spark, base, ["previous_qualification_grade", "admission_grade"]).where(
        F.col("previous_qualification_grade").isNotNull() & F.col("admission_grade").isNotNull())
    y_mean = rows.agg(F.avg("previous_qualification_grade")).first()[0]
    return rows.select("student_id", F.col("previous_qualification_grade").alias("y"),
                       F.col("admission_grade").alias("a"), F.lit(y_mean).alias("b"))


def grade_loss_interval(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute error of admission grade as a predictor of prior grade, 95% t interval."""
    rows = _graded(spark, base).select(F.abs(F.col("y") - F.col("a")).alias("loss"))
    return metrics.mean_interval(rows, "loss")


def grade_paired_ttest(spark: SparkSession, base: str) -> DataFrame:
    """Paired t-test of absolute errors: admission grade against the mean predictor."""
    rows = _graded(spark, base).select((F.abs(F.col("y") - F.col("a")) - F.abs(F.col("y") - F.col("b"))).alias("z"))
    return metrics.mean_interval(rows, "z", with_p=True)


def grade_correlated_ttest(spark: SparkSession, base: str, folds: int = 10) -> DataFrame:
    """Correlated t-test over ten id-based folds of the absolute-error difference."""
    rows = _graded(spark, base)
    per_fold = rows.groupBy(F.pmod("student_id", F.lit(folds)).alias("fold")).agg(
        F.avg(F.abs(F.col("y") - F.col("a")) - F.abs(F.col("y") - F.col("b"))).alias("r"))
    return metrics.correlated_ttest(per_fold, "r", rho=1.0 / folds)


def _dropout_rules(spark: SparkSession, base: str) -> DataFrame:
    cur = current_students(spark, base, ["label", "cu1_approved", "cu2_approved"]).where(F.col("label").isNotNull())
    truth = F.col("label") == "Dropout"
    return cur.select(truth.alias("truth"),
                      F.when(F.col("cu2_approved").isNotNull(), F.col("cu2_approved") == 0).alias("rule_a"),
                      F.when(F.col("cu1_approved").isNotNull(), F.col("cu1_approved") == 0).alias("rule_b"))


def rule_jeffreys_interval(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the rule "no second-semester unit approved means dropout", Jeffreys interval."""
    rows = _dropout_rules(spark, base).where(F.col("rule_a").isNotNull())
    return metrics.jeffreys_interval(rows, F.col("rule_a") == F.col("truth"))


def rule_mcnemar(spark: SparkSession, base: str) -> DataFrame:
    """McNemar comparison of the second-semester and first-semester dropout rules."""
    rows = _dropout_rules(spark, base).where(F.col("rule_a").isNotNull() & F.col("rule_b").isNotNull())
    return metrics.mcnemar(rows, F.col("rule_a") == F.col("truth"), F.col("rule_b") == F.col("truth"))


def _graduate_scores(spark: SparkSession, base: str) -> DataFrame:
    return current_students(spark, base, ["label", "admission_grade"]).where(
        F.col("label").isNotNull() & F.col("admission_grade").isNotNull()).select(
        "admission_grade", (F.col("label") == "Graduate").alias("positive"))


def admission_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of admission grade as a score for graduating."""
    return metrics.roc_curve(_graduate_scores(spark, base), "admission_grade", F.col("positive"))


def admission_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Area under the ROC curve of admission grade as a score for graduating."""
    return metrics.roc_auc(_graduate_scores(spark, base), "admission_grade", F.col("positive"))


_SCORED_SQL = f"""WITH {CURRENT_RECORDS_SQL},
s AS (SELECT admission_grade AS x, label = 'Graduate' AS pos FROM current_records
      WHERE label IS NOT NULL AND admission_grade IS NOT NULL)"""

ADMISSION_ROC_CURVE_SQL = _SCORED_SQL + """,
t AS (SELECT DISTINCT x AS threshold FROM s),
tot AS (SELECT count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n FROM s)
SELECT threshold,
       (SELECT count(*) FILTER (WHERE pos) FROM s WHERE x >= threshold) / nullif(tot.p, 0) AS tpr,
       (SELECT count(*) FILTER (WHERE NOT pos) FROM s WHERE x >= threshold) / nullif(tot.n, 0) AS fpr
FROM t, tot
UNION ALL
SELECT NULL, CASE WHEN p > 0 THEN 0.0 END, CASE WHEN n > 0 THEN 0.0 END FROM tot"""

ADMISSION_ROC_AUC_SQL = _SCORED_SQL + """,
tot AS (SELECT count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE NOT pos) AS n_neg FROM s),
w AS (SELECT sum(CASE WHEN p.x > q.x THEN 1.0 WHEN p.x = q.x THEN 0.5 ELSE 0 END) AS wins
      FROM s p JOIN s q ON p.pos AND NOT q.pos)
SELECT n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc FROM tot, w"""
