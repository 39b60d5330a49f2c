"""Course basket jobs: indicator matrices, frequent course sets and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import rules
from tessera.plans.common import load
from tessera.session import cut_lineage
from tessera.sources.enrollments import undisputed_outcomes

# Most distinct items an indicator row expands inline.
MAX_ITEMS = 10_000


def baskets(spark: SparkSession, base: str) -> DataFrame:
    """Baskets with each item once; a NULL basket becomes empty."""
    b = load(spark, base, "course_baskets")
    items = F.array_distinct(F.filter(F.coalesce("items", F.array().cast("array<int>")), lambda x: x.isNotNull()))
    return b.select("basket_id", "student_id", items.alias("items"))


def basket_indicators(spark: SparkSession, base: str) -> DataFrame:
    """0/1 indicator per occurring item (ascending) for every non-empty basket."""
    b = baskets(spark, base)
    present = b.select(F.explode("items").alias("item")).distinct().orderBy("item").limit(MAX_ITEMS + 1).collect()
    if len(present) > MAX_ITEMS:
        raise ValueError(f"more than {MAX_ITEMS} distinct items; use the long (basket, item) form")
    levels = [r[0] for r in present]
    ids = F.array(*[F.lit(v).cast("int") for v in levels])
    return (b.where(F.size("items") > 0)
            .select("basket_id", F.transform(ids, lambda i: F.array_contains("items", i).cast("int")).alias("indicators"),
                    ids.alias("item_ids")))


BASKET_INDICATORS_SQL = """WITH b AS (SELECT basket_id, list_distinct(coalesce(items, [])) AS items FROM course_baskets),
lv AS (SELECT list(DISTINCT i ORDER BY i) AS ids FROM (SELECT unnest(items) AS i FROM b))
SELECT basket_id, list_transform(ids, lambda i: CAST(list_contains(items, i) AS INTEGER)) AS indicators,
       CAST(ids AS INTEGER[]) AS item_ids
FROM b, lv WHERE len(items) > 0"""


def frequent_course_itemsets(spark: SparkSession, base: str, min_support: float = 0.02) -> DataFrame:
    """Every course set held by at least ``min_support`` of all baskets (empty ones included)."""
    return rules.frequent_itemsets(baskets(spark, base), "items", min_support)


def course_association_rules(spark: SparkSession, base: str, min_support: float = 0.02,
                             min_confidence: float = 0.5) -> DataFrame:
    """Rules X -> Y between course sets, multi-item consequents included, above both thresholds."""
    sets = frequent_course_itemsets(spark, base, min_support)
    return rules.association_rules(sets, min_confidence)


def course_set_outcomes(spark: SparkSession, base: str, min_support: float = 0.02) -> DataFrame:
    """How the students fared who took each frequent course set in one basket, beside all students with a basket.

    Students whose latest records disagree about the outcome, or name none, are left out of the shares.
    """
    taken = cut_lineage(baskets(spark, base), "baskets")
    sets = cut_lineage(rules.frequent_itemsets(taken, "items", min_support), "course-sets")
    outcomes = cut_lineage(taken.select("student_id").distinct().join(undisputed_outcomes(load(spark, base, "enrollments")), "student_id"),
                           "outcomes")
    everyone = outcomes.agg(F.avg((F.col("outcome") == "Dropout").cast("double")).alias("usual"))
    students = (rules.contained_sets(taken, sets).join(taken.select("basket_id", "student_id"), "basket_id")
                .select("items", "student_id").distinct().join(outcomes, "student_id"))
    shares = students.groupBy("items").agg(F.count("*").alias("n_students"), *[
        F.avg((F.col("outcome") == name).cast("double")).alias(f"{name.lower()}_share") for name in ("Dropout", "Graduate", "Enrolled")])
    return (sets.join(shares, "items", "left").crossJoin(F.broadcast(everyone))
            .select("items", F.col("count").alias("n_baskets"), F.coalesce("n_students", F.lit(0)).alias("n_students"), "dropout_share",
                    "graduate_share", "enrolled_share",
                    F.when(F.col("usual") > 0, F.col("dropout_share") / F.col("usual")).alias("dropout_lift")))


COURSE_SET_OUTCOMES_SQL = """
WITH RECURSIVE b AS (SELECT basket_id, student_id, list_distinct(coalesce(items, [])) AS items FROM course_baskets),
one AS (SELECT i, count(*) AS n FROM (SELECT unnest(items) AS i FROM b) GROUP BY i HAVING count(*) >= 0.02 * (SELECT count(*) FROM b)),
held AS (SELECT basket_id, student_id, list_sort(list_filter(items, lambda i: i IN (SELECT i FROM one))) AS items FROM b),
sets AS (
  SELECT [i] AS items FROM one
  UNION ALL
  SELECT list_append(s.items, one.i) FROM sets s JOIN one ON one.i > s.items[-1]
  WHERE (SELECT count(*) FROM b WHERE list_has_all(b.items, list_append(s.items, one.i))) >= 0.02 * (SELECT count(*) FROM b)),
latest AS (
  SELECT student_id, CASE WHEN min(o) = max(o) THEN min(o) END AS o
  FROM (SELECT student_id, recorded_at, max(recorded_at) OVER (PARTITION BY student_id) AS last,
               lower(trim(target, ' ' || chr(9) || chr(10) || chr(13))) AS raw,
               CASE WHEN raw IN ('dropout', 'graduate', 'enrolled') THEN raw END AS o FROM enrollments)
  WHERE recorded_at IS NOT DISTINCT FROM last GROUP BY student_id HAVING o IS NOT NULL),
usual AS (SELECT avg((o = 'dropout')::INT) AS u FROM latest WHERE student_id IN (SELECT student_id FROM b)),
took AS (SELECT DISTINCT s.items, b.student_id FROM sets s JOIN b ON list_has_all(b.items, s.items))
SELECT t.items, (SELECT count(*) FROM b WHERE list_has_all(b.items, t.items)) AS n_baskets, count(o) AS n_students,
       avg((o = 'dropout')::INT) AS dropout_share, avg((o = 'graduate')::INT) AS graduate_share,
       avg((o = 'enrolled')::INT) AS enrolled_share, CASE WHEN any_value(u) > 0 THEN dropout_share / any_value(u) END AS dropout_lift
FROM took t LEFT JOIN latest USING (student_id), usual GROUP BY t.items
"""
