"""Given-name jobs: letter-code features and naive Bayes classification of names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clean
from tessera.plans.common import load

# Letter positions used as features: first, second, second last and last character.
POSITIONS = {"first": 1, "second": 2, "second_last": -2, "last": -1}


def name_letter_features(spark: SparkSession, base: str) -> DataFrame:
    """Normalised names longer than three characters with four letter codes each."""
    g = load(spark, base, "given_names")
    norm = g.select("name_id", F.lower(clean.strip("name")).alias("name"), "label").where(F.length("name") > 3)
    return norm.select("name_id", "name", "label",
                       *[letter_code("name", p).alias(k) for k, p in POSITIONS.items()])


def letter_code(name: str, pos: int):
    """Code point of the character at ``pos`` (negative counts from the end) minus 96: 'a' is 1."""
    return (F.ascii(F.substring(F.col(name), pos, 1)) - 96).cast("int")


NAME_LETTER_FEATURES_SQL = """WITH n AS (SELECT name_id, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name, label
  FROM given_names)
SELECT name_id, name, label, CAST(unicode(name[1]) - 96 AS INTEGER) AS first, CAST(unicode(name[2]) - 96 AS INTEGER) AS second,
       CAST(unicode(name[-2]) - 96 AS INTEGER) AS second_last, CAST(unicode(name[-1]) - 96 AS INTEGER) AS last
FROM n WHERE length(name) > 3"""


def _letter_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per name and letter feature: ``(name_id, label, feature)``, feature 'position:code'."""
    feats = name_letter_features(spark, base)
    keys = F.array(*[F.concat_ws(":", F.lit(k), F.col(k).cast("string")) for k in POSITIONS])
    return feats.select("name_id", "label", F.explode(keys).alias("feature"))


def name_naive_bayes(spark: SparkSession, base: str) -> DataFrame:
    """Multinomial naive Bayes on one-hot letter features, fitted and applied on all names."""
    from tessera.operators import bayes

    rows = _letter_rows(spark, base)
    model = bayes.fit_counts(rows.withColumn("_fold", F.lit(0)), "name_id", "_fold", "label", "feature")
    return bayes.predict(rows.withColumn("_fold", F.lit(0)), model, "name_id", "_fold", "label", "feature", train_all=True)


def name_naive_bayes_cv(spark: SparkSession, base: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Ten-fold error rate of naive Bayes name classification, plus their mean as fold 0."""
    from tessera.operators import bayes, split

    names = name_letter_features(spark, base).select("name_id")
    folds = split.assign_folds(names, "name_id", k, seed, base=1).withColumnRenamed("fold", "_fold")
    rows = _letter_rows(spark, base).join(folds, "name_id")
    model = bayes.fit_counts(rows, "name_id", "_fold", "label", "feature")
    pred = bayes.predict(rows, model, "name_id", "_fold", "label", "feature", train_all=False)
    per_fold = (pred.join(folds, "name_id").groupBy(F.col("_fold").alias("fold"))
                .agg(F.count(F.lit(1)).alias("n_test"),
                     F.avg((F.col("predicted") != F.col("label")).cast("double")).alias("error_rate")))
    per_fold = per_fold.select(F.col("fold").cast("int"), "n_test", "error_rate").cache()
    mean = per_fold.agg(F.lit(0).alias("fold"), F.sum("n_test").alias("n_test"), F.avg("error_rate").alias("error_rate"))
    return per_fold.unionByName(mean)
