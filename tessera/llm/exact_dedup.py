"""Exact duplicates by skew-safe combining, in DataFrame functions only.

Equal texts meet in three steps: within each task, then within salted digest groups, then across the salts. A text with copies
in every task therefore reaches the last step in at most ``salts`` rows, however many copies there are. Every step groups by the
full text beside its digest, so the content decides, not the hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import table_path

SALTS = 16

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def distinct_texts(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: its SHA-256, the largest doc_id and the number of rows that hold it."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("digest"),
                       (F.spark_partition_id() % salts).alias("salt"))
    # The partial aggregate of this grouping is the step within each task: one row leaves a task per distinct text.
    salted = rows.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    return (salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
            .select("digest", "keep_id", "group_size"))


def mark_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs``: (doc_id, keep_id, group_size, kept, text_sha256).

    Of equal texts the row with the largest doc_id is kept. A null text counts as empty; an empty table gives an empty result;
    other columns are ignored. Rows that repeat a doc_id and its text all count in ``group_size``, and all of them are marked as
    kept if theirs is the largest doc_id. A null doc_id loses against any other. Should two different texts ever share a
    SHA-256, the job stops with an error instead of merging them.
    """
    texts = distinct_texts(docs, salts)
    by_digest = texts.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
                                            F.count("*").alias("texts"))
    size = F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
        F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("long"))
    members = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    # A plain equi-join: adaptive execution splits the partition of a digest that very many rows share.
    return members.join(by_digest, "digest").select(
        "doc_id", "keep_id", size.alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return mark_duplicates(spark.read.parquet(table_path(base, "documents")))
