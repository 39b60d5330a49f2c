"""Text: tokens, stop words, stems, term counts, vocabulary and cosine search.

Tokens are found by a JVM regular expression. Stemming is Python, but it runs
on the distinct words of the corpus only (a vocabulary-sized table, through
an Arrow-batched pandas UDF) and is joined back, so the per-token work stays
inside Spark's own operators.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import porter
from tessera.session import cut_lineage

# Maximal runs of Unicode letters, decimal digits and underscores.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]+"
_DIGIT = r"\p{Nd}"
# Most stop words kept inline in a broadcast; the list is a fixed small table.
MAX_STOP_WORDS = 100_000


@F.pandas_udf(T.StringType())
def porter_stem_udf(words: pd.Series) -> pd.Series:
    return words.map(porter.stem)


def words(docs: DataFrame, id_col: str, text_col: str, stop_words: DataFrame | None) -> DataFrame:
    """``(id, word)`` per kept token: lower-cased, digit-free, not a stop word."""
    toks = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TOKEN_PATTERN), 0)
    toks = F.filter(toks, lambda t: ~t.rlike(_DIGIT))
    out = docs.select(id_col, F.explode(toks).alias("word"))
    if stop_words is not None:
        n = stop_words.count()
        if n > MAX_STOP_WORDS:
            out = out.join(stop_words, "word", "left_anti")
        else:
            out = out.join(F.broadcast(stop_words), "word", "left_anti")
    return out


def stem_table(word_rows: DataFrame) -> DataFrame:
    """``(word, stem, n)`` for every distinct word."""
    counts = word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("word", porter_stem_udf("word").alias("stem"), "n")


def term_counts(word_rows: DataFrame, id_col: str) -> DataFrame:
    """``(id, term, count)``: tokens per stem and document."""
    per_word = word_rows.groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("c"))
    stems = stem_table(word_rows).select("word", "stem")
    return (per_word.join(stems, "word").groupBy(id_col, F.col("stem").alias("term"))
            .agg(F.sum("c").cast("int").alias("count")))


def ordered_index(df: DataFrame, order: list, name: str = "index", partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in the given total order without a single-task window.

    Rows are range-partitioned on the order and written once with their partition number, because a second range partitioning
    would sample other bounds. Partition counts give the offsets, and a window per partition numbers the rows inside it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_p", F.spark_partition_id()), "ordered")
    counts = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_p").orderBy(*order)
    return (ranged.join(offsets, "_p")
            .withColumn(name, F.col("_off") + F.row_number().over(within) - 1)
            .drop("_p", "_off"))


def query_terms(query: str, stop_words: DataFrame) -> Counter:
    """Stem counts of a free-text query, tokenised like the documents."""
    row = stop_words.sparkSession.createDataFrame([(0, query)], "id int, text string")
    return Counter(porter.stem(r["word"]) for r in words(row, "id", "text", stop_words).collect())


def cosine_search(counts: DataFrame, docs: DataFrame, id_col: str, query: Counter) -> DataFrame:
    """``(id, cosine, rank)`` of every document against the query stem counts."""
    spark = counts.sparkSession
    qnorm = math.sqrt(sum(v * v for v in query.values()))
    q = spark.createDataFrame([(t, float(c)) for t, c in query.items()], "term string, qc double")
    # The query side holds one row per query stem: a bounded, tiny broadcast.
    dots = counts.join(F.broadcast(q), "term").groupBy(id_col).agg(F.sum(F.col("count") * F.col("qc")).alias("dot"))
    norms = counts.groupBy(id_col).agg(F.sqrt(F.sum(F.col("count") * F.col("count"))).alias("norm"))
    scored = (docs.select(id_col).join(norms, id_col, "left").join(dots, id_col, "left")
              .select(id_col, F.when((F.col("norm") > 0) & F.lit(qnorm > 0),
                                     F.coalesce("dot", F.lit(0.0)) / (F.col("norm") * F.lit(qnorm))).alias("cosine")))
    ranked = ordered_index(scored, [F.col("cosine").desc_nulls_last(), F.col(id_col).asc()], "rank")
    return ranked.select(id_col, "cosine", (F.col("rank") + 1).alias("rank"))
