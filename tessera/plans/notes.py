"""Course note jobs: stop-word list, tokens, stems, term counts, vocabulary and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import clean
from tessera.plans.common import load


def clean_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """Distinct trimmed, lower-cased stop words; empty lines dropped."""
    return clean.normalise_words(load(spark, base, "stop_words"), "word")


CLEAN_STOP_WORDS_SQL = """SELECT DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS word FROM stop_words
WHERE length(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) > 0"""


# Default search text for document_search; any text may be passed instead.
DEFAULT_QUERY = "Notes on the data analysis of student learning and the course results"


def _words(spark: SparkSession, base: str) -> DataFrame:
    from tessera.operators import text

    docs = load(spark, base, "note_documents")
    return text.words(docs, "doc_id", "body", clean_stop_words(spark, base))


def document_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens per stem and document (lower-cased, digit-free, stop words removed, Porter stems)."""
    from tessera.operators import text

    return text.term_counts(_words(spark, base), "doc_id")


def stem_table(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct kept word with its Porter stem and its number of occurrences."""
    from tessera.operators import text

    return text.stem_table(_words(spark, base))


def corpus_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Stems in code-point order with their 0-based index, document frequency and token count."""
    from pyspark.sql import functions as F

    from tessera.operators import text

    counts = document_term_counts(spark, base)
    vocab = counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("count").alias("total_count"))
    indexed = text.ordered_index(vocab, [F.col("term").asc()], "term_index")
    return indexed.select("term", F.col("term_index").cast("int"), "doc_freq", "total_count")


def document_search(spark: SparkSession, base: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Cosine similarity of each document's stem counts with the query's, ranked."""
    from tessera.operators import text

    docs = load(spark, base, "note_documents")
    return text.cosine_search(document_term_counts(spark, base), docs, "doc_id", text.query_terms(query, clean_stop_words(spark, base)))
