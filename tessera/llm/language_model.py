"""Document scores under a bigram language model held in log-frequency Bloom filters.

The words and word pairs of the training texts are counted, and the filters, which are broadcast, hold each with its count on a
logarithmic scale. Their number grows with the training texts, so every pair is held, those seen once included. A task probes them one
after the other for many texts at once. The probability of a word is a mixture of its share after the word before it, as read from
the filters, and of its exact share of all training words. Counts of pairs are rounded down to a power of two and those of words up, so
the shares of all words seen after a word add up to 1 at most.

The exact counts of the ``TOP`` most frequent words are broadcast too. Documents meet the counts of all other words in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bloom
from tessera.llm.language_id import held_out
from tessera.llm.words import SPACED, grams, word_blocks
from tessera.session import cut_lineage
from tessera.sources.tables import table_path

TOP = 1 << 20
PAIR_SHARE = 0.2  # weight of the pair's share in the mixture
LOT = 1 << 21  # grams that a task sums up before it sends them on, or looks up at once

_END = np.uint64(0x27D4EB2F165667C5)  # closes every text, and stands before its first word


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes with one end token after each text, and one before the first; offsets count from there."""
    for first, hashes, offsets in word_blocks(column, SPACED):
        closed = np.insert(hashes, offsets[1:], _END)
        yield first, np.concatenate([[_END], closed]), offsets + np.arange(len(offsets))


def _leveled(shards: list[Broadcast], column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens and offsets of each block of texts, with the level of each pair and of its first word."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def lot() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        levels = bloom.read_shards(shards, np.concatenate([part for t, _ in waiting for part in (grams(t, 2), t[:-1])]))
        at = 0
        for tokens, offsets in waiting:
            n = len(tokens) - 1
            yield tokens, offsets, levels[at:at + n], levels[at + n:at + 2 * n]
            at += 2 * n
        waiting.clear()

    for _, tokens, offsets in _tokens(column):
        waiting.append((tokens, offsets))
        if len(shards) == 1 or 2 * sum(len(t) for t, _ in waiting) > LOT:
            yield from lot()
    if waiting:
        yield from lot()


def count_grams(docs: DataFrame) -> DataFrame:
    """(gram, word, n): how often each hashed word, end tokens included, and each pair of neighbours occurs in ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def lot() -> Iterator[pa.RecordBatch]:
            for word, parts in ((True, [t[1:] for t in waiting]), (False, [grams(t, 2) for t in waiting])):
                found, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_pydict({"gram": found.view(np.int64), "word": np.full(len(found), word), "n": n})
            waiting.clear()

        for batch in batches:
            for _, tokens, _ in _tokens(batch["text"]):
                waiting.append(tokens)
                if sum(map(len, waiting)) > LOT:
                    yield from lot()
        if waiting:
            yield from lot()

    return (docs.select("text").mapInArrow(count, "gram long, word boolean, n long")
            .groupBy("gram", "word").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, top: int = TOP) -> dict[str, object]:
    """The model of ``docs``: the filters, the most frequent words, all word counts as a table, and the totals."""
    # The half keeps powers of two clear of rounding errors in the logarithm.
    above = F.col("word").cast("int")
    level = (F.floor(F.log2(F.col("n") + 0.5 - above)) + above + 1).cast("int")
    counts = cut_lineage(count_grams(docs).withColumn("level", level), "grams")
    words = counts.where("word")
    frequent = words.where(F.col("level") >= bloom.rarest_level(words, F.lit(1), top)).select("gram", "n").toArrow()
    gram, n = (frequent[c].to_numpy() for c in ("gram", "n"))
    order = np.argsort(gram.view(np.uint64))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    return {"filters": bloom.build_shards(counts), "gram": gram.view(np.uint64)[order], "n": n[order], "words": words.select("gram", "n"),
            "tokens": total["tokens"], "types": total["types"]}


def score(docs: DataFrame, model: dict[str, object]) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) per row of ``docs``; scores are base-10 logarithms.

    ``base_score`` uses single words with 0.1 added to each count, ``score`` the mixture. Null and empty texts are one end token.
    Rows that repeat a doc_id are scored each. Without training texts every word is unknown and equally likely.
    """
    held = docs.sparkSession.sparkContext.broadcast((model["gram"], model["n"]))
    shards = model["filters"]
    floor = 0.1 / (model["tokens"] + 0.1 * (model["types"] + 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, n = held.value
        for batch in batches:
            sums, rare_word, rare_pair, rare_at = [np.zeros((0, 4))], [], [], [np.zeros(1, np.int64)]
            for tokens, offsets, pair, first in _leveled(shards, batch["text"]):
                own = tokens[1:]
                place = np.minimum(np.searchsorted(top, own), max(0, len(top) - 1))
                known = top[place] == own if len(top) else np.zeros(len(own), bool)
                before = np.maximum(first, pair)  # a pair is no more frequent than its first word, whatever a false hit says
                share = np.where(pair > 0, PAIR_SHARE * 2.0 ** (pair - before), 0.0)
                base = floor * (1 + 10.0 * (n[place] if len(top) else 0) * known)
                terms = np.stack([np.ones(len(own)), known, np.where(known, np.log10(base), 0),
                                  np.where(known, np.log10(share + (1 - PAIR_SHARE) * base), 0)])
                sums.append(np.add.reduceat(terms, offsets[:-1], axis=1).T)
                rare_word.append(own[~known].view(np.int64))
                rare_pair.append(share[~known])
                rare_at.append(rare_at[-1][-1] + np.concatenate([[0], np.cumsum(~known)])[offsets[1:]])
            sums, at = np.concatenate(sums), pa.array(np.concatenate(rare_at), pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(np.concatenate([np.zeros(0, kind), *x])))
                     for x, kind in ((rare_word, np.int64), (rare_pair, np.float64))]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": sums[:, 0].astype(np.int64), "n_known": sums[:, 1].astype(np.int64),
                "base_score": sums[:, 2], "score": sums[:, 3], "grams": lists[0], "shares": lists[1]})

    scanned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_tokens long, n_known long, base_score double, score double, grams array<long>, shares array<double>")
    rows = cut_lineage(scanned.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = rows.select("row", F.explode(F.arrays_zip("grams", "shares")).alias("x")).select("row", "x.grams", "x.shares")
    base = floor * (1 + 10 * F.coalesce("n", F.lit(0)))
    rest = (rare.join(model["words"].withColumnRenamed("gram", "grams"), "grams", "left").groupBy("row")
            .agg(F.count("n").alias("known"), F.sum(F.log10(base)).alias("base"),
                 F.sum(F.log10(F.col("shares") + (1 - PAIR_SHARE) * base)).alias("mixed")))
    whole = [(F.col(a) + F.coalesce(b, F.lit(0))).alias(a) for a, b in (("n_known", "known"), ("base_score", "base"), ("score", "mixed"))]
    return rows.join(rest, "row", "left").select("doc_id", "n_tokens", *whole)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of all ``documents`` under a model of nine tenths of them."""
    docs = spark.read.parquet(table_path(base, "documents"))
    model = train(docs.where(~held_out(10, 0)))
    return score(docs, model).withColumns({"held_out": held_out(10, 0), "train_tokens": F.lit(model["tokens"]).cast("long")})
