"""Text quality by Bradley-Terry ranking.

Each labelled good document is preferred to each labelled bad one. The chance that one document is preferred to another is the
logistic function of the difference of their scores, and a score is a weighted sum of text statistics and of the shares of hashed words
and word pairs; the weights minimise the logistic loss over sampled preference pairs. The cut between good and bad is the score
quantile, over all labelled documents, that leaves the share of bad labels below it. Final scores lie between 0 and 1, with the cut at
``CUT``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language_id import held_out
from tessera.llm.words import SPACED, grams, text_bytes, word_blocks
from tessera.sources.tables import table_path

CUT = 0.7
SAMPLE = 20_000  # labelled documents that the weights are fitted on at most
PAIRS = 100_000
HASHED = 7  # bits of a word's or word pair's hash that choose its feature

_SPACE, _LINE, _UPPER, _LOWER, _DIGIT, _WIDE = 0x20, 0x0A, slice(0x41, 0x5B), slice(0x61, 0x7B), slice(0x30, 0x3A), slice(0x80, 256)
_SIGNS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
_PLAIN = 10 + len(_SIGNS)
N_FEATURES = _PLAIN + (2 << HASHED)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of statistics per text: shares of kinds of characters, repetition of words and lines, lengths, hashed words and pairs."""
    data, at = text_bytes(column)
    out = np.zeros((len(column), N_FEATURES))
    for first, hashes, offsets in word_blocks(column, SPACED):
        for k in range(len(offsets) - 1):
            row, words = first + k, hashes[offsets[k]:offsets[k + 1]]
            if not len(words):
                continue
            text = data[at[row]:at[row + 1]]
            counts, size = np.bincount(text, minlength=256), len(text)
            lines = text.tobytes().split(b"\n")
            letters = counts[_UPPER].sum() + counts[_LOWER].sum() + 1
            out[row, :10] = (1, counts[_UPPER].sum() / letters, counts[_DIGIT].sum() / size, counts[_WIDE].sum() / size,
                             counts[_SPACE] / size, len(np.unique(words)) / len(words), len(set(lines)) / len(lines),
                             np.log(len(words)) / 10, np.log(len(words) / len(lines)) / 10, size / len(words) / 20)
            out[row, 10:_PLAIN] = np.sqrt(counts[_SIGNS] / size)
            hashed = [np.bincount((h >> np.uint64(64 - HASHED)).astype(np.int64), minlength=1 << HASHED) for h in (words, grams(words, 2))]
            out[row, _PLAIN:] = np.sqrt(np.concatenate(hashed) / len(words))
    return out


def fit_ranking(good: np.ndarray, bad: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-4) -> np.ndarray:
    """Weights of the Bradley-Terry model, by Newton's method on the mean logistic loss.

    Without documents of both kinds nothing is preferred: all weights are 0.
    """
    n = good.shape[1]
    weights = np.zeros(n)
    if not len(good) or not len(bad):
        return weights
    rng = np.random.default_rng(7)
    better, worse = rng.integers(0, len(good), pairs), rng.integers(0, len(bad), pairs)
    blocks = [slice(at, at + 10_000) for at in range(0, pairs, 10_000)]
    while True:
        gradient, curvature = penalty * weights, penalty * np.eye(n)
        for block in blocks:
            apart = good[better[block]] - bad[worse[block]]
            lost = 1 / (1 + np.exp(np.clip(apart @ weights, -500, 500)))
            gradient -= apart.T @ lost / pairs
            curvature += (apart * (lost * (1 - lost))[:, None]).T @ apart / pairs
        if np.abs(gradient).max() < 1e-8:
            return weights
        step = np.linalg.solve(curvature, gradient)
        moved = np.abs((good @ step)[better] - (bad @ step)[worse]).max()
        weights = weights - step / max(1.0, moved / 4)  # long steps overshoot where the loss is flat


def _raw_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, raw) per row of ``docs``: the weighted sum, or null for a text without words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_features(batch["text"])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "raw": pa.array(x @ weights, mask=x[:, 0] == 0)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, raw double")


def train_ranking(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """The weights, fitted on the labelled documents or on the ``sample`` of them whose ids hash lowest, and the cut, taken from all.

    Null labels teach nothing. Documents and labels that repeat a doc_id count once for each match.
    """
    labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = (labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by the sample

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"quality": batch["quality"],
                                              "x": pa.array(list(text_features(batch["text"])), pa.list_(pa.float64()))})

    rows = known.select("text", "quality").mapInArrow(features, "quality int, x array<double>").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    good = rows["quality"].to_numpy() == 1
    x = x[order := np.lexsort(x.T)]  # the same weights whatever the order of the rows
    weights = fit_ranking(x[good[order]], x[~good[order]])
    bad = docs.select("doc_id").join(labels, "doc_id").agg(F.avg((F.col("quality") != 1).cast("double"))).first()[0]
    if bad is None:
        return weights, 0.0
    raw = _raw_scores(docs, weights).join(labels, "doc_id").select(F.coalesce("raw", F.lit(0.0)).alias("raw"))
    return weights, raw.agg(F.percentile_approx("raw", bad, 100_000)).first()[0]


def score_quality(docs: DataFrame, weights: np.ndarray, cut: float) -> DataFrame:
    """(doc_id, score) per row of ``docs``, repeated rows included. A text without words, null included, has score 0."""
    score = 1 / (1 + (1 / CUT - 1) * F.exp(F.lit(cut) - F.col("raw")))
    return _raw_scores(docs, weights).select("doc_id", F.coalesce(score, F.lit(0.0)).alias("score"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from three quarters of the ``labels``."""
    docs, labels = (spark.read.parquet(table_path(base, t)) for t in ("documents", "labels"))
    scored = score_quality(docs, *train_ranking(docs, labels.where(~held_out(4, 2))))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
