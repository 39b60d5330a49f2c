"""Language identification by rank-order profiles.

The profile of a language is the list of its most frequent character n-grams (one to three letters, a space at word ends), in
order of frequency over all its training texts. A document's own list is compared with each profile by the out-of-place
distance: the sum over its n-grams of how far the ranks lie apart, with the full profile length for an n-gram that the profile
lacks. The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import text_bytes
from tessera.sources.tables import table_path

PROFILE = 400  # n-grams per profile
UNKNOWN = "und"

_BITS = np.uint64(21)  # per character, enough for all of Unicode
_GAP = 1  # stands for whatever lies between words


@cache
def _letter_codes() -> np.ndarray:
    """The code point of every letter, in lower case; ``_GAP`` for all other characters."""
    codes = np.full(0x110000, _GAP, np.uint64)
    for c in range(0x41, 0x110000):
        if not 0xD800 <= c < 0xE000 and chr(c).isalpha():
            codes[c] = ord(chr(c).lower()[0])
    return codes


def text_grams(text: bytes) -> np.ndarray:
    """The codes of all n-grams of one to three characters, with repeats; empty for a text without letters."""
    codes = _letter_codes()[np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    gap = np.full(1, _GAP, np.uint64)
    codes = np.concatenate([gap, codes, gap])
    codes = codes[(codes > _GAP) | np.concatenate([[True], codes[:-1] > _GAP])]  # one gap between words
    letters = codes > _GAP
    if not letters.any():
        return np.zeros(0, np.uint64)
    pairs = (codes[:-1] << _BITS) | codes[1:]
    triples = ((pairs[:-1] << _BITS) | codes[2:])[letters[1:-1]]
    return np.concatenate([codes[letters], pairs, triples])


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties by code."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language of one task; sent on whenever a batch ends, so memory stays bounded."""
    for batch in batches:
        data, at = text_bytes(batch["text"])
        langs = batch["lang"].to_pylist()
        for lang in sorted(set(langs)):
            own, parts, waiting = [k for k, x in enumerate(langs) if x == lang], [], 0
            for k in own:
                parts.append(text_grams(data[at[k]:at[k + 1]].tobytes()))
                waiting += len(parts[-1])
                if waiting > 4_000_000 or k == own[-1]:
                    found, counts = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()),
                                                      "gram": found.astype(np.int64), "n": counts.astype(np.int64)})
                    parts, waiting = [], 0


def train_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The profile of every language in ``docs`` (text, lang), from all its texts; rows without a language teach nothing.

    Languages without a single letter get no profile. Only ``size`` numbers per language reach the driver.
    """
    counts = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
              .mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # Spark applies the limit within each task first, so no task meets all n-grams of a language.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in sorted(counts.withColumn("rank", rank).where(F.col("rank") <= size).collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.uint64) for lang, grams in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: (row, lang_pred, score); ``row`` holds the columns in ``keep`` (all by default).

    A null text and one without a letter are ``und`` with score 0, as is everything if there are no profiles. The score is 1 for
    a text that ranks its n-grams exactly as the profile does and 0 for one that shares none. Ties go to the first language in
    string order.
    """
    names, size = list(profiles), max([1, *map(len, profiles.values())])
    # One row per known n-gram with its rank in each profile, or the profile length where it is missing.
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
    ranks = np.full((len(known) + 1, len(names)), -1, np.int64)
    for k, profile in enumerate(profiles.values()):
        ranks[np.searchsorted(known, profile), k] = np.arange(len(profile))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch["text"])
            found, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            for k in range(len(batch)):
                own = ranked(text_grams(data[at[k]:at[k + 1]].tobytes()), size)
                if len(own) and names:
                    place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    theirs = np.where((known[place] == own)[:, None], ranks[place], -1)
                    apart = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own))[:, None])).sum(0)
                    found[k], scores[k] = names[apart.argmin()], 1 - apart.min() / (size * len(own))
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "lang_pred": pa.array(found, pa.string()), "score": scores})

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), "text")
    schema = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
                         F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(predict, schema)


def held_out(parts: int, part: int) -> F.Column:
    """Whether the CRC-32 of doc_id as text leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every one of ``documents``, learned from two thirds of them."""
    docs = spark.read.parquet(table_path(base, "documents"))
    found = identify(docs, train_profiles(docs.where(~held_out(3, 1))), ["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score").withColumn("held_out", held_out(3, 1))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that have no language: null texts and those without a letter."""
    # Where no text is labelled, a profile that shares no n-gram with any text still tells texts with letters from those without.
    profiles = train_profiles(docs) or {"any": np.zeros(1, np.uint64)}
    return identify(docs, profiles).where(F.col("lang_pred") != UNKNOWN).select("row.*")
