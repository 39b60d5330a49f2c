"""Benchmark decontamination: find test items that occur in training documents, and remove them.

The normalised windows of ``window`` words of the benchmark items form a hash set that every worker holds. A scan hashes the word
windows of each document; only where a hash is in the set are the words themselves compared. An item with fewer words is one
window of its own length. The benchmark is taken in blocks of about ``MAX_WINDOWS`` windows. One scan looks them up, and each of its
workers holds one block at a time, so what it holds has a fixed bound whatever the size of the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.bloom import fresh_value
from tessera.llm.words import ALPHANUMERIC, grams, text_bytes, text_lots, word_blocks
from tessera.sources.tables import table_path

WINDOW = 13
MAX_WINDOWS = 500_000
LOT = 1 << 26  # bytes of text that a task looks up in one block before it reads the next

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOW = np.uint64((1 << 20) - 1)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows of the items: (words joined by one space, their number, item_ids as strings)."""
    words = F.filter(F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                             r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = items.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.least(F.size("words"), F.lit(window)).alias("n"),
        F.array_join(F.slice("words", F.col("at"), F.lit(window)), " ").alias("words"))
    return windows.groupBy("words", "n").agg(F.collect_set("item_id").alias("items"))


def _merged(spans: list[list[int]]) -> list[int]:
    """Sorted, joined [begin, end) spans as one flat list."""
    flat: list[int] = []
    for begin, end in sorted(spans):
        if flat and begin <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [begin, end]
    return flat


class _Windows:
    """One block of benchmark windows, {words: item_ids}, ready to be looked up."""

    def __init__(self, items: dict[bytes, list[str]]) -> None:
        self.items, self.known, self.tables = items, {}, {}
        for n in {w.count(b" ") + 1 for w in items}:
            texts = pa.array([w for w in items if w.count(b" ") == n - 1], pa.binary())
            self.known[n] = np.unique(np.concatenate([grams(h, n)[at[:-1]] for _, h, at in word_blocks(texts, ALPHANUMERIC)]))
            self.tables[n] = np.zeros(1 << 20, bool)  # by the low bits of a hash; answers nearly every look-up in one step
            self.tables[n][self.known[n] & _LOW] = True

    def add_hits(self, texts: pa.Array, n_words: np.ndarray, spans: list[list[int]], items: list[set[str]]) -> None:
        """Enter the number of words of each text, and add the windows that it holds to its spans and items."""
        data, at = text_bytes(texts)
        for first, hashes, offsets in word_blocks(texts, ALPHANUMERIC):
            n_words[first:first + len(offsets) - 1] = np.diff(offsets)
            likely: dict[int, list[tuple[int, int]]] = {}
            for n, table in self.tables.items():
                found = grams(hashes, n)
                starts = np.flatnonzero(table[found & _LOW])
                starts = starts[np.isin(found[starts], self.known[n])]
                owners = np.searchsorted(offsets, starts, "right") - 1
                for k, start in zip(owners.tolist(), (starts - offsets[owners]).tolist(), strict=True):
                    likely.setdefault(first + k, []).append((start, n))
            for row, candidates in likely.items():
                words = _WORD.findall(data[at[row]:at[row + 1]].tobytes().lower())
                hits = [(start, start + n, owners) for start, n in candidates
                        if start + n <= len(words) and (owners := self.items.get(b" ".join(words[start:start + n])))]
                before = spans[row]
                spans[row] = _merged([*zip(before[::2], before[1::2], strict=True), *(h[:2] for h in hits)])
                items[row].update(item for h in hits for item in h[2])


def _lots(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches taken together until their texts have ``size`` bytes."""
    lot, held = [], 0
    for part in (part for batch in batches for part in text_lots(batch, size)):
        lot.append(part)
        held += pc.sum(pc.binary_length(part["text"])).as_py() or 0
        if held >= size:
            yield lot
            lot, held = [], 0
    if lot:
        yield lot


def _scanner(blocks: list[Broadcast]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the windows of all blocks. Of several, a task holds one at a time, and reads each once for every ``LOT`` bytes of text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = _Windows(blocks[0].value) if len(blocks) == 1 else None
        for lot in ([batch] for batch in batches) if single else _lots(batches, LOT):
            found = [(np.zeros(len(b), np.int64), [[] for _ in range(len(b))], [set() for _ in range(len(b))]) for b in lot]
            for block in blocks:
                windows = single or _Windows(fresh_value(block))
                for batch, own in zip(lot, found, strict=True):
                    windows.add_hits(batch["text"], *own)
                del windows  # before the next block is read
            for batch, (n_words, spans, items) in zip(lot, found, strict=True):
                yield pa.RecordBatch.from_pydict({
                    "row": batch["row"], "n_words": pa.array(n_words), "spans": pa.array(spans, pa.list_(pa.int32())),
                    "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))})

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = WINDOW,
                       max_windows: int = MAX_WINDOWS) -> DataFrame:
    """What each document shares with the benchmark: (row, n_words, spans, items), one row per row of ``docs``.

    ``row`` holds the columns named in ``keep`` (all by default), so no name can clash. ``spans`` lists the begin and end of each
    run of hit words, ``items`` the item_ids found, in string order. Null and empty texts have no words and no hits; null and
    empty items have no windows; repeated items all count. Without a single window every document is clean.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, window)
    blocks = max(1, -(-windows.count() // max_windows))
    held = []
    for k in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k)
        held.append(spark.sparkContext.broadcast({r["words"].encode(): r["items"] for r in part.toLocalIterator()}))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), "text")
    found = T.StructType([rows.schema["row"], T.StructField("n_words", T.LongType()),
                          T.StructField("spans", T.ArrayType(T.IntegerType())), T.StructField("items", T.ArrayType(T.StringType()))])
    return rows.mapInArrow(_scanner(held), found)


def hit_words() -> F.Column:
    """Number of words inside ``spans``."""
    return F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x).cast("long")),
                       F.lit(0).cast("long"), lambda total, x: total + x)


def is_contaminated() -> F.Column:
    """At least one hit word, and at least one word in twenty."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


@F.pandas_udf(T.StringType())
def without_spans(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The text without the words of ``spans`` and what stands between them."""
    def cut(text: str, spans: np.ndarray) -> str:
        data = text.encode()
        places, kept, position = [m.span() for m in _WORD.finditer(data.lower())], [], 0
        for begin, end in zip(spans[::2], spans[1::2], strict=True):
            kept.append(data[position:places[begin][0]])
            position = places[end - 1][1]
        return b"".join([*kept, data[position:]]).decode()

    return pd.Series([x if x is None or not len(s) else cut(x, s) for x, s in zip(text, spans, strict=True)], dtype=object)


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every occurrence of a benchmark window cut out of the texts; all rows and columns stay."""
    found = find_contamination(docs, benchmark, window=window)
    return found.select(*[(without_spans("row.text", "spans") if c == "text" else F.col(f"row.`{c}`")).alias(c)
                          for c in docs.columns])


def remove_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the contaminated documents."""
    return find_contamination(docs, benchmark, window=window).where(~is_contaminated()).select("row.*")


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Contamination of all ``documents`` by the items of ``benchmark``."""
    docs, benchmark = (spark.read.parquet(table_path(base, t)) for t in ("documents", "benchmark"))
    return find_contamination(docs, benchmark, ["doc_id"]).select(
        "row.doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
