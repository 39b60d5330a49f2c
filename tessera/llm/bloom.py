"""Log-frequency Bloom filters of hashed keys, built by Spark aggregates.

A filter holds keys with their counts on a logarithmic scale: a key of level q, whose count has q binary digits, is entered as
(key, 1) to (key, q). A reader probes (key, 1), (key, 2) and so on until a probe fails. A filter has a fixed size, so it can be
broadcast whatever the size of the corpus. Keys of the rarest levels that don't fit stay out of a single filter; shards are as many
filters as it takes to hold every key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix

BITS = 1 << 28  # 32 MB, whatever the size of the corpus
PROBES = 2
MOST = BITS // 14  # keys for which one look-up in fifty is a false hit


_STEP = 0x9E3779B97F4A7C15


def rarest_level(rows: DataFrame, each: F.Column, capacity: int) -> int:
    """The lowest ``level`` in ``rows`` from which on the sum of ``each`` stays within ``capacity``."""
    sizes = {r["level"]: r["size"] for r in rows.groupBy("level").agg(F.sum(each).alias("size")).collect()}
    kept, level = 0, max(sizes, default=0) + 1
    while level > 1 and kept + sizes.get(level - 1, 0) <= capacity:
        level -= 1
        kept += sizes.get(level, 0)
    return level


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gram, level = (batch[c].to_numpy(zero_copy_only=False) for c in ("gram", "level"))
        keys = mix(gram.view(np.uint64) + level.astype(np.uint64) * np.uint64(_STEP))
        yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64)})


def _filled(counts: DataFrame) -> np.ndarray:
    """One filter of all ``counts``. Every aggregate row has 32,768 bits, so it reaches the driver in rows of 4 KB."""
    entries = counts.select("gram", F.explode(F.sequence(F.lit(1), "level")).alias("level"))
    places = [F.pmod(F.shiftrightunsigned("key", 32 * k), F.lit(BITS)) for k in range(PROBES)]
    rows = (entries.mapInArrow(_keys, "key long").select(F.explode(F.array(*places)).alias("place"))
            .groupBy(F.shiftright("place", 15).alias("bucket")).agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")))
    held = np.zeros(BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        at = row["bucket"] * 4096
        held[at:at + 4096] = np.frombuffer(row["bits"], np.uint8)
    return held


def build_filter(counts: DataFrame) -> tuple[np.ndarray, int]:
    """The filter of ``counts`` (gram long, level int), and the rarest level that it holds."""
    least = rarest_level(counts, F.col("level"), MOST)
    return _filled(counts.where(F.col("level") >= least)), least


def build_shards(counts: DataFrame) -> list[Broadcast]:
    """Filters of about ``MOST`` entries that together hold all ``counts`` (gram long, level int), dealt out by gram.

    They are built and broadcast one after the other, so the driver holds one at a time.
    """
    entries = counts.agg(F.sum("level")).first()[0] or 0
    shards = max(1, -(-entries // MOST))
    return [counts.sparkSession.sparkContext.broadcast(_filled(counts.where(F.pmod("gram", F.lit(shards)) == k)))
            for k in range(shards)]


def _contains(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for k in range(PROBES):
        place = (keys >> np.uint64(32 * k)) & np.uint64(BITS - 1)
        found &= (held[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def read_levels(held: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The level of each gram, by repeated probes: 0 if it isn't there, sometimes too high, never too low."""
    levels, left, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 1
    while len(left):
        left = left[_contains(held, mix(grams[left] + np.uint64(level * _STEP % 2**64)))]
        levels[left] = level
        level += 1
    return levels


def fresh_value(held: Broadcast) -> Any:
    """What was broadcast, read anew from the worker's disk, as a value once asked for by ``value`` stays in memory."""
    path = getattr(held, "_path", None)  # an encrypted broadcast has none and is in memory from the start
    return held.load_from_path(path) if path else held.value


def read_shards(shards: list[Broadcast], grams: np.ndarray) -> np.ndarray:
    """``read_levels`` over shards, of which a worker holds one at a time; best called for many grams at once."""
    if len(shards) == 1:
        return read_levels(shards[0].value, grams)
    levels, owner = np.zeros(len(grams), np.int64), grams.view(np.int64) % len(shards)
    for k, shard in enumerate(shards):
        own = np.flatnonzero(owner == k)
        levels[own] = read_levels(fresh_value(shard), grams[own])
    return levels
