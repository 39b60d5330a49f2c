"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, cut into ``BLOCKS`` blocks. If two fingerprints differ in at most ``BITS`` bits, at least
``BLOCKS - BITS`` blocks are free of differences. So each fingerprint is filed once under every choice of that many blocks, about 32
bits each time, and close pairs meet under at least one choice. There the Hamming distance is verified.

Copies share a fingerprint, so only distinct fingerprints are joined. The fingerprints filed together are compared in lots of
bounded size, and from each lot only links that join two classes come back: never more links than fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.jaccard_join import connected
from tessera.session import cut_lineage
from tessera.sources.tables import table_path

WORDS = 3
SEED = 42
BITS = 3
BLOCKS = 6
LOT = 2048  # fingerprints of one key that are compared with one another at once
PIECE = 1 << 16  # shingles of a text whose bits are counted at once


def fingerprint(text: str | None) -> int:
    """The SimHash of the text's three-word shingles, repeats included; 0 without words.

    Words are parted by ASCII white space, and A-Z count as a-z. A shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(WORDS)), strict=False) if len(words) >= WORDS else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8")
    counts = sum(np.unpackbits(hashes[at:at + PIECE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
                 for at in range(0, len(hashes), PIECE))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, print) per row of ``docs``; the 64 bits are held in a signed integer."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py()) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, print long")


def _masks() -> list[int]:
    """For each choice of blocks that may be free of differences, a mask of their bits as a signed integer."""
    ends = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    blocks = [(1 << end) - (1 << begin) for begin, end in zip(ends, ends[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - BITS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def joining_links(group: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between close fingerprints of the same group, as many as it takes to join each class.

    Rows of a group must follow one another. All rows are compared with those 1, 2, 3, ... places further on, as long as any
    group reaches so far.
    """
    root, links = np.arange(len(prints)), []

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    at, apart = np.arange(len(prints)), 1
    while True:
        at = at[at + apart < len(prints)]
        at = at[group[at] == group[at + apart]]
        if not len(at):
            pairs = np.array(links, np.int64).reshape(-1, 2)
            return prints[pairs[:, 0]], prints[pairs[:, 1]]
        close = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= BITS]
        close = close[root[close] != root[close + apart]]
        for x in close.tolist():
            a, b = find(x), find(x + apart)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((x, x + apart))
        if len(close):
            while (root[root] != root).any():
                root[:] = root[root]
        apart += 1


def _link_lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each lot; rows come sorted by lot, and a lot may run on into the next batch."""
    def linked(rows: np.ndarray) -> pa.RecordBatch:
        starts = np.concatenate([[True], (rows[1:, :-1] != rows[:-1, :-1]).any(1)])
        a, b = joining_links(np.cumsum(starts), rows[:, -1])
        return pa.RecordBatch.from_pydict({"a": a, "b": b})

    waiting = np.zeros((0, 5), np.int64)
    for batch in batches:
        rows = np.concatenate([waiting, np.stack([column.to_numpy() for column in batch.columns], 1)])
        if not len(rows):
            continue
        last = len(rows) - int((rows[:, :-1] == rows[-1, :-1]).all(1).sum())  # where the lot of the last row begins
        if last:
            yield linked(rows[:last])
        waiting = rows[last:]
    if len(waiting):
        yield linked(waiting)


def close_links(prints: DataFrame, lot: int = LOT) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``print`` that join all that reach one another by ``BITS`` bits or fewer."""
    masks = F.array(*[F.lit(m).cast("long") for m in _masks()])
    filed = prints.select("print", F.posexplode(masks).alias("choice", "mask")).select(
        "choice", F.col("print").bitwiseAND(F.col("mask")).alias("bits"), "print")
    # Keys with many fingerprints are dealt into parts, and every two parts meet in one lot.
    crowded = filed.groupBy("choice", "bits").agg(F.ceil(2 * F.count("*") / lot).alias("parts")).where("parts > 2")
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: x != part)
    lots = (filed.join(crowded, ["choice", "bits"], "left")
            .select("choice", "bits", "print", part.alias("part"),
                    F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(others)).alias("other"))
            .select("choice", "bits", F.coalesce(F.least("part", "other"), F.lit(0)).alias("i"),
                    F.coalesce(F.greatest("part", "other"), F.lit(0)).alias("j"), "print"))
    key = ["choice", "bits", "i", "j"]
    return lots.select(F.col("choice").cast("long"), *key[1:], "print").repartition(*key).sortWithinPartitions(*key).mapInArrow(
        _link_lots, "a long, b long")


def near_duplicates(docs: DataFrame, lot: int = LOT) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest doc_id that links reach, the row's own included; it is
    null where all of these are null. Null texts and those without words have the fingerprint 0, which links like any other.
    Repeated rows each give a row; an empty table gives none; other columns are ignored.
    """
    signed = cut_lineage(fingerprints(docs), "fingerprints")
    prints = cut_lineage(signed.groupBy("print").agg(F.min("doc_id").alias("first")), "prints")
    classes = connected(close_links(prints.select("print"), lot))
    prints = prints.join(classes, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    members = prints.join(least, "root").select("print", "component_id")
    return signed.join(members, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def similar_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Classes of near-duplicates among all ``documents``, by fingerprint."""
    return near_duplicates(spark.read.parquet(table_path(base, "documents")))
