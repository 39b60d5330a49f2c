"""Every row of one table against every row of another, in bounded memory and without copies on disk.

Both tables are cut into packs of rows. A task holds one pack of the first table and reads a stretch of the second pack by pack, so
neither table is shuffled once for each block of the other: what is written grows with the rows, and only the comparisons with their
pairs. The second table is read in at most ``STRETCHES`` stretches, so a row gets at most that many partial results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.session import cut_lineage

PACK_ROWS = 8192
STRETCHES = 8


def narrow(values: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds all of them exactly."""
    if np.isfinite(values).all():
        for kind in (np.int8, np.int16, np.float32):
            limit = np.finfo(kind).max if kind is np.float32 else np.iinfo(kind).max
            if np.abs(values).max(initial=0) <= limit and np.array_equal(values.astype(kind), values):
                return values.astype(kind)
    return values


def to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(pack: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(pa.py_buffer(pack)).read_next_batch()


def _packed(df: DataFrame) -> DataFrame:
    """One row per partition that holds any rows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if len(b)]
        if filled:
            whole = pa.Table.from_batches(filled).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays([pa.array([to_bytes(whole)], pa.binary())], names=["pack"])

    return df.mapInArrow(pack, "pack binary")


def across(left: DataFrame, right: DataFrame, work: Callable[[pa.RecordBatch, Iterator[pa.RecordBatch]], pa.RecordBatch], schema: str,
           order: str | None = None, pack_rows: int = PACK_ROWS) -> DataFrame:
    """What ``work`` makes of each pack of ``left`` and the packs of each stretch of ``right``.

    Rows of ``right`` with neighbouring values of ``order`` come in the same pack, in that order.
    """
    spark = left.sparkSession
    packs = [max(1, -(-df.count() // pack_rows)) for df in (left, right)]
    dealt = right.repartitionByRange(packs[1], order).sortWithinPartitions(order) if order else right.repartition(packs[1])
    stretches = cut_lineage(_packed(dealt), "packs").rdd.coalesce(STRETCHES)

    def run(pairs: Iterator[tuple]) -> Iterator[tuple[bytes]]:
        # A partition of the first table is one pack, which comes again with each pack of the second.
        for first in pairs:
            yield (to_bytes(work(from_bytes(first[0][0]), (from_bytes(other[0]) for _, other in chain([first], pairs)))),)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (from_bytes(pack.as_buffer()) for pack in batch["pack"])

    found = _packed(left.repartition(packs[0])).rdd.cartesian(stretches).mapPartitions(run)
    return spark.createDataFrame(found, "pack binary", verifySchema=False).mapInArrow(unpack, schema)
