"""Sums of numeric arrays over many tasks, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "m int, g array<double>"


def array_batch(keys: Iterable[int], arrays: Iterable[np.ndarray]) -> pa.RecordBatch:
    """One row (m, g) per key and array."""
    arrays = [np.asarray(a, float).ravel() for a in arrays]
    ends = np.cumsum([0, *map(len, arrays)])
    values = pa.array(np.concatenate(arrays) if arrays else np.zeros(0))
    return pa.RecordBatch.from_arrays(
        [pa.array(list(keys), pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["m", "g"])


def array_sums(parts: DataFrame) -> dict[int, np.ndarray]:
    """Element-wise sum of the arrays ``g`` of each ``m``.

    A task adds the arrays as they stream in and holds one running sum per key, however many tasks sent them.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            values, ends = batch["g"].values.to_numpy(), batch["g"].offsets.to_numpy()
            for m, begin, end in zip(batch["m"].to_pylist(), ends[:-1], ends[1:], strict=True):
                if m in totals:
                    totals[m] += values[begin:end]
                else:
                    totals[m] = values[begin:end].copy()
        yield array_batch(totals, totals.values())

    summed = parts.repartition("m").mapInArrow(add, SCHEMA).toArrow().combine_chunks()
    return {m.as_py(): g.values.to_numpy() for m, g in zip(summed["m"], summed["g"], strict=True)}
