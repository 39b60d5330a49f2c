"""Word hashes of Arrow text columns, computed for many documents at once.

A word is a run of word bytes; A-Z count as a-z. Two definitions are in use: ``SPACED`` splits at ASCII white space,
``ALPHANUMERIC`` keeps digits, letters and everything beyond ASCII. Each word gets a 64-bit hash from a polynomial over its
bytes, read off a running sum, so no word is ever built as a Python object. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

BLOCK = 1 << 18  # bytes hashed at once; the arrays of a block take about 40 times as much

_BASE = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2**64
_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[0x41:0x5B] = _VALUES[0x61:0x7B]
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 positions between its texts."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def text_lots(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into lots whose ``text`` has about ``size`` bytes, or more if a single text has."""
    ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(batch):
        before = int(ends[begin - 1]) if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK)
        _powers[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                      for base in (_BASE, pow(_BASE, -1, 2**64))]
    return _powers


def _hash_span(data: np.ndarray, cuts: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``data`` and their first bytes; no word runs across a position in ``cuts``."""
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverses[begins] + (ends - begins).astype(np.uint64)), begins


def word_blocks(column: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first, hashes, offsets)``: the words of text ``first + k`` are ``hashes[offsets[k]:offsets[k + 1]]``.

    Texts are taken together up to ``BLOCK`` bytes. A longer one is hashed in pieces that end between words.
    """
    data, at = text_bytes(column)
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK, "right")) - 1)
        if at[last] - at[first] <= BLOCK:
            hashes, begins = _hash_span(data[at[first]:at[last]], at[first:last + 1] - at[first], word_bytes)
            yield first, hashes, np.searchsorted(begins, at[first:last + 1] - at[first])
        else:
            parts, begin = [], int(at[first])
            while begin < at[last]:
                end = min(begin + BLOCK, int(at[last]))
                while end < at[last] and word_bytes[data[end]]:
                    end += 1
                parts.append(_hash_span(data[begin:end], np.zeros(0, np.int64), word_bytes)[0])
                begin = end
            hashes = np.concatenate(parts)
            yield first, hashes, np.array([0, len(hashes)])
        first = last


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; shorter by n - 1 than ``hashes``."""
    total = np.full(max(0, len(hashes) - n + 1), n, np.uint64)
    factor = 1
    for k in range(n):
        factor = factor * _BASE % 2**64
        total += hashes[k:len(hashes) - n + 1 + k] * np.uint64(factor)
    return mix(total)
