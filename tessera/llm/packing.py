"""Token ids packed into rows of equal length for training.

Documents are encoded with a byte-level BPE vocabulary and closed by an end token. A document longer than a row is split into
full rows and a rest. The pieces are packed by best fit, longest first: each goes to the row with the least room that still holds
it, which a segment tree over the free capacities finds. Each task packs its documents in lots of ``LOT`` tokens, so memory is
bounded and no token crosses the network.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.tiktoken"
LENGTH = 2048
LOT = 4_000_000

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACKED = "ids binary, cumulative_lengths array<int>, position_resets array<int>, doc_ids array<long>, doc_offsets array<long>"


class Encoder:
    """Token ids of texts, from the lines of a rank file."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                     mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.end = self.bpe.max_token_value + 1
        self.dtype = np.dtype("<u2" if self.end < 1 << 16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, then the end token."""
        return np.array([*self.bpe.encode_ordinary(text), self.end], self.dtype)


class Capacities:
    """The free room of open rows, in a segment tree over 0..length that finds the least sufficient room."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)  # open rows below each node
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += n
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (row, room) with the least room of at least ``need``."""
        node = need + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], length: int) -> list[list[int]]:
    """Pack pieces of at most ``length`` tokens: the indexes of the pieces in each row."""
    packed, free = [], Capacities(length)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        row, room = free.take(lengths[k]) or (len(packed), length)
        if row == len(packed):
            packed.append([])
        packed[row].append(k)
        if room > lengths[k]:
            free.put(row, room - lengths[k])
    return packed


def _pack(pieces: list[tuple[int | None, int, np.ndarray]], length: int, end: int) -> pa.RecordBatch:
    rows = best_fit([len(ids) for _, _, ids in pieces], length)
    matrix = np.full((len(rows), length), end, pieces[0][2].dtype)
    ends = []
    for line, row in zip(matrix, rows, strict=True):
        at = np.cumsum([0, *(len(pieces[k][2]) for k in row)])
        line[:at[-1]] = np.concatenate([pieces[k][2] for k in row])
        ends.append(at)
    return pa.RecordBatch.from_pydict({
        "ids": pa.array([line.tobytes() for line in matrix], pa.binary()), "cumulative_lengths": pa.array(ends, pa.list_(pa.int32())),
        "position_resets": pa.array([at[at < length] for at in ends], pa.list_(pa.int32())),
        "doc_ids": pa.array([[pieces[k][0] for k in row] for row in rows], pa.list_(pa.int64())),
        "doc_offsets": pa.array([[pieces[k][1] for k in row] for row in rows], pa.list_(pa.int64()))})


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """Rows of ``length`` token ids that hold every document whole, possibly split.

    ``ids`` has 2 bytes per id, little-endian (4 for vocabularies beyond 65,535), padded with the end token. Segment k of a row
    runs from ``cumulative_lengths[k]`` to the next entry; it holds the tokens of ``doc_ids[k]`` from ``doc_offsets[k]`` on.
    Positions start at 0 again at each of ``position_resets``, padding included. Null and empty texts are one end token. Rows
    that repeat a doc_id are packed each; other columns are ignored; an empty table gives no rows.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, waiting, size = Encoder(ranks.value), [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py() or "")
                waiting += [(doc_id, at, ids[at:at + length]) for at in range(0, len(ids), length)]
                size += len(ids)
                if size > LOT:
                    yield _pack(waiting, length, encoder.end)
                    waiting, size = [], 0
        if waiting:
            yield _pack(waiting, length, encoder.end)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PACKED)


def packed_documents(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """All ``documents`` packed; the vocabulary defaults to the 50k rank file in the folder TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(spark.read.parquet(table_path(base, "documents")), vocabulary)
