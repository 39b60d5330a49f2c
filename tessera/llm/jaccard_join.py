"""Near-duplicate documents by an exact similarity join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least 4/5. All sets are put in one order,
rarest shingles first. Similar sets must then share a shingle in their prefixes, about the first fifth. Documents with the same
set become one node, and nodes with the same size and prefix one group, so a shingle meets each group once.

The join looks for the classes that the links connect, not for every link. First each shingle's groups are compared with one of
them only, the one that has the fewest rarer shingles; in a set of copies that is the text nearest to their common original. The
documents that share a shingle and are still in different classes are then compared in blocks of bounded size, from which only links
that join two classes come back. No pairs of documents cross the network there, and no link between classes is lost.

How rare a shingle is comes from log-frequency Bloom filters, as many as it takes to hold every shared shingle. Their errors change
the order, the same way for every document, and so never the result. Only the lower half of the hashes is counted; shingles of the
upper half come last in the order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import bloom
from tessera.llm.words import SPACED, grams, text_lots, word_blocks
from tessera.session import cut_lineage
from tessera.sources.tables import table_path

WORDS = 5
LOT = 1 << 21  # shingles that a task sums up before it sends them on
BYTES = 1 << 23  # bytes of text whose signatures a task holds at once
BLOCK = 256
COLUMNS = 4096  # shingles of a block compared at once

_HALF = np.uint64(1 << 63)
_SIGNED = ("doc_id long, text_key long, size long, node binary, prefix binary, shingles array<long>, places array<int>, whole binary")


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; one for a text of fewer than five words, none without words."""
    for _, hashes, offsets in word_blocks(column, SPACED):
        found = grams(hashes, WORDS)
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if end - begin >= WORDS:
                yield np.unique(found[begin:end - WORDS + 1])
            else:
                yield grams(hashes[begin:end], end - begin) if end > begin else np.zeros(0, np.uint64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def lot() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_pydict({"gram": found.view(np.int64), "n": n})

    waiting, size = [np.zeros(0, np.uint64)], 0
    for batch in batches:
        for shingles in shingle_sets(batch["text"]):
            waiting.append(shingles[:np.searchsorted(shingles, _HALF)])
            size += len(waiting[-1])
            if size > LOT:
                yield lot()
                waiting, size = [np.zeros(0, np.uint64)], 0
    yield lot()


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document its set's size and digest, and the shingles of its prefix that others may share, with their places; written once."""
    level = F.floor(F.log2("n")).cast("int")
    counts = docs.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1")
    filters = bloom.build_shards(cut_lineage(counts.select("gram", level.alias("level")), "shingles"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (lot for b in batches for lot in text_lots(b, BYTES)):
            rows, sets = [], [*shingle_sets(batch["text"])]
            counted = [int(np.searchsorted(whole, _HALF)) for whole in sets]
            found = bloom.read_shards(filters, np.concatenate([whole[:n] for whole, n in zip(sets, counted, strict=True)]))
            for whole, own in zip(sets, np.split(found, np.cumsum(counted)[:-1]), strict=True):
                size = len(whole)
                if not size:
                    rows.append((0, None, None, [], [], None))
                    continue
                levels = np.full(size, 64)
                levels[:len(own)] = own
                places = np.argsort(levels, kind="stable")[:size - -(-4 * size // 5) + 1]
                prefix = whole[places]
                shared = np.flatnonzero(levels[places] > 0)  # level 0 means that no other document has the shingle
                rows.append((size, hashlib.blake2b(whole.tobytes(), digest_size=16).digest(),
                             hashlib.blake2b(prefix.tobytes() + size.to_bytes(8), digest_size=16).digest(),
                             prefix[shared].view(np.int64), shared, whole.tobytes() if len(shared) else None))
            columns = list(zip(*rows, strict=True))
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "text_key", "size", "node", "prefix", "shingles", "places", "whole"])

    signed = cut_lineage(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(sign, _SIGNED), "signatures")
    for held in filters:
        held.destroy()
    return signed


def _verified(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(batch["whole_a"], batch["whole_b"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                similar.append(9 * int((both[1:] == both[:-1]).sum()) >= 4 * len(both))
            yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"]}).filter(pa.array(similar, pa.bool_()))

    whole = nodes.select("node", "whole")
    return (pairs.join(whole.toDF("a", "whole_a"), "a").join(whole.toDF("b", "whole_b"), "b")
            .mapInArrow(verify, "a binary, b binary"))


def _joining_links(block: pa.Table) -> pa.Table:
    """Links between the documents on the left of a block and those on the right, as far as they join different classes."""
    left, roots = block["left"].to_numpy(), block["root"].to_pylist()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["whole"]]
    sizes = np.array(list(map(len, sets)))
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    renumbered = np.cumsum(counts > 1) - 1
    rows, columns = rows[counts[columns] > 1], renumbered[columns[counts[columns] > 1]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((left.sum(), (~left).sum()), np.float32)
    for at in range(0, int(columns.max(initial=-1)) + 1, COLUMNS):
        begin, end = np.searchsorted(columns, [at, at + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[rows[begin:end], columns[begin:end] - at] = 1
        common += holds[left] @ holds[~left].T
    similar = 9 * common >= 4 * (sizes[left][:, None] + sizes[~left])
    parent: dict[bytes, bytes] = {}

    def find(root: bytes) -> bytes:
        while root in parent:
            root = parent[root]
        return root

    links = []
    lefts, rights = np.flatnonzero(left), np.flatnonzero(~left)
    for i, j in np.argwhere(similar).tolist():
        a, b = find(roots[lefts[i]]), find(roots[rights[j]])
        if a != b:
            parent[a] = b
            links.append((lefts[i], rights[j]))
    a, b = (pa.array([x[k] for x in links], pa.int64()) for k in (0, 1))
    return pa.table({"a": block["node"].take(a), "b": block["node"].take(b)})


def _linked_in_blocks(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links between documents of one group (main, node, root) that are in different classes.

    A group is dealt into blocks of about ``BLOCK`` documents, and each block of documents outside the group's main class meets
    every block of the group.
    """
    blocks = groups.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = groups.join(blocks, "main").join(nodes.select("node", "whole"), "node").withColumn(
        "own", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["main", "node", "root", "whole"]
    left = dealt.where("root != main").select(*columns, F.lit(True).alias("left"), F.col("own").alias("i"), F.col("other").alias("j"))
    right = dealt.select(*columns, F.lit(False).alias("left"), F.col("other").alias("i"), F.col("own").alias("j"))
    return left.unionByName(right).groupBy("main", "i", "j").applyInArrow(_joining_links, "a binary, b binary")


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node (a, b) reaches, by alternating large and small stars."""
    def star(edges: DataFrame, large: bool) -> DataFrame:
        # Each node's neighbours (only the smaller ones in a small star) are linked to the least of them and the node.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        found = both.join(least, "a")
        found = found.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if large else (
            found.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b"))))
        return found.where("a != b").distinct()

    def turned(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))

    edges, before = cut_lineage(turned(links).where("a != b").distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, edges = now, cut_lineage(star(turned(star(edges, True)), False), "links")


def _classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return nodes.join(connected(links), "node", "left").withColumn("root", F.coalesce("root", "node"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, root) per row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach from a document, its own included; ``text_key`` is the 64-bit hash of
    its text. ``root`` tells the classes apart even where doc_ids are null or repeat; it is null for texts without words. Null texts and those without words have no shingles and link with nothing. Rows that repeat a text are in one class.
    """
    signed = _signatures(docs)
    nodes = cut_lineage(signed.where("size(shingles) > 0").groupBy("node").agg(
        *[F.any_value(c).alias(c) for c in ("prefix", "size", "shingles", "places", "whole")]), "nodes")
    heads = nodes.groupBy("prefix").agg(F.min("node").alias("head"))
    members = nodes.join(heads, "prefix").select(F.col("head").alias("a"), F.col("node").alias("b")).where("a != b")
    entries = cut_lineage(nodes.join(heads, F.col("node") == F.col("head")).select(
        "head", "size", F.explode(F.arrays_zip("shingles", "places")).alias("x")).select(
        "head", "size", F.col("x.shingles").alias("shingle"), F.col("x.places").alias("place")), "entries")

    def near(x: str, y: str) -> F.Column:
        """Sizes and places allow for enough common shingles."""
        needed = 4 * (F.col(f"{x}.size") + F.col(f"{y}.size"))
        return 9 * F.least(F.col(f"{x}.size") - F.col(f"{x}.place"), F.col(f"{y}.size") - F.col(f"{y}.place")) >= needed

    centre = entries.groupBy("shingle").agg(F.min(F.struct("place", "size", "head")).alias("centre"), F.count("*").alias("n"))
    centre = centre.where("n > 1").select("shingle", "centre.*")
    stars = entries.alias("x").join(centre.alias("y"), "shingle").where((F.col("x.head") != F.col("y.head")) & near("x", "y"))
    pairs = stars.select(F.col("y.head").alias("a"), F.col("x.head").alias("b")).unionByName(members).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = cut_lineage(_verified(pairs, nodes), "links")

    # What is left: group pairs whose members are not all in one class yet.
    classes = cut_lineage(_classes(nodes.select("node", "prefix"), links), "classes")
    spread = entries.join(heads, "head").join(classes.select("prefix", "node", "root"), "prefix").select(
        "shingle", "size", "place", "node", "root")
    mixed = spread.groupBy("shingle").agg(F.min(F.struct("place", "size", "root"))["root"].alias("main"), F.min("size").alias("least"),
                                          F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    # Only documents whose shingles leave room for a link with the smallest partner at hand.
    able = 9 * (F.col("size") - F.col("place")) >= 4 * (F.col("size") + F.greatest("least", 0.8 * F.col("size")))
    rest = _linked_in_blocks(cut_lineage(spread.join(mixed.select("shingle", "main", "least"), "shingle").where(able)
                                         .select("main", "node", "root").distinct(), "rest"), nodes)
    classes = cut_lineage(_classes(signed.where("node IS NOT NULL").select("node").distinct(), links.unionByName(rest)), "classes")

    ids = signed.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(classes, "node")
    smallest = ids.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return signed.join(classes, "node", "left").join(smallest, "root", "left").select(
        "doc_id", "text_key", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "root")


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """Classes of near-duplicate texts among all ``documents``."""
    return near_duplicates(spark.read.parquet(table_path(base, "documents"))).drop("text_key", "root")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates, the one with the smallest doc_id; null counts as the largest.

    Texts without words link with nothing and stay. Of rows that repeat both doc_id and text one stays.
    """
    rows = cut_lineage(near_duplicates(docs), "classes").where("root IS NOT NULL OR doc_id IS NOT NULL").groupBy(
        "root", "doc_id", "text_key").agg(F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = rows.where("root IS NOT NULL").groupBy("root").agg(F.min(order).alias("first"))
    # Only what is dropped or repeated is looked for among the texts; all others stay where they are.
    marks = cut_lineage(rows.join(first, "root", "left").select(
        F.struct("doc_id", "text_key").alias("key"), (F.col("first").isNotNull() & (F.col("first") != order)).alias("dropped"), "n")
        .where("dropped OR n > 1"), "marks")
    keyed = docs.select(F.struct("*").alias("row"), F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")).alias("key"))
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    repeated = keyed.join(marks.where("NOT dropped").select("key"), "key").withColumn("number", number).where("number = 1")
    return keyed.join(marks.select("key"), "key", "left_anti").select("row.*").unionByName(repeated.select("row.*"))
