"""Which tokens of one tokenizer stand where another puts its own, over a whole corpus.

Each text is encoded with a byte-level BPE vocabulary (A) and a sentence-piece model (B). Where tokens of both end at the same byte,
the text is cut; what lies between two cuts is a group, and each A token of a group is linked to each of its B tokens.

Inside a task, lots of texts are Arrow tables: token lists are flattened, running sums of the tokens' lengths give their ends, and a
hash join on the ends finds the cuts. A second join links the tokens of each group, and grouped counts leave one row per document and
pair of ids. Spark adds up in how many documents each pair is linked. Frequent pairs, of which a fixed number is broadcast, are
looked up in place; occurrences of all others meet their counts in a join.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.packing import PATTERN
from tessera.llm.words import text_lots
from tessera.session import cut_lineage
from tessera.sources.tables import table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
LOT = 1 << 21  # bytes of text aligned together
LINKS = 1 << 22  # links listed at once
PAIRS = 1 << 22  # pairs of ids that a task counts before it sends them on
HELD = 1 << 20  # pairs of ids whose counts are broadcast

_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "a array<int>, b array<int>, links array<long>")


class BytePieces:
    """Token ids by a byte-level BPE vocabulary in a JSON file, whose ids are in the order of its merges."""

    def __init__(self, file: bytes):
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        # The file writes bytes as characters: these as themselves, all others as those from U+0100 on.
        hidden = [b for b in range(256) if b not in visible]
        letters = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
        content = json.loads(file)
        special = {token["content"] for token in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): n for token, n in content["model"]["vocab"].items() if token not in special}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        spelled = {n: token for token, n in ranks.items()}
        self.spellings = pa.array([spelled.get(n, b"") for n in range(max(spelled) + 1)], pa.binary())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text after a space."""
        return [self.bpe.encode_to_numpy(" " + text) for text in texts]


class SentencePieces:
    """Token ids by a sentence-piece model, which puts a space before each text by itself."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.spellings = pa.array([self._spelling(n) for n in range(self.model.get_piece_size())], pa.binary())

    def _spelling(self, n: int) -> bytes:
        piece = self.model.id_to_piece(n)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(n) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32),
                                    np.concatenate([np.zeros(0, np.uint32), *rows]).astype(np.int32))


def _written(ids: pa.Array, begins: np.ndarray) -> pa.Array:
    """The ids of each group in decimal, parted by commas."""
    return pc.binary_join(pa.ListArray.from_arrays(begins, ids.cast(pa.string())), ",")


def _links(text: np.ndarray, ids: list[np.ndarray], begins: list[np.ndarray]) -> pa.Table:
    """(text, a, b, links): how often each pair of ids is linked in each text, by text.

    Side k of group g holds the tokens from ``begins[k][g]`` up to the next entry.
    """
    sizes = [np.diff(begin) for begin in begins]
    partners = np.repeat(sizes[1], sizes[0])
    ends = np.cumsum(partners)
    group = np.repeat(np.arange(len(text)), sizes[0])
    found, low = [], 0
    while low < len(partners):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + LINKS)))
        n = partners[low:high]
        a = np.repeat(np.arange(low, high), n)
        b = np.arange(len(a)) + np.repeat(begins[1][group[low:high]] - np.cumsum(n) + n, n)
        found.append(pa.table({"text": text[group[a]], "a": ids[0][a], "b": ids[1][b]}).group_by(
            ["text", "a", "b"], use_threads=False).aggregate([([], "count_all")]))
        low = high
    return (pa.concat_tables(found).group_by(["text", "a", "b"], use_threads=False).aggregate([("count_all", "sum")])
            .sort_by("text").combine_chunks())


def align(texts: pa.Array, a: BytePieces, b: SentencePieces) -> pa.Table:
    """One row per text that both tokenizers spell out exactly: its number, groups and linked pairs of ids."""
    number = pa.array(np.arange(len(texts)))
    used = pc.greater(pc.binary_length(texts.fill_null("")), 0)
    number, texts = number.filter(used), texts.filter(used)
    expected = pc.binary_join_element_wise("", texts, " ").cast(pa.binary())
    sides, exact = [], pa.array(np.ones(len(texts), bool))
    for tokenizer in (a, b):
        sides.append(_lists(tokenizer.encode(texts.to_pylist())))
        spelled = pa.ListArray.from_arrays(sides[-1].offsets, tokenizer.spellings.take(sides[-1].values))
        exact = pc.and_(exact, pc.equal(pc.binary_join(spelled, b""), expected))
    # The bytes of all texts left are numbered through, so an end belongs to one text.
    number, sides = number.filter(exact), [tokens.filter(exact) for tokens in sides]
    if not len(number):
        return pa.table({"number": number})
    ids = [pc.list_flatten(tokens) for tokens in sides]
    ends = [pc.cumulative_sum(pc.binary_length(t.spellings).take(x).cast(pa.int64())) for t, x in zip((a, b), ids, strict=True)]
    places = [pa.table({"end": e, f"token_{k}": np.arange(len(e))}) for k, e in enumerate(ends)]
    cuts = places[0].join(places[1], "end", join_type="inner", use_threads=False)
    begins = [np.concatenate([[0], np.sort(cuts[f"token_{k}"].to_numpy()) + 1]).astype(np.int32) for k in range(2)]
    text = pc.list_parent_indices(sides[0]).to_numpy()[begins[0][:-1]]
    first = np.searchsorted(text, np.arange(len(number) + 1)).astype(np.int32)

    links = _links(text, [x.to_numpy() for x in ids], begins)
    own = np.searchsorted(links["text"].to_numpy(), np.arange(len(number) + 1)).astype(np.int32)
    written = pc.binary_join_element_wise(*map(_written, ids, begins), "|")
    sizes = np.diff(begins[0]) * np.diff(begins[1]).astype(np.int64)
    return pa.table({
        "number": number, "n_a": pc.list_value_length(sides[0]).cast(pa.int64()), "n_b": pc.list_value_length(sides[1]).cast(pa.int64()),
        "n_groups": np.diff(first).astype(np.int64), "n_links": np.add.reduceat(sizes, first[:-1]),
        "groups": pc.binary_join(pa.ListArray.from_arrays(first, written), ";"),
        **{name: pa.ListArray.from_arrays(own, links[column].chunk(0))
           for name, column in (("a", "a"), ("b", "b"), ("links", "count_all_sum"))}})


def aligned_tokens(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Per row of ``docs`` its groups and linked pairs of ids.

    ``vocabulary`` and ``model`` are the files of A and B. ``groups`` lists the ids of each group, as in ``a1,a2|b1;a3|b2,b3``.
    The lists ``a``, ``b`` and ``links`` say how often each pair is linked. Null and empty texts, and those that either tokenizer
    alters, have no tokens: zeros, an empty ``groups`` and null lists. Special tokens within a text are plain text. Repeated rows
    each give a row; an empty table gives none; other columns are ignored.
    """
    with open(vocabulary, "rb") as a, open(model, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = BytePieces(files.value[0]), SentencePieces(files.value[1])
        for lot in (lot for batch in batches for lot in text_lots(batch, LOT)):
            found = align(lot["text"], a, b)
            if not len(found):
                lists = [pa.nulls(len(lot), pa.list_(kind)) for kind in (pa.int32(), pa.int32(), pa.int64())]
                columns = [*[np.zeros(len(lot), np.int64)] * 4, pa.array([""] * len(lot)), *lists]
            else:
                at = pc.index_in(pa.array(np.arange(len(lot))), found["number"])
                found = found.drop_columns("number").take(at).combine_chunks()
                columns = [c.chunk(0) for c in found.columns]
                columns = [*[c.fill_null(0) for c in columns[:4]], columns[4].fill_null(""), *columns[5:]]
            yield pa.RecordBatch.from_arrays([lot["doc_id"], *map(pa.array, columns)], names=[
                "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): in how many rows of ``aligned`` a pair is linked, and whether no other pair of ``a`` is in more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            return pa.concat_tables(waiting).group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).to_batches()

        waiting, size = [], 0
        for batch in batches:
            waiting.append(pa.table({name: pc.list_flatten(batch[name]) for name in ("a", "b")}))
            size += len(waiting[-1])
            if size > PAIRS:
                yield from counted()
                waiting, size = [], 0
        if waiting:
            yield from counted()

    counts = aligned.select("a", "b").mapInArrow(count, "a int, b int, count_all long").groupBy("a", "b").agg(F.sum("count_all").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))


def _frequent(counts: DataFrame, held: int) -> tuple[int, pa.Table]:
    """The pairs that occur at least so often, as many as ``held`` allows, by (a, b)."""
    bits = counts.groupBy(F.length(F.bin("n")).alias("bits")).count().orderBy(F.desc("bits")).collect()
    total, least = 0, (1 << 63) - 1
    for row in bits:
        total += row["count"]
        if total > held:
            break
        least = 1 << row["bits"] - 1
    key = F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")
    return least, counts.where(F.col("n") >= least).select(key.alias("pair"), "n", "best").toArrow().sort_by("pair")


def _look_up(aligned: DataFrame, frequent: pa.Table) -> DataFrame:
    """Add up the counts of each row's frequent pairs; the others are left in ``rest``."""
    table = aligned.sparkSession.sparkContext.broadcast([frequent[name].to_numpy() for name in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in batches:
            a, b, links = (pc.list_flatten(batch[name]) for name in ("a", "b", "links"))
            ends = np.cumsum(np.concatenate([[0], pc.list_value_length(batch["a"]).fill_null(0).to_numpy()]))
            key, n = (a.to_numpy().astype(np.int64) << 32) + b.to_numpy(), links.to_numpy()
            place = np.minimum(np.searchsorted(pairs, key), max(0, len(pairs) - 1))
            known = pairs[place] == key if len(pairs) else np.zeros(len(key), bool)
            sums = [np.zeros(len(key) + 1, np.int64) for _ in range(2)]
            for total, value in zip(sums, (best, counts), strict=True):
                total[1:][known] = value[place[known]] * n[known]
            n_best, count_sum = (np.diff(np.cumsum(total)[ends]) for total in sums)
            rare = pa.StructArray.from_arrays([x.filter(pa.array(~known)) for x in (a, b, links)], ["a", "b", "links"])
            rest = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(~known)])[ends].astype(np.int32), rare)
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(n_best), pa.array(count_sum), rest],
                                             names=[*names, "n_best", "count_sum", "rest"])

    names = [name for name in aligned.columns if name not in ("a", "b", "links")]
    kept = ", ".join(f"{name} {kind}" for name, kind in aligned.dtypes if name in names)
    return aligned.mapInArrow(look_up, f"{kept}, n_best long, count_sum long, rest array<struct<a: int, b: int, links: long>>")


def alignment_report(docs: DataFrame, vocabulary: str, model: str, held: int = HELD) -> DataFrame:
    """Per row of ``docs``: its tokens, groups and links, and how usual its links are in all of ``docs``.

    ``n_best`` counts the links whose pair is in as many documents as any pair of that A id; ``count_sum`` adds up, over the links,
    how many documents have the pair. Odd rows are treated as by ``aligned_tokens``.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = cut_lineage(aligned_tokens(docs, vocabulary, model).withColumn("groups_sha256", digest).drop("groups")
                          .withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = cut_lineage(pair_counts(aligned), "pairs")
    least, frequent = _frequent(counts, held)
    found = cut_lineage(_look_up(aligned, frequent), "frequent-pairs")
    rest = (found.select("row", F.inline("rest")).join(counts.where(F.col("n") < least), ["a", "b"]).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("rare_best"),
                 F.sum(F.col("links") * F.col("n")).alias("rare_sum")))
    return found.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """All ``documents`` aligned; ``folder`` holds both tokenizer files and defaults to TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return alignment_report(spark.read.parquet(table_path(base, "documents")), os.path.join(folder, BYTE_VOCABULARY),
                            os.path.join(folder, PIECE_MODEL))
