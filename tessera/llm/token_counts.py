"""Token counts of documents under a unigram model, with shared work for shared prefixes.

A text is cut into pre-tokens, the runs between white space. The tokens of a pre-token are the sequence of vocabulary pieces with
the highest total log-probability. The distinct pre-tokens form a trie whose forward scores (the best score of each path from the
root, with its number of pieces) depend on the path alone, so a prefix that many pre-tokens share is scored once. A pre-token's
count is the one stored where it ends. Visiting the pre-tokens in string order walks the trie depth first, so only the scores of
the current path are held.

The pieces come from a sentencepiece model file. Their log-probabilities follow Zipf's law over the order of the file's scores,
which also suits files that give merge ranks instead of probabilities. A character that no piece covers takes one token per byte.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import table_path

MARK = "▁"  # stands for the white space before a pre-token in the vocabulary
KNOWN = 1_000_000  # pre-token counts a task remembers before it starts anew
CHARACTERS = 1_000_000  # of text taken together


def piece_scores(model_file: str) -> dict[str, float]:
    """The log-probability of each ordinary piece of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / rank for rank in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ids, 1)}


def count_pieces(pretokens: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """The number of tokens of each distinct pre-token."""
    longest = max(map(len, scores), default=1)
    byte = min(scores.values(), default=0.0) - 10
    counts, before = {}, ""
    best, pieces = [0.0], [0]  # along the current path; position k: its first k characters
    for word in sorted(set(pretokens)):
        path = MARK + word
        shared = len(os.path.commonprefix((before, path)))
        del best[shared + 1:], pieces[shared + 1:]
        for end in range(shared + 1, len(path) + 1):
            width = len(path[end - 1].encode("utf-8", "surrogatepass"))
            top, n = best[end - 1] + width * byte, pieces[end - 1] + width
            for begin in range(max(0, end - longest), end):
                score = scores.get(path[begin:end])
                if score is not None and best[begin] + score > top:
                    top, n = best[begin] + score, pieces[begin] + 1
            best.append(top)
            pieces.append(n)
        counts[word], before = pieces[-1], path
    return counts


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_pretokens, n_tokens), one row per row of ``docs``.

    Null and empty texts, and those of white space alone, have no tokens. Repeated rows are counted each; other columns are
    ignored. A pre-token of any length is counted whole.
    """
    held = docs.sparkSession.sparkContext.broadcast(piece_scores(model_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            pretokens, tokens, waiting, size = [], [], [], 0
            texts = batch["text"].to_pylist()
            for k, text in enumerate(texts):
                waiting.append((text or "").split())
                size += len(text or "")
                if size > CHARACTERS or k == len(texts) - 1:
                    if len(known) > KNOWN:
                        known.clear()
                    known.update(count_pieces({w for words in waiting for w in words if w not in known}, held.value))
                    pretokens += map(len, waiting)
                    tokens += [sum(map(known.__getitem__, words)) for words in waiting]
                    waiting, size = [], 0
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_pretokens": pa.array(pretokens, pa.int64()),
                                              "n_tokens": pa.array(tokens, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_pretokens long, n_tokens long")


def token_counts(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Unigram token counts of all ``documents``; the model defaults to the 32k file in the folder TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(table_path(base, "documents")), model_file)
