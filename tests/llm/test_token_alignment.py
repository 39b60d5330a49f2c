"""Aligned tokens against a brute-force version that uses both tokenizers as they come. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import token_alignment

DOCS = "doc_id long, text string, a string, row int"  # the last two clash with working columns


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def spelled_tokens(folder):
    """Functions that give (id, bytes) of each token of a text."""
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    a.encode_special_tokens = True
    shown = [b for b in range(256) if 0x20 < b < 0x7F or 0xA0 < b < 0x100 and b != 0xAD]
    letters = dict(zip([*map(chr, shown), *map(chr, range(0x100, 0x200))], [*shown, *sorted({*range(256)} - {*shown})], strict=False))
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_MODEL))

    def by_a(text):
        return [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]

    def by_b(text):
        return [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text)]

    return by_a, by_b


def groups_of(text, by_a, by_b):
    a, b = by_a(text), by_b(text)
    if not text or any(b"".join(s for _, s in side) != b" " + text.encode() for side in (a, b)):
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        begin, ends = (i, j), [0, 0]
        while not ends[0] or ends[0] != ends[1]:
            if ends[0] <= ends[1]:
                ends[0] += len(a[i][1])
                i += 1
            else:
                ends[1] += len(b[j][1])
                j += 1
        groups.append(([x for x, _ in a[begin[0]:i]], [x for x, _ in b[begin[1]:j]]))
    return groups


@pytest.mark.parametrize("held", [1 << 20, 40, 0])
def test_aligned_tokens_match_brute_force(spark, folder, held):
    rng = random.Random(5)
    words = "the of unbelievable Größe l'été 漢字 x▁y <|endoftext|> <s> <0x41> 12345 ... tab\tbed a\r\nb   🦋 é don't ".split(" ")
    texts = [None, "", " ", "  ", "a", " a  b ", "\n", "x" * 20_000, "\x00 zero", "▁", "the the the"]
    texts += [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 2, 3, 5, 8, 20, 50, 400)] * 2
    rows = [(i, t, "a", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "a", None, None)], DOCS).repartition(3)
    by_a, by_b = spelled_tokens(folder)
    groups = [groups_of(t or "", by_a, by_b) for t in [*texts, "a"]]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    counts = Counter(pair for found in links for pair in found)
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    found = token_alignment.alignment_report(docs, *(os.path.join(folder, f) for f in (
        token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_MODEL)), held).collect()
    assert len(found) == len(groups)
    for r in found:
        i = len(texts) if r.doc_id is None else r.doc_id
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[i])
        assert tuple(r)[1:] == (
            sum(len(x) for x, _ in groups[i]), sum(len(y) for _, y in groups[i]), len(groups[i]), links[i].total(),
            sum(n for p, n in links[i].items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in links[i].items()),
            hashlib.sha256(written.encode()).hexdigest() if written else ""), i


def test_empty_table(spark, folder):
    docs = spark.createDataFrame([], DOCS)
    assert token_alignment.alignment_report(docs, *(os.path.join(folder, f) for f in (
        token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_MODEL))).count() == 0
