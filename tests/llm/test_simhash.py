"""Near-duplicates by fingerprint against a brute-force version. All texts are made up."""

import random

import numpy as np
import pytest
import xxhash

from tessera.llm import simhash

DOCS = "doc_id long, text string, print string, root int"  # the last two clash with working columns


def expected_print(text):
    words = [w for w in "".join(c if c not in " \t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest number that each fingerprint's links reach, by comparing all pairs."""
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                x, y = root[i], root[j]
                root = [min(x, y) if r in (x, y) else r for r in root]
    return root


def test_fingerprints_and_components_match_brute_force(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    texts = [None, "", " \n\t", "One", "one", "One two", "É one\x0btwo three", "a b c", "x" * 300_000, "la " * 90_000]
    for changes in (0, 0, 1, 2, 4, 8, 200):
        words = base.copy()
        for _ in range(changes):
            words[rng.randrange(len(words))] = f"n{rng.random()}"
        texts.append(" ".join(words))
    rows = [(i, t, "p", i) for i, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame([*rows, rows[3], (None, "One", "p", None)], DOCS).repartition(3)).collect()
    assert len(found) == len(rows) + 2
    prints = [expected_print(t) for t in texts]
    root = components(prints)
    assert len(set(root)) < len(root) - 5
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in found if r.doc_id is not None} == set(
        zip(range(len(texts)), prints, root, strict=True))
    assert [r.component_id for r in found if r.doc_id is None] == [3]
    assert {len(r.fingerprint) for r in found} == {16}
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("lot", [16, 2048])
def test_all_links_count_in_crowded_blocks(spark, lot):
    rng = random.Random(lot)
    prints = {0}
    while len(prints) < 300:  # chains of fingerprints that differ in up to three bits, all close to few origins
        prints.add(rng.choice([*prints][-40:]) ^ sum({1 << rng.randrange(20) for _ in range(rng.choice((1, 2, 3, 9)))}))
    prints |= {rng.getrandbits(64) for _ in range(50)}
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "print long"), lot).distinct().collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 3 for r in links)
    root = {p: p for p in signed}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for r in links:
        root[find(r.a)] = find(r.b)
    expected = components([p & (1 << 64) - 1 for p in signed])
    found = [find(p) for p in signed]
    assert len(set(zip(expected, found, strict=True))) == len(set(expected)) == len(set(found))
