"""Runs of repeated words against a brute-force version. All texts are made up."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from tessera.llm import periodic_runs

DOCS = "doc_id long, text string, runs string, best int"  # the last two clash with working columns


def brute_runs(words):
    """Every stretch that no neighbouring word extends, for each period, with its smallest period only."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(6, 4 * p):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def odd_texts(rng):
    texts = [None, "", " \t ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "a\x0ba\fa\ra\na\ta", "é É " * 7]
    texts += ["ab " * 30_000, "x" * 200_000, "one two three " * 5_000 + "one two two"]
    for _ in range(120):
        words = [rng.choice("abcd"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(1, 30))]
        while len(words) < rng.choice((40, 300, 900)):
            part = words[-rng.randrange(1, len(words) + 1):]
            words += (part * rng.randrange(1, 7))[:rng.randrange(1, 400)]
            words += [rng.choice("abcdefgh") for _ in range(rng.randrange(4))]
        texts.append("  ".join(words))
    return [*texts, texts[-1], texts[20]]


def test_runs_and_collapsed_texts_match_brute_force(spark):
    texts = odd_texts(random.Random(12))
    docs = spark.createDataFrame([(i, t, "r", i) for i, t in enumerate(texts)] + [(None, "b " * 8, None, None)], DOCS).repartition(3)
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(found) == len(texts) + 1 and report[None].n_runs == 1
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_runs(words) if len(words) < 10_000 else [(0, len(words) - (i == 11), 1 if i == 9 else 3)]
        assert [tuple(r) for r in found[i].runs] == runs, (i, text[:300])
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        collapsed = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        assert found[i].collapsed == collapsed.decode()
        row = report[i]
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed).hexdigest()
    assert periodic_runs.run_report(spark.createDataFrame([], DOCS)).count() == 0


def test_common_prefixes_of_any_two_places():
    rng = np.random.default_rng(3)
    part = rng.integers(0, 3, 150)
    words = np.concatenate([part, [-1], part, part[:90], [-2], np.zeros(200, int), [-3]])
    a, b = (x.ravel() for x in np.meshgrid(np.arange(len(words)), np.arange(len(words))))
    a, b = a[a < b], b[a < b]
    expected = np.zeros((len(words) + 1, len(words) + 1), int)
    for i in range(len(words) - 1, -1, -1):
        expected[i, :-1] = np.where(words[i] == words, expected[i + 1, 1:] + 1, 0)
    assert (periodic_runs.CommonPrefixes(words).lengths(a, b) == expected[a, b]).all()
