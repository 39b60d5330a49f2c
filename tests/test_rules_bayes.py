"""Itemsets, rules and naive Bayes against brute-force Python over the same rows."""

import itertools
import math
from collections import Counter

import pytest
from oracle import duck

from tessera.plans import baskets, names


def _brute_itemsets(base, min_support):
    rows = duck(base).execute("SELECT items FROM course_baskets").fetchall()
    sets = [frozenset(x for x in (r[0] or []) if x is not None) for r in rows]
    n = len(sets)
    need = math.ceil(min_support * n - 1e-9)
    out, level = {}, [frozenset([i]) for i in sorted({i for s in sets for i in s})]
    while level:
        counts = Counter()
        for s in sets:
            for c in level:
                if c <= s:
                    counts[c] += 1
        keep = {c: k for c, k in counts.items() if k >= need}
        out.update(keep)
        items = sorted({i for c in keep for i in c})
        size = len(next(iter(keep))) + 1 if keep else 0
        level = [frozenset(c) for c in itertools.combinations(items, size)
                 if all(frozenset(sub) in keep for sub in itertools.combinations(c, size - 1))] if keep else []
    return out, n


def test_itemsets_and_rules_match_brute_force(spark, small):
    want, n = _brute_itemsets(small, 0.02)
    got = {frozenset(r["items"]): r["count"] for r in baskets.frequent_course_itemsets(spark, small).collect()}
    assert got == want
    rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
             for r in baskets.course_association_rules(spark, small).collect()}
    expect = {}
    for s, c in want.items():
        if len(s) < 2:
            continue
        for k in range(1, len(s)):
            for x in itertools.combinations(sorted(s), k):
                conf = c / want[frozenset(x)]
                if conf >= 0.5:
                    expect[(x, tuple(sorted(s - set(x))))] = conf
    assert rules.keys() == expect.keys()
    assert all(rules[k] == pytest.approx(v) for k, v in expect.items())


def test_naive_bayes_matches_counts(spark, small):
    feats = names.name_letter_features(spark, small).toPandas()
    keys = ["first", "second", "second_last", "last"]
    rows = [(r.name_id, r.label, [f"{k}:{getattr(r, k)}" for k in keys]) for r in feats.itertuples()]
    vocab = sorted({f for _, _, fs in rows for f in fs})
    labels = sorted({lab for _, lab, _ in rows})
    cnt = {c: Counter(f for _, lab, fs in rows if lab == c for f in fs) for c in labels}
    prior = {c: sum(1 for _, lab, _ in rows if lab == c) / len(rows) for c in labels}
    got = {r["name_id"]: r for r in names.name_naive_bayes(spark, small).collect()}
    for name_id, _, fs in rows:
        s = {c: math.log(prior[c]) + sum(math.log((cnt[c][f] + 1) / (sum(cnt[c].values()) + len(vocab)))
                                         for f in fs) for c in labels}
        m = max(s.values())
        p2 = math.exp(s[2] - m) / sum(math.exp(v - m) for v in s.values())
        assert got[name_id]["p_label2"] == pytest.approx(p2, rel=1e-9)
        assert got[name_id]["predicted"] == min(c for c in labels if s[c] == m)
