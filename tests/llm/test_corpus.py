"""Operators on texts against brute-force versions, on small rows that the tests build. All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from oracle import assert_same

from tessera.llm import (bloom, decontaminate, exact_dedup, jaccard_join, language_id, language_model, mixing, packing, quality,
                         token_counts, warc)

DOCS = "doc_id long, text string, lang string, source string, row string, size int"  # the last two clash with working columns
LONG = "lorem ipsum " * 60_000 + "x" * 400_000


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts = [sentence(rng, n, 5000) for n in (3, 5, 40, 60, 200, 300)]
    texts += [None, "", " \t\n", "One", "one", "ÉÉ é!", "12 34", LONG]
    for base in texts[2:6]:
        for changes in (0, 1, 2, 3, 8):
            words = base.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = f"n{rng.random()}"
            texts.append(" ".join(words))
    rows = [(i, t, ("de", "en", None)[i % 3], ("a", "b", None, "")[i % 4], "r", i) for i, t in enumerate(texts)]
    rows += [rows[4], rows[6], (None, texts[4], "en", "a", None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_duplicates(spark, corpus, empty, small):
    assert_same(exact_dedup.exact_duplicates(spark, small), exact_dedup.EXACT_DUPLICATES_SQL, small)
    rows = corpus.collect()
    groups = Counter(r.text or "" for r in rows)
    kept = {t: max((r.doc_id for r in rows if (r.text or "") == t and r.doc_id is not None)) for t in groups}
    text = {r.doc_id: r.text or "" for r in rows if r.doc_id is not None}
    found = exact_dedup.mark_duplicates(corpus, salts=2).where("doc_id IS NOT NULL").collect()
    assert len(found) == len(rows) - 1
    for r in found:
        t = text[r.doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (kept[t], groups[t], r.doc_id == kept[t])
        assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    assert exact_dedup.mark_duplicates(empty).count() == 0


def test_near_duplicates(corpus, empty):
    rows = [r for r in corpus.collect() if r.doc_id is not None]
    sets, root = {r.doc_id: shingles(r.text) for r in rows}, {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a in root:
            for b in root:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = jaccard_join.near_duplicates(corpus).where("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(d, len(sets[d]), root[d]) for d in root}
    assert len(set(root.values())) < len(root) - 8
    kept = jaccard_join.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns and kept.count() == len(set(root.values()))
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_near_duplicates_with_many_filters(spark, corpus, monkeypatch):
    """More shared shingles than a filter holds give the same classes."""
    monkeypatch.setattr(bloom, "MOST", 150)
    docs = corpus.where("length(text) < 10000")
    many = {tuple(r) for r in jaccard_join.near_duplicates(docs).collect()}
    monkeypatch.undo()
    assert many == {tuple(r) for r in jaccard_join.near_duplicates(docs).collect()}


def test_unrelated_texts_stay_whatever_their_ids(spark):
    rng = random.Random(5)
    a, b, c, d, e = (sentence(rng, 50, 10**6) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (None, e), (9, e), (None, None), (None, None), (None, " "),
            (3, None), (3, ""), (3, "")]
    kept = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (None, b), (7, c), (7, d), (9, e), (None, None), (None, None),
                                                 (None, " "), (3, None), (3, "")])


def test_near_duplicates_in_large_groups(spark, monkeypatch):
    """Copies of a text that isn't there itself link only by way of one another."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    rng, rows = random.Random(3), []
    base = sentence(rng, 150, 10**6).split()
    for i in range(150):
        words = list(base)
        for _ in range(1 + i % 4):
            words[rng.randrange(150)] = f"n{rng.randrange(9)}"
        rows.append((i, " ".join(words)))
    sets, root = [shingles(t) for _, t in rows], list(range(150))
    changed = True
    while changed:
        changed = False
        for a in range(150):
            for b in range(a):
                if root[a] != root[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_contamination(spark, empty, monkeypatch):
    rng = random.Random(2)
    long_item, short_item = sentence(rng, 30, 10**6), "Alpha, beta GAMMA"
    items = [(1, long_item), (2, short_item), (3, None), (4, " ,"), (5, short_item), (10, long_item)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    other = sentence(rng, 300, 10**6)
    docs = {1: f"{other} {long_item.upper()} {other}", 2: f"{other} alpha BETA-gamma", 3: other, 4: None, 5: "",
            6: " ".join(long_item.split()[:12]), 7: " ".join(long_item.split()[5:18]), 8: "alpha beta gamma alpha beta gamma"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, items string")
    for most, lot in ((decontaminate.MAX_WINDOWS, decontaminate.LOT), (5, decontaminate.LOT), (5, 1000)):  # one block, and several
        monkeypatch.setattr(decontaminate, "LOT", lot)
        scanned = decontaminate.find_contamination(docs, benchmark, max_windows=most)
        plan = scanned._jdf.queryExecution().executedPlan().toString()
        assert plan.count("MapInArrow") == 1 and "Exchange" not in plan
        found = scanned.select(
            "row.doc_id", "n_words", decontaminate.hit_words().alias("hit"), "items", decontaminate.is_contaminated().alias("bad"))
        assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == {
            1: (630, 30, ["1", "10"], False), 2: (303, 3, ["2", "5"], False), 3: (300, 0, [], False), 4: (0, 0, [], False),
            5: (0, 0, [], False), 6: (12, 0, [], False), 7: (13, 13, ["1", "10"], True), 8: (6, 6, ["2", "5"], True)}
    clean = {r.doc_id: r.text for r in decontaminate.remove_spans(docs, benchmark).collect()}
    assert clean[1] == f"{other}  {other}" and clean[3] == other and clean[4] is None and clean[7] == ""
    assert sorted(r.doc_id for r in decontaminate.remove_documents(docs, benchmark).collect()) == [1, 2, 3, 4, 5, 6]
    assert decontaminate.remove_documents(empty, benchmark).count() == 0
    assert decontaminate.remove_documents(docs, benchmark.limit(0)).count() == 8


def test_archives(spark, tmp_path):
    pages = [(1, "http://a/ b", "é" * 700), (2, None, "é" * 700), (3, "http://c", None), (4, "http://d", "x" * 999),
             (5, "http://e", "x" * 999), (6, "http://f", "WARC/1.1\r\n\r\n\r\n" + "ü1" * 200_000), (7, "", ""), (7, "", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(frame, str(tmp_path / "archive"))
    found = warc.read_archive(spark, str(tmp_path / "archive")).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload).decode()) for r in found if r.page_id != 1) == [
        (p, "response", None, html or r) for p, _, html in pages if p != 1 for r in [(html or "").encode() and html or b""]]
    assert [(r.record_type, r.refers_to, r.payload) for r in found if r.page_id == 1] == [("revisit", 2, None)]
    assert warc.unchunked(warc.chunked(b"\r\n0\r\n" * 5000)) == b"\r\n0\r\n" * 5000


def test_archive_round_trip_matches_brute_force(spark, tmp_path):
    """Also with page_ids that are null or name several pages, and with an empty table."""
    pages = [(1, "http://a", "a" * 1500), (1, "http://b", "b" * 3000), (2, "http://c", "a" * 1500), (2, "http://d", "é" * 2000),
             (3, None, "b" * 3000), (None, "http://e", "b" * 3000), (4, "http://f", "short"), (5, "http://g", "short"), (6, "h", None),
             (7, "http://i", "x" * 300_000), (8, "http://j j", "x" * 300_000)]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        last = max(p for p, _, h in pages if h == html and p is not None)
        refers_to = last if len(payload) >= 1000 and last != page_id else None
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers_to else "response", refers_to))
    for k, rows in enumerate((pages, [])):
        folder = tmp_path / str(k)
        spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(str(folder / "pages.parquet"))
        found = [tuple(r) for r in warc.archive_round_trip(spark, str(folder)).collect()]
        assert sorted(found, key=str) == sorted(expected if rows else [], key=str)


def test_language_model(spark, corpus, empty):
    model = language_model.train(corpus, top=8)
    tokens = [[*(r.text or "").encode().lower().split(), b""] for r in corpus.collect()]
    counts = Counter(t for text in tokens for t in text)
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    expected = sorted((len(t), len(t), round(sum(np.log10((counts[w] + 0.1) / total) for w in t), 4)) for t in tokens)
    found = language_model.score(corpus, model).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert language_model.score(empty, model).count() == 0
    assert all(np.isfinite(r.score) for r in language_model.score(corpus, language_model.train(empty)).collect())


def test_language_model_holds_every_pair(spark, corpus, monkeypatch):
    """Scores follow from the counts of all words and pairs, however many filters these take."""
    tokens = [[b"", *(r.text or "").encode().lower().split(), b""] for r in corpus.collect()]
    words, pairs = Counter(w for t in tokens for w in t[1:]), Counter(p for t in tokens for p in zip(t, t[1:], strict=False))
    total = sum(words.values()) + 0.1 * (len(words) + 1)

    def share(a, b):
        return 2.0 ** (pairs[a, b].bit_length() - 1 - (words[a] - 1).bit_length()) if pairs[a, b] else 0

    def chance(a, b):
        return 0.2 * share(a, b) + 0.8 * (words[b] + 0.1) / total

    after = Counter()
    for a, b in pairs:
        after[a] += share(a, b)
    assert max(after.values()) <= 1
    expected = sorted(sum(np.log10(chance(a, b)) for a, b in zip(t, t[1:], strict=False)) for t in tokens)
    for most in (bloom.MOST, 1000):
        monkeypatch.setattr(bloom, "MOST", most)
        model = language_model.train(corpus, top=8)
        assert (len(model["filters"]) > 1) == (most == 1000)
        assert sorted(r.score for r in language_model.score(corpus, model).collect()) == pytest.approx(expected, rel=1e-6)


def test_token_counts(corpus, empty):
    def brute(word, scores):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[b][0] + scores[word[b:end]], best[b][1] + 1) for b in range(end) if word[b:end] in scores]
            width = len(word[end - 1].encode())
            options.append((best[end - 1][0] + width * (min(scores.values()) - 10), best[end - 1][1] + width))
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁ab": -4.0, "abab": -5.5, "ba": -2.2}
    words = ["ab", "aba", "abab", "ababa", "baba", "é", "abé", "b"]
    assert token_counts.count_pieces(words, scores) == {w: brute("▁" + w, scores) for w in words}
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = token_counts.count_tokens(corpus, model).collect()
    assert {r.doc_id: (r.n_pretokens, r.n_tokens) for r in found}[6] == (0, 0) and len(found) == corpus.count()
    assert all(r.n_tokens >= r.n_pretokens for r in found)
    assert token_counts.count_tokens(empty, model).count() == 0


def test_quality_on_held_out_labels(spark, medium, corpus):
    found = quality.document_quality(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    rows = found.where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    weights = quality.fit_ranking(np.zeros((0, quality.N_FEATURES)), np.ones((2, quality.N_FEATURES)))
    assert not weights.any() and all(0 <= r.score <= 1 for r in quality.score_quality(corpus, weights, 0.0).collect())


def test_quality_ranks_by_words_and_cuts_by_all_labels(spark, empty):
    """Good and bad texts differ in their words only. The weights come from few labels, the cut from all."""
    rng = random.Random(4)
    words = {1: ["river", "house", "green"], 0: ["spamm", "clicc", "phony"]}
    texts = [(i, " ".join(rng.choice(words[i % 4 > 0]) for _ in range(40)), int(i % 4 > 0)) for i in range(400)]
    rows = [(i, t) for i, t, _ in [*texts, texts[0]]] + [(900, None), (901, ""), (None, "river")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts] + [(900, 0), (901, None), (None, 1)], "doc_id long, quality int")
    weights, cut = quality.train_ranking(docs, labels, sample=60)
    found = quality.score_quality(docs, weights, cut).collect()
    assert len(found) == docs.count() and {r.score for r in found if r.doc_id in (900, 901)} == {0.0}
    kinds = {i: q for i, _, q in texts}
    assert np.mean([(r.score >= quality.CUT) == kinds[r.doc_id] for r in found if r.doc_id in kinds]) > 0.98
    raw = quality.text_features(pa.array([t for _, t, _ in [*texts, texts[0]]] + [None])) @ weights
    assert abs(np.mean(raw < cut) - 102 / 402) < 0.01
    assert quality.train_ranking(empty, labels)[1] == 0 and quality.score_quality(empty, weights, cut).count() == 0


def test_language_on_held_out_texts(spark, medium, corpus, empty):
    found = language_id.predicted_languages(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet"), "doc_id")
    assert np.mean([r.lang_pred == r.lang for r in found.where("held_out AND lang IS NOT NULL").collect()]) > 0.98
    odd = language_id.identify(corpus, language_id.train_profiles(corpus)).select("row.*", "lang_pred", "score").collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {6, 7, 8, 12}
    assert language_id.train_profiles(empty) == {}
    assert {r.lang_pred for r in language_id.identify(corpus, {}).collect()} == {"und"}


def test_languages_match_brute_force(spark):
    """Distances follow from the rank lists, in any script."""
    def code(gram):
        return sum((1 if c == " " else ord(c)) << 21 * k for k, c in enumerate(reversed(gram)))

    def ranks(texts):
        counts = Counter()
        for text in texts:
            line = "".join(c if c.isalpha() else " " for c in text.lower())
            line = f" {' '.join(line.split())} "
            grams = [line[i:i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1)]
            counts.update(g for g in grams if g != " " and g[1:2] != " " or len(g) == 2)
        return sorted(counts, key=lambda g: (-counts[g], code(g)))[:30]

    texts = {"ru": ["река и старый дом", "сад и старая река"], "zh": ["河流和老房子", "花园和河流"], "el": ["το ποτάμι και το σπίτι"]}
    docs = spark.createDataFrame([(t, lang) for lang, own in texts.items() for t in own], "text string, lang string")
    profiles = {lang: ranks(own) for lang, own in sorted(texts.items())}
    trained = language_id.train_profiles(docs, 30)
    assert {lang: own.tolist() for lang, own in trained.items()} == {lang: [code(g) for g in own] for lang, own in profiles.items()}
    for row in language_id.identify(docs, trained).collect():
        own = ranks([row.row.text])
        apart = {lang: sum(abs(p.index(g) - k) if g in p else 30 for k, g in enumerate(own)) for lang, p in profiles.items()}
        assert row.lang_pred == row.row.lang == min(apart, key=apart.get)
        assert row.score == pytest.approx(1 - min(apart.values()) / (30 * len(own)))


def test_texts_with_letters_stay_without_labels(spark):
    docs = spark.createDataFrame([(1, "One", None), (2, "12 34", None), (3, None, None), (4, "é", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language_id.keep_identified(docs).collect()) == [1, 4]


def test_mixing(corpus, empty):
    rows = mixing.mix(corpus, ["doc_id", "source"]).select("row.*", "size", "source_size", "target", "copies").collect()
    assert len(rows) == corpus.count() and all(0 <= r.copies <= 3 for r in rows)
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    targets = {r.source: r.target for r in rows}
    assert all(r.source_size == sizes[r.source] for r in rows)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, weight in zip(["", "a", "b", None], (1, 2, 3, 1), strict=True):
        assert targets[source] <= 3 * sizes[source] * (1 + 1e-9)
        level = max(t / w for t, w in zip([targets[s] for s in ("", "a", "b", None)], (1, 2, 3, 1), strict=True))
        assert targets[source] == pytest.approx(min(3 * sizes[source], weight * level))
    assert mixing.repeat_documents(corpus).count() == sum(r.copies for r in rows)
    assert mixing.mix(empty).count() == 0


def test_mixing_meets_targets(spark, medium):
    rows = mixing.mixed_documents(spark, medium).groupBy("source_size", "target").sum("taken").collect()
    assert all(abs(r[2] - r.target) <= 0.01 * r.target for r in rows)


def test_packing_round_trip(corpus, empty):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    with open(vocabulary, "rb") as file:
        encoder = packing.Encoder(file.read())
    whole = Counter((r.doc_id, tuple([*encoder.bpe.encode_ordinary(r.text or ""), encoder.end])) for r in corpus.collect()
                    if r.doc_id not in (4, 6))
    pieces = {}
    for r in packing.pack_documents(corpus, vocabulary, 64).collect():
        ids = np.frombuffer(r.ids, encoder.dtype)
        assert len(ids) == 64 and (ids[r.cumulative_lengths[-1]:] == encoder.end).all()
        for k, (doc_id, offset) in enumerate(zip(r.doc_ids, r.doc_offsets, strict=True)):
            assert r.position_resets[k] == r.cumulative_lengths[k]
            pieces.setdefault(doc_id, {})[offset] = ids[r.cumulative_lengths[k]:r.cumulative_lengths[k + 1]].tolist()
    found = Counter((d, tuple(t for _, part in sorted(parts.items()) for t in part)) for d, parts in pieces.items() if d not in (4, 6))
    assert found == whole
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_best_fit_matches_a_plain_search():
    rng = random.Random(4)
    lengths = [rng.randint(1, 50) for _ in range(300)]
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= n]
        k = min(fitting, key=lambda k: rooms[k], default=len(rooms))
        rooms[k:k + 1] = [(rooms[k] if fitting else 50) - n]
    rows = packing.best_fit(lengths, 50)
    assert sorted(k for row in rows for k in row) == list(range(300))
    assert sorted(50 - sum(lengths[k] for k in row) for row in rows) == sorted(rooms)
