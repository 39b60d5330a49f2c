"""Term counts, vocabulary and search against a plain-Python tokeniser over the same rows."""

from collections import Counter

import regex
from oracle import duck

from tessera.functions.porter import stem
from tessera.plans import notes


def _python_counts(base):
    con = duck(base)
    stop = {r[0] for r in con.execute(notes.CLEAN_STOP_WORDS_SQL).fetchall()}
    out = {}
    for doc_id, body in con.execute("SELECT doc_id, body FROM note_documents").fetchall():
        toks = regex.findall(r"[\p{L}\p{Nd}_]+", body.lower())
        toks = [t for t in toks if not regex.search(r"\p{Nd}", t) and t not in stop]
        for term, c in Counter(stem(t) for t in toks).items():
            out[(doc_id, term)] = c
    return out


def test_term_counts_match_python(spark, small):
    want = _python_counts(small)
    got = {(r["doc_id"], r["term"]): r["count"] for r in notes.document_term_counts(spark, small).collect()}
    assert got == want


def test_vocabulary_is_code_point_ordered(spark, small):
    vocab = notes.corpus_vocabulary(spark, small).orderBy("term_index").collect()
    terms = [r["term"] for r in vocab]
    assert terms == sorted(terms)
    assert [r["term_index"] for r in vocab] == list(range(len(vocab)))


def test_search_ignores_query_case_and_space(spark, small):
    a = notes.document_search(spark, small, "Student   DATA analysis").orderBy("doc_id").collect()
    b = notes.document_search(spark, small, "student data analysis").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["cosine"], r["rank"]) for r in a] == [(r["doc_id"], r["cosine"], r["rank"]) for r in b]
    ranks = sorted(r["rank"] for r in a)
    assert ranks == list(range(1, len(a) + 1))


def test_porter_examples_from_the_paper():
    # Whole-algorithm results for words listed in the paper's examples.
    pairs = {"caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed", "agreed": "agre",
             "motoring": "motor", "hopping": "hop", "falling": "fall", "filing": "file", "happy": "happi",
             "relational": "relat", "generalizations": "gener", "oscillators": "oscil", "controll": "control",
             "adoption": "adopt", "irritant": "irrit", "rate": "rate", "cease": "ceas"}
    assert {w: stem(w) for w in pairs} == pairs
