"""The corpus pipeline from end to end, on small documents with odd rows. All texts are made up."""

import random

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(9)
    words = {"en": "the river and old house with green garden under this".split(), "de": "der fluss und das alte haus mit grünem garten".split()}
    texts = [(" ".join(rng.choice(words[lang]) + rng.choice("abc") for _ in range(60)), lang) for lang in ("en", "de") for _ in range(20)]
    question = " ".join(f"question{i}" for i in range(20))
    texts += [(texts[0][0], "en"), (texts[1][0] + " end", "en"), (question, "en"), (None, "en"), ("", None), ("123", "de")]
    rows = [(i, t, lang, "ab"[i % 2], len(t or "")) for i, (t, lang) in enumerate(texts)]
    spark.createDataFrame([*rows, rows[5], rows[44]], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, folder))
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[0] == sorted([*range(43), 5])  # null, empty and letterless texts go
    assert kept[1] == [i for i in range(43) if i not in (40, 41)]
    assert kept[2] == [i for i in range(40)]
    assert set(kept[3]) <= set(kept[2]) and len(set(kept[3])) > 20


def test_run_packs_every_mixed_document(spark, folder):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert {len(np.frombuffer(ids, "<u2")) for ids in packed["ids"]} == {2048}
    assert {d for ids in packed["doc_ids"] for d in ids} <= set(range(40))
