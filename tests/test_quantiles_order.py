"""Exact quantiles of columns with many equal values, ordered numbering over many partitions, and draws after a lineage cut."""

import numpy as np
import pytest
from tessera.plans import notes, students
from tessera.session import cut_lineage


def test_a_column_profile_derives_the_current_records_once(spark, small, monkeypatch):
    seen = []
    monkeypatch.setattr(students.profile, "column_profile", lambda df, columns: seen.append(df) or df.limit(1))
    students.column_profile(spark, small)
    assert "Aggregate" not in seen[0]._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_has_every_index_once(spark, medium):
    rows = notes.corpus_vocabulary(spark, medium).select("term", "term_index").collect()
    assert len(rows) > 2400
    assert [r.term_index for r in sorted(rows, key=lambda r: r.term)] == list(range(len(rows)))


def test_the_profile_study_correlates_the_features_once(spark, small, monkeypatch):
    calls, table = [], students.profile.correlation_table
    monkeypatch.setattr(students.profile, "correlation_table", lambda *given: calls.append(given) or table(*given))
    sections = {r["section"]: r["path"] for r in students.profile_study(spark, small).collect()}
    assert len(calls) == 1
    pairs = spark.read.parquet(sections["correlation_matrix"]).where("abs(r) > 0.7 AND col_a != col_b").count()
    assert spark.read.parquet(sections["collinear_pairs"]).count() * 2 == pairs > 0
