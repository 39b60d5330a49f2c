"""Text files read back as they were written. The odd values are made up for the test."""

import datetime

import pytest
from pyspark.sql import types as T

from tessera.sources import text_files

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("x", T.DoubleType()),
                       T.StructField("at", T.TimestampType())])


def test_delimited_text_loses_nothing(spark, tmp_path):
    notes = [None, "", " ", "\t a ", 'say "hi"; now', '"', '""', "a\\", "\\;b", "two\nlines", "cr\rhere", "both\r\n", "'", "é漢", "null", ";", "#x"]
    at = datetime.datetime(2024, 10, 27, 1, 30, 0, 123457, datetime.UTC)
    rows = [(i, n, (0.1, 1 / 3, -1e-300, None)[i % 4], at if i % 3 else None) for i, n in enumerate(notes)] * 2
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    path = str(tmp_path / "export")
    text_files.write_delimited(df.toDF("id\t", "\tnote\t", "x\t", "at\t"), path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = text_files.read_delimited(spark, path, SCHEMA)
        assert found.schema == SCHEMA
        assert found.exceptAll(df).count() == 0 and df.exceptAll(found).count() == 0
        with pytest.raises(ValueError, match="grade"):
            text_files.read_delimited(spark, path, T.StructType([T.StructField("grade", T.DoubleType())]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_the_file_tells_the_label(spark, tmp_path):
    for label, text in (("1", "Ada\n ada \n\nBo\tB\n"), ("2", "ADA\r\n \nÉva")):
        (tmp_path / f"list{label}.txt").write_bytes(text.encode())
    lines = text_files.read_labelled_lines(spark, str(tmp_path), r"list(\d)\.txt$")
    assert {tuple(r) for r in text_files.labelled_names(lines).collect()} == {
        (1, "ada", 2), (1, "bo\tb", 1), (2, "ada", 1), (2, "éva", 1)}
