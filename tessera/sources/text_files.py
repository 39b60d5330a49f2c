"""Tables kept as text: delimited exports with untidy headers, and line lists whose file tells the class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.clean import strip

# Every value that can be written comes back as it was: quotes are doubled inside quoted fields, white space stays, an empty field
# is null, and a quoted empty one is an empty text.
FORMAT = {"sep": ";", "quote": '"', "escape": '"', "header": "true", "lineSep": "\n", "nullValue": "", "emptyValue": '""',
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# The reader takes this for an empty field, so that a quoted one stays apart; it is no character, so no text holds it.
NOTHING = "\uffff"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read delimited text files with one header line each into the columns and types of ``schema``.

    Columns are found by name, tabs in the header's names aside; the files share one header. Text is left as it is, line breaks within
    quotes included. Times must carry their offset from UTC, as in ``2024-05-01T12:00:00.000001Z``. A value that doesn't fit its type stops
    the job. ``options`` override ``FORMAT``.
    """
    raw = spark.read.options(**{**FORMAT, "emptyValue": "", "nullValue": NOTHING, "multiLine": "true", "mode": "FAILFAST", **options}).csv(path)
    named = {name.replace("\t", ""): name for name in raw.columns}
    missing = [f.name for f in schema if f.name not in named]
    if missing:
        raise ValueError(f"no such columns in {path}: {', '.join(missing)}")
    return raw.select(*[F.col(f"`{named[f.name]}`").cast(f.dataType).alias(f.name) for f in schema])


def write_delimited(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` as delimited text that ``read_delimited`` reads back unchanged."""
    times = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    df.write.options(**{**FORMAT, **times, **options}).csv(path)


def read_labelled_lines(spark: SparkSession, path: str, label: str) -> DataFrame:
    """(label, line) of all text files below ``path``; the pattern ``label`` captures the label in a file's path."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(F.regexp_extract("_metadata.file_path", label, 1).alias("label"), F.col("value").alias("line"))


def labelled_names(lines: DataFrame) -> DataFrame:
    """How often each name is on each list, white space around it and case aside; blank lines don't count."""
    name = F.lower(strip("line"))
    return (lines.select(F.col("label").cast("int").alias("label"), name.alias("name")).where("name != ''")
            .groupBy("label", "name").agg(F.count("*").alias("n")))
