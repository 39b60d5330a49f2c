"""Streaming upserts: same final tables whatever the batch split, arrival order or restarts."""

import os
import tempfile

from oracle import assert_same

from tessera.plans import streams
from tessera.streaming import enrollments as stream


def _split_export(spark, base, parts):
    """Write the export as several files, newest rows first, so older rows arrive late."""
    folder = tempfile.mkdtemp(prefix="exports-")
    rows = spark.read.parquet(os.path.join(base, "enrollments.parquet")).orderBy("recorded_at", ascending=False)
    rows = rows.repartitionByRange(parts, rows["recorded_at"].desc())
    rows.write.mode("overwrite").parquet(os.path.join(folder, "all"))
    files = sorted(f for f in os.listdir(os.path.join(folder, "all")) if f.endswith(".parquet"))
    return folder, files


def test_restart_and_late_rows_give_the_one_shot_result(spark, small):
    folder, files = _split_export(spark, small, 4)
    src = os.path.join(folder, "incoming")
    os.makedirs(src)
    out = tempfile.mkdtemp(prefix="stream-")
    half = len(files) // 2
    for f in files[:half]:
        os.link(os.path.join(folder, "all", f), os.path.join(src, f))
    stream.start(spark, src, out, max_files=1)
    for f in files[half:]:
        os.link(os.path.join(folder, "all", f), os.path.join(src, f))
    stream.start(spark, src, out, max_files=1)
    assert_same(stream.current_table(spark, out), streams.STREAM_ENROLLMENT_UPSERTS_SQL, small)
    assert_same(stream.outcome_counts(spark, out), streams.STREAM_PROGRAMME_OUTCOME_COUNTS_SQL, small)
