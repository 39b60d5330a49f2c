"""Web archives: write pages as WARC records and read them back.

Payloads are sent with chunked transfer framing. A record longer than ``SEGMENT`` bytes is split: the first part carries segment
number 1, the others are continuation records that name the first as their origin, and the last gives the total length. The reader
groups continuations by origin, wherever they lie, orders them by segment number, verifies the total length and takes off the
framing. Equal payloads of at least ``REVISIT`` bytes are stored once; the other pages become revisit records, which name the page that
keeps the payload by its URL and, as page_id, by a field of their own. The payload itself is found by its digest.

A record is one line of Spark's text writer, whose line end is the blank lines that close a record; so archives can be written to
any store that Spark reaches. Files are gzip-compressed and hold at most ``RECORDS`` records, as one task reads a whole file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import cut_lineage, scratch_table_path
from tessera.sources.tables import table_path

SEGMENT = 1 << 16
CHUNK = 1 << 13
REVISIT = 1000
RECORDS = 2000
DATE = "1970-01-01T00:00:00Z"  # the pages carry no time of capture

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PARSED = ("page_id long, url string, record_type string, refers_to long, digest string, origin string, number int, total long, "
           "block binary")


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[at:at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def unchunked(framed: bytes) -> bytes:
    """The payload inside chunked transfer framing."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2:end + 2 + size])
        at = end + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def _uri(url: str | None) -> str | None:
    return None if url is None else re.sub(r"\s", "%20", url)


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, row = TaskContext.get().partitionId(), 0
    for batch in batches:
        records = []
        for values in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to", "kept_url")), strict=True):
            page_id, url, html, refers_to, kept_url = (value.as_py() for value in values)
            payload = (html or "").encode()
            row += 1
            name = f"<urn:page:{'' if page_id is None else page_id}:{task}-{row}>"  # repeated pages are records of their own
            fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name, "WARC-Date": DATE,
                      "WARC-Target-URI": _uri(url),
                      "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                      "Content-Type": "application/http; msgtype=response"}
            if refers_to is not None:
                profile = {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                           "WARC-Refers-To-Target-URI": _uri(kept_url), "WARC-Refers-To-Date": DATE, "Page-Refers-To": refers_to}
                records.append(_record(fields | profile, _HTTP))
                continue
            message = _HTTP + chunked(payload)
            parts = [message[at:at + SEGMENT] for at in range(0, len(message), SEGMENT)]
            records.append(_record(fields | ({"WARC-Segment-Number": 1} if len(parts) > 1 else {}), parts[0]))
            for number, part in enumerate(parts[1:], 2):
                last = {"WARC-Segment-Total-Length": len(message)} if number == len(parts) else {}
                records.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Date": DATE,
                                        "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number} | last, part))
        yield pa.RecordBatch.from_pydict({"record": pa.array(records, pa.binary())})


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one response or revisit record per row of ``pages`` (page_id, url, html) to gzip files below ``path``.

    A null html is an empty payload. Of pages with equal payloads that with the largest page_id keeps the payload, all rows that
    repeat it included. White space in a URL is escaped; a null URL is left out.
    """
    payload = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"),
                           F.coalesce(F.octet_length("html"), F.lit(0)).alias("size"))
    repeated = (payload.where(F.col("size") >= REVISIT).groupBy("digest")
                .agg(F.max(F.struct("page_id", "url")).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("kept.page_id"))
    pages = payload.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(revisit, F.col("kept.page_id")).cast("long").alias("refers_to"),
        F.when(revisit, F.col("kept.url")).alias("kept_url"))
    # The cast keeps the bytes as they are, also where a segment ends inside a character.
    (pages.mapInArrow(_write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS).text(path))


def _records(file: io.BufferedIOBase) -> Iterator[dict[str, object]]:
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        page = re.fullmatch(r"<urn:page:(-?\d*)(:.*)?>", fields.get("warc-record-id", ""))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {"page_id": int(page[1]) if page and page[1] else None, "url": fields.get("warc-target-uri"),
               "record_type": fields["warc-type"], "refers_to": int(fields["page-refers-to"]) if "page-refers-to" in fields else None,
               "digest": base64.b32decode(digest).hex() if digest else None,
               "origin": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
               "number": int(fields.get("warc-segment-number", 0)),
               "total": int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
               "block": file.read(int(fields["content-length"]))}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("digest", pa.string()), ("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            for record in _records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                rows.append(record)
                size += len(record["block"])
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


@F.pandas_udf(T.BinaryType())
def http_payload(messages: pd.Series) -> pd.Series:
    """The payload of HTTP responses, with chunked framing taken off; null for null."""
    def payload(message: bytes | None) -> bytes | None:
        if message is None:
            return None
        head, _, body = message.partition(b"\r\n\r\n")
        return unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", head) else body

    return messages.map(payload)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, digest, payload) per page of the archives below ``path``.

    ``digest`` is the SHA-1 of the whole payload as the record states it, in hexadecimal digits. The payload is null for revisits, and for segmented records whose segments are not all there with the stated total length.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, _PARSED)
    columns = ["page_id", "url", "record_type", "refers_to", "digest"]
    whole = records.where("number = 0").select(*columns, F.when(F.col("record_type") != "revisit", F.col("block")).alias("message"))
    # A group is one record, so it is no larger than the page that it restores.
    parts = F.sort_array(F.collect_list(F.struct("number", "block")))
    origin = [F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in columns]
    joined = (records.where("number > 0").groupBy("origin").agg(*origin, F.max("total").alias("total"), parts.alias("parts"))
              .withColumn("message", F.aggregate("parts", F.lit(b""), lambda all, part: F.concat(all, part["block"]))))
    complete = (F.octet_length("message") == F.col("total")) & (F.element_at("parts", -1)["number"] == F.size("parts"))
    segmented = joined.select(*columns, F.when(complete, F.col("message")).alias("message"))
    return whole.unionByName(segmented).select(*columns, http_payload("message").alias("payload"))


def payload_report(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) per record that ``read_archive`` found.

    Revisits get the figures of the response with the digest that they state, whatever page_ids repeat.
    """
    found = cut_lineage(records.select(
        "page_id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest")), "payloads")
    responses, revisits = (found.where(F.col("record_type") == kind) for kind in ("response", "revisit"))
    kept = (responses.where(F.col("payload_bytes") >= REVISIT).groupBy(F.col("payload_digest").alias("digest"))
            .agg(F.max("payload_bytes").alias("payload_bytes"), F.max("payload_digest").alias("payload_digest")))
    revisits = revisits.drop("payload_bytes", "payload_digest").join(kept, "digest", "left")
    return responses.unionByName(revisits).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archive_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write all ``pages`` as web archives, read these back, and report each page's payload and record."""
    path = scratch_table_path(spark, "warc")
    write_archive(spark.read.parquet(table_path(base, "pages")), path)
    return payload_report(read_archive(spark, path))
