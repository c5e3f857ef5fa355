"""Deduplicated web archives: one response record per distinct payload, revisits for the rest.

Headers are grouped by payload digest to find the record that keeps each payload; every other
page with that payload is written as a revisit that names it.  A WARC record ends with two line
breaks, so Spark's text writer with that separator writes the archives: its commit protocol
covers lost executors, and any storage Spark can write to will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, record_type string, payload_digest string, "
                 "refers_to long, payload string, payload_bytes long")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0,
                   date: str = "2025-01-01T00:00:00Z", key: str = "page_id", url: str = "url",
                   payload: str = "html", records_per_file: int = 5000) -> None:
    """Write one WARC record per row of ``pages`` as gzip files in the new folder ``path``.

    Of the records with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest ``key`` is the response and the others revisit it; smaller payloads are all
    responses.  A NULL payload counts as empty, a NULL url is written as an empty one.  Rows
    that repeat the responding key are responses too; a NULL key responds only where no other
    row has its payload.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"),
                        body.alias("body"), F.sha1(body).alias("digest"))
    keepers = rows.where(F.length("body") >= least_bytes).groupBy("digest") \
        .agg(F.max("id").alias("keeper"))
    plan = rows.join(keepers, "digest", "left")
    revisit = F.col("keeper").isNotNull() & ~F.col("id").eqNullSafe(F.col("keeper"))

    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{END}"
    block = F.concat(F.lit(http), F.when(revisit, F.lit("")).otherwise(F.col("body").cast("string")))
    # Header values must not hold line breaks or other control characters.
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")

    def name(page) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), _base32("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("keeper")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    plan.select(F.concat(headers, F.lit(END), block)).write.option("lineSep", END) \
        .option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def _base32(hex_digest: str) -> F.Column:
    """A SHA-1 in base 32: its 160 bits in 32 groups of five."""
    digits = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    groups = []
    for i in range(4):  # ten hexadecimal digits are eight groups
        part = F.conv(F.substring(hex_digest, 10 * i + 1, 10), 16, 10).cast("long")
        groups += [F.substring(digits, F.shiftright(part, shift).bitwiseAND(F.lit(31)).cast("int") + 1,
                               F.lit(1)) for shift in range(35, -1, -5)]
    return F.concat(*groups)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive, in order; digests of responses are taken from the payload."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        lines = data[at:head_end].decode().split("\r\n")[1:]
        head = dict(line.split(": ", 1) for line in lines)
        start = head_end + 4
        end = start + int(head["Content-Length"])
        record = {"page_id": _page(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"],
                  "record_type": head["WARC-Type"], "refers_to": None,
                  "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
                  "payload": None, "payload_bytes": None}
        if record["record_type"] == "revisit":
            record["refers_to"] = _page(head["WARC-Refers-To"])
        else:
            payload = data[data.index(b"\r\n\r\n", start) + 4:end]
            record |= {"payload": payload.decode(), "payload_bytes": len(payload),
                       "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}
        yield record
        at = end + 4


def _page(name: str) -> int | None:
    number = name[len("<urn:page:"):-1]
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``path``: ``page_id, url, record_type, payload_digest,
    refers_to, payload, payload_bytes``.

    Revisits get the size of the payload they refer to; their ``payload`` is NULL, as it is for
    all records when ``payloads`` is False.
    """
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        schema = pa.schema(list(zip(names, types)))
        for batch in batches:
            for content in batch.column(0):
                rows = list(parse_records(gzip.decompress(content.as_py())))
                if not payloads:
                    rows = [r | {"payload": None} for r in rows]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    records = files.select("content").mapInArrow(parse, RECORD_SCHEMA)
    sizes = records.where(F.col("record_type") == "response").groupBy(
        F.col("payload_digest").alias("_digest")).agg(F.max("payload_bytes").alias("_bytes"))
    return records.join(sizes, F.col("payload_digest") == F.col("_digest"), "left").select(
        *names[:-1], F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"))
