"""Write pages as WARC archives and assemble captures from archive records.

Each page gives three records: the request, the response (or a revisit, if another page
has the same payload) and a metadata record; request and metadata name the capture they
belong to in WARC-Concurrent-To. Reading joins them again into one nested row per
capture. Spark's text writer puts the two line breaks that end a WARC record after each
row, so its files are plain archives, committed by Spark on any file system it knows.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import written

_BREAK = "\r\n"
#: Records of one file; a file is read back whole, so this bounds a reader's memory.
RECORDS_PER_FILE = 6000
#: Revisited payloads that are sent to every executor; above it they are shuffled.
_FEW_REVISITS = 500_000
#: Payload bytes a reader gathers before it hands rows on.
_BATCH = 4 << 20


def sha1_base32(data: Column) -> Column:
    """Upper-case base32 SHA-1: five hex digits at a time become four base32 digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind, record_id, more: list, content_type, block) -> Column:
    head = [F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id), *more,
            F.concat(F.lit("Content-Type: "), content_type),
            F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(_BREAK, F.lit("WARC/1.1"), *head), F.lit(_BREAK * 2), block)


def write_warc(pages: DataFrame, path: str, least_revisit: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one capture per page to gzip-compressed archives under ``path``.

    ``pages`` needs page_id (long), url and html; other columns are ignored. A null html
    is an empty payload; a null url is left out. Of the pages with equal payloads of at
    least ``least_revisit`` bytes, the one with the largest page_id keeps it and the
    others become revisits of it. Wholly equal rows are one capture.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20]+", "%20").alias("url"), body.alias("html"))
    prints = written(rows.select("page_id", F.sha1("html").alias("sha"), F.octet_length("html").alias("bytes"))
                     .where(F.col("bytes") >= least_revisit), "payload-prints")
    newest = prints.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = written(prints.join(newest, "sha").where("page_id < refers_to").select("page_id", "sha", "refers_to")
                    .distinct(), "revisits")
    if again.count() <= _FEW_REVISITS:
        again = F.broadcast(again)
    rows = (rows.withColumn("sha", F.sha1("html")).join(again, ["page_id", "sha"], "left")
            .withColumn("digest", sha1_base32(F.col("html"))))

    def name(page_id, sha, part: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(":"),
                        sha, F.lit(f":{part}>"))

    own = name(F.col("page_id"), F.col("sha"), "response")
    common = [F.concat(F.lit("WARC-Target-URI: "), F.col("url")), F.lit(f"WARC-Date: {date}")]
    to = F.concat(F.lit("WARC-Concurrent-To: "), own)
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    revisit = F.col("refers_to").isNotNull()
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), own,
        [*common, F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
         F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to"), F.col("sha"), "response"))),
         F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")],
        F.lit("application/http; msgtype=response"),
        F.concat(F.lit(http), F.when(revisit, "").otherwise(F.col("html"))))
    request = _record(F.lit("request"), name(F.col("page_id"), F.col("sha"), "request"), [*common, to],
                      F.lit("application/http; msgtype=request"),
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record(F.lit("metadata"), name(F.col("page_id"), F.col("sha"), "metadata"), [*common, to],
                       F.lit("application/warc-fields"),
                       F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(_BREAK)),
                                  F.lit("")))
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", _BREAK * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_warc(stream) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """(header fields by lower-case name, block) of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields: dict[str, list[str]] = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(key.strip().lower(), []).append(value.strip())
        size = int(fields["content-length"][0])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the archive ends inside a record")
        yield fields, block


_RECORD = ("record_id string, record_type string, target_uri string, concurrent_to array<string>, refers_to string, "
           "payload_digest string, payload binary")


def _archive_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in _RECORD.split(", ")]

    def rows_of(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for content in batch.column("content"):
            data = content.as_buffer()
            raw = io.BytesIO(data)
            stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if data[:2] == b"\x1f\x8b" else raw
            rows, size = [], 0
            for fields, block in parse_warc(stream):
                first = {k: v[0] for k, v in fields.items()}
                if first.get("content-type", "").startswith("application/http"):
                    block = block.partition(b"\r\n\r\n")[2]
                rows.append((first.get("warc-record-id"), first.get("warc-type"), first.get("warc-target-uri"),
                             fields.get("warc-concurrent-to", []), first.get("warc-refers-to"),
                             first.get("warc-payload-digest"), block))
                size += len(block)
                if size > _BATCH:
                    yield rows_of(rows)
                    rows, size = [], 0
            if rows:
                yield rows_of(rows)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, plain or gzip-compressed.

    The payload of an HTTP message is its body. Damaged archives raise an error.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(_archive_rows, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture, joined through the concurrent-to identifiers.

    A capture is a response, revisit or resource record. Others belong to it if either
    side names the other. Returns the capture's record columns, ``requests`` and
    ``metadata`` (arrays of record_id and payload, empty if there is none). Records that
    no capture claims are left out.
    """
    main = F.col("record_type").isin("response", "revisit", "resource")
    own, others = records.where(main), records.where(~main)
    links = (others.select("record_id", F.explode("concurrent_to").alias("capture"))
             .unionByName(own.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture")))
             .distinct())
    part = F.struct("record_id", "payload")
    parts = (others.join(links, "record_id").dropDuplicates(["record_id", "capture"]).groupBy("capture").agg(
        F.collect_list(F.when(F.col("record_type") == "request", part)).alias("requests"),
        F.collect_list(F.when(F.col("record_type") == "metadata", part)).alias("metadata")))
    none = F.array().cast("array<struct<record_id:string,payload:binary>>")
    return (own.join(parts, own["record_id"] == parts["capture"], "left").drop("capture")
            .withColumn("requests", F.coalesce("requests", none)).withColumn("metadata", F.coalesce("metadata", none)))
