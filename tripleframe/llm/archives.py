"""Web archives (WARC) that hold every payload once.

1. Headers alone, without payloads, are shuffled by payload digest to find the
   original of each group of equal payloads.
2. The original is written as a ``response`` record, every other page as a
   ``revisit`` record that refers to it, with fresh headers.
3. When archives are read, revisits are joined to their originals again.

Archives are written and read by Spark's own text source: a record ends in two empty
lines' worth of line breaks, which serve as the line separator. So they can lie in any
file system that Spark reaches. Their files are compressed whole, hence each is read
by one task, front to back, and the length in a record's header says where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.session import job_dir, materialize

VERSION = "WARC/1.1"
BREAK = "\r\n"
GAP = BREAK * 2
PAGE_ID = "Page-ID"  # our own header field
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a string or binary column in base 32, as archives write it."""
    digits = F.sha1(payload)
    # Five hexadecimal digits make four letters.
    group = F.transform(F.sequence(F.lit(1), F.lit(36), F.lit(5)), lambda at: F.conv(F.substring(digits, at, F.lit(5)), 16, 10).cast("int"))
    letters = F.transform(group, lambda n: F.concat(*(F.substring(F.lit(BASE32), F.shiftright(n, s).bitwiseAND(31) + 1, F.lit(1))
                                                      for s in (15, 10, 5, 0))))
    return F.when(payload.isNotNull(), F.array_join(letters, ""))


def _record_id(page_id: Column, url: Column, digest: Column) -> Column:
    code = F.md5(F.concat_ws(" ", F.coalesce(page_id.cast("string"), F.lit("-")), digest, url))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or null without a value. White space and control characters would end a value early."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x20\x7F]", "%20"))


def find_originals(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``record_id`` and ``original`` (``page_id``, ``url``, ``record_id``) of each page that repeats a payload.

    The page with the smallest ``page_id`` is the original, of equal ones that with the
    smallest URL. Payloads of fewer than ``min_bytes`` bytes have no original.
    """
    long_enough = headers.where(F.col("payload_bytes") >= min_bytes).select("digest", "page_id", "url", "record_id")
    rank = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url", "record_id")
    originals = long_enough.groupBy("digest").agg(F.min(rank).alias("original"), F.count("*").alias("n")).where("n > 1")
    return (long_enough.distinct().join(originals, "digest").where(F.col("record_id") != F.col("original.record_id"))
            .select("record_id", "original"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the new folder ``path``.

    A null ``html`` is an empty payload. A null ``page_id`` or ``url`` is left out of the
    header. Rows that repeat a page exactly have one record id; if that page is the
    original, they are all responses.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html"))).withColumn("record_id", _record_id(F.col("page_id"), F.col("url"), F.col("digest")))
    headers = rows.select("record_id", "page_id", "url", "digest", F.octet_length("html").alias("payload_bytes"))
    marked = rows.join(find_originals(headers, min_bytes), "record_id", "left")
    again = F.col("original").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.octet_length("html"), F.lit(GAP))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat_ws(
        BREAK, F.lit(VERSION), _field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.col("record_id")), _field("WARC-Date", now), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), _field(PAGE_ID, F.col("page_id").cast("string")),
        F.when(again, F.concat_ws(BREAK, _field("WARC-Profile", F.lit(SAME_PAYLOAD)), _field("WARC-Refers-To", F.col("original.record_id")),
                                  _field("WARC-Refers-To-Target-URI", F.col("original.url")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        _field("Content-Length", F.octet_length(block).cast("string")))
    (marked.select(F.concat(head, F.lit(GAP), block).alias("value"))
     .write.option("lineSep", GAP).option("compression", "gzip").text(path))


def _records(data: bytearray) -> Iterator[tuple[dict[str, str], bytes]]:
    """Cut the complete records off the front of ``data``."""
    at = 0
    while (end := data.find(GAP.encode(), at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").strip().split(BREAK)
        fields = {name.strip(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start = end + len(GAP)
        length = int(fields.get("Content-Length", 0))
        if len(data) < start + length + len(GAP):
            break
        yield fields, bytes(data[start:start + length])
        at = start + length + len(GAP)
    del data[:at]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: its ``headers`` as a map, and its ``payload``, without HTTP headers.

    Files must be compressed (``.gz``, whole or per record), as Spark would split others.
    A record cut off at the end of a file is left out.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, held = None, bytearray()
        for batch in batches:
            found = []
            for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != file:
                    file = name
                    held.clear()
                held += line + GAP.encode()
                for fields, block in _records(held):
                    if "application/http" in fields.get("Content-Type", ""):
                        block = block.partition(GAP.encode())[2]
                    found.append((list(fields.items()), block))
            headers, payloads = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(headers, pa.map_(pa.string(), pa.string())), pa.array(payloads, pa.binary())],
                                             ["headers", "payload"])

    lines = spark.read.option("lineSep", GAP).text(path)
    return (lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))
            .mapInArrow(parse, "headers map<string,string>, payload binary"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the payload's size and the page of the response that it refers to.

    ``records`` has ``record_id``, ``page_id``, ``record_type``, ``payload_digest``,
    ``payload_bytes`` and ``refers_to_record``. A revisit whose response is missing has a
    null size and page.
    """
    found = (records.where("record_type = 'response'").groupBy("payload_digest", F.col("record_id").alias("refers_to_record"))
             .agg(F.min("page_id").alias("refers_to"), F.max("payload_bytes").alias("original_bytes")))
    return (records.join(found, ["payload_digest", "refers_to_record"], "left")
            .select("page_id", F.when(F.col("record_type") == "revisit", F.col("original_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                    "payload_digest", "record_type", "refers_to"))


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives, read these back and resolve their revisits.

    ``payload_bytes`` and ``payload_digest`` are computed from the payloads read.
    """
    spark = pages.sparkSession
    path = job_dir(spark, "archives")
    write_archives(pages, path, min_bytes)
    record_type = F.col("headers")["WARC-Type"]
    records = read_archives(spark, path).select(
        F.col("headers")["WARC-Record-ID"].alias("record_id"), F.col("headers")[PAGE_ID].cast("long").alias("page_id"),
        record_type.alias("record_type"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(record_type == "revisit", F.substring(F.col("headers")["WARC-Payload-Digest"], 6, 32))
        .otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.col("headers")["WARC-Refers-To"].alias("refers_to_record"))
    return resolve_revisits(materialize(records, job_dir(spark, "archive-headers")))


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record type, payload size and digest of every page after a round trip through archives."""
    return archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
