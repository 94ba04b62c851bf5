"""Write web pages as WARC archives and assemble captures from archives.

A page becomes three records: the request, the response, and metadata that
carries its page id.  Request and metadata name the response they belong to
(``WARC-Concurrent-To``).  A payload that an earlier page has already is written
as a revisit record without content.  Reading joins the records of a capture
through these identifiers and returns one nested row per capture.

WARC separates records by two line ends, which is the line separator here, so
Spark's own text writer makes the archives on any file system it can reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.llm.rows import ROW_KEY, text_or_empty, with_row_key

END = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, uri string, date string, "
          "payload_digest string, payload_bytes long, page_id long, payload string")


def base32_sha1(text: Column) -> Column:
    """SHA-1 in upper-case base32: 20 bits, five hexadecimal digits, are four letters."""
    digest = F.sha1(text)
    digits = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record_id(page: Column, row: Column, kind: str) -> Column:
    digest = F.md5(F.concat_ws("/", F.coalesce(page.cast("string"), F.lit("")), row.cast("string"), F.lit(kind)))
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: dict[str, str | Column], block: Column) -> Column:
    """A record without the two line ends that follow it; NULL headers are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value))
             for name, value in headers.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines, size), F.lit(END + END), block)


def _request(address: Column) -> Column:
    """The request for an address; without a host in it, for ``/``."""
    known = F.coalesce(address, F.lit(""))
    host = F.regexp_extract(known, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*)", 1)
    target = F.regexp_replace(F.regexp_extract(known, r"^[^:/?#]+://[^/?#]*([^#]*)", 1), r"\s", "%20")
    return F.concat(F.lit("GET "), F.when(target.startswith("/"), "").otherwise("/"), target, F.lit(" HTTP/1.1" + END),
                    F.when(host != "", F.concat(F.lit("Host: "), host, F.lit(END))).otherwise(""), F.lit(END))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, pages_per_file: int = 10_000,
                   date: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) as gzip-compressed WARC files.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest id (then the first row) is a response, the others revisit it.  A
    NULL html is an empty payload, a NULL url has no target address, and pages
    without an id come last.  Line ends in an address are dropped.
    """
    rows = with_row_key(pages.select("page_id", "url", "html")).withColumn("html", text_or_empty("html"))
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id", ROW_KEY)
    repeated = (rows.filter(F.octet_length("html") >= min_revisit_bytes).groupBy(F.sha1("html").alias("sha1"))
                .agg(F.count(F.lit(1)).alias("pages"), F.min(order).alias("first"))
                .filter("pages > 1").drop("pages"))
    rows = rows.withColumn("sha1", F.sha1("html")).join(repeated, "sha1", "left")
    revisit = F.coalesce(F.col("first")[ROW_KEY] != F.col(ROW_KEY), F.lit(False))
    own, page = F.col(ROW_KEY), F.col("page_id")
    response_id = _record_id(page, own, "response")
    address = F.regexp_replace("url", r"[\r\n]+", "")
    common = {"WARC-Target-URI": address, "WARC-Date": date}
    answer = F.concat(F.lit(END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                      F.octet_length("html").cast("string"), F.lit(END + END))
    about = {"WARC-Concurrent-To": response_id, **common}
    records = [
        _record({"WARC-Type": "request", "WARC-Record-ID": _record_id(page, own, "request"), **about,
                 "Content-Type": "application/http; msgtype=request"}, _request(address)),
        _record({"WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": response_id, **common,
                 "WARC-Refers-To": F.when(revisit, _record_id(F.col("first.page_id"), F.col("first")[ROW_KEY], "response")),
                 "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("html"))),
                 "Content-Type": "application/http; msgtype=response"},
                F.concat(answer, F.when(revisit, "").otherwise(F.col("html")))),
        _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id(page, own, "metadata"), **about,
                 "Content-Type": "application/warc-fields"},
                F.concat(F.lit("page-id: "), F.coalesce(page.cast("string"), F.lit("")), F.lit(END))),
    ]
    (rows.select(F.concat_ws(END + END, *records).alias("value")).write.option("lineSep", END + END)
     .option("compression", "gzip").option("maxRecordsPerFile", pages_per_file).text(path))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if line)
    return {name.strip().lower().decode(): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_records(stream: io.BufferedIOBase, with_payload: bool = True) -> Iterator[tuple]:
    """The records of one archive, as rows of ``RECORD``; fails on a record that is cut short."""
    while first := stream.readline():
        if first in (b"\r\n", b"\n"):
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {first[:80]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        head = _fields(b"".join(lines))
        block = stream.read(int(head["content-length"]))
        if len(block) != int(head["content-length"]):
            raise ValueError(f"record {head.get('warc-record-id')} is cut short")
        kind, digest, size, page, payload = head.get("warc-type"), head.get("warc-payload-digest"), None, None, None
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(_fields(http.partition(b"\r\n")[2]).get("content-length", len(payload)))
            found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            digest = digest.removeprefix("sha1:") if digest else found
            if kind == "response" and (found, len(payload)) != (digest, size):
                raise ValueError(f"record {head.get('warc-record-id')} does not match its digest")
        elif kind == "metadata":
            number = _fields(block).get("page-id")
            page = int(number) if number else None
        yield (kind, head.get("warc-record-id"), head.get("warc-concurrent-to"), head.get("warc-refers-to"),
               head.get("warc-target-uri"), head.get("warc-date"), digest, size, page,
               payload.decode("utf-8", "replace") if with_payload and kind == "response" else None)


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the gzip-compressed archives under ``path``."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                records, rows, size = parse_records(gzip.open(io.BytesIO(content)), with_payload), [], 0
                for row in records:
                    rows.append(row)
                    size += len(row[-1] or "")
                    if len(rows) >= 20_000 or size > 16 << 20:
                        yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64", "page_id": "Int64"})
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64", "page_id": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its request and metadata nested (NULL if absent).

    Columns: ``page_id, response, request, metadata`` and ``original_page_id``,
    the page of the response that a revisit refers to.
    """
    answers = records.filter(F.col("record_type").isin("response", "revisit"))
    whole = F.struct(*(name for name in records.columns if name not in ("page_id", "concurrent_to")))
    request = (records.filter("record_type = 'request'")
               .select(F.col("concurrent_to").alias("record_id"), F.struct("record_id", "uri", "date").alias("request")))
    metadata = (records.filter("record_type = 'metadata'")
                .select(F.col("concurrent_to").alias("record_id"), F.struct("record_id", "date", "page_id").alias("metadata")))
    captures = (answers.select("record_id", whole.alias("response"))
                .join(request, "record_id", "left").join(metadata, "record_id", "left"))
    originals = metadata.select(F.col("record_id").alias("original_id"), F.col("metadata.page_id").alias("original_page_id"))
    return (captures.join(originals, F.col("response.refers_to") == F.col("original_id"), "left")
            .select(F.col("metadata.page_id").alias("page_id"), "response", "request", "metadata", "original_page_id"))
