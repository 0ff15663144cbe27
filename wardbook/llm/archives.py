"""Web archives (WARC): written from pages, and read back even where files are damaged.

The reader checks every record: its version line and headers, its length, its
end mark and the digest of its payload. After a failed check it searches for
the next version line or gzip member that holds a sound record, goes on from
there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.tables import stored
from wardbook.session import work_dir
from wardbook.sources.tables import read_table

# Payloads shorter than this are stored each time; a revisit record would save nothing.
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 8_000
RECORD_ID = "urn:page:"

RECORDS = ("path string, offset long, length long, type string, page_id long, uri string, payload_bytes long, "
           "payload_digest string, refers_to long, payload binary, problem string")
_FIELDS = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("type", pa.string()),
    ("page_id", pa.int64()), ("uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("refers_to", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])


class Damaged(ValueError):
    """A record that fails a check."""


def first_copies(pages: DataFrame) -> DataFrame:
    """Rows (page_id, refers_to) of the pages whose payload an earlier page_id has too."""
    seen = pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", F.sha2("html", 256).alias("digest"))
    seen = stored(seen, "payload_digests")
    shared = seen.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(seen.join(shared, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct(),
                  "revisits")


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for each page (page_id, url, html) as uncompressed WARC files under path.

    The payload is the html in UTF-8, a null one empty. Of pages with equal
    payloads the one with the smallest page_id holds it, and the others are
    revisits of it. White space and control characters in a url are escaped.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = pages.join(first_copies(pages), "page_id", "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))

    def header(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        header("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2("html", 256))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _headers(data: bytes, start: int, end: int) -> dict[str, str]:
    lines = data[start:end].decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number.isdigit() or number[:1] == "-" and number[1:].isdigit() else None


def read_record(data: bytes, at: int) -> tuple[dict, int]:
    """The plain record that starts at a version line, and where the next one should start."""
    if data[at : at + 7] != b"WARC/1.":
        raise Damaged("no version line")
    first, end = data.find(b"\r\n", at), data.find(b"\r\n\r\n", at)
    if end < 0:
        raise Damaged("headers don't end")
    head = _headers(data, first + 2, end)
    if not head.get("content-length", "").isdigit():
        raise Damaged("no length")
    start, stop = end + 4, end + 4 + int(head["content-length"])
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise Damaged("no end mark after the block")
    size, payload = stop - start, start
    if head.get("content-type", "").startswith("application/http"):
        split = data.find(b"\r\n\r\n", start, stop)
        if split < 0:
            raise Damaged("HTTP headers don't end")
        payload = split + 4
        told = _headers(data, start, split).get("content-length", "")
        size = int(told) if told.isdigit() else stop - payload
    body = data[payload:stop]
    digest = head.get("warc-payload-digest", "").removeprefix("sha256:")
    if head.get("warc-type") != "revisit":
        found, size = hashlib.sha256(body).hexdigest(), len(body)
        if len(digest) == 64 and digest != found:
            raise Damaged("payload differs from its digest")
        digest = found
    return {"type": head.get("warc-type"), "page_id": _page(head.get("warc-record-id")),
            "uri": head.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest or None,
            "refers_to": _page(head.get("warc-refers-to")), "payload": body}, stop + 4


def _read_at(data: bytes, at: int) -> tuple[list[dict], int]:
    if data[at : at + 2] != b"\x1f\x8b":
        record, stop = read_record(data, at)
        return [record], stop
    member = zlib.decompressobj(31)
    try:
        plain = member.decompress(memoryview(data)[at:])
    except zlib.error as error:
        raise Damaged("gzip member fails its checks") from error
    if not member.eof:
        raise Damaged("gzip member is cut off")
    records, inner = [], 0
    while inner < len(plain):
        record, inner = read_record(plain, inner)
        records.append(record)
    return records, len(data) - len(member.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of a file, in order, and a row of type `gap` for each run of bytes between them."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            records, stop = _read_at(data, at)
        except Damaged as error:
            if gap is None:
                gap, problem = at, str(error)
            starts = [i for i in (data.find(b"WARC/1.", at + 1), data.find(b"\x1f\x8b\x08", at + 1)) if i > 0]
            at = min(starts, default=len(data))
            continue
        if gap is not None:
            yield {"type": "gap", "offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for record in records:
            yield record | {"offset": at, "length": stop - at}
        at = stop
    if gap is not None:
        yield {"type": "gap", "offset": gap, "length": at - gap, "problem": problem}


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records and gaps of the WARC files (plain or with gzip members) under path.

    A gap has type `gap`, its byte offset and length, and the problem that
    began it. An empty file has no rows. Without payloads, that column is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = []
                for row in salvage(data.as_py()):
                    rows.append(row | {"path": name.as_py()} | ({} if payloads else {"payload": None}))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, _FIELDS)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _FIELDS)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archive back, and return what it holds of each page."""
    path = work_dir(spark, "archive")
    write_archive(read_table(spark, root, "pages"), path)
    found = read_archive(spark, path, payloads=False).where("type <> 'gap'")
    return found.select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
