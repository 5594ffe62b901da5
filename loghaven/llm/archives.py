"""Web archives (WARC) and their capture index.

Pages are written as WARC records by Spark's text writer, whose line separator is the blank lines
that end a record; so archives go wherever Spark writes and a lost task leaves no half file.
A page whose payload another record already holds becomes a revisit of that record.

The index is built from the archives. Reading one gives a run of captures, sorted by URL key and
time. Runs are dealt by ranges of that order, and each range merges its parts of all runs with
a loser tree: the histories of all URLs, in order across the ranges.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaven.operators.graph import checkpoint
from loghaven.operators.joins import splittable_join

_END = "\r\n\r\n"
#: Bytes up to which an archive file may grow, beyond which it holds one record; a file is read as one piece.
ARCHIVE_BYTES = 64 << 20
#: Payload sizes that part the pages into classes. The pages of a class share files of as many records as surely fit.
CLASSES = (16 << 10, 512 << 10, 16 << 20)
#: Index entries that one task merges, and those that it returns at a time.
MERGED, BATCH = 200_000, 4096
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX = ("url_key string, captured_at string, page_id bigint, record_type string, refers_to bigint, "
         "payload_bytes bigint, payload_digest string, archive string, offset bigint")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of a string: five hex digits at a time are four base32 ones."""
    digest = F.sha1(data)
    return F.translate(F.concat(*(F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5))),
                       "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def url_key(url: str) -> str:
    """Sort key of a URL: host names from the top domain down, then path and query, without the
    scheme, a leading ``www`` or the fragment. Something that is no URL sorts under itself."""
    try:
        parts = urlsplit(url.strip())
        host = re.sub(r"^www\d*\.", "", (parts.hostname or "").lower())
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url
    if not host:
        return url
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def write_archives(pages: DataFrame, path: str, captured_at: Column, least: int = 0) -> None:
    """Write one WARC record for each row of ``pages`` (``page_id, url, html``) under ``path``.

    The payload is the html in UTF-8 (null: empty). Of records with equal payloads of at least ``least``
    bytes the one with the largest ``page_id`` is a response and the others revisit it; rows that
    share that id are all responses. Control characters in a URL are dropped. Small, large and very large pages
    are written to files of their own, so that no file outgrows ``ARCHIVE_BYTES`` but one that holds a single page.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.regexp_replace(F.col("url").cast("string"), r"[\x00-\x1F]", "").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
                        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time")).withColumns(
        {"length": F.octet_length("html"), "same": F.sha2("html", 256)})
    size = F.size(F.filter(F.lit(list(CLASSES)), lambda c: F.col("length") > c))
    found = [r[0] for r in rows.select(size.alias("class")).distinct().collect()]
    holders = checkpoint(rows.where(F.col("length") >= least).groupBy("same").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1"), "payloads")
    revisit = F.coalesce(F.col("page_id") != F.col("holder"), F.col("page_id").isNull() & F.col("holder").isNotNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("length").cast("string"), F.lit(_END))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    records = rows.withColumn("class", size).join(holders, "same", "left").withColumns({"revisit": revisit, "http": http}).select("class", F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"), F.lit("\r\n"),
        line("WARC-Record-ID", urn("page_id")), line("WARC-Date", F.col("time")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        F.when(F.col("revisit"), F.concat(line("WARC-Refers-To", urn("holder")), F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        (F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("length"))).cast("string"), F.lit(_END),
        F.col("http"), F.when(F.col("revisit"), "").otherwise(F.col("html"))).alias("value"))
    for number in found or [0]:
        most = ARCHIVE_BYTES // CLASSES[number] if number < len(CLASSES) else 1
        (records.where(F.col("class") == number).select("value")
         .write.mode("append").option("lineSep", _END).option("maxRecordsPerFile", most).text(path))


def read_records(data) -> Iterator[tuple[int, dict[str, str], dict[str, str], memoryview]]:
    """``(offset, WARC headers, HTTP headers, payload)`` of each record in an archive's bytes."""
    data, at = memoryview(data), 0
    raw = bytes(data)

    def fields(text: bytes) -> dict[str, str]:
        return dict(x.split(": ", 1) for x in text.decode("utf-8").split("\r\n")[1:])

    while at < len(data):
        head = raw.index(b"\r\n\r\n", at)
        warc = fields(raw[at:head])
        end = head + 4 + int(warc["Content-Length"])
        body = raw.index(b"\r\n\r\n", head + 4, end)
        yield at, warc, fields(raw[head + 4:body]), data[body + 4:end]
        if raw[end:end + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} does not end where it says")
        at = end + 4


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archives under ``path``; those of an archive are a sorted run. The
    payload of every response is checked against its digest."""

    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("archive", pa.string()), ("offset", pa.int64())])
        for batch in batches:
            for name, data in zip(batch.column("path"), batch.column("content"), strict=True):
                run = []
                for offset, warc, http, payload in read_records(data.as_buffer()):
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    if warc["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{name}: the payload at byte {offset} is not what was written")
                    run.append((url_key(warc.get("WARC-Target-URI", "")), warc.get("WARC-Date", ""), number(warc["WARC-Record-ID"]), warc["WARC-Type"],
                                number(warc.get("WARC-Refers-To")), int(http["Content-Length"]), digest, name.as_py(), offset))
                run.sort(key=_order)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*run, strict=True), schema, strict=True)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(indexed, INDEX)


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def merge_runs(runs: list[list], key=_order) -> Iterator:
    """Merge sorted lists with a loser tree: each inner node keeps the run that lost there, so the
    next row takes one comparison per level."""
    k = len(runs)
    heads = [key(r[0]) if r else None for r in runs]  # None: the run is used up
    at, losers = [0] * k, [-1] * k

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)

    def play(run: int) -> int:
        """Carry a run from its leaf to the root; at a node without a player it waits there."""
        node = (run + k) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if beats(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, play(run))
    while k and heads[winner] is not None:
        run = runs[winner]
        yield run[at[winner]]
        at[winner] += 1
        heads[winner] = key(run[at[winner]]) if at[winner] < len(run) else None
        winner = play(winner)


def capture_history(runs: DataFrame) -> DataFrame:
    """All index entries in the order of URL key, time and page, from sorted runs. There are as many ranges as
    it takes for each to hold about ``MERGED`` entries, since a task holds those of its range."""
    runs = checkpoint(runs, "runs")
    ranges = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(runs.count() / MERGED))
    schema = runs.schema

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list] = []
        form = None
        for batch in batches:
            form = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # A row out of order begins the part of another run.
                if not parts or _order(row) < _order(parts[-1][-1]):
                    parts.append([])
                parts[-1].append(row)
        rows = []
        for row in merge_runs(parts):
            rows.append(row)
            if len(rows) == BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), form, strict=True)], schema=form)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), form, strict=True)], schema=form)

    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(merged, schema)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, html`` of every record, revisits with the payload of the record they refer to."""

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                rows = [(w["WARC-Record-ID"], w.get("WARC-Refers-To"), bytes(p).decode("utf-8"), w["WARC-Payload-Digest"])
                        for _, w, _, p in read_records(data.as_buffer())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows, strict=True)], names=["id", "refers", "html", "digest"])

    rows = checkpoint(spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        pages, "id string, refers string, html string, digest string"), "records")
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '[0-9-]+', 0) as bigint)")
    held = rows.where("refers is null").select(F.col("id").alias("refers"), "digest", F.col("html").alias("held")).dropDuplicates(["refers", "digest"])
    return (splittable_join(rows, held, ["refers", "digest"], "left")
            .select(number("id").alias("page_id"), F.when(F.col("refers").isNull(), F.col("html")).otherwise(F.col("held")).alias("html")))
