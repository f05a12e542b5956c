"""Web archives: writing captures as WARC records, and reading archives back.

Long payloads are written as segments: the first record and its continuations share an origin,
carry a segment number, and the last one states the total length. Response bodies use chunked
transfer framing, as servers send them. Reading splits archives into records, groups segments by
origin, orders them by number, verifies the total length and takes the framing off.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import workspace

CRLF = "\r\n"
SEGMENT_BYTES = 1 << 20
RECORDS_PER_FILE = 5_000
BATCH_BYTES = 8 << 20


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32 (upper case, 32 characters), as archives write it."""
    sha = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(captures: DataFrame) -> DataFrame:
    """Add payload_bytes, payload_digest and refers_to to (page_id, url, payload).

    Of captures with equal payloads the one with the largest page_id is the response; refers_to
    is NULL there and names it on all others. Captures without page_id refer to one that has it.
    """
    with_digest = captures.withColumn("payload_bytes", F.length("payload").cast("long")).withColumn(
        "payload_digest", payload_digest(F.col("payload")))
    # Only payloads that repeat are looked up. Their list is written first, so that Spark knows its
    # true size: it sends a short list to the payloads, and shuffles payloads only for a long one.
    repeated = workspace.stage(
        with_digest.groupBy("payload_digest").agg(F.count(F.lit(1)).alias("_copies"), F.max("page_id").alias("_latest"))
        .where((F.col("_copies") > 1) & F.col("_latest").isNotNull()).select("payload_digest", "_latest"))
    first = F.col("_latest").isNull() | F.col("page_id").eqNullSafe(F.col("_latest"))
    return (with_digest.join(repeated, "payload_digest", "left")
            .withColumn("refers_to", F.when(~first, F.col("_latest"))).drop("_latest"))


def _head(*lines: tuple[str, Column | str]) -> Column:
    """Header lines that have a value, each ended by CRLF."""
    out = []
    for name, value in lines:
        value = F.lit(value) if isinstance(value, str) else value
        out.append(F.coalesce(F.concat(F.lit(name + ": "), value.cast("string"), F.lit(CRLF)), F.lit("")))
    return F.concat(*out)


def records(captures: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """One text per WARC record, without the blank lines that end it.

    Blocks are bytes held in a string column, which Spark neither checks nor changes.
    """
    marked = mark_revisits(captures).withColumn("_id", F.concat(
        F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.expr("uuid()")))
    size = F.col("payload_bytes")
    chunk = F.when(size > 0, F.concat(F.lower(F.hex(size)), F.lit(CRLF), F.col("payload").cast("string"), F.lit(CRLF)))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"))
    block = F.when(F.col("refers_to").isNull(), F.concat(
        http, F.lit(f"Transfer-Encoding: chunked{CRLF}{CRLF}"), F.coalesce(chunk, F.lit("")), F.lit(f"0{CRLF}{CRLF}"))
    ).otherwise(F.concat(http, _head(("Content-Length", size)), F.lit(CRLF))).cast("binary")
    whole = marked.withColumn("_block", block).withColumn("_total", F.length("_block"))
    count = F.greatest(F.ceil(F.col("_total") / segment_bytes), F.lit(1)).cast("int")
    cut = whole.withColumn("_segments", count).withColumn("_segment", F.explode(F.sequence(F.lit(1), F.col("_segments"))))
    part = F.substring("_block", (F.col("_segment") - 1) * segment_bytes + 1, F.lit(segment_bytes))
    first, several, last = F.col("_segment") == 1, F.col("_segments") > 1, F.col("_segment") == F.col("_segments")
    revisit = F.col("refers_to").isNotNull()
    head = F.concat(F.lit(f"WARC/1.1{CRLF}"), _head(
        ("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<"), "_id", F.when(first, "").otherwise(F.concat(F.lit(":"), "_segment")), F.lit(">"))),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "payload_digest"))),
        ("WARC-Refers-To", F.when(first, F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")))),
        ("WARC-Segment-Number", F.when(several, F.col("_segment"))),
        ("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<"), "_id", F.lit(">")))),
        ("WARC-Segment-Total-Length", F.when(several & last, F.col("_total"))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.length("_part"))), F.lit(CRLF))
    return cut.withColumn("_part", part).select(F.concat(head, F.col("_part").cast("string")).alias("value"))


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write (page_id, url, payload) as gzipped WARC files into a new folder.

    `payload` is binary; NULL counts as empty. Spark's own writer makes the files, so any storage
    that Spark writes to will do. An empty table gives a folder without records.
    """
    captures = captures.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    (records(captures).write.option("compression", "gzip").option("lineSep", CRLF + CRLF)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def split_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive, by their lengths."""
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8", "replace").split(CRLF)[1:]
        head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(head.get("content-length", 0))
        yield head, archive[end + 4:at]


def dechunk(body: bytes) -> bytes:
    """Take chunked transfer framing off; ValueError if it is cut short."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        if line + 2 + size > len(body):
            raise ValueError("a chunk is cut short")
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Every record of the archives in a batch, segments one by one."""
    for batch in batches:
        for content in batch.column("content"):
            raw = content.as_py()
            for head, block in split_records(gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw):
                own = head.get("warc-record-id", "").strip("<>")
                yield {
                    "origin": head.get("warc-segment-origin-id", own).strip("<>"),
                    "segment": int(head.get("warc-segment-number", 1)), "block": block,
                    "total": int(t) if (t := head.get("warc-segment-total-length")) else None,
                    "segmented": "warc-segment-number" in head, "record_type": head.get("warc-type"),
                    "url": head.get("warc-target-uri"), "refers_to": (head.get("warc-refers-to") or "").strip("<>") or None,
                    "digest": (head.get("warc-payload-digest") or "").removeprefix("sha1:") or None}


def _in_batches(rows: Iterator[dict], schema: pa.Schema, body: str) -> Iterator[pa.RecordBatch]:
    """Batches of at most 500 rows that end after a few megabytes of `body`."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[body] or b"")
        if len(held) == 500 or size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _in_batches(_pieces(batches), SEGMENTS, "block")


SEGMENTS = pa.schema([("origin", pa.string()), ("segment", pa.int32()), ("block", pa.binary()), ("total", pa.int64()),
                      ("segmented", pa.bool_()), ("record_type", pa.string()), ("url", pa.string()),
                      ("refers_to", pa.string()), ("digest", pa.string())])
SEGMENT_DDL = ("origin string, segment int, block binary, total long, segmented boolean, record_type string, url string, "
               "refers_to string, digest string")


def decode_response(block: bytes) -> tuple[bytes, int | None]:
    """Payload of an HTTP response, and the length its header states, if any."""
    head, _, body = block.partition(b"\r\n\r\n")
    if re.search(rb"(?im)^transfer-encoding:\s*chunked", head):
        return dechunk(body), None
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    return body, int(stated[1]) if stated else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived record: origin, url, record_type, refers_to, payload, payload_bytes,
    payload_digest and problem.

    Records may come in any order and lie in several files. payload is NULL for revisits, whose
    length and digest come from their headers. `problem` names what is wrong with a record, else
    NULL: a missing segment, a total length that differs, broken framing, or a digest that does
    not fit; payload is then NULL. A file is read in one piece, so keep archives to the usual
    gigabyte or less.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")
    segments = files.mapInArrow(_segments, SEGMENT_DDL)
    piece = F.struct("segment", "block", "total", "segmented", "record_type", "url", "refers_to", "digest")
    # A group holds the segments of one record, so it is as large as one capture.
    grouped = segments.groupBy("origin").agg(F.array_sort(F.collect_list(piece), _by_number).alias("pieces"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (_record(o.as_py(), p.as_py()) for b in batches for o, p in zip(b.column("origin"), b.column("pieces")))
        return _in_batches(rows, RECORDS, "payload")

    return grouped.mapInArrow(assemble, RECORD_DDL)


def _by_number(a: Column, b: Column) -> Column:
    return (a["segment"] - b["segment"]).cast("int")


RECORDS = pa.schema([("origin", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("problem", pa.string())])
RECORD_DDL = ("origin string, url string, record_type string, refers_to string, payload binary, payload_bytes long, "
              "payload_digest string, problem string")


def _record(origin: str, pieces: list[dict]) -> dict:
    """Join the ordered segments of one record and check what they claim."""
    first = pieces[0]
    out = {k: first[k] for k in ("url", "record_type", "refers_to")} | {
        "origin": origin, "payload": None, "payload_bytes": None, "payload_digest": first["digest"], "problem": None}
    block = b"".join(p["block"] for p in pieces)
    if [p["segment"] for p in pieces] != list(range(1, len(pieces) + 1)):
        return out | {"problem": "segments are missing or repeated"}
    if first["segmented"] and pieces[-1]["total"] != len(block):
        return out | {"problem": "the total length differs"}
    try:
        payload, stated = decode_response(block)
    except ValueError:
        return out | {"problem": "the transfer framing is broken"}
    if first["record_type"] == "revisit":
        return out | {"payload_bytes": stated}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if first["digest"] not in (None, digest):
        return out | {"problem": "the digest does not fit"}
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}
