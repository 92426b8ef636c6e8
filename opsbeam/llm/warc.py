"""Writes pages as WARC archives and reads archives back, damaged ones too."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsbeam.session import checkpoint_dir, ship_package

#: Payloads from this size on are stored once; others aren't worth a reference.
SHARED_BYTES = 100
#: About the size of a file, which a task reads whole, and of a record's headers.
FILE_BYTES, HEADER_BYTES = 64 << 20, 600
#: Gzip members are read so many bytes at a time.
PIECE_BYTES = 1 << 14

_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP = b"\x1f\x8b\x08"
_DIGESTS = ("md5", "sha1", "sha256", "sha384", "sha512")


def _lines(*lines: Column | str) -> Column:
    return F.concat_ws("\r\n", *(F.lit(x) if isinstance(x, str) else x for x in lines))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``) to new files in ``path``.

    The payload is the html in UTF-8; null is empty. Of pages with equal payloads of
    SHARED_BYTES or more, the one with the smallest ``page_id`` is a response, and the
    others are revisits that refer to it. Pages without an id are revisits if any other
    has their payload. Rows that repeat the smallest id are responses too.
    """
    checkpoint_dir(pages.sparkSession)
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    large = rows.filter(F.col("size") >= SHARED_BYTES).select("page_id", "digest")
    first = (large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
             .filter("n > 1 and first is not null"))
    # stored with its size, by which Spark sees whether the pages have to be shuffled for it
    shared = f"{path.rstrip('/')}-shared"
    first.select(F.col("digest").alias("shared"), "first").write.parquet(shared)
    rows = rows.join(pages.sparkSession.read.parquet(shared), F.col("digest") == F.col("shared"), "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    head = _lines(
        "WARC/1.1", F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        "Content-Type: application/http; msgtype=response",
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    # a record ends with two empty lines, which the writer puts after each row
    (rows.withColumn("http", http).withColumn("block", block)
     .select(F.concat(head, F.lit("\r\n\r\n"), "block").alias("value"))
     .write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (HEADER_BYTES + mean)))).text(path))


def _differs(labelled: str, payload: bytes) -> bool:
    """Whether a digest like ``sha1:2JMJ...`` isn't that of the payload; false if it can't be told.

    Archives write digests in base 32, 16 or 64, which differ in length.
    """
    name, _, value = labelled.partition(":")
    name, value = name.lower().replace("-", ""), value.strip().rstrip("=")
    if name not in _DIGESTS:
        return False
    found = hashlib.new(name, payload).digest()
    for own, given in ((found.hex(), value.lower()), (base64.b32encode(found).decode().rstrip("="), value.upper()),
                       (base64.b64encode(found).decode().rstrip("="), value)):
        if len(own) == len(given):
            return own != given
    return False


def _record(data: bytes, start: int) -> tuple[dict, int] | str:
    """The record at ``start`` with its end, or why it doesn't count as one."""
    if not _VERSION.match(data, start):
        return "no version line"
    head = data.find(_END, start)
    if head < 0:
        return "header without end"
    if _VERSION.search(data, start + 1, head):
        return "header runs into the next record"
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not fields.get("content-length", "").isdecimal():
        return "no length"
    end = head + 4 + int(fields["content-length"])
    if end > len(data) or data[end:end + 4] not in (_END, b"") or data[end:end + 4] == b"" and end != len(data):
        return "length doesn't fit"
    http, payload = b"", data[head + 4:end]
    # only HTTP messages have headers of their own; a block without a type is one if it starts like one
    if fields.get("content-type", "application/http" if payload.startswith(b"HTTP/") else "").lower().startswith("application/http"):
        http, _, payload = payload.partition(_END)
    kind, labelled = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    size, digest = len(payload), labelled.removeprefix("sha256:")
    if kind == "revisit":
        sized = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
        size = int(sized[1]) if sized else None
    else:
        if _differs(labelled, payload):
            return "payload differs from its digest"
        digest = ""
    return {"record_type": kind, "record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_bytes": size,
            "payload_digest": digest or hashlib.sha256(payload).hexdigest(), "payload": payload}, min(end + 4, len(data))


def _member(data: bytes, start: int) -> tuple[bytes, int] | None:
    """What the gzip member at ``start`` holds, and its end; None if it is damaged."""
    unzip, view, out, at = zlib.decompressobj(31), memoryview(data), [], start
    try:
        # in pieces, as what follows the member is copied
        while at < len(data) and not unzip.eof:
            out.append(unzip.decompress(view[at:at + PIECE_BYTES]))
            at = min(at + PIECE_BYTES, len(data))
    except zlib.error:
        return None
    return (b"".join(out), at - len(unzip.unused_data)) if unzip.eof else None


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive, and the gaps between them.

    A record is a dict with its ``position``; a gap has a ``reason`` and a ``length``
    too. After anything that fails its checks, reading goes on at the next version line or
    gzip member that holds a sound record.
    """
    at, gap, reason = 0, None, ""
    while at < len(data):
        if data.startswith(_GZIP, at):
            member = _member(data, at)
            found = list(salvage(member[0])) if member else []
            if any("reason" not in x for x in found):
                if gap is not None:
                    yield {"position": gap, "length": at - gap, "reason": reason}
                yield from (x | {"position": at} for x in found)
                at, gap = member[1], None
                continue
            result: tuple | str = "damaged gzip member"
        else:
            result = _record(data, at)
        if isinstance(result, tuple):
            if gap is not None:
                yield {"position": gap, "length": at - gap, "reason": reason}
            yield result[0] | {"position": at}
            at, gap = result[1], None
            continue
        if gap is None:
            gap, reason = at, result
        line, member_at = _VERSION.search(data, at + 1), data.find(_GZIP, at + 1)
        at = min(line.start() if line else len(data), member_at if member_at >= 0 else len(data))
    if gap is not None:
        yield {"position": gap, "length": len(data) - gap, "reason": reason}


RECORDS = ("file string, position long, length long, reason string, record_type string, record_id string, url string, "
           "refers_to string, payload_bytes long, payload_digest string, payload binary")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``, plain or gzipped, and what had to be skipped.

    Records have their ``record_type``, ``record_id``, ``url``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (SHA-256; revisits keep another one as written) and, if asked for,
    ``payload``, which is the whole block unless that is an HTTP message. Skipped stretches of bytes have a
    ``reason``, a ``position`` and a ``length`` instead; for gzipped records the position is
    that of their member.
    """
    ship_package(spark)
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[k]) for n, k in (x.split() for x in RECORDS.split(", "))])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, held = [], 0
                for x in salvage(content.as_py()):
                    held += len(x.get("payload") or b"")
                    rows.append(x | {"file": name} | ({} if payload else {"payload": None}))
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORDS)


def page_records(records: DataFrame) -> DataFrame:
    """Records that ``write_archives`` made, by page: ``refers_to`` is the ``page_id`` of the response."""
    def page(column: str) -> Column:
        return F.regexp_extract(F.col(column), r"<urn:page:(-?\d*)>", 1).try_cast("long")

    return records.filter("reason is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
