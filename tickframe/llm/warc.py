"""WARC archives: written by Spark, read back by a reader that salvages damaged files.

Writing: one record per page. Pages with equal payloads are stored once; the page with the largest
id is a ``response`` record, the others are ``revisit`` records that refer to it.

Reading: a record must begin with a version line, have the headers it needs, be as long as it says and
end in two line breaks; where it carries a digest, the payload must match it. When a check fails, the
reader searches on for the next version line (or, in compressed archives, the next gzip member) from
which a valid record can be read. The bytes between are reported as a quarantined gap, so nothing that
is intact behind the damage is lost and nothing that is damaged passes in silence.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.storage import read_corpus_table, stored
from tickframe.session import scratch_path

VERSION = b"WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records per archive file; keeps a file small enough to be read whole.
RECORDS_PER_FILE = 20_000
# Payloads with copies are sent to every worker up to this many (some 50 MB), and joined by a shuffle beyond.
BROADCAST_ROWS = 500_000
_START = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP = b"\x1f\x8b\x08"
# Compressed members are unpacked from pieces of this many bytes.
PIECE = 1 << 16


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One record with its closing line breaks; a revisit leaves its payload out."""
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        # White space and control characters cannot stand in a header line.
        ("WARC-Target-URI", re.sub(r"[\s\x00-\x1f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "")),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
        payload = b""
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Type", "text/html"), ("Content-Length", len(payload))])
    return VERSION + b"\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) into archive files below ``path``.

    Equal payloads of at least ``min_bytes`` bytes are stored once. Null html is an empty payload. Rows
    without a ``page_id`` cannot be referred to and are left out.
    """
    html = F.coalesce("html", F.lit("")).alias("html")
    rows = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("bigint"), "url", html).withColumn("sha", F.sha1("html"))
    copied = (
        rows.where(F.octet_length("html") >= min_bytes).groupBy("sha")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1").select("sha", "kept")
    )

    @F.arrow_udf("string")
    def record(page: pa.Array, url: pa.Array, html: pa.Array, kept: pa.Array) -> pa.Array:
        made = (
            format_record(p, u, h.encode("utf-8", "surrogatepass"), k if k is not None and k != p else None)[:-1]
            for p, u, h, k in zip(*(x.to_pylist() for x in (page, url, html, kept)))
        )
        return pa.array([m.decode("utf-8", "surrogatepass") for m in made], pa.string())

    copied = stored(copied, "archive_copies")
    joined = rows.join(F.broadcast(copied) if copied.count() <= BROADCAST_ROWS else copied, "sha", "left")
    # The line separator is the last byte of each record.
    lines = joined.select(record("page_id", "url", "html", "kept").alias("value"))
    lines.write.option("lineSep", "\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if ":" in line)}


def _record_at(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, payload and end of the record that starts at ``at``; None if any check fails."""
    if not _START.match(data, at):
        return None
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return None
    fields = _fields(data[at:head])
    if not fields.get("content-length", "").isdecimal() or "warc-type" not in fields:
        return None
    begin = head + 4
    end = begin + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    payload = data[begin:end]
    digest = fields.get("warc-payload-digest", "")
    whole = fields["warc-type"] != "revisit" and fields.get("content-type", "").startswith("text/html")
    if whole and digest.startswith("sha1:") and digest[5:] != payload_digest(payload):
        return None
    return fields, payload, end + 4


def _plain_records(data: bytes) -> Iterator[tuple[str, int, int, dict[str, str], bytes]]:
    at = bad = 0
    while at < len(data):
        found = _record_at(data, at)
        if found:
            if bad < at:
                yield "gap", bad, at, {}, b""
            yield "record", at, found[2], found[0], found[1]
            at = bad = found[2]
        else:
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
    if bad < len(data):
        yield "gap", bad, len(data), {}, b""


def _member_at(data: bytes, at: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member that starts at ``at``; None if it is damaged or cut off."""
    member, parts, end = zlib.decompressobj(31), [], at
    try:
        while not member.eof and end < len(data):
            piece = data[end : end + PIECE]
            parts.append(member.decompress(piece))
            end += len(piece)
    except zlib.error:
        return None
    return (b"".join(parts), end - len(member.unused_data)) if member.eof else None


def read_records(data: bytes) -> Iterator[tuple[str, int, int, dict[str, str], bytes]]:
    """``record`` and ``gap`` entries of an archive in order: kind, first byte, end, headers, payload.

    Compressed archives are read member by member; the positions are then those of the members.
    """
    if not data.startswith(_GZIP) and _START.search(data):
        yield from _plain_records(data)
        return
    at = bad = 0
    while at < len(data):
        plain, end = _member_at(data, at) or (b"", at)
        inner = list(_plain_records(plain))
        if any(kind == "record" for kind, *_ in inner):
            if bad < at:
                yield "gap", bad, at, {}, b""
            for kind, _, _, fields, payload in inner:
                yield kind, at, end, fields, payload
            at = bad = end
        else:
            following = data.find(_GZIP, at + 1)
            at = following if following >= 0 else len(data)
    if bad < len(data):
        yield "gap", bad, len(data), {}, b""


_READ = pa.schema([
    ("path", pa.string()), ("kind", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("record_type", pa.string()),
    ("record_id", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            rows: list[tuple] = []
            held = 0
            for kind, first, end, fields, payload in read_records(content.as_py()):
                digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                names = (fields.get(f"warc-{n}") for n in ("type", "record-id", "target-uri", "refers-to"))
                rows.append((path.as_py(), kind, first, end, *names, digest, payload if kind == "record" else None))
                held += len(payload)
                if held > 8_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _READ.types)], schema=_READ)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _READ.types)], schema=_READ)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every quarantined gap of the archive files below ``path``.

    Columns: ``path, kind`` (``record`` or ``gap``), ``first, end`` (bytes), ``record_type, record_id, url,
    refers_to, payload_digest, payload``. Gaps have only a place.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read, "path string, kind string, first bigint, end bigint, record_type string, record_id string, "
                                   "url string, refers_to string, payload_digest string, payload binary")


def warc_round_trip_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and describe every record with its full payload."""
    path = scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, sf_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("bigint")
    records = read_archives(spark, path).where("kind = 'record'").select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("bigint").alias("own_bytes"), "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
    stored_once = records.where("record_type = 'response'").select("payload_digest", F.col("own_bytes").alias("payload_bytes")).distinct()
    return records.join(stored_once, "payload_digest", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
