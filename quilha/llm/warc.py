"""Web archives (WARC): writing pages as records, and reading archives that may be damaged.

The reader checks every record: the gzip checksum, the version line, the stated
length and the payload digest.  Where a check fails it looks for the next gzip
member or version line that holds a valid record, goes on from there, and reports
the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.llm.words import slices
from quilha.session import stage

MEMBER = b"\x1f\x8b\x08"
STARTS = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
VERSION = re.compile(rb"WARC/1\.[0-9]")
GAP = b"\r\n\r\n"
LONGEST_HEADER = 1 << 20
CHUNK = 1 << 16
BATCH_BYTES = 1 << 24
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None) -> None:
    """Writes a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped archives in ``folder``.

    Of pages with the same payload of at least ``least_bytes``, the one with the
    smallest id is a response with the html; the others are revisits that name it
    and carry no payload.  A null html is an empty payload.  Rows without id, and
    repeated rows of the page with the smallest id, are responses of their own.
    White space and control characters in a url are percent-encoded.  ``date``
    is that of the records (ISO 8601), by default now.  Each task writes one
    archive; Spark names the files, and their ending has no meaning.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("string").alias("id"), "page_id", "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    long_enough = rows.where(F.length("payload") >= least_bytes)
    firsts = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    firsts = stage(firsts.where("copies > 1").drop("copies"), "first-pages")
    refers_to = F.when(F.col("page_id") > F.col("first"), F.col("first").cast("string"))
    records = rows.join(firsts, "digest", "left").select("id", "url", "payload", refers_to.alias("refers_to"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "payload", BATCH_BYTES):
                columns = (part.column(name).to_pylist() for name in ("id", "url", "payload", "refers_to"))
                packed = [_compressed(_page_record(*row, date)) for row in zip(*columns)]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["member"])

    # The text writer stores any bytes as they are; an empty gzip member serves as its line end.
    written = records.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
    written.write.options(encoding="ISO-8859-1", lineSep=_compressed(b"").decode("latin-1")).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, gzipped or plain, and the gaps between them.

    Returns ``archive, offset, length`` (place in the file), ``headers`` (by
    lower-case name), ``payload`` and ``payload_bytes``.  For http records the
    payload is the body; of a revisit ``payload_bytes`` is the length of the page
    it refers to.  Rows with null ``headers`` are damaged bytes (see
    :func:`damaged_gaps`).  A task holds one archive in memory.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "content")
    return files.mapInArrow(_salvaged, _FIELDS)


def damaged_gaps(records: DataFrame) -> DataFrame:
    """Log of the bytes that hold no valid record: ``archive, offset, length``."""
    return records.where("headers is null").select("archive", "offset", "length")


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    payload: bytes
    payload_bytes: int


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | None]]:
    """Start, end and content of every record in ``data``, in order; None stands for damaged bytes."""
    position = damaged = 0
    while position < len(data):
        read = _member_at if data.startswith(MEMBER, position) else _record_at
        found = read(data, position)
        if found is None:
            following = STARTS.search(data, position + 1)
            position = following.start() if following else len(data)
            continue
        if damaged < position:
            yield damaged, position, None
        end, records = found
        for record in records:
            yield position, end, record
        position = damaged = end
    if damaged < len(data):
        yield damaged, len(data), None


def _member_at(data: bytes, start: int) -> tuple[int, list[Record | None]] | None:
    """End and records of the gzip member at ``start``, or None if it is damaged or holds no record."""
    unpacker, parts, position = zlib.decompressobj(wbits=31), [], start
    try:
        while not unpacker.eof:
            if position >= len(data):
                return None
            parts.append(unpacker.decompress(data[position : position + CHUNK]))
            position += CHUNK
    except zlib.error:
        return None
    end = min(position, len(data)) - len(unpacker.unused_data)
    content = b"".join(parts)
    records = [record for _, _, record in salvage(content)]
    return None if content and not any(records) else (end, records)


def _record_at(data: bytes, start: int) -> tuple[int, list[Record | None]] | None:
    """End and content of the plain record at ``start``, or None if a check fails."""
    head = data.find(GAP, start, start + LONGEST_HEADER)
    if head < 0:
        return None
    version, headers = _headers(data[start:head])
    length = headers.get("content-length", "")
    if not VERSION.fullmatch(version) or not re.fullmatch("[0-9]{1,18}", length):
        return None
    block = data[head + len(GAP) : (end := head + len(GAP) + int(length))]
    if data[end : end + len(GAP)] != GAP:
        return None
    kind, payload, size = headers.get("warc-type"), block, None
    encoded = False
    if headers.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(GAP)
        fields = _headers(http)[1]
        encoded = "transfer-encoding" in fields
        if kind == "revisit" and re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            size = int(fields["content-length"])
    digest = headers.get("warc-payload-digest", "")
    if kind == "response" and not encoded and digest.startswith("sha1:") and digest[5:] != payload_digest(payload):
        return None
    return end + len(GAP), [Record(headers, payload, len(payload) if size is None else size)]


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(lines: bytes) -> tuple[bytes, dict[str, str]]:
    first, *rest = re.sub(rb"\r\n[ \t]+", b" ", lines).split(b"\r\n")
    fields = (line.decode("utf-8", "replace").partition(":") for line in rest)
    return first, {name.strip().lower(): value.strip() for name, _, value in fields}


def _page_record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page or ''}>",
        "WARC-Target-URI": address,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + GAP


def _compressed(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


_FIELDS = (
    "archive string, offset long, length long, headers map<string,string>, payload binary, payload_bytes long"
)
_SCHEMA = pa.schema({
    "archive": pa.string(), "offset": pa.int64(), "length": pa.int64(),
    "headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary(), "payload_bytes": pa.int64(),
})


def _salvaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows, size = [], 0
            for start, end, record in salvage(content.as_py()):
                own = (list(record.headers.items()), record.payload, record.payload_bytes) if record else (None,) * 3
                rows.append((path.as_py(), start, end - start, *own))
                size += len(record.payload) if record else 0
                if size > BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
