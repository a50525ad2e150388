"""Writing web pages as WARC archives, and reading archives that may be damaged."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
RECORD_END = LINE + LINE
LEAST_SHARED = 1000
MEMBER_BYTES = 1 << 20
MOST_MEMBER_BYTES = 8 << 20
VERSION_LINE = re.compile(rb"WARC/1\.[0-9]\r?\n")
VERSION_BYTES = 10
MEMBER_START = b"\x1f\x8b\x08"
EMPTY_LINE = re.compile(rb"\r?\n\r?\n")
MOST_HEADER_BYTES = 1 << 20
MOST_BLOCK_BYTES = (1 << 31) - 1
STEP_BYTES = 1024
PIECE_BYTES = 1 << 20

RECORD_SCHEMA = ("path string, offset long, length long, kind string, record_type string, uri string, date string, record_id string, "
                 "refers_to string, payload_digest string, payload_length long, http_headers string, payload binary, reason string")
RECORD = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("kind", pa.string()),
                    *((n, pa.string()) for n in ("record_type", "uri", "date", "record_id", "refers_to", "payload_digest")),
                    ("payload_length", pa.int64()), ("http_headers", pa.string()), ("payload", pa.binary()), ("reason", pa.string())])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   archive_bytes: int = 64 << 20) -> None:
    """Write a WARC record for each page, compressed, in archives of about
    ``archive_bytes`` before compression.

    About 1 MB of records make a gzip member of their own, so damage to one leaves
    the others readable. Archives are gzip files, whatever their names end in.

    The payload is the page in UTF-8; null is an empty one. Of pages with equal
    payloads of at least 1,000 bytes, that with the largest id is a response and
    the others revisit it, without a payload of their own; smaller payloads are
    all responses. A null url gives no target address, a null id the record id
    ``page:``. Pages with null ids are never shared, and rows with equal ids are
    records of their own.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("html"),
                        F.octet_length(payload).cast("long").alias("bytes"), F.sha1(payload.cast("binary")).alias("digest"))
    shared = (rows.where(f"bytes >= {LEAST_SHARED} and id is not null").groupBy("digest")
              .agg(F.max("id").alias("original"), F.min("id").alias("lowest")).where("lowest < original").drop("lowest"))
    joined = rows.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("id") < F.col("original"), F.lit(False))
    block = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    address = F.regexp_replace("url", r"[\r\n]", "")
    lines = [
        F.lit("WARC/1.1"), F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: <page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), address), F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")), F.concat(F.lit("Payload-Length: "), F.col("bytes")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <page:"), F.col("original"), F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    record = F.concat(F.concat_ws(LINE, *lines), F.lit(RECORD_END), block, F.lit(RECORD_END))
    member_bytes = min(MEMBER_BYTES, archive_bytes)
    members = joined.select(record.cast("binary").alias("record")).mapInArrow(lambda batches: _members(batches, member_bytes), "member binary")
    # The writer ends each row with a zero byte, which is the last one of every member.
    (members.select(F.col("member").cast("string").alias("value")).write.option("maxRecordsPerFile", archive_bytes // member_bytes)
     .option("lineSep", "\0").option("compression", "none").text(path))


def _members(batches: Iterator[pa.RecordBatch], member_bytes: int) -> Iterator[pa.RecordBatch]:
    """Records as gzip members without their last byte. That is the highest of the
    plain size, so zero: longer records are spread over several members."""
    def packed(records: list[bytes]) -> pa.RecordBatch:
        plain = b"".join(records)
        parts = [gzip.compress(plain[k:k + MOST_MEMBER_BYTES], 6, mtime=0)[:-1] for k in range(0, len(plain), MOST_MEMBER_BYTES)]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["member"])

    records, size = [], 0
    for batch in batches:
        for record in batch["record"]:
            records.append(record.as_py())
            size += len(records[-1])
            if size >= member_bytes:
                yield packed(records)
                records, size = [], 0
    if records:
        yield packed(records)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, and every stretch of bytes
    that holds none.

    ``kind`` is "record" or, for a quarantined stretch, "gap" with its ``reason``;
    ``offset`` and ``length`` say where either lies in the archive's (unpacked)
    bytes. Archives may be plain or compressed, as one member or many. A record
    whose length, version or digest is wrong goes into a gap, and reading goes on
    at the next version line, or at the next member if the compressed data are
    damaged. An empty folder gives no rows.

    ``payload`` leaves out the HTTP headers of a stored response, which are in
    ``http_headers``. SHA-1 digests are checked, in hexadecimal or base32, and
    returned as the former; those of other kinds are returned as they stand. The
    payload digest of a chunked response isn't checked, as writers disagree on
    what it covers.

    A task reads one archive at a time, of at most 2 GB. It holds the file as it is
    stored and unpacks it bit by bit, up to the end of the record being read.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, size = [], 0
                for record in salvage(content.as_py()):
                    rows.append({"path": name, **record})
                    size += len(record.get("payload") or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


class Stretch:
    """Plain bytes up to the next damage, from ``start`` on, read as they are needed.

    ``damage`` is the number of unreadable bytes that follow, once the stretch has
    ended, or None at the end of the archive.
    """

    def __init__(self, pieces: Iterator[bytes | int], start: int):
        self.pieces, self.start = pieces, start
        self.data, self.ended, self.damage = bytearray(), False, None

    def reaches(self, size: int) -> bool:
        """Whether the stretch has ``size`` more bytes, which are then in ``data``."""
        while len(self.data) < size and not self.ended:
            piece = next(self.pieces, None)
            if isinstance(piece, bytes):
                self.data += piece
            else:
                self.ended, self.damage = True, piece
        return len(self.data) >= size

    def grows(self) -> bool:
        return self.reaches(len(self.data) + 1)

    def drop(self, size: int) -> None:
        del self.data[:size]
        self.start += size


def salvage(content: bytes) -> Iterator[dict]:
    """Records and gaps of one archive, in order."""
    pieces, start, damage = _unpacked(content), 0, 0
    while damage is not None:
        stretch = Stretch(pieces, start)
        yield from _records(stretch)
        start, damage = stretch.start, stretch.damage
        if damage:
            yield {"kind": "gap", "offset": start, "length": damage, "reason": "damaged compressed data"}


def _unpacked(whole: bytes) -> Iterator[bytes | int]:
    """The archive's plain bytes in pieces of about 1 MB; between them, as numbers,
    how many compressed bytes can't be read."""
    if not whole.startswith(MEMBER_START):
        yield from (whole[k:k + PIECE_BYTES] for k in range(0, len(whole), PIECE_BYTES))
        return
    parts, size, place = [], 0, 0
    while place < len(whole):
        unpacker, at = zlib.decompressobj(31), place
        try:
            while not unpacker.eof and at < len(whole):
                parts.append(unpacker.decompress(whole[at:at + STEP_BYTES]))
                at, size = at + STEP_BYTES, size + len(parts[-1])
                if size >= PIECE_BYTES:
                    yield b"".join(parts)
                    parts, size = [], 0
        except zlib.error:
            pass
        if unpacker.eof:
            place = min(at, len(whole)) - len(unpacker.unused_data)
            continue
        after = whole.find(MEMBER_START, place + 1)
        while after > 0 and not _opens(whole, after):
            after = whole.find(MEMBER_START, after + 1)
        end = after if after > 0 else len(whole)
        yield b"".join(parts)
        yield end - place
        parts, size, place = [], 0, end
    yield b"".join(parts)


def _opens(whole: bytes, place: int) -> bool:
    """Whether a compressed member that starts a record begins here."""
    try:
        return zlib.decompressobj(31).decompress(whole[place:place + 4096], 5) == b"WARC/"
    except zlib.error:
        return False


def _records(stretch: Stretch) -> Iterator[dict]:
    while stretch.reaches(1):
        record, size = _record(stretch)
        start = stretch.start
        if isinstance(record, dict):
            yield {"kind": "record", "offset": start, "length": size, **record}
            stretch.drop(size)
            continue
        stretch.drop(1)
        while not (following := VERSION_LINE.search(stretch.data)):
            stretch.drop(max(0, len(stretch.data) - VERSION_BYTES))
            if not stretch.grows():
                break
        stretch.drop(following.start() if following else len(stretch.data))
        yield {"kind": "gap", "offset": start, "length": stretch.start - start, "reason": record}


def _record(stretch: Stretch) -> tuple[dict | str, int]:
    """The record that starts here and its length, or what is wrong with it."""
    data = stretch.data
    stretch.reaches(VERSION_BYTES)
    if not VERSION_LINE.match(data):
        return "no version line", 0
    while not (head := EMPTY_LINE.search(data, 0, MOST_HEADER_BYTES)):
        if len(data) >= MOST_HEADER_BYTES or not stretch.grows():
            return "headers without an end", 0
    fields = _fields(data[:head.start()])
    if not re.fullmatch("[0-9]+", fields.get("content-length", "")):
        return "no content length", 0
    length = fields["content-length"].lstrip("0") or "0"
    if len(length) > 10 or int(length) > MOST_BLOCK_BYTES:
        return "wrong content length", 0
    end = head.end() + int(length)
    stretch.reaches(end + 4)
    tail = EMPTY_LINE.match(data, end) if end <= len(data) else None
    if not tail:
        return "wrong content length", 0
    block, kind = bytes(data[head.end():end]), fields.get("warc-type")
    payload, http = block, None
    if kind != "request" and fields.get("content-type", "").lower().startswith("application/http"):
        split = EMPTY_LINE.search(block)
        http, payload = (block[:split.start()], block[split.end():]) if split else (block, b"")
    digest = _plain_digest(fields.get("warc-payload-digest"))
    chunked = http is not None and "chunked" in _fields(http).get("transfer-encoding", "").lower()
    if kind != "revisit" and not chunked and _differs(payload, digest):
        return "wrong payload digest", 0
    if _differs(block, _plain_digest(fields.get("warc-block-digest"))):
        return "wrong block digest", 0
    size = fields.get("payload-length", "")
    return {"record_type": kind, "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "record_id": fields.get("warc-record-id", "").strip("<>") or None, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest, "payload_length": int(size) if re.fullmatch("[0-9]{1,18}", size) else len(payload),
            "http_headers": None if http is None else http.decode("utf-8", "replace"), "payload": payload}, tail.end()


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    pairs = (line.partition(b":") for line in head.splitlines()[1:])
    return {name.strip().lower().decode("ascii", "replace"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _plain_digest(field: str | None) -> str | None:
    """A SHA-1 digest in lower-case hexadecimal; any other field as it stands."""
    name, _, value = (field or "").partition(":")
    if name.lower() != "sha1":
        return field or None
    return base64.b32decode(value.upper()).hex() if re.fullmatch("[A-Za-z2-7]{32}", value) else value.lower()


def _differs(content: bytes, digest: str | None) -> bool:
    return bool(digest and re.fullmatch("[0-9a-f]{40}", digest)) and hashlib.sha1(content).hexdigest() != digest
