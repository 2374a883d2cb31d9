"""Writing and reading web pages as WARC archives.

Every record is a gzip member of its own, so an archive can be read from any record
on.  Archives are written by Spark's text writer and read as binary files: they work
in any store that Spark reaches, and a failed task leaves no half-written archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.session import pinned

RECORDS = (
    "id string, type string, uri string, refers_to string, payload_bytes long, payload_digest string, "
    "intact boolean, payload binary"
)
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_DIGESTS = ("md5", "sha1", "sha256", "sha384", "sha512")


def _record(id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s+", "", uri) if uri else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to`` to rows of (``key``, ``payload``): the largest key with the same payload.

    It is null for that row itself, for payloads seen once and for those under
    ``least_bytes`` bytes, which aren't worth a reference.  A null payload is empty.
    """
    sized = pages.withColumn("digest", F.sha1(F.coalesce("payload", F.lit(b""))))
    copies = pinned(
        sized.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
        .agg(F.max("key").alias("last"), F.count("*").alias("n")).where("n > 1").select("digest", "last"), "repeated-payloads")
    return sized.join(copies, "digest", "left").withColumn("refers_to", F.when(F.col("key") != F.col("last"), F.col("last"))).drop("digest", "last")


def write_archives(rows: DataFrame, folder: str, date: str) -> None:
    """Write one record per row of (``id``, ``uri``, ``payload``, ``refers_to``), an archive per task.

    ``id`` and ``refers_to`` are URIs.  With ``refers_to`` the record is a revisit
    without the payload.  The folder must not exist.
    """
    @F.pandas_udf("binary")
    def member(ids: pd.Series, uris: pd.Series, payloads: pd.Series, refers: pd.Series) -> pd.Series:
        def one(id, uri, payload, refers_to) -> bytes:
            packed = gzip.compress(_record(id, uri, date, bytes(payload or b""), refers_to), 6, mtime=0)
            # A member ends with its length in four bytes.  The writer puts a zero byte after
            # each row, which serves as the last of them; records of 16 MB or more need one more member.
            return (packed if packed[-1] == 0 else packed + _EMPTY_MEMBER)[:-1]

        return pd.Series([one(*x) for x in zip(ids, uris, payloads, refers)])

    rows.select(member("id", "uri", "payload", "refers_to").cast("string").alias("value")).write.option("lineSep", "\0").text(folder)


class _Stream:
    """Bytes of an archive from a gzip member on, inflated as they are asked for.

    ``member`` is where the member being inflated begins, ``begun`` the one in which the
    current record begins (None before its first byte).
    """

    def __init__(self, data: bytes, at: int = 0, step: int = 1 << 16):
        self.member, self.begun = at, None
        self.chunks, self.ready = self._inflate(memoryview(data), step), bytearray()

    def _inflate(self, data: memoryview, step: int) -> Iterator[bytes]:
        at, member = self.member, zlib.decompressobj(31)
        while at < len(data):
            chunk = data[at:at + step]
            yield member.decompress(chunk)
            at += len(chunk) - len(member.unused_data)
            if member.eof:
                self.member, member = at, zlib.decompressobj(31)

    def fill(self) -> bool:
        chunk = next(self.chunks, None)
        self.ready += chunk or b""
        return chunk is not None

    def take(self, n: int) -> bytes:
        while len(self.ready) < n and self.fill():
            pass
        if len(self.ready) < n:
            raise EOFError("the archive ends within a record")
        out = bytes(self.ready[:n])
        del self.ready[:n]
        return out

    def head(self) -> dict[str, str] | None:
        """The first line and fields up to an empty line; None at the end of the archive."""
        seen, self.begun = 0, None
        while not self.ready and self.fill():
            pass
        self.begun = self.member
        while (end := self.ready.find(b"\r\n\r\n", seen)) < 0:
            seen = max(0, len(self.ready) - 3)
            if not self.fill():
                if self.ready:
                    raise EOFError("the archive ends within a record")
                return None
        return _fields(self.take(end + 4))


def _fields(head: bytes) -> dict[str, str]:
    first, *lines = head.decode("utf-8", "replace").rstrip("\r\n").split("\r\n")
    return {"": first} | {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _declared(field: str) -> tuple[str | None, str]:
    """Algorithm and hexadecimal value of a digest such as ``sha1:`` and base32 or hexadecimal digits.

    The algorithm is None if it isn't known, the value empty if it isn't one of that algorithm.
    """
    name, _, value = field.partition(":")
    name, value = name.strip().lower().replace("-", ""), value.strip().rstrip("=")
    if name not in _DIGESTS:
        return None, ""
    size = hashlib.new(name).digest_size
    try:
        found = bytes.fromhex(value) if len(value) == 2 * size else base64.b32decode(value.upper() + "=" * (-len(value) % 8))
    except ValueError:
        return name, ""
    return name, found.hex() if len(found) == size else ""


def _described(fields: dict[str, str], block: bytes, ended: bool, payloads: bool) -> dict:
    revisit = fields.get("warc-type") == "revisit"
    http = fields.get("content-type", "").lower().startswith("application/http")
    head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
    length = _fields(head).get("content-length", "") if revisit else str(len(payload))
    algorithm, declared = _declared(fields.get("warc-payload-digest", ""))
    digest = declared if revisit else hashlib.new(algorithm or "sha1", payload).hexdigest()
    return {
        "id": fields.get("warc-record-id", "").strip("<>"), "type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": int(length) if re.fullmatch("[0-9]{1,18}", length) else None, "payload_digest": digest or None,
        "intact": None if ended and not algorithm else ended and declared != "" and digest == declared,
        "payload": payload if payloads and not revisit else None,
    }


def _next_member(data: bytes, at: int) -> int:
    """Where to go on after the gzip member at ``at``: at its end or, if it is damaged, at the next that begins a record."""
    view, end, member = memoryview(data), at, zlib.decompressobj(31)
    try:
        while end < len(data):
            chunk = view[end:end + (1 << 16)]
            member.decompress(chunk)
            end += len(chunk) - len(member.unused_data)
            if member.eof:
                return end
    except zlib.error:
        pass
    while (at := data.find(b"\x1f\x8b\x08", at + 1)) >= 0:
        try:
            if zlib.decompressobj(31).decompress(view[at:at + (1 << 16)], 5) == b"WARC/":
                return at
        except zlib.error:
            pass
    return len(data)


def records(data: bytes, payloads: bool = True) -> Iterator[dict]:
    """The records of an archive in order; one that can't be read is marked, and the next gzip member follows."""
    at = 0
    while at < len(data):
        stream = _Stream(data, at)
        try:
            while (fields := stream.head()) is not None:
                if not fields[""].startswith("WARC/"):
                    raise ValueError("no record begins here")
                block = stream.take(int(fields["content-length"]))
                ended = stream.take(4) == b"\r\n\r\n"
                yield _described(fields, block, ended, payloads)
                if not ended:  # its length is wrong, so the next record isn't here
                    break
            else:
                return
        except (EOFError, ValueError, KeyError, zlib.error):
            yield {"intact": False}
        at = _next_member(data, stream.member if stream.begun is None else stream.begun)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``, each read from front to back in one task.

    ``intact`` tells whether the payload has the digest it was written with; it is null if
    the record names none, or one of an unknown algorithm.  ``payload_digest`` is
    hexadecimal, by the algorithm that the record names, else SHA-1.  The payload is what
    follows the HTTP head, or the whole block of records that aren't HTTP messages.  A
    record that is cut off or damaged leaves a row with nothing but ``intact = false``, and
    reading goes on at the next gzip member.  Archives can have up to 2 GB; ``payloads=False`` leaves these out.
    """
    schema = pa.schema([
        *((n, pa.string()) for n in ("id", "type", "uri", "refers_to")), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("intact", pa.bool_()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in records(content.as_py(), payloads):
                    rows.append(record)
                    size += len(record.get("payload") or b"") + 500
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORDS)
