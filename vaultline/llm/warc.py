"""WARC archives: written by tasks into a shared folder, read back as a stream of verified records.

Each record is a gzip member of its own, so a reader can start at any of them.
The reader inflates a file piece by piece, frames every record by its
Content-Length and checks its payload against the recorded digest. A page whose
payload an earlier page already has is written as a short revisit record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.rows import ROW, as_bytes, numbered, stored, table
from vaultline.workspace import checkpoint_root

ARCHIVE_BYTES = 256 << 20
PIECE = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNDATED = "1970-01-01T00:00:00Z"
END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """The bare upper-case base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str = UNDATED) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit of the page ``refers_to`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode() + block + END) + pack.flush()


def inflated(stream: BinaryIO) -> Iterator[bytes]:
    """The bytes of a file of gzip members, a piece at a time."""
    unpack, data = None, b""
    while data := data or stream.read(PIECE):
        unpack = unpack or zlib.decompressobj(wbits=31)
        yield unpack.decompress(data, PIECE)
        data = unpack.unconsumed_tail
        if unpack.eof:
            unpack, data = None, unpack.unused_data
    if unpack:
        yield unpack.flush()
        if not unpack.eof:
            raise ValueError("the archive ends inside a gzip member")


class Framed:
    """Reads headers and exact lengths from pieces of bytes."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held = pieces, b""

    def _more(self) -> bool:
        piece = next(self.pieces, None)
        self.held += piece or b""
        return piece is not None

    def head(self) -> tuple[str, dict[str, str]] | None:
        """First line and fields up to a blank line; None at the end of the file."""
        while END not in self.held:
            if not self._more():
                if self.held:
                    raise ValueError("the archive ends inside a header")
                return None
        head, self.held = self.held.split(END, 1)
        first, *lines = head.decode().split("\r\n")
        return first, {k.lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}

    def take(self, n: int) -> Iterator[bytes]:
        while n:
            if not self.held and not self._more():
                raise ValueError("the archive ends inside a record")
            part, self.held = self.held[:n], self.held[n:]
            n -= len(part)
            yield part


def records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order; raises ValueError if framing or a payload's digest is wrong."""
    framed = Framed(inflated(stream))
    while head := framed.head():
        version, fields = head
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record where one must start: {version[:40]!r}")
        block = Framed(framed.take(int(fields["content-length"])))
        _, http = block.head()
        digest, kind, payload = hashlib.sha1(), fields["warc-type"], []
        size = int(http["content-length"])
        if kind == "response":
            for part in block.take(size):
                digest.update(part)
                payload.append(part)
        if block.held or next(block.pieces, None) is not None or b"".join(framed.take(4)) != END:
            raise ValueError(f"the length of record {fields['warc-record-id']} is wrong")
        recorded = fields["warc-payload-digest"].removeprefix("sha1:")
        if kind == "response" and base64.b32encode(digest.digest()).decode() != recorded:
            raise ValueError(f"the payload of record {fields['warc-record-id']} doesn't match its digest")
        yield {
            "page": _page(fields["warc-record-id"]),
            "url": fields["warc-target-uri"],
            "payload": b"".join(payload) if kind == "response" else None,
            "payload_bytes": size,
            "payload_digest": recorded,
            "record_type": kind,
            "refers_to": _page(fields.get("warc-refers-to")),
        }


def _page(urn: str | None) -> str | None:
    return re.fullmatch("<urn:page:(.*)>", urn)[1] or None if urn else None


def write(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write a record per row of ``pages`` into archives in ``folder``; returns the archives' paths, one a row.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is a response and the others revisit it; rows without an id
    come last. A null payload counts as empty. A task that is repeated writes new
    files, and only those of its last attempt are returned.
    """
    rows = numbered(
        pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), as_bytes(html_col).alias("html"))
    ).withColumn("sha", F.unhex(F.sha2("html", 256)))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", ROW)
    large = rows.where(F.octet_length("html") >= least_bytes).select("sha", place.alias("place"))
    firsts = large.groupBy("sha").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = rows.join(stored(firsts.select("sha", "first"), "first-payloads"), "sha", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("page"),
        "url",
        "html",
        F.when(F.col(f"first.{ROW}") != F.col(ROW), F.coalesce(F.col("first.id").cast("string"), F.lit(""))).alias("same"),
    )

    def write_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, paths = None, []
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    paths.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/{paths[-1]}", compression=None)
                out.write(member(*(x.as_py() for x in row)))
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{p}" for p in paths], pa.string())], ["path"])

    return stored(marked.mapInArrow(write_some, "path string"), "archive-list")


READ = "page string, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string"


def read(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in column ``path``; without ``payloads`` they are verified but not returned."""
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    schema = pa.schema([(c.split()[0], kinds.get(c.split()[0], pa.string())) for c in READ.split(", ")])

    def read_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, name = fs.FileSystem.from_uri(path)
            some, size = [], 0
            with store.open_input_stream(name, compression=None) as stream:
                for record in records(stream):
                    some.append(record if payloads else record | {"payload": None})
                    size += record["payload_bytes"] * payloads + 1000
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(some, schema)
                        some, size = [], 0
            yield pa.RecordBatch.from_pylist(some, schema)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read_some, READ)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record has it after a round trip through WARC files."""
    archives = write(table(spark, folder, "pages"), f"{checkpoint_root(spark)}/vaultline/warc-{uuid.uuid4().hex[:12]}")
    found = read(archives, payloads=False)
    return found.select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long")
    )
