"""Writing and reading WARC archives of web pages.

Every record is a gzip member of its own, so a reader can start at any record
and never holds more than one.  Archives are written and read by tasks through
``pyarrow.fs``; paths must name a file system that it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.lineage import settled
from tessera.session import qualified_path

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "archive string, record_id string, record_type string, target_uri string, refers_to string, payload binary, payload_bytes long, payload_digest string, error string"


def _filesystem(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def digest(data: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def page_record(record_id: str, uri: str, payload: bytes, refers_to: str | None) -> bytes:
    """A compressed ``response`` record with the payload, or a ``revisit`` record with the HTTP head alone."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if refers_to else head + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": IDENTICAL_PAYLOAD}
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(header.encode("utf-8", "replace") + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def _fields(lines: bytes) -> dict[str, str]:
    named = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in named}


def _length(fields: dict[str, str]) -> int | None:
    """The content length that header fields state; 0 without one, None if it isn't a number."""
    stated = fields.get("content-length", "0")
    return int(stated) if re.fullmatch("[0-9]{1,18}", stated) else None


@dataclass
class Record:
    """A record's header fields and block; ``error`` says what is wrong with it, if anything."""

    fields: dict[str, str]
    block: bytes
    error: str | None = None

    def row(self, archive: str) -> tuple:
        http, gap, body = self.block.partition(b"\r\n\r\n")
        own, error = self.fields, self.error
        kind = own.get("warc-type")
        payload = None if kind == "revisit" else body if gap and "application/http" in own.get("content-type", "") else self.block
        size = len(payload) if payload is not None else _length(_fields(http))
        claimed = own.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if not error and payload is not None and claimed and claimed != digest(payload):
            error = "payload digest differs"
        if size is None:
            error = error or "payload length is not a number"
        bare = lambda name: own[name].strip("<>") if name in own else None
        return (archive, bare("warc-record-id"), kind, own.get("warc-target-uri"), bare("warc-refers-to"), payload, size, claimed, error)


def _record(data: bytearray) -> Record | None:
    """The record at the start of ``data``, once all of it and its closing lines are there."""
    end = data.find(b"\r\n\r\n")
    if end < 0:
        return None
    fields = _fields(bytes(data[:end]))
    start, size = end + 4, _length(fields)
    if size is None:
        return Record(fields, bytes(data[start:]).removesuffix(b"\r\n\r\n"), "content length is not a number")
    if len(data) < start + size + 4:
        return None
    block, error = bytes(data[start : start + size]), None
    if not data.startswith(b"WARC/"):
        error = "no WARC header"
    elif data[start + size :] != b"\r\n\r\n":
        error = "content length differs from the member's"
    elif (claimed := fields.get("warc-block-digest", "").removeprefix("sha1:")) and claimed != digest(block):
        error = "block digest differs"
    return Record(fields, block, error)


def records(stream) -> Iterator[Record]:
    """The records of an archive, in order, from a stream of its bytes.

    Reading stops at data that can't be unpacked or at a cut-off end; a last
    record with the error and no fields tells so.
    """
    member, held = zlib.decompressobj(wbits=31), bytearray()
    started = False
    while chunk := stream.read(READ_BYTES):
        while chunk:
            started = True
            try:
                held += member.decompress(chunk)
            except zlib.error as fault:
                yield Record({}, b"", f"unreadable: {fault}")
                return
            chunk = b""
            if member.eof:
                yield _record(held) or Record({}, b"", "record ends early")
                chunk = member.unused_data
                member, held, started = zlib.decompressobj(wbits=31), bytearray(), False
    if started:
        yield Record({}, b"", "archive ends early")


def with_revisits(pages: DataFrame, id_column: str, payload: Column) -> DataFrame:
    """``pages`` with ``refers_to``: the largest id that has the same payload, null on that page itself.

    Null payloads are empty ones.  Pages without an id refer to the largest id,
    and have none to refer to when no page with their payload has one.
    """
    keyed = pages.withColumn("_digest", F.sha1(F.coalesce(payload, F.lit("")).cast("binary")))
    latest = settled(
        keyed.groupBy(F.col("_digest").alias("_same")).agg(F.max(id_column).alias("_latest"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    )
    joined = keyed.join(latest, F.col("_digest") == F.col("_same"), "left")
    earlier = ~F.col(id_column).eqNullSafe(F.col("_latest"))
    return joined.withColumn("refers_to", F.when(earlier, F.col("_latest"))).drop("_digest", "_same", "_latest")


def _writer(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _filesystem(folder)
        filesystem.create_dir(root, recursive=True)
        done, stream, name, count, size = [], None, None, 0, 0

        def close() -> None:
            nonlocal stream
            if stream is not None:
                stream.close()
                done.append((f"{folder}/{name}", count, size))
                stream = None

        for batch in batches:
            for record_id, uri, payload, refers_to in batch.itertuples(index=False, name=None):
                if stream is None:
                    name, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    stream = filesystem.open_output_stream(f"{root}/{name}", compression=None)
                data = page_record(record_id, uri, (payload or "").encode("utf-8", "replace"), refers_to)
                stream.write(data)
                count, size = count + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    close()
        close()
        yield pd.DataFrame(done, columns=["archive", "n_records", "n_bytes"])

    return write


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write one record per page into archives in ``folder``; returns the list of archives.

    Of pages with equal payloads, the one with the largest id holds the payload
    and the others refer to it.  A page without an address gets its record id
    as one.  Only archives in the returned list belong to the result: a task
    that was lost may leave others, and readers should go by the list.
    """
    spark = pages.sparkSession
    named = with_revisits(pages.select(F.col(id_column).alias("id"), F.col(uri_column).alias("uri"), F.col(payload_column).alias("payload")), "id", F.col("payload"))
    urn = lambda c: F.concat(F.lit("urn:page:"), c.cast("string"))
    record_id = F.coalesce(urn(F.col("id")), F.lit("urn:page:"))
    rows = named.select(record_id.alias("record_id"), F.coalesce("uri", record_id).alias("uri"), "payload", urn(F.col("refers_to")).alias("refers_to"))
    return settled(rows.mapInPandas(_writer(qualified_path(spark, folder)), "archive string, n_records long, n_bytes long"))


def read_archives(archives: DataFrame, path_column: str = "archive") -> DataFrame:
    """One row per record of the archives whose paths are given.

    Digests are verified; ``error`` is null for sound records.  A revisit has no
    payload, but the size and digest of the payload it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                filesystem, name = _filesystem(path)
                rows, size = [], 0
                with filesystem.open_input_stream(name, compression=None) as stream:
                    for record in records(stream):
                        rows.append(record.row(path))
                        size += len(record.block)
                        if size >= 16 * READ_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    columns = [field.split()[0] for field in RECORDS.split(", ")]
    paths = archives.select(F.col(path_column).alias("path"))
    # A given number of partitions stays as it is; otherwise a short list of paths would be read by one task.
    return paths.repartition(max(1, paths.count()), "path").mapInPandas(read, RECORDS)
