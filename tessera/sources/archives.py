"""Expanding zip, tar and tar.gz uploads held as binary rows.

Each archive is decoded on an executor with Python's standard ``zipfile``,
``tarfile`` and ``gzip`` modules inside ``mapInPandas``: Spark spreads the
archives over tasks and each one is read whole in memory, so one archive
must fit in a task (a Parquet or ``binaryFile`` row already has to).

An archive is readable only when its whole structure and every member read
completely with valid checksums:

* zip: the central directory opens and every member decompresses with a
  matching CRC-32;
* tar: every header checksum is valid, every member's data is present, and
  the archive ends with its end-of-archive blocks;
* tar.gz: the gzip stream decompresses to its end with a matching CRC and
  length, then the tar rules apply.

Unreadable archives contribute no members at all, even when some members
could be read; they appear once in the status rows with a short reason.
Member names are kept as data and never used as paths.
"""

from __future__ import annotations

import gzip
import io
import tarfile
import zipfile
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAR_BLOCK = 512

SCAN_SCHEMA = (
    "path string, length bigint, format string, readable boolean, reason string, "
    "members bigint, bytes bigint, member string, content binary, size bigint, is_member boolean"
)


def archive_format(path: str) -> str | None:
    """Format from the path's ending: ``zip``, ``tar``, ``tar.gz`` or None."""
    if path.endswith(".tar.gz"):
        return "tar.gz"
    if path.endswith(".tar"):
        return "tar"
    if path.endswith(".zip"):
        return "zip"
    return None


def format_column(path: str = "path"):
    """The same rule as ``archive_format`` as a Spark expression."""
    p = F.col(path)
    return (
        F.when(p.endswith(".tar.gz"), F.lit("tar.gz"))
        .when(p.endswith(".tar"), F.lit("tar"))
        .when(p.endswith(".zip"), F.lit("zip"))
    )


def _zip_members(data: bytes) -> list[tuple[str, bytes]]:
    out = []
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        for info in z.infolist():
            if info.is_dir():
                continue
            out.append((info.filename, z.read(info)))
    return out


def _tar_members(data: bytes) -> list[tuple[str, bytes]]:
    out = []
    with tarfile.open(fileobj=io.BytesIO(data), mode="r:") as t:
        for m in t:
            if not m.isfile():
                continue
            f = t.extractfile(m)
            content = f.read() if f is not None else b""
            if len(content) != m.size:
                raise tarfile.ReadError("member data cut short")
            out.append((m.name, content))
        end = t.offset
    if len(data) < end + 2 * TAR_BLOCK or data[end : end + 2 * TAR_BLOCK].strip(b"\0"):
        raise tarfile.ReadError("end-of-archive blocks missing")
    return out


def read_members(fmt: str | None, data: bytes) -> list[tuple[str, bytes]]:
    """Regular file members of an archive; raises when it is not readable."""
    if fmt == "zip":
        return _zip_members(data)
    if fmt == "tar":
        return _tar_members(data)
    if fmt == "tar.gz":
        return _tar_members(gzip.decompress(data))
    raise ValueError("unknown archive format")


def _scan_batches(batches: Iterator[pd.DataFrame], contents: bool = True) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, length, content in zip(batch["path"], batch["length"], batch["content"]):
            fmt = archive_format(path)
            try:
                members = read_members(fmt, bytes(content))
                readable, reason = True, None
            except Exception as exc:  # every decoding failure marks the upload unreadable
                members, readable, reason = [], False, f"{type(exc).__name__}: {exc}"
            status = {
                "path": [path], "length": [length], "format": [fmt], "readable": [readable], "reason": [reason],
                "members": [len(members) if readable else None],
                "bytes": [sum(len(c) for _, c in members) if readable else None],
                "member": [None], "content": [None], "size": [None], "is_member": [False],
            }
            yield pd.DataFrame(status)
            if members:
                n = len(members)
                yield pd.DataFrame({
                    "path": [path] * n, "length": [length] * n, "format": [fmt] * n, "readable": [True] * n,
                    "reason": [None] * n, "members": [None] * n, "bytes": [None] * n,
                    "member": [m for m, _ in members], "content": [c if contents else None for _, c in members],
                    "size": [len(c) for _, c in members], "is_member": [True] * n,
                })


def scan_archives(archives: DataFrame, contents: bool = True) -> DataFrame:
    """One status row per archive plus one row per member of readable ones.

    Without ``contents``, members are read and checked all the same, but only
    their names and sizes leave the task.
    """
    return archives.select("path", "length", "content").mapInPandas(partial(_scan_batches, contents=contents), SCAN_SCHEMA)


def members(scan: DataFrame) -> DataFrame:
    """Member rows: archive, member, content, size."""
    return scan.where("is_member").select(F.col("path").alias("archive"), "member", "content", "size")


def status(scan: DataFrame) -> DataFrame:
    """Status rows: path, length, format, readable, reason, members, bytes."""
    return scan.where(~F.col("is_member")).select("path", "length", "format", "readable", "reason", "members", "bytes")
