"""Writing concatenated files, one per group, byte for byte.

Spark's text writer ends every row with a line separator, which would add
bytes; merged small files must hold exactly their sources' bytes.  So each
task streams its groups' contents into files itself, through
``pyarrow.fs`` (local, HDFS or object-store paths alike):

1. tasks look for the target of every group; if one exists, the job fails
   before it reads any content;
2. rows are shuffled by group and sorted by (group, order) inside each task;
3. each task writes every group it holds to a staging file whose name is
   unique to the task attempt, under ``<output>/_staging-<run>/``, streaming
   one row at a time.  A table in the same folder lists the files of
   successful attempts;
4. tasks move the listed files to their targets.

A lost executor only leaves an unused staging file of a failed attempt, and a
move that is tried again finds its file already moved.  The staging folder is
created by this run and removed by it afterwards, also when the run fails.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import path_exists, qualified_path

WRITE_SCHEMA = "group string, staged string, files bigint, bytes bigint"


def _filesystem(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def _writer(staging_uri: str, separator: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _filesystem(staging_uri)
        filesystem.create_dir(root, recursive=True)
        current, stream, staged, files, written = None, None, None, 0, 0
        done = []
        for batch in batches:
            for group, content in zip(batch["group"], batch["content"]):
                if group != current:
                    if stream is not None:
                        stream.close()
                        done.append((current, staged, files, written))
                    current, files, written = group, 0, 0
                    staged = posixpath.join(root, uuid.uuid4().hex)
                    stream = filesystem.open_output_stream(staged)
                data = content.encode("utf-8") if isinstance(content, str) else bytes(content or b"")
                stream.write(data)
                stream.write(separator)
                files += 1
                written += len(data) + len(separator)
        if stream is not None:
            stream.close()
            done.append((current, staged, files, written))
        if done:
            yield pd.DataFrame(done, columns=["group", "staged", "files", "bytes"])

    return write


def _finder(output_uri: str, target_name: Callable[[str], str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Lists the targets that no file may be written to, with the reason."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, root = _filesystem(output_uri)
        for batch in batches:
            names = [target_name(g) for g in batch["group"]]
            there = filesystem.get_file_info([posixpath.join(root, n.lstrip("/")) for n in names])
            refused = [(n, "unsafe target name") for n in names if ".." in n.split("/")]
            refused += [(n, "target file exists") for n, info in zip(names, there) if info.type != fs.FileType.NotFound]
            yield pd.DataFrame(refused, columns=["target", "reason"])

    return find


def _mover(output_uri: str, target_name: Callable[[str], str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, root = _filesystem(output_uri)
        for batch in batches:
            for group, staged in zip(batch["group"], batch["staged"]):
                target = posixpath.join(root, target_name(group).lstrip("/"))
                filesystem.create_dir(posixpath.dirname(target), recursive=True)
                if filesystem.get_file_info(staged).type != fs.FileType.NotFound:
                    filesystem.move(staged, target)
            yield pd.DataFrame({"moved": [len(batch)]})

    return move


def write_grouped_files(
    df: DataFrame,
    group: str,
    order: str,
    content: str,
    output: str,
    target_name: Callable[[str], str],
    separator: str | None = None,
) -> int:
    """Write one file per value of ``group``: its ``content`` rows in ``order``; returns how many.

    ``target_name(group)`` gives each file's path relative to ``output``;
    every content, text or bytes, is followed by ``separator`` when one is
    given.  If a target exists, nothing is written.
    """
    spark = df.sparkSession
    output = qualified_path(spark, output)
    groups = df.select(F.col(group).cast("string").alias("group")).distinct()
    if path_exists(spark, output):
        refused = groups.mapInPandas(_finder(output, target_name), "target string, reason string").first()
        if refused:
            raise (FileExistsError if "exists" in refused["reason"] else ValueError)(f"{refused['reason']}: {refused['target']}")

    staging = output.rstrip("/") + f"/_staging-{uuid.uuid4().hex}"
    rows = df.select(F.col(group).cast("string").alias("group"), F.col(order).alias("_order"), F.col(content).alias("content"))
    ordered = rows.repartition("group").sortWithinPartitions("group", "_order").select("group", "content")
    try:
        ordered.mapInPandas(_writer(staging, (separator or "").encode("utf-8")), WRITE_SCHEMA).write.parquet(f"{staging}/written")
        written = spark.read.schema(WRITE_SCHEMA).parquet(f"{staging}/written")
        return written.mapInPandas(_mover(output, target_name), "moved bigint").agg(F.coalesce(F.sum("moved"), F.lit(0))).first()[0]
    finally:
        filesystem, staging_root = _filesystem(staging)
        if path_exists(spark, staging):
            filesystem.delete_dir(staging_root)
