"""Jobs over whole small files (``small_files``) and uploaded archives
(``archives``): compaction, word counts, expansion and quarantine.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, qualified_path
from tessera.sinks.files import write_grouped_files
from tessera.sources import archives as arc
from tessera.sources.tables import read_table

# Characters kept when cleaning whole file contents: word characters, the
# space that separates tokens and the newline that separates lines.
NOT_WORD_SPACE_OR_NEWLINE = "[^A-Za-z0-9 \n]"


def small_files(spark: SparkSession, tables_dir: str, columns=("path", "content")) -> DataFrame:
    return read_table(spark, tables_dir, "small_files", list(columns))


def lenient_text(content: str) -> Column:
    """Bytes as UTF-8 text, with a replacement character for what isn't."""
    return F.make_valid_utf8(F.col(content).cast("string"))


def _empty_files(folders: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The files without content in each folder (a path with its file system) and below it; or the path itself, if it is one."""
    from pyarrow import fs

    for batch in folders:
        found = []
        for folder in batch["folder"]:
            filesystem, root = fs.FileSystem.from_uri(folder)
            scheme = folder[: len(folder) - len(root)]
            here = filesystem.get_file_info(root)
            for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True)) if here.type == fs.FileType.Directory else [here]:
                if info.type == fs.FileType.File and info.size == 0 and not info.base_name.startswith(("_", ".")):
                    found.append((scheme + info.path, b"", 0, info.mtime_ns // 1000))
        yield pd.DataFrame(found, columns=["path", "content", "length", "modified"])


def read_small_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of files, subfolders included, as rows (path, content, length, modified), byte for byte.

    Spark's file sources skip files without content.  Tasks look for those, one
    for each folder directly below ``path``.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    read = raw.select("path", "content", "length", F.col("modificationTime").alias("modified"))
    top = qualified_path(spark, path).rstrip("/")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(top)
    entries = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    below = [(e.getPath().toString(),) for e in entries if e.isDirectory() or e.getLen() == 0]
    folders = spark.createDataFrame(below, "folder string").repartition(max(1, min(len(below), 10_000)))
    empty = folders.mapInPandas(_empty_files, "path string, content binary, length bigint, modified bigint")
    return read.unionByName(empty.withColumn("modified", F.timestamp_micros("modified")))


def folder_of(path: str = "path"):
    """A file's folder: its path up to (not including) the last slash."""
    return F.regexp_extract(F.col(path), r"^(.*)/[^/]*$", 1)


def compact_small_files(spark: SparkSession, tables_dir: str, separator: str | None = None) -> DataFrame:
    """One row per folder: its files' contents concatenated in path order."""
    return compact_by_folder(small_files(spark, tables_dir), separator)


def compact_by_folder(files: DataFrame, separator: str | None = None) -> DataFrame:
    """Folders of (path, content) rows: dir, files, content, bytes.

    Each content is followed by ``separator`` when one is given.  The merged
    content of a folder is one text, so a folder must fit in one row and bytes
    that aren't UTF-8 are replaced; the file writer (``write_compacted_folders``)
    streams and copies all bytes instead.
    """
    sep = F.lit(separator or "")
    text = lenient_text("content") if dict(files.dtypes)["content"] == "binary" else F.col("content")
    files = files.select(folder_of().alias("dir"), "path", text.alias("content"))
    grouped = files.groupBy("dir").agg(
        F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list(F.struct("path", "content"))).alias("_f")
    )
    content = F.array_join(F.transform("_f", lambda f: F.concat(f["content"], sep)), "")
    return grouped.select("dir", "files", content.alias("content")).withColumn("bytes", F.octet_length("content").cast("bigint"))


def run_compact_small_files(spark: SparkSession, tables_dir: str, output: str, separator: str | None = None):
    """Write one merged file per folder, ``<output>/<folder>.txt``; sources are kept.

    Fails, writing nothing, if a target file exists.
    """
    return write_compacted_folders(small_files(spark, tables_dir), output, separator)


def write_compacted_folders(files: DataFrame, output: str, separator: str | None = None):
    """Write one merged file ``<output>/<folder>.txt`` per folder of (path, content) rows."""
    files = files.select(folder_of().alias("dir"), "path", "content")
    return write_grouped_files(files, "dir", "path", "content", output, lambda d: d + ".txt", separator)


def compact_small_files_to_n(spark: SparkSession, tables_dir: str, m: int = 16, separator: str | None = None) -> DataFrame:
    """Place every small file in one of at most ``m`` output files, in path order."""
    return place_in_parts(small_files(spark, tables_dir, ("path", "length")), m, separator)


def place_in_parts(files: DataFrame, m: int = 16, separator: str | None = None) -> DataFrame:
    """Place every (path, length) row in one of at most ``m`` output files, in path order.

    Output: path, part (0-based), start (byte offset of the file's content
    in its part).  Parts follow the running byte total in path order, so
    ``part`` never decreases as paths rise and parts have similar sizes.

    The running total is computed without a single-task window: paths are
    range-partitioned, each range sums its rows, a window over one row per
    range gives each range its starting total (as many rows as ranges), and
    a window inside each range adds the rows before it.
    """
    spark = files.sparkSession
    sep_len = len((separator or "").encode("utf-8"))
    files = files.select("path", (F.col("length") + F.lit(sep_len)).cast("bigint").alias("w"))
    # Weight one byte per file on top of its size so empty files also advance.
    files = files.withColumn("weight", F.col("w") + F.lit(1))
    ranges = max(1, spark.sparkContext.defaultParallelism)
    # A row's range is stored once: computed again in another branch, it could differ.
    checkpoint_root(spark)
    ranged = files.repartitionByRange(ranges, "path").withColumn("rid", F.spark_partition_id()).checkpoint()

    per_range = ranged.groupBy("rid").agg(F.sum("w").alias("rw"), F.sum("weight").alias("rweight"))
    before = Window.orderBy("rid").rowsBetween(Window.unboundedPreceding, -1)
    range_start = per_range.select(
        "rid",
        F.coalesce(F.sum("rw").over(before), F.lit(0)).alias("w0"),
        F.coalesce(F.sum("rweight").over(before), F.lit(0)).alias("weight0"),
    )
    inside = Window.partitionBy("rid").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "path",
        "rid",
        F.coalesce(F.sum("w").over(inside), F.lit(0)).alias("w_local"),
        F.coalesce(F.sum("weight").over(inside), F.lit(0)).alias("weight_local"),
    )
    placed = local.join(F.broadcast(range_start), "rid").select(
        "path", (F.col("w0") + F.col("w_local")).alias("offset"), (F.col("weight0") + F.col("weight_local")).alias("wpos")
    )
    total = files.select(F.sum("weight")).scalar()
    part = F.least(F.floor(F.col("wpos") * F.lit(m) / total), F.lit(m - 1)).cast("int")
    placed = placed.withColumn("part", part)
    part_start = placed.groupBy("part").agg(F.min("offset").alias("p0"))
    return placed.join(F.broadcast(part_start), "part").select("path", "part", (F.col("offset") - F.col("p0")).alias("start"))


def run_compact_small_files_to_n(
    spark: SparkSession, tables_dir: str, output: str, m: int = 16, separator: str | None = None
):
    """Write at most ``m`` files ``<output>/part-NNNNN``; sources are kept."""
    return write_parts(small_files(spark, tables_dir), output, m, separator)


def write_parts(files: DataFrame, output: str, m: int = 16, separator: str | None = None):
    """Write (path, content) rows into at most ``m`` files ``<output>/part-NNNNN``."""
    sized = files.select("path", F.octet_length("content").alias("length"))
    placed = files.join(place_in_parts(sized, m, separator), "path")
    return write_grouped_files(placed, "part", "path", "content", output, lambda p: f"part-{int(p):05d}", separator)


def _content_word_counts(texts: DataFrame, text: str) -> DataFrame:
    cleaned = F.regexp_replace(F.col(text), NOT_WORD_SPACE_OR_NEWLINE, "")
    ws = texts.select(F.explode(F.split(cleaned, "[ \n]")).alias("word")).where(F.col("word") != "")
    return ws.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def small_files_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned word count over whole small files (lines split at newlines)."""
    return _content_word_counts(small_files(spark, tables_dir, ("content",)), "content")


def archive_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archives", ["path", "length", "content"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Archives from a Parquet table (``*.parquet``) or a folder of archive files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("path", "length", "content")
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length", "content")


def expand_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per regular member of every readable archive."""
    return arc.members(arc.scan_archives(archive_table(spark, tables_dir)))


def quarantine_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that cannot be read completely, with a reason."""
    s = arc.status(arc.scan_archives(archive_table(spark, tables_dir), contents=False))
    return s.where(~F.col("readable")).select("path", "length", "reason")


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format, readability, member count and unpacked bytes of every archive."""
    s = arc.status(arc.scan_archives(archive_table(spark, tables_dir), contents=False))
    return s.select("path", arc.format_column().alias("format"), "readable", "members", "bytes")


def archive_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned word count over the ``.txt`` members of readable archives."""
    m = expand_archives(spark, tables_dir).where(F.col("member").endswith(".txt"))
    return _content_word_counts(m.select(lenient_text("content").alias("text")), "text")


def run_expand_archives(spark: SparkSession, input_path: str, output: str, quarantine_output: str) -> None:
    """Write member rows and the quarantine of unreadable uploads as tables.

    The decoded scan is checkpointed once (to ``spark.checkpoint.dir``) so
    the members and the quarantine come from a single pass over the uploads.
    """
    scan = arc.scan_archives(read_archives(spark, input_path)).checkpoint()
    arc.members(scan).write.mode("errorifexists").parquet(output)
    s = arc.status(scan)
    s.where(~F.col("readable")).select("path", "length", "reason").write.mode("errorifexists").parquet(quarantine_output)


# Expected-result SQL (DuckDB) for the small-file jobs.
COMPACT_SMALL_FILES_SQL = r"""WITH f AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, path, content FROM small_files
)
SELECT dir, count(*)::BIGINT AS files, string_agg(content, '' ORDER BY path) AS content,
       strlen(string_agg(content, '' ORDER BY path))::BIGINT AS bytes
FROM f GROUP BY dir"""
SMALL_FILES_WORD_COUNT_SQL = r"""WITH l AS (
  SELECT regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line FROM small_files
), t AS (SELECT unnest(string_split(line, ' ')) AS token FROM l),
w AS (SELECT regexp_replace(token, '[^A-Za-z0-9]', '', 'g') AS word FROM t)
SELECT word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY word"""
