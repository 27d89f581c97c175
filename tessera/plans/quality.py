"""Data-quality reports over the landed files: late landings, repeated
deliveries, per-run and per-file validation, kinds of archive members, and
word counts by the period in the path.

Late files matter to every job that partitions by landing day or merges
daily partials: a file whose landing time lies weeks after the period in
its path changes old totals.  Repeated deliveries are counted every time by
the line jobs, so it is worth knowing where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.files import archive_table
from tessera.plans.weather import station_of
from tessera.sources import archives
from tessera.sources.fasta import assign_records
from tessera.sources.tables import read_table


def _per_file(lines: DataFrame, *extra: str) -> DataFrame:
    """One row per file with its earliest landing time (and ``extra`` columns)."""
    return lines.groupBy("path", *extra).agg(F.min("modified").alias("landed"))


def late_corpus_files_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: files, files landing after the month in their path, worst delay.

    A corpus path holds ``/<yyyy-mm>/``; a file is late when its landing date
    is after the last day of that month, and ``max_days_late`` counts days
    past that last day (null when no file is late).
    """
    files = _per_file(read_table(spark, tables_dir, "corpus_lines", ["path", "source", "modified"]), "source")
    month = F.to_date(F.concat(F.regexp_extract("path", r"/(\d{4}-\d{2})/", 1), F.lit("-01")))
    days = F.datediff(F.to_date("landed"), F.last_day(month))
    flagged = files.select("source", F.when(days > 0, days).alias("late_days"))
    return flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("late_days").alias("late_files"),
        F.max("late_days").alias("max_days_late"),
    )


def late_weather_files_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: files, files landing after the date in their name, worst delay in days."""
    files = _per_file(read_table(spark, tables_dir, "weather_lines", ["path", "modified"]))
    day = F.to_date(F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})-[^/]*$", 1))
    days = F.datediff(F.to_date("landed"), day)
    flagged = files.select(station_of().alias("station"), F.when(days > 0, days).alias("late_days"))
    return flagged.groupBy("station").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("late_days").alias("late_files"),
        F.max("late_days").alias("max_days_late"),
    )


def repeated_corpus_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus files with repeated rows: rows, distinct line offsets and extra rows.

    Rows with the same (path, byte_offset) are copies of one line, so
    ``rows - lines`` is how many rows the line jobs count more than once.
    """
    lines = read_table(spark, tables_dir, "corpus_lines", ["path", "byte_offset"])
    per_line = lines.groupBy("path", "byte_offset").agg(F.count(F.lit(1)).alias("copies"))
    per_file = per_line.groupBy("path").agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("lines"))
    return per_file.where(F.col("rows") > F.col("lines")).select("path", "rows", "lines", (F.col("rows") - F.col("lines")).alias("extra_rows"))


def archive_member_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular members of readable archives per file extension, with unpacked bytes.

    The extension is the lower-cased text after the last dot of the member's
    base name (empty when there is none).
    """
    members = archives.members(archives.scan_archives(archive_table(spark, tables_dir), contents=False))
    base = F.element_at(F.split("member", "/"), -1)
    ext = F.when(base.contains("."), F.lower(F.element_at(F.split(base, r"\."), -1))).otherwise(F.lit(""))
    return members.groupBy(ext.alias("extension")).agg(
        F.count(F.lit(1)).alias("members"), F.sum("size").cast("bigint").alias("bytes")
    )


# Expected-result SQL (DuckDB) for the quality reports.
LATE_CORPUS_FILES_BY_SOURCE_SQL = r"""WITH f AS (
  SELECT path, source, min(modified) AS landed FROM corpus_lines GROUP BY path, source
), d AS (
  SELECT source, date_diff('day', last_day(strptime(regexp_extract(path, '/([0-9]{4}-[0-9]{2})/', 1) || '-01', '%Y-%m-%d')),
                           CAST(landed AS DATE)) AS days FROM f
)
SELECT source, count(*)::BIGINT AS files, count(CASE WHEN days > 0 THEN 1 END)::BIGINT AS late_files,
       max(CASE WHEN days > 0 THEN days END)::INT AS max_days_late
FROM d GROUP BY source"""
LATE_WEATHER_FILES_BY_STATION_SQL = r"""WITH f AS (
  SELECT path, min(modified) AS landed FROM weather_lines GROUP BY path
), d AS (
  SELECT string_split(path, '/')[-2] AS station,
         date_diff('day', CAST(strptime(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})-[^/]*$', 1), '%Y-%m-%d') AS DATE),
                   CAST(landed AS DATE)) AS days FROM f
)
SELECT station, count(*)::BIGINT AS files, count(CASE WHEN days > 0 THEN 1 END)::BIGINT AS late_files,
       max(CASE WHEN days > 0 THEN days END)::INT AS max_days_late
FROM d GROUP BY station"""
REPEATED_CORPUS_DELIVERIES_SQL = """SELECT path, count(*)::BIGINT AS rows, count(DISTINCT byte_offset)::BIGINT AS lines,
       (count(*) - count(DISTINCT byte_offset))::BIGINT AS extra_rows
FROM corpus_lines GROUP BY path HAVING count(*) > count(DISTINCT byte_offset)"""


def word_count_by_path_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned word counts per month folder of the corpus path (``yyyy-mm``).

    These are the partial results a monthly rerun merges; unlike counts by
    landing day, they do not move when a file lands late.
    """
    from tessera.operators import words

    lines = read_table(spark, tables_dir, "corpus_lines", ["path", "line"])
    month = F.regexp_extract("path", r"/(\d{4}-\d{2})/", 1).alias("month")
    return words.word_counts(lines.select(month, "line"), by=["month"])


def count_results_by_run_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored run folder: part files, lines, valid lines, rejected lines and the count total."""
    from tessera.plans.results import check_count_lines

    lines = read_table(spark, tables_dir, "result_lines", ["path", "line"])
    c = check_count_lines(lines).select(
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("run"),
        "path",
        (F.col("_tab") & F.col("_n").isNotNull()).alias("ok"),
        "_n",
    )
    per_file = c.groupBy("run", "path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("ok").cast("long")).alias("valid"),
        F.sum(F.when(F.col("ok"), F.col("_n"))).alias("total"),
    )
    agg = per_file.groupBy("run").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("valid").cast("bigint").alias("valid"),
        F.sum("total").cast("bigint").alias("total"),
    )
    return agg.select("run", "files", "lines", "valid", (F.col("lines") - F.col("valid")).alias("rejected"), "total")


def fasta_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per FASTA file: lines, headers, blank lines, CRLF lines and lines before the first header."""
    lines = read_table(spark, tables_dir, "fasta_lines", ["path", "byte_offset", "line"])
    is_header = F.col("line").startswith(">")
    per_file = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(is_header.cast("long")).cast("bigint").alias("headers"),
        F.sum((F.regexp_replace("line", r"\r\z", "") == "").cast("long")).cast("bigint").alias("blank_lines"),
        F.sum(F.col("line").endswith("\r").cast("long")).cast("bigint").alias("crlf_lines"),
    )
    # Lines before the first header belong to no record in the block-wise
    # record scan, which never gathers a whole file in one task.
    lead = assign_records(lines, measures={}).where(F.col("record").isNull()).groupBy("path").agg(F.count(F.lit(1)).alias("before_first_header"))
    return per_file.join(lead, "path", "left").select(
        "path", "lines", "headers", "blank_lines", "crlf_lines",
        F.coalesce("before_first_header", F.lit(0)).cast("bigint").alias("before_first_header"),
    )


WORD_COUNT_BY_PATH_MONTH_SQL = r"""WITH l AS (
  SELECT regexp_extract(path, '/([0-9]{4}-[0-9]{2})/', 1) AS month, line FROM corpus_lines
), t AS (SELECT month, unnest(string_split(line, ' ')) AS token FROM l),
w AS (SELECT month, regexp_replace(token, '[^A-Za-z0-9]', '', 'g') AS word FROM t)
SELECT month, word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY month, word"""
COUNT_RESULTS_BY_RUN_CHECK_SQL = r"""WITH rl AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS run, regexp_replace(line, '\r$', '') AS t FROM result_lines
), p AS (
  SELECT run, path, CASE WHEN strpos(t, chr(9)) > 0 AND regexp_full_match(substr(t, strpos(t, chr(9)) + 1), '-?[0-9]+')
                         THEN TRY_CAST(substr(t, strpos(t, chr(9)) + 1) AS BIGINT) END AS n FROM rl
)
SELECT run, count(DISTINCT path)::BIGINT AS files, count(*)::BIGINT AS lines, count(n)::BIGINT AS valid,
       (count(*) - count(n))::BIGINT AS rejected, sum(n)::BIGINT AS total
FROM p GROUP BY run"""
FASTA_FILE_CHECK_SQL = r"""WITH f AS (
  SELECT path, byte_offset, line, starts_with(line, '>') AS hdr FROM fasta_lines
), first AS (SELECT path, min(CASE WHEN hdr THEN byte_offset END) AS fh FROM f GROUP BY path)
SELECT f.path, count(*)::BIGINT AS lines, sum(hdr::INT)::BIGINT AS headers,
       sum((regexp_replace(line, '\r$', '') = '')::INT)::BIGINT AS blank_lines,
       sum(ends_with(line, chr(13))::INT)::BIGINT AS crlf_lines,
       sum((fh IS NULL OR byte_offset < fh)::INT)::BIGINT AS before_first_header
FROM f JOIN first USING (path) GROUP BY f.path"""
