"""Jobs over stored ``key<TAB>count`` results of earlier runs (``result_lines``).

A stored line is valid when, after dropping one trailing carriage return,
it holds a tab and the text after the first tab is a decimal integer
(optional minus, digits only) that fits a signed 64-bit value.  The key is
the text before the first tab, exactly as stored: it may be empty, start
with a quote, or hold commas and non-ASCII letters.  Invalid lines (no tab,
a non-integer count, a line cut short) go to a quarantine.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import NOT_WORD_CHAR, drop_cr
from tessera.operators import entropy
from tessera.session import numbered, qualified_path, staged
from tessera.sinks.kv_text import write_kv_text
from tessera.sinks.stored import read_parts, replace_all
from tessera.sources.tables import read_table, scan_text

COUNT_RE = r"\A-?[0-9]+\z"
FILES = "path string, modified timestamp_ntz"
LATEST = f"key string, n bigint, {FILES}"


def result_lines(spark: SparkSession, tables_dir: str, columns=("path", "byte_offset", "line")) -> DataFrame:
    return read_table(spark, tables_dir, "result_lines", list(columns))


def check_count_lines(lines: DataFrame) -> DataFrame:
    """Add the checks of a stored line: ``_tab``, ``_key``, ``_count_text`` and ``_n``."""
    t = drop_cr("line")
    tab = F.instr(t, "\t")
    count_text = t.substr(tab + 1, F.length(t))
    return lines.select(
        "*",
        (tab > 0).alias("_tab"),
        t.substr(F.lit(1), tab - 1).alias("_key"),
        count_text.alias("_count_text"),
        F.when(count_text.rlike(COUNT_RE), count_text.try_cast("bigint")).alias("_n"),
    )


def _reason() -> Column:
    return (
        F.when(~F.col("_tab"), F.lit("no tab"))
        .when(~F.col("_count_text").rlike(COUNT_RE), F.lit("count is not an integer"))
        .otherwise(F.lit("count does not fit 64 bits"))
    )


def parse_count_lines(lines: DataFrame, keep=("path", "byte_offset")) -> DataFrame:
    """Valid stored lines as ``keep`` columns, ``key`` and ``n``."""
    c = check_count_lines(lines)
    return c.where(F.col("_tab") & F.col("_n").isNotNull()).select(*keep, F.col("_key").alias("key"), F.col("_n").alias("n"))


def quarantine_count_lines(lines: DataFrame, keep=("path", "byte_offset")) -> DataFrame:
    """Invalid stored lines as ``keep`` columns, the raw line and a reason."""
    c = check_count_lines(lines)
    bad = ~(F.col("_tab") & F.col("_n").isNotNull())
    return c.where(bad).select(*keep, "line", _reason().alias("reason"))


def read_count_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stored lines as typed rows: path, byte_offset, key, n."""
    return parse_count_lines(result_lines(spark, tables_dir))


def quarantine_count_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected stored lines with the failed check."""
    return quarantine_count_lines(result_lines(spark, tables_dir))


def merge_count_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count per key over all stored runs, and how many runs hold it."""
    return merged_counts(result_lines(spark, tables_dir))


def merged_counts(lines: DataFrame) -> DataFrame:
    """Total count per key of stored (path, line) rows, and how many files hold it."""
    rows = parse_count_lines(lines, keep=("path",))
    per_run = rows.groupBy("key", "path").agg(F.sum("n").alias("n"))
    return per_run.groupBy("key").agg(F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("runs"))


def merged_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Total and newest count per key of the result folders that earlier jobs wrote under ``folder``.

    A run is a folder of files; ``last_run`` is the greatest path, below
    ``folder``, of a run that has the key, and ``last_n`` its count there.
    """
    no_host = r"^[A-Za-z0-9+.-]+:(//[^/]*)?"
    root = re.sub(no_host, "", qualified_path(spark, folder)).rstrip("/")
    # Spark gives file paths as in a URL; there, a plus sign stands for itself.
    path = F.url_decode(F.replace(F.regexp_replace("path", no_host, ""), F.lit("+"), F.lit("%2B")))
    run = F.regexp_replace(path.substr(F.lit(len(root) + 1), F.length(path)), "/[^/]*$", "")
    rows = parse_count_lines(scan_text(spark, folder).select(run.alias("run"), "line"), keep=("run",))
    per_run = rows.groupBy("key", "run").agg(F.sum("n").alias("n"))
    runs = numbered(rows.select("run").distinct(), "run")
    merged = per_run.join(runs, "run").groupBy("key").agg(
        F.sum("n").alias("n"), F.count("*").alias("runs"), F.max("ordinal").alias("ordinal"), F.max_by("n", "ordinal").alias("last_n")
    )
    return merged.join(runs, "ordinal").select("key", "n", "runs", F.col("run").alias("last_run"), "last_n")


def _pick(rows: DataFrame, newest: bool = True) -> DataFrame:
    """Of ``rows`` (key, n, path, modified), each key's row from the newest or the earliest file."""
    files = numbered(rows.select("path", "modified").distinct(), "modified", "path")
    sign = 1 if newest else -1
    found = rows.join(files, ["path", "modified"]).groupBy("key").agg(F.max_by("n", sign * F.col("ordinal")).alias("n"), (sign * F.max(sign * F.col("ordinal"))).alias("ordinal"))
    return found.join(files, "ordinal").select("key", "n", "path", "modified")


def _dated_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = result_lines(spark, tables_dir, ("path", "line", "modified"))
    return parse_count_lines(lines, keep=("path", "modified"))


def latest_count_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's count from the newest file holding it (ties: greater path).

    Files are numbered by age, so each task keeps one candidate of fixed width
    per key, and a key present in every run still shuffles one row per task.
    """
    return _pick(_dated_counts(spark, tables_dir))


def run_latest_count_results(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Merge the newest count of every key into a stored table keyed by key.

    Each run merges the result files that the store hasn't seen; a key keeps
    the value of the newest file holding it (ties: greater path), so an older
    file merged later never replaces a newer value, and merging a file again
    after a stopped run changes nothing.  Returns the stored table: key, n,
    path, modified.
    """
    latest, seen = posixpath.join(store, "latest"), posixpath.join(store, "files")
    stored = read_parts(spark, latest, LATEST)
    files = result_lines(spark, tables_dir, ("path", "modified")).distinct()
    if not stored.isEmpty():
        files = files.join(read_parts(spark, seen, FILES), ["path", "modified"], "left_anti")
    files = staged(files, "new-result-files")
    if not files.isEmpty():
        new = _dated_counts(spark, tables_dir).join(files, ["path", "modified"], "left_semi")
        replace_all(_pick(stored.unionByName(new.select(*stored.columns))), latest)
        files.write.mode("append").parquet(seen)
    return read_parts(spark, latest, LATEST)


def first_count_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's count from the earliest file holding it (ties: smaller path)."""
    return _pick(_dated_counts(spark, tables_dir), newest=False)


def clean_from_raw_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned-word counts from stored raw-token counts, without the corpus."""
    rows = parse_count_lines(result_lines(spark, tables_dir, ("line",)), keep=())
    cleaned = rows.select(F.regexp_replace("key", NOT_WORD_CHAR, "").alias("word"), "n").where(F.col("word") != "")
    return cleaned.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def entropy_from_count_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy of the merged key distribution of all stored runs."""
    rows = parse_count_lines(result_lines(spark, tables_dir, ("line",)), keep=())
    merged = rows.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
    h = entropy.entropy_total(merged)
    return h.select(F.col("distinct").alias("keys"), "total", "entropy_bits")


def run_merge_count_results(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write merged ``key<TAB>count`` lines sorted by key bytes."""
    write_kv_text(merge_count_results(spark, tables_dir), "key", "n", output)


def run_merge_result_folders(spark: SparkSession, folder: str, output: str, quarantine_output: str, newest_output: str | None = None) -> None:
    """Merge the result folders that earlier jobs wrote under ``folder``, for the next job to read.

    Writes the total of each key and, if asked for, its count in the newest run,
    both as ``key<TAB>count`` lines sorted by key bytes, and a table of the
    invalid lines with their files.
    """
    lines = scan_text(spark, folder)
    write_kv_text(merged_counts(lines), "key", "n", output)
    if newest_output:
        write_kv_text(merged_runs(spark, folder), "key", "last_n", newest_output)
    quarantine_count_lines(lines, keep=("path",)).write.mode("errorifexists").parquet(quarantine_output)


def run_read_count_results(spark: SparkSession, tables_dir: str, output: str, quarantine_output: str) -> None:
    """Write the typed rows and the quarantine of rejected lines as tables."""
    read_count_results(spark, tables_dir).write.mode("errorifexists").parquet(output)
    quarantine_count_results(spark, tables_dir).write.mode("errorifexists").parquet(quarantine_output)


# Expected-result SQL (DuckDB) for the stored-result jobs.
VALID_COUNT_LINES_SQL = r"""
rl AS (
  SELECT path, byte_offset, line, modified, regexp_replace(line, '\r$', '') AS t FROM result_lines
), split AS (
  SELECT *, strpos(t, chr(9)) AS tab FROM rl
), parsed AS (
  SELECT *, CASE WHEN tab > 0 THEN substr(t, 1, tab - 1) END AS key,
         CASE WHEN tab > 0 AND regexp_full_match(substr(t, tab + 1), '-?[0-9]+')
              THEN TRY_CAST(substr(t, tab + 1) AS BIGINT) END AS n
  FROM split
), valid AS (SELECT * FROM parsed WHERE n IS NOT NULL)"""

READ_COUNT_RESULTS_SQL = f"WITH {VALID_COUNT_LINES_SQL} SELECT path, byte_offset, key, n FROM valid"
REJECTED_COUNT_LINES_SQL = f"WITH {VALID_COUNT_LINES_SQL} SELECT path, byte_offset, line FROM parsed WHERE n IS NULL"
MERGE_COUNT_RESULTS_SQL = (
    f"WITH {VALID_COUNT_LINES_SQL} SELECT key, sum(n)::BIGINT AS n, count(DISTINCT path)::BIGINT AS runs FROM valid GROUP BY key"
)
LATEST_COUNT_RESULTS_SQL = f"""WITH {VALID_COUNT_LINES_SQL}
SELECT key, n, path, modified FROM (
  SELECT key, n, path, modified, row_number() OVER (PARTITION BY key ORDER BY modified DESC, path DESC) AS r FROM valid
) WHERE r = 1"""
FIRST_COUNT_RESULTS_SQL = f"""WITH {VALID_COUNT_LINES_SQL}
SELECT key, n, path, modified FROM (
  SELECT key, n, path, modified, row_number() OVER (PARTITION BY key ORDER BY modified, path) AS r FROM valid
) WHERE r = 1"""
CLEAN_FROM_RAW_RESULTS_SQL = f"""WITH {VALID_COUNT_LINES_SQL},
c AS (SELECT regexp_replace(key, '[^A-Za-z0-9]', '', 'g') AS word, n FROM valid)
SELECT word, sum(n)::BIGINT AS n FROM c WHERE word <> '' GROUP BY word"""
ENTROPY_FROM_COUNT_RESULTS_SQL = f"""WITH {VALID_COUNT_LINES_SQL},
m AS (SELECT key, sum(n) AS n FROM valid GROUP BY key HAVING sum(n) > 0),
t AS (SELECT n, sum(n) OVER () AS total FROM m)
SELECT count(*)::BIGINT AS keys, sum(n)::BIGINT AS total, sum((n / total) * log2(total / n)) AS entropy_bits
FROM t HAVING count(*) > 0"""
