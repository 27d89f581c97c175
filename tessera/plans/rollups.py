"""Summaries for people who watch the data: daily station figures, drift between
stored runs, and how late files move word totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import words
from tessera.plans.corpus import corpus
from tessera.plans.results import VALID_COUNT_LINES_SQL, parse_count_lines, result_lines
from tessera.plans.weather import VALID_WEATHER_SQL, observations, station_of


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines and mean temperature, humidity and wind per station and the date in the file's name."""
    day = F.to_date(F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})[^/]*$", 1))
    seen = observations(spark, tables_dir, ("path",)).select(station_of().alias("station"), day.alias("date"), "temp", "rh", "wind")
    means = [F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in ("temp", "rh", "wind")]
    return seen.groupBy("station", F.col("date").alias("day")).agg(F.count("*").alias("n"), *means)


def write_station_daily_summary(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write the daily figures as a table with a folder per day, so that a reader of few days opens few files."""
    summary = station_daily_summary(spark, tables_dir)
    summary.repartitionByRange("day", "station").write.mode("errorifexists").partitionBy("day").parquet(output)


def result_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose count differs between a job's stored run and the run before it.

    A run is a folder of result files and its job the folder above.  A key that
    a run doesn't have counts as 0 there, also when the run has no valid line.
    """
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("run")
    lines = result_lines(spark, tables_dir, ("path", "line"))
    of_job = Window.partitionBy(F.regexp_extract("run", "^(.*)/[^/]*$", 1)).orderBy("run")
    runs = lines.select(folder).distinct().select("run", F.lag("run").over(of_job).alias("previous_run"), F.lead("run").over(of_job).alias("next_run"))
    counts = parse_count_lines(lines, keep=("path",)).groupBy(folder, "key").agg(F.sum("n").alias("n")).join(runs, "run")
    # Each count is the later one of its own run and the earlier one of the next.
    nothing = F.lit(0).cast("long")
    own = F.struct("run", "previous_run", nothing.alias("before"), F.col("n").alias("after"))
    following = F.struct(F.col("next_run").alias("run"), F.col("run").alias("previous_run"), F.col("n").alias("before"), nothing.alias("after"))
    pairs = counts.select("key", F.explode(F.array(own, following)).alias("p")).where("p.run is not null and p.previous_run is not null")
    compared = pairs.groupBy("p.run", "p.previous_run", "key").agg(F.sum("p.before").alias("n_before"), F.sum("p.after").alias("n_after"))
    return compared.where("n_before != n_after")


def late_rows_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals by landing date, and with late files moved to the month in their path.

    A file is late when it lands after the month in its path has ended.
    """
    month = F.regexp_extract("path", r"^/data/corpus/[^/]*/(\d{4}-\d{2})/", 1)
    landed = F.to_date("modified").cast("string")
    late = (month != "") & (F.substring(landed, 1, 7) > month)
    lines = corpus(spark, tables_dir, ["path", "modified", "line"]).select("line", landed.alias("landed"), F.when(late, month).otherwise(landed).alias("moved"))
    counts = words.word_counts(lines, by=["landed", "moved"])
    nothing = F.lit(0).cast("long")
    both = F.array(
        F.struct(F.col("landed").alias("period"), F.col("n").alias("n_landed"), nothing.alias("n_moved")),
        F.struct(F.col("moved").alias("period"), nothing.alias("n_landed"), F.col("n").alias("n_moved")),
    )
    totals = counts.select("word", F.explode(both).alias("p")).groupBy("p.period", "word").agg(F.sum("p.n_landed").alias("n_landed"), F.sum("p.n_moved").alias("n_moved"))
    return totals.withColumn("change", F.col("n_moved") - F.col("n_landed"))


# Expected-result SQL (DuckDB).
STATION_DAILY_SUMMARY_SQL = f"""WITH {VALID_WEATHER_SQL}
SELECT string_split(path, '/')[4] AS station, string_split(path, '/')[-1][1:10]::DATE AS day, count(*)::BIGINT AS n,
       avg(temp) AS mean_temp, avg(rh) AS mean_rh, avg(wind) AS mean_wind
FROM obs GROUP BY 1, 2"""

RESULT_RUN_CHANGES_SQL = f"""WITH {VALID_COUNT_LINES_SQL}, runs AS (
  SELECT run, lag(run) OVER (PARTITION BY regexp_replace(run, '/[^/]*$', '') ORDER BY run) AS previous_run
  FROM (SELECT DISTINCT regexp_replace(path, '/[^/]*$', '') AS run FROM result_lines)
), counts AS (SELECT regexp_replace(path, '/[^/]*$', '') AS run, key, sum(n)::BIGINT AS n FROM valid GROUP BY 1, 2
), keys AS (
  SELECT r.run, r.previous_run, c.key FROM runs r JOIN counts c ON c.run IN (r.run, r.previous_run) WHERE r.previous_run IS NOT NULL GROUP BY ALL
)
SELECT k.run, k.previous_run, k.key, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after
FROM keys k LEFT JOIN counts a ON a.run = k.run AND a.key = k.key LEFT JOIN counts b ON b.run = k.previous_run AND b.key = k.key
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0)"""

LATE_ROWS_EFFECT_SQL = r"""WITH w AS (
  SELECT strftime(modified, '%Y-%m-%d') AS landed, string_split(path, '/')[5] AS month,
         regexp_replace(unnest(string_split(line, ' ')), '[^A-Za-z0-9]', '', 'g') AS word FROM corpus_lines
), v AS (SELECT *, CASE WHEN landed[1:7] > month THEN month ELSE landed END AS moved FROM w WHERE word <> ''),
t AS (SELECT landed AS period, word, 1 AS a, 0 AS b FROM v UNION ALL SELECT moved, word, 0, 1 FROM v)
SELECT period, word, sum(a)::BIGINT AS n_landed, sum(b)::BIGINT AS n_moved, (sum(b) - sum(a))::BIGINT AS change FROM t GROUP BY ALL"""
