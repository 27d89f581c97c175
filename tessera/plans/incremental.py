"""Daily incremental jobs: each landing day's partial results are merged into a stored total.

A store holds four tables.  ``partials`` has the results of every landing day, by
the calendar date of ``modified``, and ``days`` a signature of each day's input,
written after them.  A day whose input has a new signature, because files landed
since, is computed again and takes the place of its older results.  So running at
any time of the day loses nothing and counts nothing twice, and catching up on
many days takes one pass.  ``totals`` is what all days add up to.  New days are
added to it; it is added up anew when an older day changed or when a run was
stopped before it wrote the totals.  ``rejected`` has invalid lines by day.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import words
from tessera.plans.corpus import corpus
from tessera.plans.weather import MERGE_MEAN_PARTIALS_SQL, weather_lines
from tessera.session import fresh_folder, staged
from tessera.sinks.stored import read_parts, replace_all, replace_parts
from tessera.sources import weather as wx

DAYS = "signature string, day date"
WORD_COUNTS = "word string, n bigint"
WIND_SUMS = "month string, sum_wind double, n bigint"
REJECTED_LINES = "path string, byte_offset bigint, line string, reason string"


def committed_days(spark: SparkSession, store: str) -> DataFrame:
    """The landing days whose results are stored, with the signature of their input."""
    return read_parts(spark, posixpath.join(store, "days"), DAYS)


def results_by_day(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """The rows of ``table`` of all committed days."""
    rows = read_parts(spark, posixpath.join(store, table), f"{schema}, {DAYS}")
    return rows.join(committed_days(spark, store), ["day", "signature"])


def changed_days(committed: DataFrame, lines: DataFrame, days: Iterable | None) -> DataFrame:
    """Days, of those asked for, that hold other lines than when they were committed; with their new signature."""
    line_id = F.xxhash64("path", "byte_offset")
    signature = F.concat_ws(" ", F.count("*"), F.bit_xor(line_id), F.min(line_id), F.max("modified"))
    found = lines.where("day is not null")
    if days is not None:
        found = found.where(F.col("day").isin([F.lit(str(d)).cast("date") for d in days]))
    return staged(found.groupBy("day").agg(signature.alias("signature")).join(committed, ["day", "signature"], "left_anti"), "changed-days")


def _state(days: DataFrame) -> str:
    """A short name for a set of days and signatures."""
    return days.agg(F.concat_ws(" ", F.count("*"), F.bit_xor(F.xxhash64("day", "signature")))).first()[0]


def upsert_days(spark: SparkSession, store: str, changed: DataFrame, tables: dict[str, DataFrame], schema: str) -> DataFrame:
    """Store the results of the ``changed`` days and bring the totals up to date; returns them.

    ``tables`` are the results by ``day`` and ``signature``.  Of ``partials``,
    the first column of ``schema`` is the key and the others are added up.  The
    totals have these columns, and as ``day`` the last day that had the key.
    """
    before = committed_days(spark, store)
    had, only_new = _state(before), before.join(changed, "day").isEmpty()
    if not changed.isEmpty():
        for name, rows in tables.items():
            replace_parts(rows, posixpath.join(store, name), "day")
        replace_parts(changed, posixpath.join(store, "days"), "day")

    folder, of_totals = posixpath.join(store, "totals"), f"{schema}, day date, state string"
    totals = read_parts(spark, folder, of_totals)
    stands_for = totals.select("state").first()
    state = _state(committed_days(spark, store))
    if not stands_for or stands_for[0] != state:
        partials = results_by_day(spark, store, "partials", schema).drop("signature")
        if stands_for and stands_for[0] == had and only_new:
            partials = partials.join(changed, "day", "left_semi").unionByName(totals.drop("state"))
        key, *sums = [c for c in partials.columns if c != "day"]
        added = partials.groupBy(key).agg(*[F.sum(c).alias(c) for c in sums], F.max("day").alias("day"))
        replace_all(added.withColumn("state", F.lit(state)), folder)
        totals = read_parts(spark, folder, of_totals)
    return totals.drop("state")


def run_daily_word_count_upsert(spark: SparkSession, tables_dir: str, store: str, days: Iterable | None = None) -> DataFrame:
    """Bring the stored word counts up to date; returns the totals: word, n, last_day.

    ``days`` limits the run to those landing days (all days when None).
    """
    day = F.to_date("modified").alias("day")
    landed = corpus(spark, tables_dir, ["path", "byte_offset", "modified"]).select("*", day)
    changed = changed_days(committed_days(spark, store), landed, days)
    lines = corpus(spark, tables_dir, ["modified", "line"]).select(day, "line").join(changed, "day")
    counts = words.word_counts(lines, by=["day", "signature"])
    return upsert_days(spark, store, changed, {"partials": counts}, WORD_COUNTS).withColumnRenamed("day", "last_day")


def daily_word_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily word-count job over every landing day into a new store."""
    return run_daily_word_count_upsert(spark, tables_dir, fresh_folder(spark, "daily-word-totals"))


def run_daily_mean_wind_upsert(spark: SparkSession, tables_dir: str, store: str, days: Iterable | None = None) -> DataFrame:
    """Bring the stored wind sums up to date; returns month, sum_wind, n, mean_wind.

    The rejected lines of each day are stored beside its sums, as the table ``rejected``.
    """
    lines = weather_lines(spark, tables_dir, ("path", "byte_offset", "line", "modified")).withColumn("day", F.to_date("modified"))
    changed = changed_days(committed_days(spark, store), lines, days)
    batch = lines.join(changed, "day")
    observed = wx.parse_observations(batch.withColumnRenamed("day", "landed"), keep=("landed", "signature"))
    sums = observed.groupBy(F.col("landed").alias("day"), "signature", "month").agg(F.sum("wind").alias("sum_wind"), F.count("*").alias("n"))
    rejected = wx.quarantine(batch, keep=("path", "byte_offset", "day", "signature"))
    totals = upsert_days(spark, store, changed, {"partials": sums, "rejected": rejected}, WIND_SUMS)
    return totals.select("month", "sum_wind", "n", (F.col("sum_wind") / F.col("n")).alias("mean_wind"))


def daily_mean_wind_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily mean-wind job over every landing day into a new store."""
    return run_daily_mean_wind_upsert(spark, tables_dir, fresh_folder(spark, "daily-mean-wind"))


# Expected-result SQL (DuckDB): what the stored summaries hold after every landing
# day has been merged, whatever the order of runs, reruns and restarts.
DAILY_WORD_COUNT_UPSERT_SQL = r"""WITH l AS (
  SELECT CAST(modified AS DATE) AS day, unnest(string_split(line, ' ')) AS token FROM corpus_lines
), w AS (SELECT day, regexp_replace(token, '[^A-Za-z0-9]', '', 'g') AS word FROM l)
SELECT word, count(*)::BIGINT AS n, max(day) AS last_day FROM w WHERE word <> '' GROUP BY word"""

DAILY_MEAN_WIND_UPSERT_SQL = MERGE_MEAN_PARTIALS_SQL
