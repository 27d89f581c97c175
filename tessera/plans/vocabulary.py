"""Vocabulary of any period, from one stored summary per landing day.

A summary holds the day's number of words and a HyperLogLog sketch of them.
Sketches can be united, so a word that occurs on several days counts once.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import cleaned_words
from tessera.plans.corpus import corpus
from tessera.session import fresh_folder

SUMMARIES = "words bigint, sketch binary, day date"
#: Sketches of 2^14 registers are off by about 0.8 %.
SKETCH_BITS = 14


def store_daily_vocabulary(spark: SparkSession, tables_dir: str, store: str, days: Iterable | None = None) -> None:
    """Write the summaries of ``days`` (all landing days when None); a day that was there is replaced."""
    lines = corpus(spark, tables_dir, ["modified", "line"]).select(F.to_date("modified").alias("day"), "line").where("day is not null")
    if days is not None:
        lines = lines.where(F.col("day").isin([F.lit(str(d)).cast("date") for d in days]))
    found = lines.select("day", F.explode_outer(cleaned_words("line")).alias("word"))
    summaries = found.groupBy("day").agg(F.count("word").alias("words"), F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch"))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def month_runs(first: datetime.date, last: datetime.date) -> list[tuple[datetime.date, datetime.date]]:
    """First and last day of every run of whole calendar months from ``first``'s to ``last``'s."""
    numbers = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    begins = {m: datetime.date(m // 12, m % 12 + 1, 1) for m in [*numbers, numbers.stop]}
    return [(begins[a], begins[b + 1] - datetime.timedelta(days=1)) for a in numbers for b in numbers if a <= b]


def vocabulary_of_periods(spark: SparkSession, store: str, periods: list[tuple[datetime.date, datetime.date]] | None = None) -> DataFrame:
    """Words and estimated distinct words of each period (first and last day), from the stored summaries alone.

    Without ``periods``, every run of whole months that the summaries reach into is one.
    """
    summaries = spark.read.schema(SUMMARIES).parquet(store)
    if periods is None:
        first, last = summaries.agg(F.min("day"), F.max("day")).first()
        periods = month_runs(first, last) if first else []
    asked = spark.createDataFrame(periods, "first_day date, last_day date")
    # The periods are the caller's list or runs of months: as few as a calendar has.
    within = summaries.join(F.broadcast(asked), F.col("day").between(F.col("first_day"), F.col("last_day")))
    united = within.groupBy("first_day", "last_day").agg(F.sum("words").alias("words"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_est"))
    return asked.join(united, ["first_day", "last_day"], "left").na.fill(0, ["words"]).na.fill(0.0, ["distinct_est"])


def vocabulary_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise all landing days into a new store and answer every run of months from it."""
    store = fresh_folder(spark, "daily-vocabulary")
    store_daily_vocabulary(spark, tables_dir, store)
    return vocabulary_of_periods(spark, store)
