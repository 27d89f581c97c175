import datetime
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import corpus, incremental, weather


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_daily_word_count_upsert_equals_batch_after_rerun_and_restart(spark, tables_dir, workdir):
    store = os.path.join(workdir, "totals")
    days = sorted(r[0] for r in corpus.corpus(spark, tables_dir, ["modified"]).select(F.to_date("modified")).distinct().collect())
    first, rest = days[: len(days) // 3], days[len(days) // 3 :]
    before = _rows(incremental.run_daily_word_count_upsert(spark, tables_dir, store, days=first))
    # Rerunning committed days changes nothing.
    files = _files(store)
    assert _rows(incremental.run_daily_word_count_upsert(spark, tables_dir, store, days=first[:2])) == before
    assert _files(store) == files
    # A restart picks up every remaining day exactly once.
    got = incremental.run_daily_word_count_upsert(spark, tables_dir, store)
    assert {r["day"] for r in incremental.committed_days(spark, store).collect()} == set(days)
    expected = {r["word"]: r["n"] for r in corpus.word_count_clean(spark, tables_dir).collect()}
    got_rows = {r["word"]: (r["n"], r["last_day"]) for r in got.collect()}
    assert {w: v[0] for w, v in got_rows.items()} == expected
    last = corpus.daily_word_counts(spark, tables_dir).groupBy("word").agg(F.max("day").alias("d"))
    assert {r["word"]: r["d"] for r in last.collect()} == {w: v[1] for w, v in got_rows.items()}
    assert set(rest)


def test_daily_mean_wind_upsert_equals_merged_partials(spark, tables_dir, workdir):
    store = os.path.join(workdir, "wind")
    days = sorted(r[0] for r in weather.weather_lines(spark, tables_dir, ["modified"]).select(F.to_date("modified")).distinct().collect())
    incremental.run_daily_mean_wind_upsert(spark, tables_dir, store, days=days[:5])
    incremental.run_daily_mean_wind_upsert(spark, tables_dir, store, days=days[:5])
    got = incremental.run_daily_mean_wind_upsert(spark, tables_dir, store)
    expected = {r["month"]: r for r in weather.merge_mean_partials(spark, tables_dir).collect()}
    got = {r["month"]: r for r in got.collect()}
    assert set(got) == set(expected)
    for m, r in got.items():
        assert r["n"] == expected[m]["n"]
        assert r["mean_wind"] == pytest.approx(expected[m]["mean_wind"], rel=1e-12)
    q = incremental.results_by_day(spark, store, "rejected", incremental.REJECTED_LINES)
    assert q.count() == weather.quarantine_weather_lines(spark, tables_dir).count()


def test_daily_jobs_match_sql(spark, tables_dir):
    from tests.oracle import assert_same_rows

    assert_same_rows(incremental.daily_word_count_upsert(spark, tables_dir), incremental.DAILY_WORD_COUNT_UPSERT_SQL, tables_dir)
    assert_same_rows(
        incremental.daily_mean_wind_upsert(spark, tables_dir), incremental.DAILY_MEAN_WIND_UPSERT_SQL, tables_dir, rel=1e-9
    )


def test_files_landing_on_a_committed_day_are_counted(spark, workdir):
    """A run at 08:00 and one at 20:00 of the same day; the second file lands between them."""

    def land(name, text, hour):
        at = datetime.datetime(2026, 3, 1, hour)
        rows = [(f"/data/corpus/a/2026-03/{name}", 0, text, "a", at)]
        spark.createDataFrame(rows, "path string, byte_offset bigint, line string, source string, modified timestamp_ntz").write.mode("append").parquet(os.path.join(workdir, "corpus_lines.parquet"))

    store = os.path.join(workdir, "store")
    land("one.txt", "tea and milk", 8)
    incremental.run_daily_word_count_upsert(spark, workdir, store)
    land("two.txt", "tea or water", 12)
    got = {r["word"]: r["n"] for r in incremental.run_daily_word_count_upsert(spark, workdir, store).collect()}
    assert got == {"tea": 2, "and": 1, "milk": 1, "or": 1, "water": 1}
    assert {r["word"]: r["n"] for r in incremental.run_daily_word_count_upsert(spark, workdir, store).collect()} == got
