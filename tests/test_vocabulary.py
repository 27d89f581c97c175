import datetime

import pytest
from pyspark.sql import functions as F

from tessera.operators import words
from tessera.plans import vocabulary
from tessera.plans.corpus import corpus


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_are_near_exact_counts(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lines = corpus(spark, folder, ["modified", "line"]).select(F.to_date("modified").alias("day"), "line")
    found = words.words(lines, ["day"]).collect()
    rows = vocabulary.vocabulary_by_period(spark, folder).collect()
    months = {r["first_day"] for r in rows}
    assert len(rows) == len(months) * (len(months) + 1) // 2 > 0
    for row in rows:
        inside = [r["word"] for r in found if row["first_day"] <= r["day"] <= row["last_day"]]
        assert row["words"] == len(inside)
        assert row["distinct_est"] == pytest.approx(len(set(inside)), rel=0.05)


def test_a_day_that_is_summarised_again_counts_once(spark, workdir):
    day = datetime.date(2026, 3, 1)
    rows = [("/data/corpus/a/2026-03/one.txt", i, line, "a", datetime.datetime(2026, 3, 1 + i)) for i, line in enumerate(["tea and milk", "tea, tea", ""])]
    spark.createDataFrame(rows, "path string, byte_offset bigint, line string, source string, modified timestamp_ntz").write.parquet(f"{workdir}/corpus_lines.parquet")
    store = f"{workdir}/store"
    vocabulary.store_daily_vocabulary(spark, workdir, store)
    vocabulary.store_daily_vocabulary(spark, workdir, store, days=[day])
    april = datetime.date(2026, 4, 1)
    asked = [(day, day), (day, datetime.date(2026, 3, 31)), (april, april)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in vocabulary.vocabulary_of_periods(spark, store, asked).collect()}
    assert found == {asked[0]: (3, 3.0), asked[1]: (5, 3.0), asked[2]: (0, 0.0)}
