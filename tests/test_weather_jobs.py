import math

import pytest
from pyspark.sql import functions as F

from tessera.plans import weather
from tessera.sources import weather as wx
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (weather.parse_weather_lines, weather.PARSE_WEATHER_LINES_SQL),
    (weather.weather_lines_by_file_check, weather.WEATHER_LINES_BY_FILE_CHECK_SQL),
    (weather.mean_temperature, weather.MEAN_TEMPERATURE_SQL),
    (weather.mean_wind_by_month, weather.MEAN_WIND_BY_MONTH_SQL),
    (weather.max_wind_temp_by_month, weather.MAX_WIND_TEMP_BY_MONTH_SQL),
    (weather.max_wind_temp_by_weekday, weather.MAX_WIND_TEMP_BY_WEEKDAY_SQL),
    (weather.extremes_by_station_month, weather.EXTREMES_BY_STATION_MONTH_SQL),
    (weather.mean_wind_partials, weather.MEAN_WIND_PARTIALS_SQL),
    (weather.merge_mean_partials, weather.MERGE_MEAN_PARTIALS_SQL),
    (weather.merge_max_partials, weather.MERGE_MAX_PARTIALS_SQL),
    (weather.means_by_month_all_measures, weather.MEANS_BY_MONTH_ALL_MEASURES_SQL),
    (weather.mean_temperature_by_month_day, weather.MEAN_TEMPERATURE_BY_MONTH_DAY_SQL),
    (weather.max_by_grid_cell, weather.MAX_BY_GRID_CELL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_weather_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def test_quarantine_is_the_complement_of_parsing(spark, tables_dir):
    q = weather.quarantine_weather_lines(spark, tables_dir)
    assert_same_rows(q.select("path", "byte_offset", "line"), weather.REJECTED_WEATHER_LINES_SQL, tables_dir)
    assert q.where(F.col("reason").isNull() | (F.col("reason") == "invalid record")).count() == 0
    total = weather.weather_lines(spark, tables_dir).count()
    assert weather.parse_weather_lines(spark, tables_dir).count() + q.count() == total


def _lines_df(spark, lines):
    rows = [("/w/s-1/f.csv", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, byte_offset bigint, line string")


def test_small_weather_case(spark):
    lines = [
        "1,2,jan,mon,80,1,1,1,-5.5,50,0,0,0",
        "1,2,jan,tue,80,1,1,1,-2.5,50,0,0,0",
        "1,2,feb,mon,80,1,1,1,10,50,1,0,0",
        "1,2,feb,mon,80,1,1,1,20,50,2,0,0",
        "1,2,feb,tue,80,1,1,1,3,50,9,0,0\r",
        "X,Y,month,day,FFMC,DMC,DC,ISI,temp,RH,wind,rain,area",
        "",
        "1,2,feb,tue,80,1,1",
        "1,2,feb,tue,80,1,1,1,,50,9,0,0",
        "1,2,Feb,tue,80,1,1,1,3,50,9,0,0",
        "1,2,feb,tue,80,1,1,1,3.,50,9,0,0",
        "1,2,feb,tue,80,1,1,1,3,50,9,0,0\r\r",
    ]
    df = _lines_df(spark, lines)
    obs = wx.parse_observations(df)
    assert obs.count() == 5
    from tessera.operators import stats

    assert stats.mean_global(obs, "temp", "Media:").collect()[0]["mean"] == pytest.approx(5.0)
    means = {r["month"]: r["mean_wind"] for r in stats.mean_by_key(obs, ["month"], "wind", "mean_wind").collect()}
    assert means == {"feb": pytest.approx(4.0), "jan": pytest.approx(0.0)}
    parts = stats.mean_partials(obs, ["month", "day"], "wind")
    merged = {r["month"]: r["mean_wind"] for r in stats.merge_mean_partials(parts, ["month"], "wind").collect()}
    assert merged["feb"] == pytest.approx(4.0)
    ext = {r["month"]: (r["max_wind"], r["max_temp"]) for r in stats.max_by_key(obs, ["month"], ["wind", "temp"]).collect()}
    assert ext == {"feb": (9.0, 20.0), "jan": (0.0, -2.5)}
    q = wx.quarantine(df).collect()
    assert len(q) == 7
    reasons = {r["byte_offset"]: r["reason"] for r in q}
    assert reasons[7] == "fewer than 13 fields"
    assert "field 8" in reasons[8] and "field 2" in reasons[9] and "field 8" in reasons[10]


def test_report_format(spark):
    from tessera.functions.format import labelled_report

    df = spark.createDataFrame([(9.0, -2.5), (8.0, 30.8), (1e7, 0.0001)], "w double, t double")
    got = [r[0] for r in df.select(labelled_report(("Max Wind: ", F.col("w")), ("Max Temp: ", F.col("t")))).collect()]
    assert got == ["Max Wind: 9.0, Max Temp: -2.5", "Max Wind: 8.0, Max Temp: 30.8", "Max Wind: 10000000.0, Max Temp: 0.0001"]


def test_quantiles_meet_rank_bound(spark, tables_dir):
    got = {r["month"]: r for r in weather.approx_temperature_quantiles_by_month(spark, tables_dir).collect()}
    temps = duckdb_frame(f"WITH {weather.VALID_WEATHER_SQL} SELECT month, temp FROM obs", tables_dir)
    assert set(got) == set(temps["month"])
    for month, grp in temps.groupby("month"):
        t = sorted(grp["temp"])
        n = len(t)
        assert got[month]["n"] == n
        for x, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got[month][name]
            positions = [i + 1 for i, tv in enumerate(t) if tv == v]
            assert positions, (month, name, v)
            target = math.ceil(x * n)
            assert min(abs(i - target) for i in positions) <= 0.01 * n + 1


def test_stored_partials_merge_to_monthly_means(spark, tables_dir, workdir):
    import os

    out = os.path.join(workdir, "partials")
    weather.run_mean_wind_partials(spark, tables_dir, out)
    stored = spark.read.parquet(out)
    merged = {r["month"]: r["mean_wind"] for r in weather.merge_mean_partials(spark, tables_dir, stored).collect()}
    direct = {r["month"]: r["mean_wind"] for r in weather.mean_wind_by_month(spark, tables_dir).collect()}
    assert set(merged) == set(direct)
    assert all(merged[m] == pytest.approx(direct[m], rel=1e-12) for m in direct)
    regrouped = weather.merge_mean_partials(spark, tables_dir, stored.repartition(5, "path"))
    assert {r["month"]: r["n"] for r in regrouped.collect()} == {
        r["month"]: r["n"] for r in weather.merge_mean_partials(spark, tables_dir).collect()
    }


def test_integers_too_large_for_their_column_are_rejected(spark):
    fields = "{},2,aug,mon,90,30,100,5,21.5,40,3.1,0,0"
    lines = spark.createDataFrame([("/f", i, fields.format(x)) for i, x in enumerate(["2147483647", "2147483648"])], "path string, byte_offset bigint, line string")
    assert [r["x"] for r in wx.parse_observations(lines).collect()] == [2147483647]
    assert [(r["byte_offset"], r["reason"]) for r in wx.quarantine(lines).collect()] == [(1, "field 0 (x) is not an integer")]
