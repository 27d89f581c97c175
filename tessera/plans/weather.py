"""Jobs over weather/fire observation CSV lines (``weather_lines``).

Every job reads the raw lines, validates them by position (see
``tessera.sources.weather``) and works on the valid ones; repeated rows and
repeated records count every time.  The ``run_*`` functions are the batch
entry points: they write the result as ``key<TAB>value`` text and the
rejected lines to a quarantine folder, and fail if either folder exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.format import labelled_report
from tessera.operators import stats
from tessera.sinks.kv_text import write_kv_text
from tessera.sources import weather as wx
from tessera.sources.tables import read_table, scan_text

# Label of the global mean temperature result line.
MEAN_LABEL = "Media:"
# Labels of the weather-extremes report.
WIND_LABEL = "Max Wind: "
TEMP_LABEL = "Max Temp: "


def weather_lines(spark: SparkSession, tables_dir: str, columns=("path", "byte_offset", "line")) -> DataFrame:
    return read_table(spark, tables_dir, "weather_lines", list(columns))


def observations(spark: SparkSession, tables_dir: str, keep=("path", "byte_offset")) -> DataFrame:
    cols = tuple(dict.fromkeys((*keep, "line")))
    return wx.parse_observations(weather_lines(spark, tables_dir, cols), keep)


def parse_weather_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines as typed observations with their file and byte offset."""
    return observations(spark, tables_dir)


def quarantine_weather_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines, raw, with the first failing check."""
    return wx.quarantine(weather_lines(spark, tables_dir))


def weather_lines_by_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, valid lines and rejected lines."""
    v = wx.with_validation(weather_lines(spark, tables_dir, ["path", "line"]))
    agg = v.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("valid").cast("long")).alias("valid"))
    return agg.select("path", "lines", F.col("valid").cast("bigint").alias("valid"), (F.col("lines") - F.col("valid")).alias("rejected"))


def mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the label ``Media:`` and the mean temperature."""
    return stats.mean_global(observations(spark, tables_dir, ()), "temp", MEAN_LABEL)


def mean_wind_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wind speed per month."""
    return stats.mean_by_key(observations(spark, tables_dir, ()), ["month"], "wind", "mean_wind")


def _extremes(obs: DataFrame, keys: list[str]) -> DataFrame:
    m = stats.max_by_key(obs, keys, ["wind", "temp"])
    report = labelled_report((WIND_LABEL, F.col("max_wind")), (TEMP_LABEL, F.col("max_temp")))
    return m.select(*keys, "max_wind", "max_temp", report.alias("report"))


def max_wind_temp_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest wind and temperature per month, with the report line."""
    return _extremes(observations(spark, tables_dir, ()), ["month"])


def max_wind_temp_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest wind and temperature per weekday, with the report line."""
    return _extremes(observations(spark, tables_dir, ()), ["day"])


def station_of(path: str = "path"):
    """The station: the path segment after ``/data/weather/``, however deep the file lies."""
    return F.regexp_extract(F.col(path), "^/data/weather/([^/]+)/", 1)


def extremes_by_station_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather-extremes report per station and month."""
    obs = observations(spark, tables_dir, ("path",)).select(station_of().alias("station"), "month", "wind", "temp")
    return _extremes(obs, ["station", "month"])


def mean_wind_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial mean state per (file, month): ``sum_wind`` and ``n``."""
    return stats.mean_partials(observations(spark, tables_dir, ("path",)), ["path", "month"], "wind")


def merge_mean_partials(spark: SparkSession, tables_dir: str, partials: DataFrame | None = None) -> DataFrame:
    """Monthly means merged from per-file partial states."""
    p = partials if partials is not None else mean_wind_partials(spark, tables_dir)
    return stats.merge_mean_partials(p, ["month"], "wind")


def max_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial maxima per (file, month): ``max_wind`` and ``max_temp``."""
    return stats.max_by_key(observations(spark, tables_dir, ("path",)), ["path", "month"], ["wind", "temp"])


def merge_max_partials(spark: SparkSession, tables_dir: str, partials: DataFrame | None = None) -> DataFrame:
    """Monthly maxima merged from per-file partial maxima."""
    p = partials if partials is not None else max_partials(spark, tables_dir)
    return stats.merge_max_partials(p, ["month"], ["wind", "temp"])


def means_by_month_all_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation count and the mean of every numeric measure per month."""
    obs = observations(spark, tables_dir, ())
    return obs.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(m).cast("double")).alias(f"mean_{m}") for m in wx.MEASURES]
    )


def mean_temperature_by_month_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation count and mean temperature per (month, weekday)."""
    obs = observations(spark, tables_dir, ())
    return obs.groupBy("month", "day").agg(F.count(F.lit(1)).alias("n"), F.avg("temp").alias("mean_temp"))


def max_by_grid_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per map cell (x, y): observations and largest wind, temperature and area."""
    obs = observations(spark, tables_dir, ())
    m = obs.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.max("wind").alias("max_wind"), F.max("temp").alias("max_temp"), F.max("area").alias("max_area")
    )
    return m


def approx_temperature_quantiles_by_month(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate temperature quartiles per month.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per group and task
    (memory set by ``accuracy``, not by the data) and merges sketches after
    the shuffle; its rank error is at most ``n / accuracy``.
    """
    obs = observations(spark, tables_dir, ())
    q = obs.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temp", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select("month", "n", *[F.col("q").getItem(i).alias(name) for i, name in enumerate(("q25", "q50", "q75"))])


def summaries_of_files(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature, monthly mean wind and monthly maxima of a folder of CSV files: ``job``, ``key``, ``measure``, ``value``.

    All three come from one pass over the files, as one row of partial results per month.
    """
    months = wx.parse_observations(scan_text(spark, folder), keep=()).groupBy("month").agg(
        F.count("*").alias("n"), F.sum("temp").alias("temp"), F.sum("wind").alias("wind"), F.max("wind").alias("max_wind"), F.max("temp").alias("max_temp")
    )
    row = lambda job, measure, value: F.struct(F.lit(job).alias("job"), F.col("month").alias("key"), F.lit(measure).alias("measure"), value.alias("value"))
    monthly = months.select(F.inline(F.array(
        row("mean_wind_by_month", "wind", F.col("wind") / F.col("n")),
        row("max_wind_temp_by_month", "wind", F.col("max_wind")),
        row("max_wind_temp_by_month", "temp", F.col("max_temp")),
    )))
    overall = months.agg((F.sum("temp") / F.sum("n")).alias("value")).where("value is not null")
    return overall.select(F.lit("mean_temperature").alias("job"), F.lit(MEAN_LABEL).alias("key"), F.lit("temp").alias("measure"), "value").unionByName(monthly)


def run_parse_weather_lines(spark: SparkSession, tables_dir: str, output: str, quarantine_output: str) -> None:
    """Write typed observations and the quarantine of rejected lines as tables."""
    parse_weather_lines(spark, tables_dir).write.mode("errorifexists").parquet(output)
    quarantine_weather_lines(spark, tables_dir).write.mode("errorifexists").parquet(quarantine_output)


def run_mean_temperature(spark: SparkSession, tables_dir: str, output: str, quarantine_output: str) -> None:
    """Mean-temperature job: ``Media:<TAB>mean`` plus the quarantine."""
    write_kv_text(mean_temperature(spark, tables_dir), "label", "mean", output, single_file=True)
    quarantine_weather_lines(spark, tables_dir).write.mode("errorifexists").parquet(quarantine_output)


def run_mean_wind_by_month(spark: SparkSession, tables_dir: str, output: str, quarantine_output: str) -> None:
    """Mean-wind job: ``month<TAB>mean`` sorted by month, plus the quarantine."""
    write_kv_text(mean_wind_by_month(spark, tables_dir), "month", "mean_wind", output)
    quarantine_weather_lines(spark, tables_dir).write.mode("errorifexists").parquet(quarantine_output)


def run_max_wind_temp_by_month(spark: SparkSession, tables_dir: str, output: str, quarantine_output: str) -> None:
    """Weather-extremes job: ``month<TAB>report`` sorted by month, plus the quarantine."""
    write_kv_text(max_wind_temp_by_month(spark, tables_dir), "month", "report", output)
    quarantine_weather_lines(spark, tables_dir).write.mode("errorifexists").parquet(quarantine_output)


def run_max_wind_temp_by_weekday(spark: SparkSession, tables_dir: str, output: str, quarantine_output: str) -> None:
    """Weather-extremes job by weekday: ``day<TAB>report``, plus the quarantine."""
    write_kv_text(max_wind_temp_by_weekday(spark, tables_dir), "day", "report", output)
    quarantine_weather_lines(spark, tables_dir).write.mode("errorifexists").parquet(quarantine_output)


def run_from_text(spark: SparkSession, job: str, text: str, output: str, quarantine_output: str) -> None:
    """Run a weather job on a folder of plain CSV files, subfolders included.

    Writes the same key/value text as the job on a landed table, and the
    rejected lines with their files.
    """
    lines = scan_text(spark, text)
    obs = wx.parse_observations(lines, ())
    result, key, value = {
        "mean_temperature": (lambda: stats.mean_global(obs, "temp", MEAN_LABEL), "label", "mean"),
        "mean_wind_by_month": (lambda: stats.mean_by_key(obs, ["month"], "wind", "mean_wind"), "month", "mean_wind"),
        "max_wind_temp_by_month": (lambda: _extremes(obs, ["month"]), "month", "report"),
        "max_wind_temp_by_weekday": (lambda: _extremes(obs, ["day"]), "day", "report"),
    }[job]
    write_kv_text(result(), key, value, output)
    wx.quarantine(lines, ("path",)).write.mode("errorifexists").parquet(quarantine_output)


def run_mean_wind_partials(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Store the per-file partial mean state as a table for later merges."""
    mean_wind_partials(spark, tables_dir).write.mode("errorifexists").parquet(output)


# Expected-result SQL (DuckDB) for the weather jobs.  It validates every field
# separately, an independent route from the single whole-line pattern.
VALID_WEATHER_SQL = r"""
wl AS (
  SELECT path, byte_offset, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM weather_lines
), checked AS (
  SELECT *, len(f) >= 13
    AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
    AND f[3] IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')
    AND f[4] IN ('mon','tue','wed','thu','fri','sat','sun')
    AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[8], '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(f[9], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[10], '-?[0-9]+')
    AND regexp_full_match(f[11], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[12], '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(f[13], '-?[0-9]+(\.[0-9]+)?') AS valid
  FROM wl
), obs AS (
  SELECT path, byte_offset, f[1]::INT AS x, f[2]::INT AS y, f[3] AS month, f[4] AS day,
         f[5]::DOUBLE AS ffmc, f[6]::DOUBLE AS dmc, f[7]::DOUBLE AS dc, f[8]::DOUBLE AS isi, f[9]::DOUBLE AS temp,
         f[10]::INT AS rh, f[11]::DOUBLE AS wind, f[12]::DOUBLE AS rain, f[13]::DOUBLE AS area
  FROM checked WHERE valid
)"""

PARSE_WEATHER_LINES_SQL = f"WITH {VALID_WEATHER_SQL} SELECT * FROM obs"
REJECTED_WEATHER_LINES_SQL = f"WITH {VALID_WEATHER_SQL} SELECT path, byte_offset, line FROM checked WHERE NOT valid"
WEATHER_LINES_BY_FILE_CHECK_SQL = f"""WITH {VALID_WEATHER_SQL}
SELECT path, count(*)::BIGINT AS lines, sum(valid::INT)::BIGINT AS valid, (count(*) - sum(valid::INT))::BIGINT AS rejected
FROM checked GROUP BY path"""
MEAN_TEMPERATURE_SQL = f"WITH {VALID_WEATHER_SQL} SELECT 'Media:' AS label, avg(temp) AS mean FROM obs HAVING count(*) > 0"
MEAN_WIND_BY_MONTH_SQL = f"WITH {VALID_WEATHER_SQL} SELECT month, avg(wind) AS mean_wind FROM obs GROUP BY month"
MAX_WIND_TEMP_BY_MONTH_SQL = f"""WITH {VALID_WEATHER_SQL}
SELECT month, max(wind) AS max_wind, max(temp) AS max_temp,
       'Max Wind: ' || max(wind)::VARCHAR || ', Max Temp: ' || max(temp)::VARCHAR AS report
FROM obs GROUP BY month"""
MAX_WIND_TEMP_BY_WEEKDAY_SQL = f"""WITH {VALID_WEATHER_SQL}
SELECT day, max(wind) AS max_wind, max(temp) AS max_temp,
       'Max Wind: ' || max(wind)::VARCHAR || ', Max Temp: ' || max(temp)::VARCHAR AS report
FROM obs GROUP BY day"""
EXTREMES_BY_STATION_MONTH_SQL = f"""WITH {VALID_WEATHER_SQL}
SELECT string_split(path, '/')[-2] AS station, month, max(wind) AS max_wind, max(temp) AS max_temp,
       'Max Wind: ' || max(wind)::VARCHAR || ', Max Temp: ' || max(temp)::VARCHAR AS report
FROM obs GROUP BY string_split(path, '/')[-2], month"""
MEAN_WIND_PARTIALS_SQL = (
    f"WITH {VALID_WEATHER_SQL} SELECT path, month, sum(wind) AS sum_wind, count(*)::BIGINT AS n FROM obs GROUP BY path, month"
)
MERGE_MEAN_PARTIALS_SQL = f"""WITH {VALID_WEATHER_SQL}
SELECT month, sum(wind) AS sum_wind, count(*)::BIGINT AS n, avg(wind) AS mean_wind FROM obs GROUP BY month"""
MERGE_MAX_PARTIALS_SQL = (
    f"WITH {VALID_WEATHER_SQL} SELECT month, max(wind) AS max_wind, max(temp) AS max_temp FROM obs GROUP BY month"
)
MEANS_BY_MONTH_ALL_MEASURES_SQL = f"""WITH {VALID_WEATHER_SQL}
SELECT month, count(*)::BIGINT AS n, avg(ffmc) AS mean_ffmc, avg(dmc) AS mean_dmc, avg(dc) AS mean_dc, avg(isi) AS mean_isi,
       avg(temp) AS mean_temp, avg(rh) AS mean_rh, avg(wind) AS mean_wind, avg(rain) AS mean_rain, avg(area) AS mean_area
FROM obs GROUP BY month"""
MEAN_TEMPERATURE_BY_MONTH_DAY_SQL = (
    f"WITH {VALID_WEATHER_SQL} SELECT month, day, count(*)::BIGINT AS n, avg(temp) AS mean_temp FROM obs GROUP BY month, day"
)
MAX_BY_GRID_CELL_SQL = f"""WITH {VALID_WEATHER_SQL}
SELECT x, y, count(*)::BIGINT AS n, max(wind) AS max_wind, max(temp) AS max_temp, max(area) AS max_area
FROM obs GROUP BY x, y"""
