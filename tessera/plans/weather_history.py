"""What the weather was like over time: before fires, in dry spells, on days' maps and at each station.

Dates are those that file names begin with.  All jobs first reduce the observations
to one row per day and map cell or station, so that what follows works on a table
as long as the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.model import REPORT_FIELDS
from tessera.plans.weather import observations, station_of
from tessera.sources.delimited import parse_delimited
from tessera.sources.tables import read_table

#: The map's cells: x from 1 to 9 and y from 2 to 9.
MAP_X, MAP_Y = (1, 9), (2, 9)


def day_of(path: str = "path") -> Column:
    """The date that a file's name begins with."""
    return F.to_date(F.regexp_extract(path, r"/(\d{4}-\d{2}-\d{2})[^/]*$", 1))


def _by_cell_and_day(spark: SparkSession, tables_dir: str, *figures: Column) -> DataFrame:
    seen = observations(spark, tables_dir, ("path",)).drop("day").withColumn("day", day_of())
    return seen.where("day is not null").groupBy("x", "y", "day").agg(F.count("*").alias("n"), *figures)


def weather_before_fires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fire report with the weather of its map cell on the last observed day before it.

    Reports without earlier observations have ``n`` 0 and no means.
    """
    means = ("temp", "rh", "wind", "rain")
    observed = _by_cell_and_day(spark, tables_dir, *[F.avg(m).alias(f"mean_{m}") for m in means])
    lines = read_table(spark, tables_dir, "fire_report_lines", ["path", "byte_offset", "line"])
    reports = parse_delimited(lines, REPORT_FIELDS, keep=("path", "byte_offset")).select(
        "path", "byte_offset", F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"), day_of().alias("day")
    )
    # The last observed day is looked up once for each cell and day with reports.
    asked = reports.where("day is not null").select("x", "y", "day").distinct()
    times = observed.select("x", "y", "day", F.col("day").alias("seen")).unionByName(asked.withColumn("seen", F.lit(None).cast("date")))
    earlier = Window.partitionBy("x", "y").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    last = times.withColumn("obs_day", F.max("seen").over(earlier)).where("seen is null and obs_day is not null").select("x", "y", "day", "obs_day")
    before = last.join(observed.withColumnRenamed("day", "obs_day"), ["x", "y", "obs_day"])
    found = reports.join(before, ["x", "y", "day"], "left")
    return found.select("path", "byte_offset", "x", "y", "day", "obs_day", F.coalesce("n", F.lit(0)).alias("n"), *[f"mean_{m}" for m in means])


def longest_dry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest time without rain in every map cell; of equally long ones the earliest.

    A spell lasts from one dry day to another with no wet day between them.  Days
    without observations don't end it.
    """
    days = _by_cell_and_day(spark, tables_dir, F.max((F.col("rain") > 0).cast("int")).alias("wet"))
    wet_before = F.sum("wet").over(Window.partitionBy("x", "y").orderBy("day"))
    spells = days.withColumn("spell", wet_before).where("wet = 0").groupBy("x", "y", "spell").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    length = F.date_diff("last_day", "first_day") + 1
    rank = F.shiftleft(length.cast("long"), 32) - F.unix_date("first_day")
    longest = spells.groupBy("x", "y").agg(F.max_by("first_day", rank).alias("first_day"), F.max_by("last_day", rank).alias("last_day"))
    return longest.withColumn("days", length)


def daily_weather_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature, humidity and wind of all map cells on every day with observations.

    A cell without observations gets the mean of that day's observed cells,
    weighted by one over the squared distance.
    """
    measures = ("temp", "rh", "wind")
    on_map = F.col("x").between(*MAP_X) & F.col("y").between(*MAP_Y)
    observed = _by_cell_and_day(spark, tables_dir, *[F.avg(m).alias(m) for m in measures]).where(on_map)
    grid = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in range(MAP_X[0], MAP_X[1] + 1) for y in range(MAP_Y[0], MAP_Y[1] + 1)])
    shared = observed.withColumnsRenamed({"x": "from_x", "y": "from_y"}).select("*", F.explode(grid).alias("to"))
    squared = F.pow(F.col("to.x") - F.col("from_x"), F.lit(2)) + F.pow(F.col("to.y") - F.col("from_y"), F.lit(2))
    own, weight = squared == 0, F.when(squared > 0, 1 / squared)
    value = lambda m: F.coalesce(F.max(F.when(own, F.col(m))), F.sum(weight * F.col(m)) / F.sum(weight)).alias(m)
    return shared.groupBy("day", "to").agg(F.coalesce(F.max(F.when(own, F.col("n"))), F.lit(0)).alias("n"), *map(value, measures)).select("day", "to.x", "to.y", "n", *measures)


def _periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of the cheapest division begin.  ``n``, ``total`` and ``squares`` describe the values of each day."""
    n, total, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (n, total, squares))
    cost, periods, begin = np.zeros(len(n)), np.zeros(len(n), dtype=int), np.zeros(len(n), dtype=int)
    for end in range(1, len(n)):
        spread = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (n[end] - n[:end])
        whole = cost[:end] + np.maximum(spread, 0) + np.where(np.arange(end) > 0, penalty, 0)
        # Costs that differ by rounding only are equal; then fewer periods win.
        cheapest = np.flatnonzero(whole <= whole.min() + 1e-9 * (1 + squares[end]))
        begin[end] = cheapest[periods[cheapest].argmin()]
        cost[end], periods[end] = whole[begin[end]], periods[begin[end]] + 1
    starts, at = [], len(n) - 1
    while at > 0:
        at = int(begin[at])
        starts.append(at)
    return starts[::-1]


def wind_regimes(spark: SparkSession, tables_dir: str, penalty: float = 20.0) -> DataFrame:
    """The periods of steady wind at every station: first and last day, observations and mean wind.

    A station's days are divided so that the squared distances of its winds from
    their period's mean, and ``penalty`` for every change, add up to the least.
    """
    seen = observations(spark, tables_dir, ("path",)).select(station_of().alias("station"), day_of().alias("date"), "wind")
    days = seen.groupBy("station", "date").agg(F.count("*").alias("n"), F.sum("wind").alias("total"), F.sum(F.col("wind") * F.col("wind")).alias("squares"))

    def divide(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("date", na_position="first")
        starts = _periods(*(station[c].to_numpy(dtype=float) for c in ("n", "total", "squares")), penalty)
        rows = [station.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(station)])]
        return pd.DataFrame(
            [(r["station"].iloc[0], r["date"].iloc[0], r["date"].iloc[-1], r["n"].sum(), r["total"].sum() / r["n"].sum()) for r in rows],
            columns=["station", "first_day", "last_day", "n", "mean_wind"],
        )

    return days.groupBy("station").applyInPandas(divide, "station string, first_day date, last_day date, n bigint, mean_wind double")
