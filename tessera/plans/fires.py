"""What the fire reports of each district add up to (``fire_report_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.model import REPORT_FIELDS
from tessera.plans.weather_history import day_of
from tessera.sources.delimited import parse_delimited
from tessera.sources.tables import read_table


def fire_season_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fires, areas still to be surveyed and burned area per district and month, and the area since January.

    The month is that of the date in the file's name.  Equal reports on different lines are different fires.
    """
    lines = read_table(spark, tables_dir, "fire_report_lines", ["path", "line"])
    reports = parse_delimited(lines, REPORT_FIELDS, keep=("path",)).select(
        F.regexp_extract("path", "^/data/fires/([^/]+)/", 1).alias("district"), F.trunc(day_of(), "month").alias("month"), "area"
    )
    months = reports.groupBy("district", "month").agg(
        F.count("*").alias("fires"), F.count_if(F.col("area").isNull()).alias("unsurveyed"), F.coalesce(F.sum("area"), F.lit(0.0)).alias("area")
    )
    season = Window.partitionBy("district", F.year("month")).orderBy("month")
    return months.withColumn("area_to_date", F.sum("area").over(season))
