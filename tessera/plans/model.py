"""Learn burned area from the weather fields of valid observations.

Burned area is mostly zero with a long tail, so the model predicts
``log1p(area)`` (hectares), as is usual for this kind of fire data.  The
features are the fire-weather indices and weather readings (ffmc, dmc, dc,
isi, temp, rh, wind, rain), the map cell (x, y) and one-hot month and
weekday.  Training uses Spark MLlib's ridge linear regression with the
normal-equation solver: one aggregation over the partitions builds the
small Gram matrix, so training scales with the observations.  The feature
rows are checkpointed once, so fitting and scoring do not parse the raw
lines again, and all error measures come from one grouped aggregation.

The observations are split into training and held-out rows; the result
reports error on both, next to the baseline that always predicts the
training mean, so a reader sees whether the weather carries signal.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.weather import observations
from tessera.sources.delimited import parse_delimited, quarantine_delimited
from tessera.sources.tables import read_table
from tessera.sources.weather import FIELDS

NUMERIC_FEATURES = ("ffmc", "dmc", "dc", "isi", "temp", "rh", "wind", "rain", "x", "y")
HOLDOUT_FRACTION = 0.2
SEED = 17


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = observations(spark, tables_dir, ())
    return obs.select(*NUMERIC_FEATURES, "month", "day", F.log1p("area").alias("label"))


def burned_area_pipeline() -> Pipeline:
    index = StringIndexer(inputCols=["month", "day"], outputCols=["month_i", "day_i"], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["month_i", "day_i"], outputCols=["month_v", "day_v"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "month_v", "day_v"], outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, solver="normal")
    return Pipeline(stages=[index, onehot, assemble, reg])


def burned_area_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the training split; report rows, RMSE, MAE and R^2 per split.

    Columns: model, split, rows, rmse, mae, r2.  The ``mean_baseline`` rows
    predict the training mean of ``log1p(area)`` everywhere.
    """
    return fit_and_score(spark, training_rows(spark, tables_dir))


# Fire reports have the fields of observations, with an empty area where a fire wasn't surveyed yet.
REPORT_FIELDS = (
    *[(name, pattern, "string" if typ == "string" else "double") for name, pattern, typ in FIELDS[:-1]],
    ("area", r"(?:[0-9]+(?:\.[0-9]+)?)?", "double"),
)


def missing_burned_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated burned area of the fires that were not surveyed yet, from the table ``fire_report_lines``."""
    return estimate_areas(read_table(spark, tables_dir, "fire_report_lines", ["path", "byte_offset", "line"]))


def estimate_areas(lines: DataFrame) -> DataFrame:
    """``path``, ``byte_offset`` and ``area_est`` of each report without an area, learned from all reports with one.

    No estimate is below 0 or above the largest surveyed area.  Without surveyed
    reports there is nothing to learn from, and no row.
    """
    reports = parse_delimited(lines, REPORT_FIELDS, keep=("path", "byte_offset"))
    surveyed = reports.where("area is not null").withColumn("label", F.log1p("area"))
    largest = surveyed.agg(F.max("label")).first()[0]
    missing = reports.where("area is null")
    if largest is None:
        return missing.select("path", "byte_offset", F.lit(0.0).alias("area_est")).limit(0)
    estimate = F.greatest(F.lit(0.0), F.least(F.col("prediction"), F.lit(largest)))
    return burned_area_pipeline().fit(surveyed).transform(missing).select("path", "byte_offset", F.expm1(estimate).alias("area_est"))


def run_missing_burned_area(spark: SparkSession, tables_dir: str, output: str, quarantine_output: str) -> None:
    """Write the estimated areas, and the lines that are no fire reports with the first failing check."""
    lines = read_table(spark, tables_dir, "fire_report_lines", ["path", "byte_offset", "line"])
    estimate_areas(lines).write.mode("errorifexists").parquet(output)
    quarantine_delimited(lines, REPORT_FIELDS, keep=("path", "byte_offset")).write.mode("errorifexists").parquet(quarantine_output)


def fit_and_score(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Split ``rows`` (features and ``label``), fit, and score both splits."""
    from tessera.session import checkpoint_root

    checkpoint_root(spark)
    split = F.when(F.rand(SEED) < F.lit(HOLDOUT_FRACTION), F.lit("test")).otherwise(F.lit("train"))
    data = rows.withColumn("split", split).checkpoint()
    train = data.where(F.col("split") == "train")
    fitted = burned_area_pipeline().fit(train)
    mean_label = train.select(F.avg("label")).first()[0] or 0.0

    scored = fitted.transform(data).select("split", "label", "prediction")
    both = scored.select(F.lit("linear_regression").alias("model"), "*").unionByName(
        scored.select(F.lit("mean_baseline").alias("model"), "split", "label", F.lit(float(mean_label)).alias("prediction"))
    )
    err = F.col("label") - F.col("prediction")
    agg = both.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("label").alias("_var"),
    )
    r2 = F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("rows"))
    return agg.select("model", "split", "rows", "rmse", "mae", r2.alias("r2"))
