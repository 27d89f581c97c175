import math
import random

from tessera.cli import main
from tessera.plans import model
from tessera.sources import weather as wx


def test_model_learns_a_planted_signal(spark):
    # Made-up observations whose burned area grows with temperature.
    rng = random.Random(5)
    lines = []
    for i in range(3000):
        temp = rng.uniform(-5, 35)
        area = max(0.0, 2.0 ** (temp / 6.0) - 1 + rng.gauss(0, 0.2))
        month = wx.MONTHS[i % 12]
        day = wx.WEEKDAYS[i % 7]
        lines.append(("/w/s-1/f.csv", i, f"1,2,{month},{day},90,30,100,5,{temp:.1f},40,3.1,0,{area:.2f}"))
    df = spark.createDataFrame(lines, "path string, byte_offset bigint, line string")
    obs = wx.parse_observations(df, keep=())
    import pyspark.sql.functions as F

    rows = obs.select(*model.NUMERIC_FEATURES, "month", "day", F.log1p("area").alias("label"))
    got = {(r["model"], r["split"]): r for r in model.fit_and_score(spark, rows).collect()}
    test_model, test_base = got[("linear_regression", "test")], got[("mean_baseline", "test")]
    assert test_model["rows"] > 400
    assert test_model["rmse"] < 0.5 * test_base["rmse"]
    assert test_model["r2"] > 0.7


def test_model_on_tables_reports_both_splits(spark, tables_dir):
    got = model.burned_area_model(spark, tables_dir).collect()
    assert {(r["model"], r["split"]) for r in got} == {
        ("linear_regression", "train"), ("linear_regression", "test"), ("mean_baseline", "train"), ("mean_baseline", "test")
    }
    rows = {r["split"]: r["rows"] for r in got if r["model"] == "mean_baseline"}
    from tessera.plans import weather

    assert rows["train"] + rows["test"] == weather.parse_weather_lines(spark, tables_dir).count()


def test_missing_areas_are_estimated_from_surveyed_fires(spark, tables_dir, workdir):
    """Hide a tenth of the surveyed areas: the estimates must halve the error of the mean."""
    lines = spark.read.parquet(f"{tables_dir}/fire_report_lines.parquet").select("path", "byte_offset", "line").collect()
    rng, hidden, known, rows = random.Random(8), {}, [], []
    for path, offset, line in lines:
        fields = line.rstrip("\r").split(",")
        if len(fields) >= 13 and fields[2] in wx.MONTHS and fields[12]:
            if rng.random() < 0.1:
                hidden[path, offset] = math.log1p(float(fields[12]))
                line = ",".join([*fields[:12], "", *fields[13:]])
            else:
                known.append(math.log1p(float(fields[12])))
        rows.append((path, offset, line))
    found = model.estimate_areas(spark.createDataFrame(rows, "path string, byte_offset bigint, line string")).collect()
    assert all(math.isfinite(r["area_est"]) and r["area_est"] >= 0 for r in found)
    mean = sum(known) / len(known)
    errors = [(math.log1p(r["area_est"]) - hidden[r["path"], r["byte_offset"]]) ** 2 for r in found if (r["path"], r["byte_offset"]) in hidden]
    assert len(errors) > 0.9 * len(hidden) and len(known) >= 1500
    assert sum(errors) / len(errors) <= 0.5 * sum((a - mean) ** 2 for a in hidden.values()) / len(hidden)


def test_no_surveyed_fire_gives_no_estimate(spark):
    report = "1,2,aug,mon,90,30,100,5,21.5,40,3.1,0,"
    lines = spark.createDataFrame([("/f", 0, report), ("/f", 50, "x,y")], "path string, byte_offset bigint, line string")
    assert model.estimate_areas(lines).collect() == []
    one_known = lines.unionByName(spark.createDataFrame([("/f", 60, report + "7.5")], lines.schema))
    assert [(r["byte_offset"], round(r["area_est"], 6)) for r in model.estimate_areas(one_known).collect()] == [(0, 7.5)]


def test_estimates_are_written_beside_invalid_reports(spark, workdir):
    report = "1,2,aug,mon,90,30,100,5,21.5,40,3.1,0,"
    rows = [("/f", 0, report), ("/f", 50, "x,y"), ("/f", 60, report + "7.5")]
    spark.createDataFrame(rows, "path string, byte_offset bigint, line string").write.parquet(f"{workdir}/fire_report_lines.parquet")
    main(["missing_burned_area", "--tables", workdir, "--output", f"{workdir}/areas", "--quarantine", f"{workdir}/bad"])
    assert [r["byte_offset"] for r in spark.read.parquet(f"{workdir}/areas").collect()] == [0]
    assert [(r["byte_offset"], r["line"]) for r in spark.read.parquet(f"{workdir}/bad").collect()] == [(50, "x,y")]
