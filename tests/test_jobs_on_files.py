"""Jobs on plain files give what they give on the landed table of the same lines."""

import os

import pytest

from tessera.cli import main
from tessera.plans import results
from tessera.sinks.kv_text import scan_kv_text


def _lay_out(spark, tables_dir, name, root):
    """Write a line table's files as text, each line once, in nested folders."""
    rows = spark.read.parquet(f"{tables_dir}/{name}.parquet").select("path", "byte_offset", "line").distinct().collect()
    for r in sorted(rows):
        os.makedirs(os.path.dirname(f"{root}{r['path']}"), exist_ok=True)
        with open(f"{root}{r['path']}", "a", newline="") as out:
            out.write(r["line"] + "\n")
    table = f"{root}-tables"
    spark.read.parquet(f"{tables_dir}/{name}.parquet").dropDuplicates(["path", "byte_offset"]).write.parquet(f"{table}/{name}.parquet")
    return table


@pytest.mark.parametrize("name, jobs", [
    ("weather_lines", ["mean_temperature", "mean_wind_by_month", "max_wind_temp_by_month", "max_wind_temp_by_weekday"]),
    ("fasta_lines", ["fasta_entropy"]),
    ("result_lines", ["merge_count_results"]),
])
def test_files_equal_the_table(spark, small_tables_dir, workdir, name, jobs):
    table = _lay_out(spark, small_tables_dir, name, f"{workdir}/files")
    for job in jobs:
        for source, given in (("--text", f"{workdir}/files"), ("--tables", table)):
            main([job, source, given, "--output", f"{workdir}/{job}{source}", "--quarantine", f"{workdir}/{job}{source}-rejected"])
        read = lambda source: {r["key"]: r["value"] for r in scan_kv_text(spark, f"{workdir}/{job}{source}" + "/entropy" * (job == "fasta_entropy"), "string").collect()}
        files, landed = read("--text"), read("--tables")
        assert files.keys() == landed.keys() and files
        for key, value in files.items():
            try:
                assert float(value) == pytest.approx(float(landed[key]), rel=1e-12)
            except ValueError:
                assert value == landed[key]


def test_newest_run_and_totals_of_result_folders(spark, workdir):
    for path, text in {"b/run-1/part-0": "x\t1\n\t5\n", "b/run-1/part-1": "x\t2\r\nbad\n", "b/run-2/part-0": "x\t10\n", "a/run-9/part-0": "\"q\t-4\n"}.items():
        os.makedirs(os.path.dirname(f"{workdir}/{path}"), exist_ok=True)
        with open(f"{workdir}/{path}", "w", newline="") as out:
            out.write(text)
    got = sorted(tuple(r) for r in results.merged_runs(spark, workdir).collect())
    assert got == [("", 5, 1, "/b/run-1", 5), ('"q', -4, 1, "/a/run-9", -4), ("x", 13, 2, "/b/run-2", 10)]


def test_result_folders_merge_into_text_and_quarantine(spark, workdir):
    for path, text in {"wc/run 1é/part-0": "x\t1\nbad\ny\t2\n", "wc/run-2/part-0": "x\t10\nx\tten\n"}.items():
        os.makedirs(os.path.dirname(f"{workdir}/{path}"))
        with open(f"{workdir}/{path}", "w", encoding="utf-8") as out:
            out.write(text)
    main(["merge_count_results", "--text", f"{workdir}/wc", "--output", f"{workdir}/all", "--newest", f"{workdir}/newest", "--quarantine", f"{workdir}/bad"])
    read = lambda name: {r["key"]: r["value"] for r in scan_kv_text(spark, f"{workdir}/{name}").collect()}
    assert read("all") == {"x": 11, "y": 2} and read("newest") == {"x": 10, "y": 2}
    assert {(r["line"], r["reason"]) for r in spark.read.parquet(f"{workdir}/bad").collect()} == {("bad", "no tab"), ("x\tten", "count is not an integer")}
    assert {r["last_run"] for r in results.merged_runs(spark, f"{workdir}/wc").collect()} == {"/run 1é", "/run-2"}
