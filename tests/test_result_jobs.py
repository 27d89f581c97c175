import pytest
from pyspark.sql import functions as F

from tessera.plans import results
from tests.oracle import assert_same_rows

CASES = [
    (results.read_count_results, results.READ_COUNT_RESULTS_SQL),
    (results.merge_count_results, results.MERGE_COUNT_RESULTS_SQL),
    (results.latest_count_results, results.LATEST_COUNT_RESULTS_SQL),
    (results.first_count_results, results.FIRST_COUNT_RESULTS_SQL),
    (results.clean_from_raw_results, results.CLEAN_FROM_RAW_RESULTS_SQL),
    (results.entropy_from_count_results, results.ENTROPY_FROM_COUNT_RESULTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_result_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def test_quarantine_complements_valid_lines(spark, tables_dir):
    q = results.quarantine_count_results(spark, tables_dir)
    assert_same_rows(q.select("path", "byte_offset", "line"), results.REJECTED_COUNT_LINES_SQL, tables_dir)
    total = results.result_lines(spark, tables_dir).count()
    assert q.count() + results.read_count_results(spark, tables_dir).count() == total


def test_small_count_lines(spark):
    rows = [
        ("/r/run-1/part-r-00000", 0, "\t3"),
        ("/r/run-1/part-r-00000", 3, '"Hi\t1\r'),
        ("/r/run-1/part-r-00000", 8, "a,b\t2"),
        ("/r/run-1/part-r-00000", 14, "no tab here"),
        ("/r/run-1/part-r-00000", 26, "x\t"),
        ("/r/run-1/part-r-00000", 29, "y\t+4"),
        ("/r/run-1/part-r-00000", 33, "z\t99999999999999999999"),
        ("/r/run-1/part-r-00000", 56, "w\t-5"),
    ]
    lines = spark.createDataFrame(rows, "path string, byte_offset bigint, line string")
    got = {r["key"]: r["n"] for r in results.parse_count_lines(lines).collect()}
    assert got == {"": 3, '"Hi': 1, "a,b": 2, "w": -5}
    reasons = {r["byte_offset"]: r["reason"] for r in results.quarantine_count_lines(lines).collect()}
    assert reasons == {
        14: "no tab",
        26: "count is not an integer",
        29: "count is not an integer",
        33: "count does not fit 64 bits",
    }
    assert lines.where(F.col("line").isNull()).count() == 0


def test_latest_results_store_replaces_older_values(spark, tables_dir, workdir):
    import os

    store = os.path.join(workdir, "latest")
    got = results.run_latest_count_results(spark, tables_dir, store)
    want = results.latest_count_results(spark, tables_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    again = results.run_latest_count_results(spark, tables_dir, store)
    assert again.count() == want.count()
