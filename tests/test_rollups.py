import datetime

import pytest

from tessera.cli import main
from tessera.plans import rollups
from tests.oracle import assert_same_rows

LINE_TABLE = "path string, byte_offset bigint, line string, modified timestamp_ntz"


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
@pytest.mark.parametrize("query, sql", [
    (rollups.station_daily_summary, rollups.STATION_DAILY_SUMMARY_SQL),
    (rollups.result_run_changes, rollups.RESULT_RUN_CHANGES_SQL),
    (rollups.late_rows_effect, rollups.LATE_ROWS_EFFECT_SQL),
])
def test_rollups_match_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


def _table(spark, folder, name, lines):
    rows = [(path, i, line, at) for i, (path, line, at) in enumerate(lines)]
    spark.createDataFrame(rows, LINE_TABLE).write.parquet(f"{folder}/{name}.parquet")


def test_changes_between_runs(spark, workdir):
    at = datetime.datetime(2026, 3, 1)
    job = "/data/results/wordcount"
    _table(spark, workdir, "result_lines", [
        (f"{job}/run-1/part-0", "a\t1", at), (f"{job}/run-1/part-1", "a\t1", at), (f"{job}/run-1/part-0", "b\t5", at),
        (f"{job}/run-2/part-0", "broken", at),
        (f"{job}/run-3/part-0", "b\t5", at), (f"{job}/run-3/part-0", "\t7", at), ("/data/results/other/run-4/part-0", "b\t9", at),
    ])
    got = {(r["run"][-1], r["key"], r["n_before"], r["n_after"]) for r in rollups.result_run_changes(spark, workdir).collect()}
    assert got == {("2", "a", 2, 0), ("2", "b", 5, 0), ("3", "b", 0, 5), ("3", "", 0, 7)}


def test_late_words_move_to_their_month(spark, workdir):
    _table(spark, workdir, "corpus_lines", [
        ("/data/corpus/a/2026-01/x.txt", "tea, tea", datetime.datetime(2026, 3, 5)),
        ("/data/corpus/a/2026-03/y.txt", "tea", datetime.datetime(2026, 3, 5)),
    ])
    got = {tuple(r) for r in rollups.late_rows_effect(spark, workdir).collect()}
    assert got == {("2026-03-05", "tea", 3, 1, -2), ("2026-01", "tea", 0, 2, 2)}


def test_daily_summary_is_written_as_a_table(spark, small_tables_dir, workdir):
    main(["station_daily_summary", "--tables", small_tables_dir, "--output", f"{workdir}/daily"])
    want = rollups.station_daily_summary(spark, small_tables_dir)
    got = spark.read.parquet(f"{workdir}/daily").select(*want.columns)
    assert {tuple(r)[:3] for r in got.collect()} == {tuple(r)[:3] for r in want.collect()} and got.count() == want.count()
