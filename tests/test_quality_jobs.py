import os
from collections import Counter

import pytest

from tessera.plans import quality
from tests.oracle import assert_same_rows
from tests.test_file_jobs import _brute_members

CASES = [
    (quality.late_corpus_files_by_source, quality.LATE_CORPUS_FILES_BY_SOURCE_SQL),
    (quality.late_weather_files_by_station, quality.LATE_WEATHER_FILES_BY_STATION_SQL),
    (quality.repeated_corpus_deliveries, quality.REPEATED_CORPUS_DELIVERIES_SQL),
    (quality.word_count_by_path_month, quality.WORD_COUNT_BY_PATH_MONTH_SQL),
    (quality.count_results_by_run_check, quality.COUNT_RESULTS_BY_RUN_CHECK_SQL),
    (quality.fasta_file_check, quality.FASTA_FILE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_quality_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def test_late_files_are_found(spark, tables_dir):
    rows = quality.late_corpus_files_by_source(spark, tables_dir).collect()
    assert sum(r["late_files"] for r in rows) > 0
    assert all(r["late_files"] <= r["files"] for r in rows)


def test_archive_member_types_match_direct_reading(spark, tables_dir):
    rows, _, _ = _brute_members(tables_dir)
    want_n, want_b = Counter(), Counter()
    for _, member, content, size in rows:
        base = member.split("/")[-1]
        ext = base.rsplit(".", 1)[1].lower() if "." in base else ""
        want_n[ext] += 1
        want_b[ext] += size
    got = {r["extension"]: (r["members"], r["bytes"]) for r in quality.archive_member_types(spark, tables_dir).collect()}
    assert got == {e: (want_n[e], want_b[e]) for e in want_n}
    assert os.path.basename(tables_dir)
