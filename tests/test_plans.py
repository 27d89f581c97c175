"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re

import pytest

from tessera.plans import corpus, files, results, sequences, weather

PYTHON_NODES = re.compile(r"MapInPandas|ArrowEvalPython|BatchEvalPython|PythonUDF|FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        corpus.word_count_clean,
        corpus.word_count_raw,
        corpus.word_count_by_source,
        corpus.term_count,
        weather.mean_wind_by_month,
        weather.max_wind_temp_by_month,
        sequences.base_counts,
        results.merge_count_results,
        results.latest_count_results,
    ],
    ids=lambda j: j.__name__,
)
def test_counting_jobs_aggregate_before_the_shuffle_and_stay_in_the_jvm(spark, tables_dir, job):
    plan = plan_of(job(spark, tables_dir))
    assert "partial_" in plan
    assert not PYTHON_NODES.search(plan)


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = plan_of(corpus.word_count_clean(spark, tables_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all(s == "struct<line:string>" for s in schemas)
    plan = plan_of(weather.mean_wind_by_month(spark, tables_dir))
    assert all(s == "struct<line:string>" for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan))


def test_header_filter_reaches_the_scan(spark, tables_dir):
    plan = plan_of(sequences.duplicate_sequence_ids(spark, tables_dir))
    assert "StringStartsWith(line,>)" in plan


def test_only_archive_decoding_runs_python(spark, tables_dir):
    assert PYTHON_NODES.search(plan_of(files.expand_archives(spark, tables_dir)))
    for job in (files.small_files_word_count, files.compact_small_files, sequences.kmer_counts, sequences.fasta_records):
        assert not PYTHON_NODES.search(plan_of(job(spark, tables_dir)))


def test_per_group_top_k_limits_before_the_shuffle(spark, tables_dir):
    plan = plan_of(corpus.top_words_by_source(spark, tables_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_window_positions_come_from_the_shuffle_that_finds_records(spark, tables_dir):
    """Line text moves by (path, block) only, never again by record."""
    plan = plan_of(sequences.windowed_entropy(spark, tables_dir))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\n]*\btext#[^\n]*\nArguments: hashpartitioning\(([^\n]*?), \d+\)", plan)
    assert moved and all(re.fullmatch(r"path#\d+, block#\d+L", keys) for keys in moved)


@pytest.mark.parametrize(
    "job",
    [sequences.fasta_entropy, sequences.entropy_by_file, sequences.gc_content_by_record, sequences.sequence_length_stats_by_file],
    ids=lambda j: j.__name__,
)
def test_sequence_text_is_not_shuffled(spark, tables_dir, job):
    """Counts and lengths are taken where lines are read.  The one text that may move lies before a file's first header."""
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\n]*)", plan_of(job(spark, tables_dir)))
    assert moved and not any(re.search(r"\b(text|line)#", columns) for columns in moved)


@pytest.mark.parametrize("query", [corpus.first_line_per_file, results.latest_count_results, results.first_count_results])
def test_picks_keep_hash_aggregation(spark, tables_dir, query):
    assert "SortAggregate" not in query(spark, tables_dir)._jdf.queryExecution().toString()
