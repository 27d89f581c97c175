import pytest

from tessera.plans import corpus
from tests.oracle import assert_same_rows

CASES = [
    (corpus.tokenize_lines, corpus.TOKENIZE_LINES_SQL),
    (corpus.clean_tokens, corpus.CLEAN_TOKENS_SQL),
    (corpus.word_count_raw, corpus.WORD_COUNT_RAW_SQL),
    (corpus.word_count_clean, corpus.WORD_COUNT_CLEAN_SQL),
    (corpus.term_count, corpus.TERM_COUNT_SQL),
    (corpus.term_counts_for_list, corpus.TERM_COUNTS_FOR_LIST_SQL),
    (corpus.term_count_by_source, corpus.TERM_COUNT_BY_SOURCE_SQL),
    (corpus.term_occurrences, corpus.TERM_OCCURRENCES_SQL),
    (corpus.word_count_by_file, corpus.WORD_COUNT_BY_FILE_SQL),
    (corpus.word_count_by_source, corpus.WORD_COUNT_BY_SOURCE_SQL),
    (corpus.top_words, corpus.TOP_WORDS_SQL),
    (corpus.top_words_by_source, corpus.TOP_WORDS_BY_SOURCE_SQL),
    (corpus.vocabulary_size_by_source, corpus.VOCABULARY_SIZE_BY_SOURCE_SQL),
    (corpus.word_entropy_by_source, corpus.WORD_ENTROPY_BY_SOURCE_SQL),
    (corpus.char_entropy_by_source, corpus.CHAR_ENTROPY_BY_SOURCE_SQL),
    (corpus.line_stats_by_file, corpus.LINE_STATS_BY_FILE_SQL),
    (corpus.first_line_per_file, corpus.FIRST_LINE_PER_FILE_SQL),
    (corpus.daily_word_counts, corpus.DAILY_WORD_COUNTS_SQL),
    (corpus.smoke_constant, corpus.SMOKE_CONSTANT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_corpus_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def test_daily_counts_are_written_one_folder_per_day(spark, tables_dir, workdir):
    import os

    counts = corpus.daily_word_counts(spark, tables_dir)
    out = os.path.join(workdir, "daily")
    corpus.write_daily_word_counts(counts, out)
    days = {r["day"] for r in counts.select("day").distinct().collect()}
    folders = {d for d in os.listdir(out) if d.startswith("day=")}
    assert folders == {f"day={d.isoformat()}" for d in days}
    back = spark.read.parquet(out).select("day", "word", "n")
    assert back.exceptAll(counts).count() == 0 and counts.exceptAll(back).count() == 0
