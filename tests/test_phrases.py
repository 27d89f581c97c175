import math

import pytest

from tessera.plans import phrases
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
@pytest.mark.parametrize("job, sql", [
    (phrases.key_terms_by_file, phrases.KEY_TERMS_BY_FILE_SQL),
    (phrases.word_collocations, phrases.WORD_COLLOCATIONS_SQL),
])
def test_phrases_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, tables), sql, tables) > 0


def _corpus(spark, folder, lines):
    rows = [(path, i, line, "s") for i, (path, line) in enumerate(lines)]
    spark.createDataFrame(rows, "path string, byte_offset bigint, line string, source string").write.parquet(f"{folder}/corpus_lines.parquet")


def test_pairs_skip_dropped_words_and_never_cross_lines(spark, workdir):
    _corpus(spark, workdir, [("/a", "a *** b c"), ("/a", "a"), ("/b", ""), ("/b", "b c")])
    got = {(r["first"], r["second"]): (r["n"], r["expected"], r["lift"]) for r in phrases.word_collocations(spark, workdir).collect()}
    assert got == {("a", "b"): (1, pytest.approx(1 / 3), pytest.approx(3)), ("b", "c"): (2, pytest.approx(4 / 3), pytest.approx(1.5))}


def test_words_of_every_file_score_nothing(spark, workdir):
    _corpus(spark, workdir, [("/a", "the cat cat"), ("/b", "the dog"), ("/c", "!!")])
    got = [(r["path"], r["rank"], r["word"], r["score"]) for r in phrases.key_terms_by_file(spark, workdir).orderBy("path", "rank").collect()]
    assert got == [
        ("/a", 1, "cat", pytest.approx(2 * math.log(2))), ("/a", 2, "the", 0.0),
        ("/b", 1, "dog", pytest.approx(math.log(2))), ("/b", 2, "the", 0.0),
    ]
