import json
import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.format import decimal_text
from tessera.operators import words
from tessera.operators.entropy import entropy_total
from tessera.plans import corpus

# The white space of these lines matters; JSON keeps it visible.
LINES = json.loads('["Do  it, do it. ", "", "   ", " \\"D-o\\" 1:11 11:1 ***", "caf\\u00e9 a\\tb"]')


@pytest.fixture()
def lines(spark):
    rows = [("/c/s/2026-01/a.txt", i, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "path string, byte_offset bigint, line string")


def test_token_counts_per_line(lines):
    per_line = words.tokenize(lines).groupBy("byte_offset").count()
    got = {r["byte_offset"]: r["count"] for r in per_line.collect()}
    assert [got.get(i, 0) for i in range(5)] == [5, 1, 0, 5, 2]


def test_raw_and_clean_counts(lines):
    raw = {r["token"]: r["n"] for r in words.raw_token_counts(lines).collect()}
    assert raw[""] == 3
    assert sorted(v for k, v in raw.items() if k != "") == [1] * 10
    clean = words.word_counts(lines)
    ordered = [(r["word"], r["n"]) for r in clean.orderBy("word").collect()]
    assert ordered == [("111", 2), ("Do", 2), ("ab", 1), ("caf", 1), ("do", 1), ("it", 2)]


def test_term_count_is_case_sensitive(lines):
    assert [tuple(r) for r in words.term_count(lines, "Do").collect()] == [("Do", 2)]
    assert words.term_count(lines, "DO").count() == 0
    occ = sorted((r["byte_offset"], r["pos"], r["token"]) for r in words.term_occurrences(lines, "Do").collect())
    assert occ == [(0, 0, "Do"), (3, 1, '"D-o"')]
    assert words.filter_term(words.clean_tokens(words.tokenize(lines)), "Do").count() == 2


def test_cleaning_raw_counts_gives_clean_counts(spark, tables_dir):
    raw = corpus.word_count_raw(spark, tables_dir)
    regrouped = (
        raw.select(F.regexp_replace("token", "[^A-Za-z0-9]", "").alias("word"), "n")
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    clean = corpus.word_count_clean(spark, tables_dir)
    assert regrouped.exceptAll(clean).count() == 0 and clean.exceptAll(regrouped).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_counts_do_not_depend_on_partitioning(spark, tables_dir, parts):
    lines = corpus.corpus(spark, tables_dir, ["line"])
    base = words.word_counts(lines)
    other = words.word_counts(lines.repartition(parts))
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_first_by_key_takes_the_smallest_order(spark):
    from tessera.operators.stats import first_by_key

    rows = [("a", "x", 3), ("a", "y", 1), ("b", "z", 2), ("a", "w", 2)]
    df = spark.createDataFrame(rows, "k string, v string, o int").repartition(3)
    got = {r["k"]: r["v"] for r in first_by_key(df, ["k"], "v", "o").collect()}
    assert got == {"a": "y", "b": "z"}


def test_smoke_job_gives_no_row_for_empty_input(spark, workdir):
    import os

    empty = spark.createDataFrame([], "path string, byte_offset bigint, line string, source string, modified timestamp_ntz")
    folder = os.path.join(workdir, "tables")
    empty.write.parquet(os.path.join(folder, "corpus_lines.parquet"))
    assert corpus.smoke_constant(spark, folder).count() == 0


def test_terms_are_counted_as_whole_cleaned_words(spark):
    lines = spark.createDataFrame([("Do it, do it.",), ('"D-o" unto',), ("",)], "line string")
    got = {r["term"]: r["n"] for r in words.term_counts(lines, ["Do", "it", "it", "D-o", "nothing", ""]).collect()}
    assert got == {"Do": 2, "it": 2}
    assert words.term_count(lines, "nothing").count() == 0
    for odd in ("a b", "", "D-o"):
        with pytest.raises(ValueError):
            words.term_count(lines, odd)


def test_entropy_stays_within_its_bounds(spark):
    counts = spark.createDataFrame([("one", "a", 13), ("two", "a", 3), ("two", "b", 3), ("two", "c", 3)], "g string, symbol string, n bigint")
    got = {r["g"]: r["entropy_bits"] for r in entropy_total(counts, ["g"]).collect()}
    assert got["one"] == 0.0 and math.log2(3) - 1e-12 < got["two"] <= math.log2(3)


def test_decimal_text_of_extreme_numbers(spark):
    numbers = {8.0: "8.0", -2.5: "-2.5", 0.0: "0.0", 1.5e20: "150000000000000000000.0", -1e7: "-10000000.0", 1.23456789e8: "123456789.0",
               12345678.9: "12345678.9", 1e-19: "0.0000000000000000001", -2.5e-4: "-0.00025", 1e300: "1" + "0" * 300 + ".0"}
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", decimal_text(F.col("x")).alias("t")).collect()
    assert {r["x"]: r["t"] for r in rows} == numbers
    assert all(float(t) == x for x, t in numbers.items())
