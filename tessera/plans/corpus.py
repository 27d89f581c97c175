"""Jobs over the prose corpus (``corpus_lines``): word counts, term counts,
per-file and per-collection statistics.

Each public function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; nothing is collected.  The ``run_*`` functions are the batch
entry points that read their input path and write their result folder.

Every corpus row is one line; repeated rows (files delivered twice) count
every time, as a line-oriented job over the landed files would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import cleaned_words, drop_cr, raw_tokens
from tessera.operators import entropy, words
from tessera.session import staged
from tessera.sinks.kv_text import write_kv_text
from tessera.sources.tables import read_table

# The term the term-count job looks for.
DEFAULT_TERM = "Do"
# Terms counted by the list form of the term-count job when none are given.
DEFAULT_TERMS = ("Do", "do", "it", "unto", "111")
# Key and value of the smoke job's single row: a constant key joined to a
# constant value that starts with a space, and a literal 10 (not a count).
SMOKE_KEY = "Big Data"
SMOKE_VALUE = " eh legal"
SMOKE_NUMBER = 10


def corpus(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("path", "byte_offset", "line")) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines", list(columns))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tokens with their file, line offset and position."""
    return words.tokenize(corpus(spark, tables_dir))


def clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned words with their file, line offset and pre-cleaning position."""
    return words.clean_tokens(words.tokenize(corpus(spark, tables_dir)))


def word_count_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every raw token, the empty token included."""
    return words.raw_token_counts(corpus(spark, tables_dir, ["line"]))


def word_count_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every cleaned word."""
    return words.word_counts(corpus(spark, tables_dir, ["line"]))


def term_count(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Occurrences of one cleaned term; no match gives no row."""
    return words.term_count(corpus(spark, tables_dir, ["line"]), term)


def term_counts_for_list(spark: SparkSession, tables_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Occurrences of each listed term that occurs at least once."""
    return words.term_counts(corpus(spark, tables_dir, ["line"]), terms)


def term_count_by_source(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Occurrences of the term per collection (null source is a group)."""
    return words.term_count(corpus(spark, tables_dir, ["source", "line"]), term, by=["source"]).select("source", "n")


def term_occurrences(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Every match of the term with file, line offset, position and raw token."""
    return words.term_occurrences(corpus(spark, tables_dir), term)


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned word frequencies per file (a term-frequency table)."""
    return words.word_counts(corpus(spark, tables_dir, ["path", "line"]), by=["path"])


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned word frequencies per collection."""
    return words.word_counts(corpus(spark, tables_dir, ["source", "line"]), by=["source"])


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent cleaned words, ranked 1..k."""
    return words.top_k(word_count_clean(spark, tables_dir), k)


def top_words_by_source(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent cleaned words of every collection."""
    return words.top_k(word_count_by_source(spark, tables_dir), k, by=["source"])


def vocabulary_size_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact word total and distinct words per collection.

    Counting distinct words as the number of (source, word) groups keeps the
    work in two ordinary aggregations, each with a map-side partial stage.
    """
    counts = word_count_by_source(spark, tables_dir)
    return counts.groupBy("source").agg(
        F.sum("n").cast("bigint").alias("words"), F.count(F.lit(1)).alias("distinct_words")
    )


def word_entropy_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shannon entropy of each collection's cleaned-word distribution."""
    h = entropy.entropy_total(word_count_by_source(spark, tables_dir), keys=["source"])
    return h.select("source", F.col("total").alias("words"), F.col("distinct").alias("distinct_words"), "entropy_bits")


def char_entropy_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character counts and entropy of each collection's lines."""
    lines = corpus(spark, tables_dir, ["source", "line"]).select("source", drop_cr("line").alias("text"))
    h = entropy.entropy_total(entropy.symbol_counts(lines, "text", keys=["source"]), keys=["source"])
    return h.select("source", F.col("total").alias("symbols"), F.col("distinct").alias("distinct_symbols"), "entropy_bits")


def line_stats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, empty lines, raw tokens, cleaned words and mean tokens per file."""
    text = drop_cr("line")
    per_line = corpus(spark, tables_dir, ["path", "line"]).select(
        "path",
        (text == "").cast("long").alias("empty"),
        F.size(raw_tokens(text)).alias("tokens"),
        F.size(cleaned_words("line")).alias("words"),
    )
    agg = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("empty").cast("bigint").alias("empty_lines"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.sum("words").cast("bigint").alias("words"),
    )
    return agg.select("*", (F.col("tokens") / F.col("lines")).alias("mean_tokens"))


def first_line_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first non-blank line of every file, by byte offset.

    Only offsets are compared.  The lines' text is read again, up to the
    greatest first offset of any file, which is near the files' beginnings.
    """
    lines = corpus(spark, tables_dir).select("path", "byte_offset", drop_cr("line").alias("line"))
    nonblank = lines.where(F.rtrim("line") != "")
    first = staged(nonblank.groupBy("path").agg(F.min("byte_offset").alias("byte_offset")), "first-lines")
    last = first.agg(F.max("byte_offset")).first()[0]
    return nonblank.where(F.col("byte_offset") <= F.lit(last)).join(first, ["path", "byte_offset"]).select("path", "byte_offset", "line").distinct()


def daily_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned word counts per landing day (calendar date of ``modified``)."""
    lines = corpus(spark, tables_dir, ["modified", "line"]).select(F.to_date("modified").alias("day"), "line")
    return words.word_counts(lines, by=["day"])


def write_daily_word_counts(counts: DataFrame, path: str) -> None:
    """Write one result folder per day (``day=YYYY-MM-DD``); fail if ``path`` exists."""
    counts.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(path)


def smoke_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One constant row when the corpus has any line, none otherwise.

    Counting lines reads no column, so the job only proves that the table can
    be scanned and a result comes back.
    """
    lines = corpus(spark, tables_dir).agg(F.count("*").alias("n")).where("n > 0")
    return lines.select(F.lit(SMOKE_KEY + SMOKE_VALUE).alias("key"), F.lit(SMOKE_NUMBER).cast("int").alias("value"))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Word occurrences and a HyperLogLog++ estimate of distinct words.

    Each task keeps one fixed-size sketch and sketches merge in any order,
    so memory stays bounded and the estimate does not depend on how rows are
    partitioned.  ``rsd`` 0.01 keeps the error far inside a few percent.
    """
    ws = words.words(corpus(spark, tables_dir, ["line"]))
    return ws.agg(F.count(F.lit(1)).alias("words"), F.approx_count_distinct("word", rsd).cast("double").alias("distinct_est"))


def approx_frequent_words(spark: SparkSession, tables_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Heavy hitters: words holding more than ``phi`` of all word occurrences.

    Each task keeps a sketch of a fixed number of words and sketches merge, so
    memory and shuffle per task are bounded whatever the vocabulary.
    Every word above ``phi`` of the total is reported, none below
    ``phi - eps``, and each estimate is within ``eps`` of the total of the
    true count.
    """
    from tessera.operators.heavy_hitters import frequent

    return frequent(words.words(corpus(spark, tables_dir, ["line"])), phi, eps)


def run_word_count_clean(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Word-count job: write ``word<TAB>n`` lines sorted by word."""
    write_kv_text(word_count_clean(spark, tables_dir), "word", "n", output)


def run_word_count_raw(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Raw word-count job: write ``token<TAB>n`` lines, the empty key allowed."""
    write_kv_text(word_count_raw(spark, tables_dir), "token", "n", output)


def run_term_count(spark: SparkSession, tables_dir: str, output: str, term: str = DEFAULT_TERM) -> None:
    """Term-count job: write ``term<TAB>n``, or an empty result when absent."""
    write_kv_text(term_count(spark, tables_dir, term), "word", "n", output)


def run_smoke_constant(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Smoke job: write ``Big Data eh legal<TAB>10`` when the corpus has lines."""
    write_kv_text(smoke_constant(spark, tables_dir), "key", "value", output)


# Expected-result SQL (DuckDB) stating what each corpus job returns, token by token.
# The tests run these over the same tables and compare.  They tokenize and
# clean every token separately, an independent route from the line-level
# cleaning the jobs use.
CORPUS_TOKENS_SQL = r"""
lines AS (
  SELECT *, regexp_replace(line, '\r$', '') AS t FROM corpus_lines
), tokens AS (
  SELECT path, byte_offset, source, modified,
         unnest(generate_series(0, len(toks) - 1)) AS pos, unnest(toks) AS token
  FROM (SELECT *, CASE WHEN t = '' THEN [''] WHEN rtrim(t, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(t, ' '), ' ') END AS toks FROM lines)
), words AS (
  SELECT path, byte_offset, source, modified, pos, token,
         regexp_replace(token, '[^A-Za-z0-9]', '', 'g') AS word
  FROM tokens WHERE regexp_replace(token, '[^A-Za-z0-9]', '', 'g') <> ''
)"""

TOKENIZE_LINES_SQL = f"WITH {CORPUS_TOKENS_SQL} SELECT path, byte_offset, pos::INT AS pos, token FROM tokens"
CLEAN_TOKENS_SQL = f"WITH {CORPUS_TOKENS_SQL} SELECT path, byte_offset, pos::INT AS pos, word FROM words"
WORD_COUNT_RAW_SQL = f"WITH {CORPUS_TOKENS_SQL} SELECT token, count(*)::BIGINT AS n FROM tokens GROUP BY token"
WORD_COUNT_CLEAN_SQL = f"WITH {CORPUS_TOKENS_SQL} SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word"
TERM_COUNT_SQL = f"WITH {CORPUS_TOKENS_SQL} SELECT word, count(*)::BIGINT AS n FROM words WHERE word = 'Do' GROUP BY word"
TERM_COUNTS_FOR_LIST_SQL = (
    f"WITH {CORPUS_TOKENS_SQL} SELECT word AS term, count(*)::BIGINT AS n FROM words "
    "WHERE word IN ('Do', 'do', 'it', 'unto', '111') GROUP BY word"
)
TERM_COUNT_BY_SOURCE_SQL = (
    f"WITH {CORPUS_TOKENS_SQL} SELECT source, count(*)::BIGINT AS n FROM words WHERE word = 'Do' GROUP BY source"
)
TERM_OCCURRENCES_SQL = (
    f"WITH {CORPUS_TOKENS_SQL} SELECT path, byte_offset, pos::INT AS pos, token FROM words WHERE word = 'Do'"
)
WORD_COUNT_BY_FILE_SQL = f"WITH {CORPUS_TOKENS_SQL} SELECT path, word, count(*)::BIGINT AS n FROM words GROUP BY path, word"
WORD_COUNT_BY_SOURCE_SQL = (
    f"WITH {CORPUS_TOKENS_SQL} SELECT source, word, count(*)::BIGINT AS n FROM words GROUP BY source, word"
)
TOP_WORDS_SQL = f"""WITH {CORPUS_TOKENS_SQL}, c AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n FROM c) WHERE rank <= 100"""
TOP_WORDS_BY_SOURCE_SQL = f"""WITH {CORPUS_TOKENS_SQL},
c AS (SELECT source, word, count(*)::BIGINT AS n FROM words GROUP BY source, word)
SELECT * FROM (SELECT source, row_number() OVER (PARTITION BY source ORDER BY n DESC, word)::INT AS rank, word, n
FROM c) WHERE rank <= 10"""
VOCABULARY_SIZE_BY_SOURCE_SQL = (
    f"WITH {CORPUS_TOKENS_SQL} SELECT source, count(*)::BIGINT AS words, count(DISTINCT word)::BIGINT AS distinct_words "
    "FROM words GROUP BY source"
)
WORD_ENTROPY_BY_SOURCE_SQL = f"""WITH {CORPUS_TOKENS_SQL},
c AS (SELECT source, word, count(*) AS n FROM words GROUP BY source, word),
t AS (SELECT source, n, sum(n) OVER (PARTITION BY source) AS total FROM c)
SELECT source, sum(n)::BIGINT AS words, count(*)::BIGINT AS distinct_words,
       sum((n / total) * log2(total / n)) AS entropy_bits FROM t GROUP BY source"""
CHAR_ENTROPY_BY_SOURCE_SQL = r"""WITH ch AS (
  SELECT source, unnest(regexp_extract_all(regexp_replace(line, '\r$', ''), '(?s).')) AS c FROM corpus_lines
), c AS (SELECT source, c, count(*) AS n FROM ch GROUP BY source, c),
t AS (SELECT source, n, sum(n) OVER (PARTITION BY source) AS total FROM c)
SELECT source, sum(n)::BIGINT AS symbols, count(*)::BIGINT AS distinct_symbols,
       sum((n / total) * log2(total / n)) AS entropy_bits FROM t GROUP BY source"""
LINE_STATS_BY_FILE_SQL = r"""WITH l AS (
  SELECT path, regexp_replace(line, '\r$', '') AS t FROM corpus_lines
), s AS (
  SELECT path, t = '' AS empty,
         CASE WHEN t = '' THEN [''] WHEN rtrim(t, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(t, ' '), ' ') END AS toks FROM l
)
SELECT path, count(*)::BIGINT AS lines, sum(empty::INT)::BIGINT AS empty_lines, sum(len(toks))::BIGINT AS tokens,
       sum(len(list_filter(toks, lambda x: regexp_replace(x, '[^A-Za-z0-9]', '', 'g') <> '')))::BIGINT AS words,
       sum(len(toks)) / count(*) AS mean_tokens
FROM s GROUP BY path"""
FIRST_LINE_PER_FILE_SQL = r"""WITH l AS (
  SELECT path, byte_offset, regexp_replace(line, '\r$', '') AS t FROM corpus_lines
)
SELECT path, min(byte_offset) AS byte_offset, arg_min(t, byte_offset) AS line
FROM l WHERE rtrim(t, ' ') <> '' GROUP BY path"""
DAILY_WORD_COUNTS_SQL = (
    f"WITH {CORPUS_TOKENS_SQL} SELECT CAST(modified AS DATE) AS day, word, count(*)::BIGINT AS n FROM words "
    "GROUP BY CAST(modified AS DATE), word"
)
SMOKE_CONSTANT_SQL = """SELECT 'Big Data eh legal' AS key, 10 AS value
FROM (SELECT count(*) AS c FROM corpus_lines) WHERE c > 0"""
