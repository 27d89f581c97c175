"""Which words mark a file, and which words go together (``corpus_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import cleaned_words
from tessera.plans.corpus import CORPUS_TOKENS_SQL, corpus, word_count_by_file


def key_terms_by_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart from the others.

    A word scores its count in the file times the log of (files / files with
    the word), so a word that every file has scores 0.  Equal scores go to the
    smaller word.  Files without words give no rows.
    """
    counts = word_count_by_file(spark, tables_dir)
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    n_files = counts.select(F.count_distinct("path")).scalar()
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.ln(n_files / F.col("files")))
    best = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("path", "rank", "word", "n", "files", "score")


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair of neighbouring words occurs, and how far that exceeds chance.

    Pairs are cleaned words next to each other in a line.  ``expected`` is the
    count that independent words would give; ``lift`` is ``n / expected``.
    """
    words = corpus(spark, tables_dir, ["line"]).select(cleaned_words("line").alias("words")).where(F.size("words") > 1)
    pairs = words.select(F.slice("words", F.lit(1), F.size("words") - 1).alias("first"), F.slice("words", F.lit(2), F.size("words") - 1).alias("second"))
    counts = pairs.select(F.inline(F.arrays_zip("first", "second"))).groupBy("first", "second").agg(F.count("*").alias("n"))
    begun = counts.groupBy("first").agg(F.sum("n").cast("double").alias("begun"))
    ended = counts.groupBy("second").agg(F.sum("n").cast("double").alias("ended"))
    total = counts.select(F.sum("n")).scalar()
    expected = F.col("begun") * F.col("ended") / total
    joined = counts.join(begun, "first").join(ended, "second").withColumn("expected", expected)
    return joined.select("first", "second", "n", "expected", (F.col("n") / F.col("expected")).alias("lift"))


# Expected-result SQL (DuckDB), which cleans every token by itself.
KEY_TERMS_BY_FILE_SQL = f"""WITH {CORPUS_TOKENS_SQL},
cleaned AS (SELECT path, regexp_replace(token, '[^A-Za-z0-9]', '', 'g') AS word FROM tokens),
counts AS (SELECT path, word, count(*)::BIGINT AS n FROM cleaned WHERE word <> '' GROUP BY path, word),
scored AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS files,
         n * ln((SELECT count(DISTINCT path) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
  FROM counts
)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY score DESC, word)::INT AS rank, word, n, files, score
FROM scored QUALIFY rank <= 10"""
WORD_COLLOCATIONS_SQL = r"""WITH numbered AS (
  SELECT row_number() OVER () AS id, string_split(line, ' ') AS tokens FROM corpus_lines
), cleaned AS (
  SELECT id, list_filter(list_transform(tokens, lambda t: regexp_replace(t, '[^A-Za-z0-9]', '', 'g')), lambda w: w <> '') AS words FROM numbered
), placed AS (
  SELECT id, unnest(words) AS word, unnest(range(len(words))) AS pos FROM cleaned
), pairs AS (
  SELECT a.word AS first, b.word AS second, count(*)::BIGINT AS n
  FROM placed a JOIN placed b ON a.id = b.id AND b.pos = a.pos + 1 GROUP BY ALL
), chance AS (
  SELECT *, sum(n) OVER (PARTITION BY first)::DOUBLE * sum(n) OVER (PARTITION BY second)::DOUBLE / (SELECT sum(n) FROM pairs) AS expected FROM pairs
)
SELECT first, second, n, expected, n / expected AS lift FROM chance"""
