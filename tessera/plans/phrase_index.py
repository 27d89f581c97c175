"""Where phrases occur in the corpus, from a stored index of words and their positions.

The index has a row for each word with its number in the file (``at``), sorted by
word, so that Parquet statistics let a search skip the other words.  A phrase
stands where its words' numbers follow each other, also across line ends.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import clean_token, drop_cr, raw_tokens
from tessera.plans.corpus import corpus
from tessera.session import fresh_folder
from tessera.sources.fasta import BLOCK_BYTES

INDEX = "word string, path string, byte_offset bigint, pos int, at bigint"
PHRASES = ("of the", "to do it")


def word_positions(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every cleaned word with its line, its token position ``pos`` and its number in the file ``at``; repeated lines count once.

    Words are counted per block of a file first, so that no task needs a whole file.
    """
    tokens = F.transform(raw_tokens(drop_cr("line")), lambda t, i: F.struct(clean_token(t).alias("word"), i.alias("pos")))
    words = F.filter(tokens, lambda t: t["word"] != "")
    rows = lines.select("path", "byte_offset", F.floor(F.col("byte_offset") / block_bytes).alias("block"), words.alias("words")).repartition("path", "block")
    in_block = Window.partitionBy("path", "block").orderBy("byte_offset")
    once = rows.withColumn("previous", F.lag("byte_offset").over(in_block)).where("previous IS NULL OR previous != byte_offset").drop("previous")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    placed = once.withColumn("before", F.coalesce(F.sum(F.size("words")).over(earlier(in_block)), F.lit(0)))
    blocks = once.groupBy("path", "block").agg(F.sum(F.size("words")).alias("total"))
    above = F.coalesce(F.sum("total").over(earlier(Window.partitionBy("path").orderBy("block"))), F.lit(0))
    joined = placed.join(blocks.select("path", "block", above.alias("above")), ["path", "block"])
    each = joined.select("path", "byte_offset", (F.col("above") + F.col("before")).alias("first"), F.posexplode("words").alias("i", "w"))
    return each.select("w.word", "path", "byte_offset", "w.pos", (F.col("first") + F.col("i")).alias("at"))


def store_word_index(spark: SparkSession, tables_dir: str, store: str) -> None:
    """Write the index of all corpus files to the new folder ``store``."""
    word_positions(corpus(spark, tables_dir)).sort("word", "path", "at").write.parquet(store)


def find_phrases(spark: SparkSession, store: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Every place of each phrase in the stored index: ``phrase``, ``path``, and ``byte_offset`` and ``pos`` of its first word.

    Phrases are cleaned words with single spaces between them, matched exactly.
    """
    wrong = [p for p in phrases if not re.fullmatch("[A-Za-z0-9]+( [A-Za-z0-9]+)*", p)]
    if wrong:
        raise ValueError(f"not cleaned words with single spaces: {wrong}")
    asked = [(p, word, i, p.count(" ") + 1) for p in sorted(set(phrases)) for i, word in enumerate(p.split(" "))]
    table = spark.createDataFrame(asked, "phrase string, word string, i int, words int")
    index = spark.read.schema(INDEX).parquet(store).where(F.col("word").isin(sorted({a[1] for a in asked})))
    # The phrases are the caller's own list, so they fit into every task.
    hits = index.join(F.broadcast(table), "word").withColumn("begin", F.col("at") - F.col("i"))
    first = lambda c: F.max(F.when(F.col("i") == 0, F.col(c))).alias(c)
    found = hits.groupBy("phrase", "path", "begin", "words").agg(F.count("*").alias("n"), first("byte_offset"), first("pos"))
    return found.where("n = words").select("phrase", "path", "byte_offset", "pos")


def phrase_occurrences(spark: SparkSession, tables_dir: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Index the corpus into a new store and find ``phrases`` in it."""
    store = fresh_folder(spark, "word-index")
    store_word_index(spark, tables_dir, store)
    return find_phrases(spark, store, phrases)
