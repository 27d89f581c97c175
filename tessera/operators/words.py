"""Word and term frequency operators over a DataFrame with a ``line`` column.

Every operator is a plain DataFrame -> DataFrame function, usable with
``df.transform``.  Counting operators explode words and group them, so Spark
plans a partial (map-side) ``HashAggregate`` before the shuffle: a very
frequent word, or a collection holding a large share of all lines, collapses
to one row per task before anything moves across the network.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import clean_line, clean_token, count_term_in_line, drop_cr, line_has_term, raw_tokens


def tokenize(df: DataFrame, keep: Sequence[str] = ("path", "byte_offset"), line: str = "line") -> DataFrame:
    """One row per raw token: ``keep`` columns, ``pos`` (0-based int) and ``token``."""
    return df.select(*keep, F.posexplode(raw_tokens(drop_cr(line))).alias("pos", "token"))


def clean_tokens(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Replace ``token`` by its cleaned ``word``, dropping tokens that clean to nothing."""
    cols = [c for c in tokens.columns if c != token]
    return tokens.select(*cols, clean_token(token).alias("word")).where(F.col("word") != "")


def filter_term(df: DataFrame, term: str, col: str = "word") -> DataFrame:
    """Rows whose cleaned ``col`` equals ``term`` exactly (case-sensitive)."""
    return df.where(F.col(col) == F.lit(term))


def words(df: DataFrame, keep: Sequence[str] = (), line: str = "line") -> DataFrame:
    """One row per cleaned word of every line (no positions), plus ``keep`` columns."""
    return df.select(*keep, F.explode(F.split(clean_line(line), " ")).alias("word")).where(F.col("word") != "")


def word_counts(df: DataFrame, by: Sequence[str] = (), line: str = "line") -> DataFrame:
    """Cleaned word frequencies: ``by`` columns, ``word``, ``n``."""
    return words(df, by, line).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def raw_token_counts(df: DataFrame, by: Sequence[str] = (), line: str = "line") -> DataFrame:
    """Raw token frequencies, the empty token and punctuation included."""
    toks = df.select(*by, F.explode(raw_tokens(drop_cr(line))).alias("token"))
    return toks.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("n"))


def term_count(df: DataFrame, term: str, by: Sequence[str] = (), line: str = "line") -> DataFrame:
    """Occurrences of one cleaned ``term``: ``by`` columns, ``word``, ``n``.

    Groups without a match give no row (never a zero).  Matches are counted
    per line with array functions, so nothing is exploded.  A cleaned word
    holds ASCII letters and digits only; any other term is refused.
    """
    if not re.fullmatch("[A-Za-z0-9]+", term):
        raise ValueError(f"not a cleaned word: {term!r}")
    matches = df.where(line_has_term(line, term)).select(*by, count_term_in_line(line, term).alias("_m"))
    # Grouping by the term itself (not a bare global aggregate) keeps "no
    # match" at zero rows, in batch and streaming alike.
    return matches.groupBy(*by, F.lit(term).alias("word")).agg(F.sum("_m").cast("bigint").alias("n"))


def term_counts(df: DataFrame, terms: Sequence[str], line: str = "line") -> DataFrame:
    """Occurrences of each of several cleaned terms: ``term``, ``n``.

    The terms become a one-column table that keeps the matching words after
    their partial count; Spark broadcasts it only when its measured size is
    under the broadcast threshold and shuffles both sides otherwise.
    """
    table = df.sparkSession.createDataFrame([(t,) for t in sorted(set(terms))], "term string")
    return word_counts(df, line=line).withColumnRenamed("word", "term").join(table, "term", "left_semi")


def term_occurrences(df: DataFrame, term: str, keep: Sequence[str] = ("path", "byte_offset"), line: str = "line") -> DataFrame:
    """Every match of ``term``: ``keep`` columns, ``pos`` and the raw ``token``."""
    candidates = df.where(line_has_term(line, term))
    toks = tokenize(candidates, keep, line)
    return toks.where(clean_token("token") == F.lit(term))


def top_k(counts: DataFrame, k: int, by: Sequence[str] = (), n: str = "n", word: str = "word") -> DataFrame:
    """The ``k`` highest counts (ties by word bytes), with a gap-free ``rank``.

    Without ``by`` Spark plans a per-task top-k followed by a merge of at
    most ``k`` rows per task.  With ``by`` the ``row_number() <= k`` filter
    lets Spark insert a partial per-group limit before the shuffle, so a
    group with a huge vocabulary sends only ``k`` rows per task.
    """
    from pyspark.sql import Window

    order: list[Column] = [F.col(n).desc(), F.col(word).asc()]
    if not by:
        top = counts.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), word, n)
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = counts.select(*by, F.row_number().over(w).alias("rank"), word, n)
    return ranked.where(F.col("rank") <= k)
