"""Rule-based quality at the level of hosts.

Each document is checked by simple rules.  A host whose documents fail often is
rejected as a whole; its failure rate is first shrunk towards that of all hosts,
by a beta prior fitted to them, so that few documents can't condemn a host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.lineage import settled

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with counts over the whole text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in three-word windows that occur twice or more.
    A null text counts as an empty one.  Existing columns of these names are replaced.
    """
    others = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", text_column).columns
    kept = [F.struct(*others).alias("_row")]
    text = F.coalesce(text_column, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    split = docs.select(
        *kept,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES)).alias("_words"),
        lines.alias("_lines"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        "_row",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3),"
            " i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))"
        ).alias("_windows"),
    )
    # Only texts with a repeated window need to know which ones repeat: equal ones are neighbours when sorted.
    ordered = counted.withColumn(
        "_windows",
        F.expr(
            "if(size(array_distinct(_windows)) = size(_windows), null,"
            " array_sort(transform(_windows, (hash, i) -> struct(hash, i))))"
        ),
    )
    repeated = ordered.withColumn(
        "_repeats",
        F.expr(
            "array_sort(transform(filter(_windows, (w, i) -> get(_windows, i - 1).hash <=> w.hash"
            " or get(_windows, i + 1).hash <=> w.hash), w -> w.i))"
        ),
    )
    # A window adds the words, three at most, that the repeated window before it doesn't reach.
    words = "coalesce(aggregate(_repeats, struct(0L as n, -3 as last), (a, i) -> struct(a.n + least(3, i - a.last) as n, i as last), a -> a.n), 0L)"
    return repeated.select(
        "_row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.expr(words).alias("n_repeat_words")
    )


def judge_hosts(checked: DataFrame, host_column: str, failed_column: str, max_failure_rate: float = 0.5, max_prior: float = 1000.0) -> DataFrame:
    """``checked`` with ``host_failure_rate`` and ``kept``.

    A document is kept if it passes its own rules and its host's shrunk failure
    rate is at most ``max_failure_rate``.  The prior weighs as much as
    ``max_prior`` documents at most.  Documents without a host, or with a null
    verdict of their own rules, are judged by those alone, null being a pass.
    ``checked`` is read twice, so it should be a stored table.  Its columns named
    ``host_failure_rate`` or ``kept`` are replaced.
    """
    failed = F.coalesce(failed_column, F.lit(False))
    rows = checked.select(F.struct(*[c for c in checked.columns if c not in ("host_failure_rate", "kept")]).alias("row"), F.col(host_column).alias("host"), failed.alias("failed"))
    hosts = settled(rows.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("_docs"), F.count_if("failed").alias("_failed")))
    rate = F.col("_failed") / F.col("_docs")
    seen = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("_docs")).alias("noise")).first()
    mean = seen["mean"] or 0.0
    chance = mean * (1 - mean)
    real_spread = max(0.0, (seen["spread"] or 0.0) - chance * (seen["noise"] or 0.0))
    prior = min(max_prior, max(1.0, chance / real_spread - 1)) if real_spread else max_prior
    rates = hosts.select("host", ((F.col("_failed") + prior * mean) / (F.col("_docs") + prior)).alias("host_failure_rate"))
    kept = ~F.col("failed") & (F.coalesce("host_failure_rate", F.lit(0.0)) <= max_failure_rate)
    return rows.join(rates, "host", "left").select("row.*", "host_failure_rate", kept.alias("kept"))
