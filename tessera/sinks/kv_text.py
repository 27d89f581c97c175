"""Key/value text results: ``key<TAB>value`` lines in key byte order.

This is the result format of the word-count and weather jobs: one line per
key, the key unquoted (it may be empty or start with a quote), a tab, then
the value.  Spark writes range-partitioned part files whose concatenation,
in file-name order, is sorted by key bytes; ``single_file=True`` asks for one
part, which is only sensible for small results.

Keys are written as they are, tabs included (raw tokens keep tabs); the
reader splits each line at its last tab, since values never hold one.  A
null key or a key holding a line break could not be read back unchanged,
so writing one fails the job instead of corrupting the output.  Lines are
read back split at ``\n`` only, so a carriage return inside a key survives.
Writing into an existing folder fails too (Spark's ``errorifexists`` mode),
which keeps an earlier result from being mixed with a new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_text(value: Column) -> Column:
    return value.cast("string")


def kv_lines(df: DataFrame, key: str, value: str | Column) -> DataFrame:
    """The ``line`` column of the text result, sorted by key bytes."""
    k = F.col(key)
    v = F.col(value) if isinstance(value, str) else value
    bad_key = k.isNull() | k.contains("\n")
    line = F.when(bad_key, F.raise_error(F.lit("key cannot be written as key<TAB>value text"))).otherwise(
        F.concat(k, F.lit("\t"), F.coalesce(_as_text(v), F.lit("")))
    )
    return df.select(k.alias("_key"), line.alias("line")).orderBy("_key").select("line")


def write_kv_text(df: DataFrame, key: str, value: str | Column, path: str, single_file: bool = False) -> None:
    """Write ``key<TAB>value`` lines sorted by key; fail if ``path`` exists."""
    lines = kv_lines(df, key, value)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def scan_kv_text(spark: SparkSession, path: str, value_type: str = "bigint") -> DataFrame:
    """Read a key/value text result back as (key, value) rows.

    The key is everything before the last tab, kept exactly (empty, quoted
    and tab-holding keys survive); the value is cast to ``value_type``.
    Lines without a tab give the whole line as key and a null value.
    """
    line = F.col("value")
    has_tab = F.instr(line, "\t") > 0
    key = F.when(has_tab, F.regexp_extract(line, r"(?s)^(.*)\t", 1)).otherwise(line)
    value = F.when(has_tab, F.regexp_extract(line, r"\t([^\t]*)\z", 1))
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(key.alias("key"), value.try_cast(value_type).alias("value"))
