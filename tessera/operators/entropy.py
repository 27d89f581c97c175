"""Symbol counting and Shannon entropy (base 2) over DataFrames.

Stage A counts symbols; stage B turns counts into shares and bits.  With
``n_c`` the count of symbol ``c`` in a group and ``N`` their sum::

    p_c   = n_c / N
    bits  = p_c * log2(1 / p_c)
    H     = sum_c bits = log2(N) - (1 / N) * sum_c n_c * log2(n_c)

The second form of ``H`` needs only one grouped aggregation over the counts
(no window, no join back to ``N``), so the total for many groups runs as a
single partial + final ``HashAggregate``.  Results are clamped at zero and
normalised so that a one-symbol distribution gives ``0.0``, never ``-0.0``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def symbols(text: Column | str) -> Column:
    """Array of the Unicode code points of ``text``, one string each."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, "")


def symbol_counts(df: DataFrame, text: str, keys: Sequence[str] = (), fold_upper: bool = False) -> DataFrame:
    """Stage A: ``keys``, ``symbol``, ``n`` for every character of ``text``."""
    t = F.upper(F.col(text)) if fold_upper else F.col(text)
    chars = df.select(*keys, F.explode(symbols(t)).alias("symbol")).where(F.col("symbol") != "")
    return chars.groupBy(*keys, "symbol").agg(F.count(F.lit(1)).alias("n"))


def _non_negative(x: Column) -> Column:
    return F.greatest(x, F.lit(0.0)) + F.lit(0.0)


def entropy_total(counts: DataFrame, keys: Sequence[str] = (), n: str = "n") -> DataFrame:
    """Stage B total per group: ``keys``, ``total``, ``distinct``, ``entropy_bits``.

    Groups whose counts sum to zero give no row.  Counts must be positive.
    """
    agg = counts.groupBy(*keys).agg(
        F.sum(n).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("distinct"),
        F.sum(F.col(n) * F.log2(F.col(n))).alias("_s"),
    )
    h = F.log2(F.col("total")) - F.col("_s") / F.col("total")
    # Rounding must not lift the result above its bounds: 0 for one symbol, log2(distinct) for more.
    bits = F.when(F.col("distinct") == 1, F.lit(0.0)).otherwise(F.least(_non_negative(h), F.log2("distinct")))
    return agg.where(F.col("total") > 0).select(*keys, "total", "distinct", bits.alias("entropy_bits"))


def entropy_terms(counts: DataFrame, keys: Sequence[str] = (), n: str = "n") -> DataFrame:
    """Stage B detail: adds ``p`` and ``bits`` to every (keys, symbol) count.

    ``N`` per group comes from a window over the counts.  Count tables hold
    one row per distinct symbol, which is small, so the window's group is
    bounded by the alphabet rather than by the data.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    total = F.sum(F.col(n)).over(w)
    p = F.col(n) / total
    return counts.select("*", p.alias("p")).select("*", _non_negative(F.col("p") * F.log2(F.lit(1.0) / F.col("p"))).alias("bits"))
