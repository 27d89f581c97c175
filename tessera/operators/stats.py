"""Grouped means and maxima, with mergeable partial states.

A mean is carried as (sum, n) until the end, so partial results computed
per file, per day or per stream batch merge exactly: the merged mean is
``sum(sum) / sum(n)``, never a mean of means.  Maxima merge by taking the
maximum again.  Spark plans each of these as a partial aggregate per task,
one shuffle on the group key, then a final aggregate; the shuffle carries
one row per group per task whatever the skew of the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_global(df: DataFrame, measure: str, label: str) -> DataFrame:
    """One row (``label``, ``mean``) over all rows; empty input gives no row.

    Grouping by the literal label, rather than a bare global aggregate,
    keeps the empty-input case at zero rows.
    """
    return df.groupBy(F.lit(label).alias("label")).agg(F.avg(F.col(measure).cast("double")).alias("mean"))


def mean_by_key(df: DataFrame, keys: Sequence[str], measure: str, name: str | None = None) -> DataFrame:
    """``keys``, mean of ``measure`` per group."""
    return df.groupBy(*keys).agg(F.avg(F.col(measure).cast("double")).alias(name or f"mean_{measure}"))


def mean_partials(df: DataFrame, keys: Sequence[str], measure: str, prefix: str | None = None) -> DataFrame:
    """Partial mean state per group: ``keys``, ``sum_<m>``, ``n``.

    ``n`` counts non-null measures, so null measures are skipped
    consistently by the partial and the merged mean.
    """
    p = prefix or measure
    return df.groupBy(*keys).agg(
        F.sum(F.col(measure).cast("double")).alias(f"sum_{p}"), F.count(measure).alias("n")
    )


def merge_mean_partials(partials: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Merge partial states: ``keys``, ``sum_<p>``, ``n``, ``mean_<p>``."""
    s = f"sum_{prefix}"
    merged = partials.groupBy(*keys).agg(F.sum(s).alias(s), F.sum("n").cast("bigint").alias("n"))
    return merged.select(*keys, s, "n", (F.col(s) / F.col("n")).alias(f"mean_{prefix}"))


def max_by_key(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Independent maxima per group: ``keys``, ``max_<m>`` for each measure.

    NaN is ignored, as a greater-than scan would ignore it; a group with no
    other value gets null.
    """
    aggs = [F.max(F.nanvl(F.col(m).cast("double"), F.lit(None).cast("double"))).alias(f"max_{m}") for m in measures]
    return df.groupBy(*keys).agg(*aggs)


def merge_max_partials(partials: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Merge stored maxima (``max_<m>`` columns) into maxima per ``keys``."""
    return partials.groupBy(*keys).agg(*[F.max(f"max_{m}").alias(f"max_{m}") for m in measures])


def first_by_key(df: DataFrame, keys: Sequence[str], value: str, order: str) -> DataFrame:
    """One value per key: the value of the row with the smallest ``order``."""
    return df.groupBy(*keys).agg(F.min_by(value, order).alias(value))
