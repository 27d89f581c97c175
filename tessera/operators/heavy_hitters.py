"""Frequent words in bounded memory, with Spark's own sketch of frequent items."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent(words: DataFrame, phi: float, eps: float, word: str = "word") -> DataFrame:
    """Words whose share of all words exceeds ``phi``: ``word``, ``n_est``.

    Every word above ``phi`` of the total is reported and none below
    ``phi - eps``; estimates are within ``eps`` of the total.  A sketch that
    tracks ``m`` items is off by at most 3.5 / m of the total, so ``7 / eps``
    items keep the error under half of ``eps``.  Each task has one sketch.
    """
    most = math.ceil(1 / (phi - eps))
    tracked = max(most, math.ceil(7 / eps))
    found = words.agg(F.call_function("approx_top_k", F.col(word), F.lit(most), F.lit(tracked)).alias("top"), F.count("*").alias("total"))
    rows = found.select(F.explode("top").alias("t"), "total")
    return rows.where(F.col("t.count") >= (phi - eps / 2) * F.col("total")).select(F.col("t.item").alias("word"), F.col("t.count").alias("n_est"))
