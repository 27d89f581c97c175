"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.lineage import settled


def _signature(links: DataFrame) -> tuple:
    """Row count and order-free checksum, equal when two link tables hold the same links."""
    mixed = F.xxhash64("high", "low")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 32))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every linked ``node``.

    ``links`` has two long columns, ``a`` and ``b``, in any order and with
    repeats.  Each round hangs every node's larger neighbours on its smallest
    one, then every node's smaller neighbours likewise, until each component
    is a star around its smallest node.  Only minima are gathered per node, so
    a node with very many neighbours is combined in parts, and the number of
    links never grows.  Nodes without links are not in the result, nor are
    links with a null end.
    """
    stars = settled(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    before, now = None, _signature(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
        larger = (
            stars.select(F.col("low").alias("high"), F.col("high").alias("far"))
            .join(nearest, "high")
            .select(F.col("far").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        joined = larger.join(smallest, "high")
        hung = joined.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = settled(smallest.select("high", F.col("least").alias("low")).unionByName(hung).distinct())
        before, now = now, _signature(stars)
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)
