"""Mixing sources to target weights by budgets handed down a tree.

The levels of the tree are columns, such as domain, language and source.  A
node's token budget is shared among its children by weight.  A child can't take
more than its whole subtree offers, counting repeats; what it leaves goes to its
siblings first and rises to the parent's siblings only when all of them are full.
Each leaf then takes whole passes over its documents (epochs) and, of the last
epoch, a prefix in that epoch's own seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.lineage import settled, stored

#: Documents that one task orders at most, on average, to find where a leaf's prefix ends.
ROWS_PER_PIECE = 4096


def _share_out(children: DataFrame, parent: list[str], level: str) -> DataFrame:
    """Give each child of a node its part of the node's ``budget``; one row per child.

    Children fill up in the order of capacity per weight.  A child is full when
    an equal share of what the earlier ones left would be more than it holds.
    """
    by_need = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), level)
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    later = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    node = Window.partitionBy(*parent)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
    return (
        children.withColumn("_left", left)
        .withColumn("_weights", F.sum("weight").over(later))
        .withColumn("_full", F.col("_left") * F.col("weight") >= F.col("capacity") * F.col("_weights"))
        .withColumn("_rate", F.max(F.when(~F.col("_full"), F.col("_left") / F.col("_weights"))).over(node))
        .withColumn("budget", F.when(F.col("_full"), F.col("capacity")).otherwise(F.col("_rate") * F.col("weight")))
        .drop("_left", "_weights", "_full", "_rate")
    )


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """``leaves`` (``levels`` and ``capacity``) with each leaf's ``budget`` in tokens.

    ``weights[level][value]`` is a node's weight among its siblings; 1 if not
    given.  The work is on one row per node, never on documents.
    """
    parents = None
    for depth, level in enumerate(levels):
        path = levels[: depth + 1]
        weight = F.lit(1.0)
        for value, given in weights.get(level, {}).items():
            weight = F.when(F.col(level) == F.lit(value), F.lit(float(given))).otherwise(weight)
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").cast("double").alias("capacity")).withColumn("weight", weight).where("weight > 0")
        under = nodes.withColumn("budget", F.lit(float(budget))) if parents is None else nodes.join(parents, levels[:depth])
        parents = _share_out(under, levels[:depth], level).select(*path, "budget")
    return leaves.join(parents, levels)


def _order(seed: int, epoch: Column, keys: list[str]) -> Column:
    """A document's place in the seeded order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, *keys)


def mix(
    docs: DataFrame,
    tokens: Column,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]] | None = None,
    budget: float | None = None,
    budget_share: float = 0.8,
    max_epochs: int = 1,
    seed: int = 0,
    key_columns: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """The documents of the mixture, one row for each epoch that takes them.

    Adds the struct column ``mixture``: the leaf (one field per level),
    ``tokens``, ``epoch`` from 0 and ``leaf_budget``.  ``levels`` names the
    tree's levels from the root down; a null value is the node ``(none)``.
    ``budget`` is in tokens; without it, it is ``budget_share`` of all tokens.
    Leaves take at most their budget, so they stop short of it by less than one
    document.  Null token counts are 0, and documents without tokens come with
    every epoch that reaches their place.  Rows that repeat a key have the same
    place and are taken together or not at all.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    own = docs.drop("mixture")
    leaf = [F.coalesce(c.cast("string"), F.lit("(none)")).alias(n) for n, c in zip(names, levels.values())]
    counted = F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens")
    rows = settled(own.select(*leaf, counted, *[F.col(k).alias(f"key_{i}") for i, k in enumerate(key_columns)]))
    keys = [f"key_{i}" for i in range(len(key_columns))]

    leaves = settled(rows.groupBy(*names).agg(F.sum("tokens").alias("leaf_tokens"), F.count("*").alias("leaf_rows")))
    if budget is None:
        budget = budget_share * (leaves.agg(F.sum("leaf_tokens")).first()[0] or 0)
    by_level = {n: (weights or {}).get(level, {}) for n, level in zip(names, levels)}
    planned = leaf_budgets(leaves.withColumn("capacity", F.col("leaf_tokens") * F.lit(float(max_epochs))), names, by_level, budget)
    planned = settled(
        planned.withColumn("leaf_budget", F.least(F.round("budget"), F.col("capacity")).cast("long"))
        .withColumn("whole", F.when(F.col("leaf_tokens") > 0, F.least(F.lit(max_epochs), F.floor(F.col("leaf_budget") / F.col("leaf_tokens")))).otherwise(F.lit(1)).cast("int"))
        .withColumn("rest", F.col("leaf_budget") - F.col("whole") * F.col("leaf_tokens"))
        .withColumn("piece_bits", F.greatest(F.lit(0), F.ceil(F.log2(F.col("leaf_rows") / ROWS_PER_PIECE))).cast("int"))
        .select(*names, "leaf_budget", "whole", "rest", "piece_bits")
    )

    # Where the last epoch's prefix ends: first the piece of the order, then the document in it.
    placed = rows.join(planned.where("rest > 0"), names).withColumn("place", _order(seed, F.col("whole"), keys))
    piece = F.when(F.col("piece_bits") > 0, F.expr("shiftright(place, 64 - piece_bits)")).otherwise(F.lit(0).cast("long"))
    placed = settled(placed.withColumn("piece", piece))  # stored, so that Spark can split the join on a large leaf
    so_far = Window.partitionBy(*names).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        placed.groupBy(*names, "piece", "rest").agg(F.sum("tokens").alias("piece_tokens"))
        .withColumn("before", F.coalesce(F.sum("piece_tokens").over(so_far), F.lit(0)))
        .where("before <= rest and before + piece_tokens > rest")
        .select(*names, "piece", "before")
    )
    in_piece = Window.partitionBy(*names).orderBy("place")
    ends = (
        placed.join(pieces, [*names, "piece"])
        .withColumn("up_to", F.col("before") + F.sum("tokens").over(in_piece))
        .where("up_to > rest")
        .groupBy(*names)
        .agg(F.min("place").alias("end"))
    )
    # A table of its own, a row per leaf: Spark knows how small it is, and moves no document to join it.
    plan = stored(planned.join(ends, names, "left"), "mixture-plan")

    epochs = F.explode(F.sequence(F.lit(0), F.col("whole")))
    offered = own.select(F.struct("*").alias("row"), *leaf, counted).join(plan, names).withColumn("epoch", epochs)
    in_prefix = _order(seed, F.col("whole"), [f"row.{k}" for k in key_columns]) < F.col("end")
    taken = offered.where((F.col("epoch") < F.col("whole")) | ((F.col("rest") > 0) & in_prefix))
    branch = [F.col(n).alias(level) for n, level in zip(names, levels)]
    return taken.select("row.*", F.struct(*branch, "tokens", "epoch", "leaf_budget").alias("mixture"))
