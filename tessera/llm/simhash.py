"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has a bit set when more than half of its word shingles'
hashes have it set.  Two texts are linked when their fingerprints differ in few
bits, and linked texts form groups.

Work is done on distinct fingerprints, so exact copies never meet each other:

1. fingerprints that differ in at most ``d`` bits agree on at least two of
   ``d + 2`` blocks of bits, so they share one of the buckets made of two blocks;
2. in a bucket, the fingerprint with most documents is the lead, and every
   member near it gets one link to it.  Members near the lead need no links
   among themselves, so a group of copies costs a row per member, not per pair;
3. the other members are compared with the bucket through their distances to
   fixed reference fingerprints (pivots): by the triangle inequality a pair with
   a coordinate further apart than ``d`` can't be near.  Survivors are verified.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.lineage import settled

HASH_SEED = 42
CHUNK = 1 << 16
PIVOTS = 8
PIVOT_SEED = 7


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a whole text, as a signed integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, stops = [0, *ends], ends[min(shingle_words, len(words)) - 1 :]
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(stops), CHUNK):
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[s : e - 1], HASH_SEED) for s, e in zip(starts[at:], stops[at : at + CHUNK])],
            dtype="<u8",
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(stops), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """A long column with each text's fingerprint."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def _distance(x: Column, y: Column) -> Column:
    return F.bit_count(x.bitwiseXOR(y))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _bucket_masks(max_bits: int) -> list[int]:
    """Every choice of two blocks out of ``max_bits + 2``, as a mask of their bits."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


def _pivot_table(fp: Column) -> Column:
    """Distances to the pivots, one byte each in a long."""
    rng = random.Random(PIVOT_SEED)
    packed = F.lit(0).cast("long")
    for i in range(PIVOTS):
        to_pivot = _distance(fp, F.lit(_signed(rng.getrandbits(64)))).cast("long")
        packed = packed.bitwiseOR(F.shiftleft(to_pivot, 8 * i))
    return packed


def _pivots_allow(x: Column, y: Column, max_bits: int) -> Column:
    """False when some pivot proves that the two can't be near."""
    apart = [
        F.abs(F.shiftright(x, 8 * i).bitwiseAND(F.lit(255)) - F.shiftright(y, 8 * i).bitwiseAND(F.lit(255)))
        for i in range(PIVOTS)
    ]
    return F.greatest(*apart) <= max_bits


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has each fingerprint (``fp``) once, with its document count
    (``n``).  A near pair that gets no link of its own is connected through
    leads that come before both, so groups are exactly those of all near pairs.
    """
    if not 0 <= max_bits <= 30:
        raise ValueError("max_bits must be between 0 and 30")
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_bucket_masks(max_bits))])
    rows = distinct.select("fp", "n", _pivot_table(F.col("fp")).alias("pivots"), F.explode(keys).alias("at")).select("fp", "n", "pivots", "at.*")
    bucket = Window.partitionBy("mask", "key")
    members = settled(
        rows.withColumn("lead", F.first("fp").over(bucket.orderBy(F.desc("n"), "fp")))
        .withColumn("size", F.count("*").over(bucket))
        .where("size > 1")
        .withColumn("near", _distance(F.col("fp"), F.col("lead")) <= max_bits)
        .select("mask", "key", "fp", "pivots", "lead", "near")
    )
    to_lead = members.where("near and fp != lead").select(F.col("fp").alias("a"), F.col("lead").alias("b"))
    x, y = members.where("not near").alias("x"), members.alias("y")
    others = x.join(
        y,
        (F.col("x.mask") == F.col("y.mask"))
        & (F.col("x.key") == F.col("y.key"))
        & (F.col("y.near") | (F.col("x.fp") < F.col("y.fp")))
        & _pivots_allow(F.col("x.pivots"), F.col("y.pivots"), max_bits)
        & (_distance(F.col("x.fp"), F.col("y.fp")) <= max_bits),
    ).select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))
    return to_lead.unionByName(others).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fp`` (signed) and ``component_id``.

    ``component_id`` is the smallest id of all documents that can be reached
    over links of at most ``max_bits`` differing bits, the document itself
    included.  Words are split at ASCII white space, with A-Z lower-cased.
    Null and wordless texts have fingerprint 0 and are linked like any other;
    a text shorter than a shingle counts as one shingle.  Rows that repeat an
    id stay separate rows; null ids get a group but never name it.
    """
    marked = settled(docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle_words).alias("fp")))
    distinct = settled(marked.groupBy("fp").agg(F.count("*").alias("n"), F.min("id").alias("first")))
    roots = components(near_links(distinct, max_bits)).select(F.col("node").alias("fp"), "root")
    rooted = distinct.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    names = settled(rooted.groupBy("root").agg(F.min("first").alias("component_id")))  # stored, so that Spark can split the join on a large group
    named = settled(rooted.join(names, "root").select("fp", "component_id"))
    return marked.join(named, "fp").select(F.col("id").alias(id_column), "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: one document of each group stays.

    A hash of id and text picks it, so every run picks the same one.  Rows that
    share an id but not the text are documents of their own, as are rows
    without an id; of rows that repeat both, one stays.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(id_column, text_column).alias("key"))
    groups = near_duplicate_groups(keyed.select("key", f"row.{text_column}"), shingle_words, max_bits, "key", text_column)
    chosen = settled(groups.where("key = component_id").groupBy("key").agg(F.count("*").alias("copies")))
    kept = keyed.join(chosen, "key")
    repeated = kept.where("copies > 1").withColumns({"id": F.col(f"row.{id_column}"), "text": F.col(f"row.{text_column}")})
    once = repeated.dropDuplicates(["id", "text"]).select("row")
    return kept.where("copies = 1").select("row").unionByName(once).select("row.*")
