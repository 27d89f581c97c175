"""Documents that share most of their word n-grams, found without comparing all pairs.

Texts are compared as sets of shingles, which are numbers here:

1. a set's numbers are cut into ranges, a few more than the shingles in which a similar
   set may differ.  So two similar sets have the same shingles in at least one range, and
   what a set holds in a range is a signature to look for.  The fullest ranges suffice.
   Only near copies agree in several shingles at once, however common each shingle is
   and however many texts there are;
2. among the sets with a signature in common, each is compared with the lead, the one with
   fewest signatures of its own.  That is the original rather than one of its variants, so
   nearly all copies are grouped without a row for each pair of copies;
3. then sets of different groups that still have a signature in common are compared.

Sizes and parities of two sets rule out most pairs before their shingles are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.lineage import stored

PARITY_LONGS = 16
#: Bits of the table that tells tasks which texts may be needed again: 2 MB, however many texts there are.
SIEVE_BITS = 1 << 24
#: Texts whose shingles are held at once.  They take several times the room of the texts.
TEXTS_AT_ONCE = 500
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """The sorted 64-bit numbers of a text's distinct shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    # Hashing a word again is faster than remembering its hash, and needs no memory.
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(shingle_words, len(words))
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        mixed = mixed * _MIX + hashes[i : i + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _size_class(n: int, min_percent: int) -> tuple[int, int]:
    """The smallest size in the class of ``n``, and that of the next class.  Similar sets are in the same class or in neighbouring ones."""
    low, high = 0, 1
    while high <= n:
        low, high = high, max(2 * high, 100 * high // min_percent + 1)
    return low, high


def _numbered(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Signatures of ranges by the sum and count of their shingles.  Those of the fullest ranges are the smallest numbers."""
    mixed = (sums ^ (sums >> np.uint64(31))) * _MIX
    return ((255 - np.minimum(sizes, 255)).astype(np.uint64) << np.uint64(56)) | ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(8))


def signatures(shingles: np.ndarray, min_percent: int) -> np.ndarray:
    """Numbers of which any two similar sets have at least one in common.

    ``shingles`` are sorted and distinct.  The number of ranges depends on the
    size class.  A set that may have a partner in the class below is also cut
    as that class is.  If two sets differ in ``d`` shingles, at most ``d`` ranges
    of each aren't found in the other, so one they share is among the first
    ``d + 1`` of both.  A set with too few filled ranges for that adds single shingles.
    """
    n = len(shingles)
    if not n:
        return shingles
    low, high = _size_class(n, min_percent)
    cuts = [(high, n * (100 - min_percent) // min_percent)]
    if 100 * (low - 1) >= min_percent * n:
        cuts.append((low, (n + low - 1) * (100 - min_percent) // (100 + min_percent)))
    found = []
    for limit, differ in cuts:
        most = (limit - 1) * (100 - min_percent) // min_percent
        ranges = ((shingles >> np.uint64(32)) * np.uint64(most + 1 + (most + 3) // 4)) >> np.uint64(32)
        starts = np.concatenate(([0], np.flatnonzero(ranges[1:] != ranges[:-1]) + 1))
        found.append(np.sort(_numbered(np.add.reduceat(shingles, starts), np.diff(starts, append=n)))[: differ + 1])
        if len(starts) <= differ:
            single = shingles[: (100 - min_percent) * n // 100 + 1]
            found.append(_numbered(single, np.ones(len(single), dtype=np.int64)))
    return np.unique(np.concatenate(found))


def _parities(shingles: np.ndarray) -> np.ndarray:
    """1024 bits, each telling whether an odd number of shingles falls on it.  Sets that differ in few shingles differ in few bits."""
    odd = np.bincount((shingles % np.uint64(64 * PARITY_LONGS)).astype(np.int64), minlength=64 * PARITY_LONGS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def _in_parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            yield texts.iloc[start : start + TEXTS_AT_ONCE]


def _outlined(text: Column, shingle_words: int, min_percent: int) -> Column:
    """A struct of the set's size ``n``, its own number ``set`` (null without words), and its ``signatures``."""

    @F.pandas_udf("struct<n:bigint,set:bigint,signatures:array<bigint>>")
    def outline(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in _in_parts(batches):
            rows = []
            for text in texts:
                found = shingle_set(text, shingle_words)
                number = np.uint64(xxhash.xxh64_intdigest(found.tobytes())).view(np.int64) if len(found) else None
                rows.append((len(found), number, signatures(found, min_percent).view(np.int64)))
            yield pd.DataFrame({"n": [r[0] for r in rows], "set": pd.array([r[1] for r in rows], dtype="Int64"), "signatures": [r[2] for r in rows]})

    return outline(text)


def _shingled(text: Column, shingle_words: int) -> Column:
    """A struct of all the set's ``shingles`` and their ``parity``."""

    @F.pandas_udf("struct<shingles:array<bigint>,parity:array<bigint>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in _in_parts(batches):
            sets = [shingle_set(t, shingle_words) for t in texts]
            yield pd.DataFrame({"shingles": [s.view(np.int64) for s in sets], "parity": [_parities(s) for s in sets]})

    return cut(text)


def _sizes_allow(x: str, y: str, min_percent: int) -> Column:
    """False if sizes or parities prove that two sets aren't similar."""
    n_x, n_y = F.col(f"{x}.n"), F.col(f"{y}.n")
    bits = sum((F.bit_count(F.col(f"{x}.parity")[i].bitwiseXOR(F.col(f"{y}.parity")[i])) for i in range(PARITY_LONGS)), F.lit(0))
    return (100 * F.least(n_x, n_y) >= min_percent * F.greatest(n_x, n_y)) & (bits * (100 + min_percent) <= (100 - min_percent) * (n_x + n_y))


def _sifted(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``wanted``, so that a join with it moves few of them."""
    place = F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS)) + 1
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    sieve = wanted.groupBy(bucket.alias("sieve_bucket")).agg(F.bitmap_construct_agg(position).alias("sieve_bits"))
    byte = F.conv(F.hex(F.substring("sieve_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(sieve), bucket == F.col("sieve_bucket")).where(F.getbit(byte, (position % 8).cast("int")) == 1).select(*rows.columns)


def _similar(pairs: DataFrame, rows: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar, by their full overlap."""
    sets = rows.select("set", "n", "shingles")
    both = pairs.join(sets.alias("x"), F.col("a") == F.col("x.set")).join(sets.alias("y"), F.col("b") == F.col("y.set"))
    overlap = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return both.where((100 + min_percent) * overlap >= min_percent * (F.col("x.n") + F.col("y.n"))).select("a", "b")


def similar_sets(rows: DataFrame, shared: DataFrame, min_percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join the same sets into groups as the links between all similar sets.

    ``rows`` has each ``set`` once, with its size ``n``, ``shingles`` and ``parity``.  ``shared`` has
    each ``signature`` that several sets have with every such ``set`` and its ``rank`` as a lead.
    """
    outlines = rows.select("set", "n", "parity")
    leads = shared.groupBy("signature").agg(F.min_by("set", "rank").alias("lead"))
    to_lead = stored(shared.join(leads, "signature").where("set != lead").select(F.col("set").alias("a"), F.col("lead").alias("b")).distinct(), "pairs-with-leads")
    near = to_lead.join(outlines.alias("x"), F.col("a") == F.col("x.set")).join(outlines.alias("y"), (F.col("b") == F.col("y.set")) & _sizes_allow("x", "y", min_percent))
    links = stored(_similar(stored(near.select("a", "b"), "near-leads"), rows, min_percent), "links-to-leads")

    groups = stored(components(links), "first-groups")
    grouped = stored(shared.join(groups, F.col("set") == F.col("node"), "left").select("signature", "set", "rank", F.coalesce("root", "set").alias("root")), "grouped-signatures")
    mixed = grouped.groupBy("signature").agg(F.min_by("root", "rank").alias("lead_root"), F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    others = stored(grouped.join(mixed.select("signature", "lead_root"), "signature").select("signature", "set", "root", "lead_root"), "signatures-across-groups")
    known = others.join(outlines, "set")
    x, y = known.where("root != lead_root").alias("x"), known.alias("y")
    once = (F.col("y.root") == F.col("y.lead_root")) | (F.col("x.set") < F.col("y.set"))
    # Many variants of one text may be too far from each other: they are told apart here, without a row for each pair.
    met = x.join(y, (F.col("x.signature") == F.col("y.signature")) & (F.col("x.root") != F.col("y.root")) & once & _sizes_allow("x", "y", min_percent))
    pairs = stored(met.select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct(), "pairs-across-groups")
    return links.unionByName(_similar(pairs, rows, min_percent))


def similar_groups(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked when their distinct shingles of ``shingle_words``
    words overlap by ``min_percent`` of their union.  ``component_id`` is the smallest id
    that can be reached over links, the document itself included.  Words are
    split at ASCII white space, with A-Z lower-cased.  A text with fewer words
    has all of them as its only shingle.  Null and wordless texts have none and
    are linked with nothing.  Rows that repeat an id stay separate rows; null
    ids get a group but never name it.

    Shingles and sets are told apart by 64-bit hashes.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be between 1 and 100")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    outlined = texts.select("id", "text_key", _outlined(F.col("text"), shingle_words, min_percent).alias("o"))
    outlines = stored(outlined.select("id", "text_key", "o.*", F.size("o.signatures").alias("n_signatures")), "shingle-outlines")

    once = outlines.where("set is not null").groupBy("set").agg(F.first("signatures").alias("signatures"))
    holders = Window.partitionBy("signature")
    cells = once.select("set", F.explode("signatures").alias("signature")).select("*", F.min("set").over(holders).alias("low"), F.max("set").over(holders).alias("high"))
    common = stored(cells.where("low != high").select("signature", "set"), "common-signatures")

    counted = stored(common.groupBy("set").agg(F.count("*").alias("n_common")), "sets-in-common")
    known = _sifted(outlines, "set", counted).groupBy("set").agg(F.min("n").alias("n"), F.min("text_key").alias("text_key"), F.min("n_signatures").alias("n_signatures"))
    # Sets with few signatures of their own come first.
    rank = F.shiftleft(F.floor(1023 * (1 - F.col("n_common") / F.col("n_signatures"))), 53).bitwiseOR(F.col("set").bitwiseAND(F.lit((1 << 53) - 1)))
    partners = stored(known.join(counted, "set").select("set", "n", "text_key", rank.alias("rank")), "sets-with-partners")
    shared = stored(common.join(partners.select("set", "rank"), "set"), "ranked-signatures")
    chosen = _sifted(texts, "text_key", partners).join(partners, "text_key").groupBy("set", "n").agg(F.first("text").alias("text"))
    rows = stored(chosen.select("set", "n", _shingled(F.col("text"), shingle_words).alias("s")).select("set", "n", "s.*"), "shingle-sets")

    groups = components(similar_sets(rows, shared, min_percent)).withColumnRenamed("node", "set")
    sets = outlines.where("set is not null").groupBy("set").agg(F.min("id").alias("first"))
    rooted = stored(sets.join(groups, "set", "left").select("set", "first", F.coalesce("root", "set").alias("root")), "rooted-sets")
    names = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "group-names")
    named = stored(rooted.join(names, "root").select("set", "component_id"), "named-sets")
    found = outlines.select("id", "n", "set").join(named, "set", "left")
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
