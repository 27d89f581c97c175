"""Splitting a table into shards of nearly equal bytes by a histogram sort.

Rows are ordered by a hash of their key, which also shuffles the corpus.  Exact
bytes and rows are counted between candidate boundaries, the candidates around
each wanted cut are refined until a boundary is close enough, and only then do
the rows move, once.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.lineage import settled

FIRST_BITS = 12
MORE_BITS = 8
PIECE_BYTES = 32 << 20
MIN_PIECE_BITS = 10


@dataclass
class _Bin:
    """Keys from ``low`` on, up to the next bin; ``before`` is the bytes of all smaller keys."""

    low: int
    before: int
    size: int
    single: bool


def _histogram(sizes: DataFrame, bits: int, of: Column | None = None) -> list[tuple[int, int, bool]]:
    """(first key, bytes, one key only) of every non-empty interval of ``2**bits`` keys."""
    rows = sizes if of is None else sizes.where(of)
    counted = rows.groupBy(F.shiftright("key", bits).alias("bin")).agg(
        F.sum("size").alias("bytes"), (F.min("key") == F.max("key")).alias("single")
    )
    return sorted((r["bin"] << bits, r["bytes"], r["single"]) for r in counted.collect())


def splitters(sizes: DataFrame, shards: int, tolerance: float) -> tuple[list[int], int]:
    """The first keys of shards 1, 2, ... and the total bytes.

    ``sizes`` has a long ``key`` and ``size``.  Each probing round returns at
    most ``2**MORE_BITS`` counts per cut that is still open, whatever the size of the table.
    """
    bits = 64 - FIRST_BITS
    bins, before = [], 0
    for low, size, single in _histogram(sizes, bits):
        bins.append(_Bin(low, before, size, single))
        before += size
    total = before
    allowed = tolerance * total / shards
    cuts: dict[int, int] = {}
    open_bins: dict[int, _Bin] = {}

    def settle(cut: int, candidates: list[_Bin]) -> None:
        want = total * cut / shards
        at = candidates[max(0, bisect_right(candidates, want, key=lambda b: b.before) - 1)]
        to_low, to_end = want - at.before, at.before + at.size - want
        if at.single or bits == 0 or min(to_low, to_end) <= allowed:
            cuts[cut] = at.low if to_low <= to_end else at.low + (1 << bits)
            open_bins.pop(cut, None)
        else:
            open_bins[cut] = at

    if bins:
        for cut in range(1, shards):
            settle(cut, bins)
    while open_bins:
        wider, bits = bits, max(0, bits - MORE_BITS)
        wanted = {b.low >> wider: b for b in open_bins.values()}
        finer: dict[int, list[_Bin]] = {k: [] for k in wanted}
        for low, size, single in _histogram(sizes, bits, F.shiftright("key", wider).isin(list(wanted))):
            own = finer[low >> wider]
            own.append(_Bin(low, own[-1].before + own[-1].size if own else wanted[low >> wider].before, size, single))
        for cut, b in list(open_bins.items()):
            settle(cut, finer[b.low >> wider])
    return sorted(cuts.values()), total


def _shard_of(key: Column, firsts: list[int], lowest: int = 0) -> Column:
    """The shard of a key, by halving the list of first keys."""
    if not firsts:
        return F.lit(lowest)
    middle = len(firsts) // 2
    first = firsts[middle]
    if first >= 1 << 63:
        return _shard_of(key, firsts[:middle], lowest)
    return F.when(key < F.lit(first), _shard_of(key, firsts[:middle], lowest)).otherwise(
        _shard_of(key, firsts[middle + 1 :], lowest + middle + 1)
    )


def shard_by_bytes(df: DataFrame, size: Column, key_columns: list[str], shards: int = 24, tolerance: float = 0.001) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Shards differ from equal bytes by ``tolerance`` of a shard at each end, or
    by half a row where a single row is larger than that.  ``size`` gives a
    row's bytes; null counts as 0.  Rows with equal keys can't be cut apart:
    they follow each other in one shard, and null keys are equal to each other.
    Few rows can leave shards empty.  An empty table gives an empty result.
    Existing columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    own = df.drop("shard", "slot")
    key = F.xxhash64(*key_columns)
    sizes = settled(own.select(key.alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size")))
    firsts, total = splitters(sizes, shards, tolerance)

    # A shard is numbered in pieces of bounded bytes, so no task holds a whole shard.
    piece_bits = max(MIN_PIECE_BITS, (total // PIECE_BYTES).bit_length())
    placed = [_shard_of(F.col("_key"), firsts).alias("shard"), F.shiftright("_key", 64 - piece_bits).alias("_piece")]
    counts = sizes.select(F.col("key").alias("_key")).select(*placed).groupBy("shard", "_piece").agg(F.count("*").alias("_rows"))
    in_shard = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_piece", F.coalesce(F.sum("_rows").over(in_shard), F.lit(0)).alias("_start"))
    in_piece = Window.partitionBy("shard", "_piece").orderBy("_key", *[f"_row.{k}" for k in key_columns])
    return (
        own.select(F.struct("*").alias("_row"), key.alias("_key"))
        .select("_row", "_key", *placed)
        .join(starts, ["shard", "_piece"])
        .select("_row.*", "shard", (F.col("_start") + F.row_number().over(in_piece) - 1).alias("slot"))
    )
