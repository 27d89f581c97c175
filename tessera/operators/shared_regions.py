"""Stretches that different sequences have in common, on either strand.

Two sequences share a stretch from the word of bases where it begins to the word
where it ends.  Only those two words are ever paired: words inside a
stretch have the same base before them in both sequences, and the same after
them.  So long copies cost two rows each, however long they are, and words that
all their places continue alike are dropped before any pairing.

To find those words, equal ones have to meet.  Neighbouring words mostly have the
same marker, the least of the short words inside them, and so travel as one row
that holds their common bases once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sequences import tiles
from tessera.session import staged
from tessera.sources.fasta import assign_records

#: Words are numbers of two bits a base, so they have 31 bases at most.
LONGEST_WORD = 31
#: Two bits for each base; complements add up to 3.  Nothing can follow or match any other symbol.
NONE = 4
_CODES = np.full(256, NONE, dtype=np.int64)
for _i, _base in enumerate("ACGT"):
    _CODES[[ord(_base), ord(_base.lower())]] = _i

#: Bases of a marker.  Longer ones spread words more evenly, shorter ones make longer runs of words.
MARKER = 10
TILE = 1 << 15
#: Bases whose words are compared in one task.
TASK_BASES = 1 << 20
RUNS = "path string, record bigint, marker int, place bigint, word bigint, more bigint, turned bigint, turned_more bigint"


def _numbers(code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``k`` bases at all places of ``code``, and their reverse complements."""
    n = max(0, len(code) - k + 1)
    word, turned = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for i in range(k):
        base = code[i : i + n] & 3
        word = (word << 2) | base
        turned |= (3 - base) << (2 * i)
    return word, turned


def _markers(code: np.ndarray, k: int) -> np.ndarray:
    """The marker of each word of ``k`` bases, the same for its reverse complement."""
    size = min(k, MARKER)
    # Mixed, as the plain order would give most words a marker full of A.
    mixed = (np.minimum(*_numbers(code, size)) * 0x9E3779B1) & 0x7FFFFFFF
    n = max(0, len(code) - k + 1)
    least = mixed[:n]
    for i in range(1, k - size + 1):
        least = np.minimum(least, mixed[i : i + n])
    return least


def _tile_runs(text: str, k: int, most: int) -> dict[str, np.ndarray]:
    """Runs of up to ``k`` neighbouring words of A, C, G and T with one marker, of the words that have their predecessor in ``text``.

    A run has its first ``word`` and, as ``more``, the bases that follow it; then
    the same as read on the other strand.  ``place`` holds its offset, number of
    words and neighbouring bases.
    """
    code = np.append(_CODES[np.frombuffer(text.encode("ascii", "replace"), dtype=np.uint8)], NONE)
    n = max(0, min(most, len(text) - k))
    inner = code[1 : n + k] if n else code[:0]
    (word, turned), marker = _numbers(inner, k), _markers(inner, k)
    others = np.append(0, np.cumsum(inner == NONE))
    at = np.flatnonzero(others[k:] == others[: len(others) - k])
    breaks = np.ones(len(at), dtype=bool)
    breaks[1:] = (np.diff(at) != 1) | (np.diff(marker[at]) != 0)
    index = np.arange(len(at))
    first = np.flatnonzero(breaks | ((index - np.maximum.accumulate(np.where(breaks, index, 0))) % k == 0))
    words = np.diff(np.append(first, len(at)))
    start = at[first]
    end = start + words - 1
    rest = (1 << (2 * (words - 1))) - 1
    return {
        "marker": marker[start],
        "place": (start << 12) | (words << 6) | (code[start] << 3) | code[end + k + 1],
        "word": word[start],
        "more": word[end] & rest,
        "turned": turned[end],
        "turned_more": turned[start] & rest,
    }


def _words(lines: DataFrame, k: int, tile: int, tasks: int) -> DataFrame:
    """Every word of ``k`` bases with its ``start``, its reverse complement and the bases before and after it.  Equal words are in one task."""
    # A dot in place of the header gives each sequence's first word something before it.
    padded = assign_records(lines).where("record is not null").select(
        "path",
        "record",
        F.when(F.col("is_header"), F.lit(".")).otherwise(F.col("text")).alias("text"),
        (F.col("line_start") + F.when(F.col("is_header"), F.lit(0)).otherwise(F.lit(1))).alias("line_start"),
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, record, number, text in batch.itertuples(index=False):
                runs = _tile_runs(text, k, tile)
                runs["place"] += (number * tile) << 12
                yield pd.DataFrame({"path": path, "record": record, **runs})

    runs = tiles(padded, tile, k + 1).mapInPandas(cut, RUNS).repartition(tasks, "marker")
    each = runs.withColumn("n", F.expr("cast(shiftright(place, 6) & 63 as int)")).withColumn("i", F.explode(F.expr("sequence(0, n - 1)")))
    full = (1 << (2 * k)) - 1
    return each.selectExpr(
        "path",
        "record",
        "marker",
        "shiftright(place, 12) + i AS start",
        f"(shiftleft(word, 2 * i) & {full}) | shiftright(more, 2 * (n - 1 - i)) AS word",
        f"(shiftleft(turned, 2 * (n - 1 - i)) & {full}) | shiftright(turned_more, 2 * i) AS turned",
        f"cast(if(i = 0, shiftright(place, 3) & 7, shiftright(word, 2 * ({k} - i)) & 3) AS tinyint) AS before",
        "cast(if(i = n - 1, place & 7, shiftright(more, 2 * (n - 2 - i)) & 3) AS tinyint) AS after",
    )


def _across(side: str) -> Column:
    """The base opposite to one beside a word."""
    return F.when(F.col(side) == NONE, NONE).otherwise(3 - F.col(side)).cast("tinyint")


def shared_regions(lines: DataFrame, min_len: int, tile: int = TILE) -> DataFrame:
    """Every stretch of ``min_len`` or more A, C, G and T that two records share and that can't be lengthened.

    Starts are positions in the stored sequences; on strand ``-``, one stretch is
    the other's reverse complement.  Record a comes before record b by path and offset.
    """
    k = min(min_len, LONGEST_WORD)
    # A word and its reverse complement count as one.
    bases = lines.agg(F.sum(F.char_length("line"))).first()[0] or 0
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, bases // TASK_BASES)
    words = _words(lines, k, tile, tasks).withColumn("key", F.least("word", "turned"))
    ahead = F.col("word") <= F.col("turned")
    left = F.when(ahead, F.col("before")).otherwise(_across("after"))
    right = F.when(ahead, F.col("after")).otherwise(_across("before"))
    sides = words.withColumns({"owner": F.xxhash64("path", "record"), "left": left, "right": right, "alike": F.col("word") == F.col("turned")})
    # Equal words have the same marker, so they are together already and aren't moved again.
    equal = Window.partitionBy("key", "marker")
    least, most = (lambda c: F.min(c).over(equal)), (lambda c: F.max(c).over(equal))
    differs = lambda side: (least(side) < most(side)) | (most(side) == NONE)
    ends = (least("owner") < most("owner")) & (differs("left") | differs("right") | most("alike"))
    plus = staged(sides.withColumn("ends", ends).where("ends").select("path", "record", "start", "word", "turned", "before", "after"), "region-words")
    minus = plus.select("path", "record", "start", F.col("turned").alias("word"), _across("after").alias("before"), _across("before").alias("after"), F.lit("-").alias("strand"))
    kept = plus.drop("turned").withColumn("strand", F.lit("+")).unionByName(minus)

    a, b = kept.where("strand = '+'").alias("a"), kept.alias("b")
    apart = lambda side: (F.col(f"a.{side}") != F.col(f"b.{side}")) | (F.col(f"a.{side}") == NONE)
    ordered = (F.col("a.path") < F.col("b.path")) | ((F.col("a.path") == F.col("b.path")) & (F.col("a.record") < F.col("b.record")))
    met = a.join(b, (F.col("a.word") == F.col("b.word")) & ordered & (apart("before") | apart("after"))).select(
        F.col("a.path").alias("path_a"), F.col("a.record").alias("offset_a"), F.col("a.start").alias("start_a"),
        F.col("b.path").alias("path_b"), F.col("b.record").alias("offset_b"), F.col("b.start").alias("start_b"),
        F.col("b.strand").alias("strand"), apart("before").alias("begins"), apart("after").alias("ends"),
    )
    # Along a stretch, both starts rise together, or one falls as the other rises.
    line = F.when(F.col("strand") == "+", F.col("start_a") - F.col("start_b")).otherwise(F.col("start_a") + F.col("start_b"))
    along = Window.partitionBy("path_a", "offset_a", "path_b", "offset_b", "strand", line).orderBy("start_a")
    last = lambda start: F.when(F.col("ends"), F.col(start)).otherwise(F.lead(start).over(along))
    found = met.withColumns({"last_a": last("start_a"), "last_b": last("start_b")}).where("begins")
    return found.select(
        "path_a", "offset_a", "start_a", "path_b", "offset_b", F.least("start_b", "last_b").alias("start_b"), "strand", (F.col("last_a") - F.col("start_a") + k).alias("len")
    ).where(F.col("len") >= min_len)
