"""Open reading frames of sequences of any length.

Both strands are translated in tiles, three ways each, one letter per codon:
``M`` is the only start and ``*`` a stop.  A frame between two stops of a tile is
complete.  What comes before a tile's first stop and after its last one is
joined with the neighbouring tiles' pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sequences import tiles

#: The standard genetic code, for codons in the order TTT, TTC, TTA, TTG, TCT and so on.
BASES = "TCAG"
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
UNKNOWN = 64
#: Positions per tile, a multiple of three.
TILE = 3 << 14

PIECES = "path string, record bigint, strand string, phase int, at bigint, letters string, ends boolean, whole boolean"

_LETTERS = np.frombuffer(f"{AMINO_ACIDS}X".encode(), dtype=np.uint8)
_CODES = np.full(256, UNKNOWN, dtype=np.int64)
for _i, _base in enumerate(BASES):
    _CODES[[ord(_base), ord(_base.lower())]] = _i


def translated(text: str) -> dict[str, np.ndarray]:
    """For each strand, the letter of the codon whose leftmost base is at each position."""
    code = _CODES[np.frombuffer(text.encode("ascii", "replace"), dtype=np.uint8)]
    other = code ^ 2  # the order of BASES puts complements two apart
    plus = 16 * code[:-2] + 4 * code[1:-1] + code[2:]
    minus = 16 * other[2:] + 4 * other[1:-1] + other[:-2]
    return {strand: _LETTERS[np.minimum(codons, UNKNOWN)] for strand, codons in (("+", plus), ("-", minus))}


def _pieces(letters: str, min_codons: int) -> Iterator[tuple[int, str, bool, bool]]:
    """A tile's complete frames, and the pieces that other tiles may complete: place, letters, whether a stop ends them, whether they are whole."""
    first, last = letters.find("*"), letters.rfind("*")
    if first < 0:
        yield 0, letters, False, False
        return
    yield 0, letters[: first + 1], True, False
    for frame in re.compile(r"M[^*]*\*").finditer(letters, first + 1, last + 1):
        if len(frame[0]) > min_codons:
            yield frame.start(), frame[0], True, True
    start = letters.find("M", last)
    if start >= 0:
        yield start, letters[start:], False, False


def reading_frames(seq_lines: DataFrame, min_codons: int, tile: int = TILE) -> DataFrame:
    """``path``, ``record``, ``strand``, ``start``, ``len`` and ``protein`` of every frame of ``min_codons`` or more before its stop."""
    if tile % 3:
        raise ValueError("tile must be a multiple of three")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, record, number, text in batch.itertuples(index=False):
                if len(text) < 3:
                    continue
                for strand, letters in translated(text).items():
                    for phase in range(min(3, len(letters))):
                        codons = letters[phase::3]
                        at, step = number * tile + phase, 3
                        if strand == "-":
                            codons, at, step = codons[::-1], at + 3 * (len(codons) - 1), -3
                        found = _pieces(codons.tobytes().decode(), min_codons)
                        rows += [(path, record, strand, phase, at + step * i, *piece) for i, *piece in found]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    pieces = tiles(seq_lines, tile, 2).mapInPandas(cut, PIECES)
    # Places in reading order: the other strand is read from right to left.
    pieces = pieces.withColumn("place", F.when(F.col("strand") == "+", F.col("at")).otherwise(-F.col("at")))
    way = ["path", "record", "strand", "phase"]
    earlier = Window.partitionBy(*way).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    stops = F.coalesce(F.sum((F.col("ends") & ~F.col("whole")).cast("int")).over(earlier), F.lit(0))
    joined = (
        pieces.withColumn("stops", stops)
        .groupBy(*way, "stops", F.when(F.col("whole"), F.col("place")).alias("own"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "letters"))).alias("parts"))
        .select("path", "record", "strand", F.col("parts")[0]["place"].alias("place"), F.array_join(F.transform("parts", lambda p: p["letters"]), "").alias("letters"))
        .withColumn("begin", F.instr("letters", "M"))
        .withColumn("codons", F.length("letters") - F.col("begin"))
        .where(F.col("letters").endswith("*") & (F.col("begin") > 0) & (F.col("codons") >= min_codons))
    )
    start = F.col("place") + 3 * (F.col("begin") - 1)
    return joined.select(
        "path",
        "record",
        "strand",
        F.when(F.col("strand") == "+", start).otherwise(-start - 3 * F.col("codons")).alias("start"),
        (3 * (F.col("codons") + 1)).cast("bigint").alias("len"),
        F.substring(F.col("letters"), F.col("begin"), F.col("codons")).alias("protein"),
    )
