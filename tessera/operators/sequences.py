"""Operators over FASTA sequence lines and records: symbol counts, windows,
k-mers and base composition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import drop_cr
from tessera.operators.entropy import symbol_counts
from tessera.sources.fasta import assign_records

# Stands for a header among symbols; no line holds it.
HEADER = "\n"


def line_symbol_counts(seq_lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Upper-cased symbol counts of sequence lines, per ``keys``."""
    return symbol_counts(seq_lines, "text", keys=keys, fold_upper=True)


def file_symbol_counts(lines: DataFrame) -> DataFrame:
    """Upper-cased symbol counts of each FASTA file's records: ``path``, ``symbol``, ``n``.

    Symbols are counted where the lines are read, so only counts are shuffled.
    Text before a file's first header belongs to no record.  Files that have
    such text show it in their counts, as a symbol before that header; only
    their lines up to the last such header are read again, to be subtracted.
    """
    rows = lines.where(F.col("path").isNotNull() & F.col("byte_offset").isNotNull()).select(
        "path", "byte_offset", F.upper(drop_cr("line")).alias("text")
    )
    found = F.when(F.col("text").startswith(">"), F.array(F.lit(HEADER))).otherwise(F.split("text", ""))
    counts = (
        rows.select("path", "byte_offset", F.explode(found).alias("symbol"))
        .where(F.col("symbol") != "")
        .groupBy("path", "symbol")
        .agg(F.count(F.lit(1)).alias("n"), F.min("byte_offset").alias("first"))
    )
    header = F.min(F.when(F.col("symbol") == HEADER, F.col("first"))).over(Window.partitionBy("path"))
    # A file without a header has no records.  All branches below need the same columns, so Spark counts once.
    counts = counts.withColumn("header", header).where((F.col("symbol") != HEADER) & F.col("header").isNotNull() & (F.col("n") > 0))

    early = counts.where("first < header").groupBy("path").agg(F.max("header").alias("header"))
    last = early.agg(F.coalesce(F.max("header"), F.lit(0))).scalar()
    outside = rows.where(F.col("byte_offset") < last).join(early, "path").where("byte_offset < header")
    surplus = symbol_counts(outside, "text", keys=["path"]).withColumn("n", -F.col("n"))
    both = counts.select("path", "symbol", "n").unionByName(surplus)
    return both.groupBy("path", "symbol").agg(F.sum("n").alias("n")).where("n > 0")


def record_symbol_counts(lines: DataFrame) -> DataFrame:
    """Upper-cased symbol counts of each FASTA record: ``path``, ``record``, ``symbol``, ``n``.

    The frequent symbols are counted where lines are read.  What finds its
    record in a shuffle is those counts, and the few other characters of a line.
    """
    text = F.upper(drop_cr("line"))
    frequent = "ACGTN"
    counted = {s: F.char_length(text) - F.char_length(F.replace(text, F.lit(s), F.lit(""))) for s in frequent}
    found = assign_records(lines, measures={**counted, "others": F.regexp_replace(text, f"[{frequent}]", "")})
    sequence = found.where(~F.col("is_header") & F.col("record").isNotNull())
    entry = lambda symbol, n: F.struct(symbol.alias("symbol"), n.cast("long").alias("n"))
    others = F.transform(F.split("others", ""), lambda c: entry(c, F.lit(1)))
    entries = F.concat(F.array(*[entry(F.lit(s), F.col(s)) for s in frequent]), F.when(F.col("others") != "", others).otherwise(F.slice(others, 1, 0)))
    each = sequence.select("path", "record", F.explode(entries).alias("s")).where("s.n > 0 and s.symbol != ''")
    return each.groupBy("path", "record", "s.symbol").agg(F.sum("s.n").alias("n"))


def base_composition(text: Column) -> dict[str, Column]:
    """How many characters are one of A, C, G and T, and how many G or C, without exploding them."""
    up = F.upper(text)
    return {"acgt": F.char_length(F.regexp_replace(up, "[^ACGT]", "")), "gc": F.char_length(F.regexp_replace(up, "[^GC]", ""))}


def window_symbol_counts(seq_lines: DataFrame, w: int) -> DataFrame:
    """Symbol counts per fixed window of ``w`` positions of every record.

    Each character at position ``i`` of a line starting at ``line_start``
    lands in the window starting at ``w * ((line_start + i) div w)``.
    """
    chars = seq_lines.select(
        "path", "record", "line_start", F.posexplode(F.split(F.upper("text"), "")).alias("i", "symbol")
    ).where(F.col("symbol") != "")
    win = F.floor((F.col("line_start") + F.col("i")) / F.lit(w)).cast("bigint")
    return chars.groupBy("path", "record", (win * F.lit(w)).alias("start"), "symbol").agg(F.count(F.lit(1)).alias("n"))


def kmers(records: DataFrame, k: int) -> DataFrame:
    """One row per k-mer occurrence of every record sequence (upper-cased).

    A record of length ``L >= k`` gives ``L - k + 1`` overlapping k-mers;
    k-mers never cross records.
    """
    # One regular-expression pass cuts all k-mers: a zero-width lookahead
    # matches at every position and captures the k characters that follow,
    # so overlapping k-mers come out in order and a record shorter than k
    # gives none.  This stays inside generated code; cutting with a lambda
    # over positions is evaluated element by element and is an order of
    # magnitude slower on long records.
    pattern = f"(?s)(?=(.{{{k}}}))"
    cut = F.regexp_extract_all(F.upper("sequence"), F.lit(pattern), 1)
    return records.where(F.col("length") >= k).select(F.explode(cut).alias("kmer"))


# Positions per tile of the line-level k-mer cut.
KMER_TILE = 4096


def tiles(seq_lines: DataFrame, size: int, overhang: int) -> DataFrame:
    """Every record's sequence in pieces: ``path``, ``record``, ``tile`` and ``text``.

    Tile ``i`` holds ``size`` positions from ``i * size`` on and the first
    ``overhang`` of the next tile, gathered from whichever lines hold them.  No
    row ever holds more than that, however long the record.
    """
    lines = seq_lines.where(F.char_length("text") > 0)
    s = F.col("line_start")
    e = F.col("line_start") + F.char_length("text")
    first = F.greatest(F.floor((s - F.lit(overhang)) / F.lit(size)), F.lit(0)).cast("bigint")
    last = F.floor((e - F.lit(1)) / F.lit(size)).cast("bigint")
    by_tile = lines.select("path", "record", "text", "line_start", s.alias("s"), e.alias("e"), F.explode(F.sequence(first, last)).alias("tile"))
    lo = F.greatest(F.col("s"), F.col("tile") * F.lit(size))
    hi = F.least(F.col("e"), (F.col("tile") + F.lit(1)) * F.lit(size) + F.lit(overhang))
    pieces = by_tile.where(hi > lo).select(
        "path", "record", "tile", lo.alias("lo"), F.substring(F.col("text"), (lo - F.col("s") + F.lit(1)).cast("int"), (hi - lo).cast("int")).alias("piece")
    )
    gathered = pieces.groupBy("path", "record", "tile").agg(F.array_sort(F.collect_list(F.struct("lo", "piece"))).alias("_p"))
    return gathered.select("path", "record", "tile", F.array_join(F.transform("_p", lambda p: p["piece"]), "").alias("text"))


def kmers_from_lines(seq_lines: DataFrame, k: int, tile: int | None = None) -> DataFrame:
    """One row per k-mer occurrence, cut from sequence lines without assembling records.

    A tile's overhang of ``k - 1`` positions completes the k-mers that start near its end.
    """
    t = tile or KMER_TILE
    cut = F.regexp_extract_all(F.upper("text"), F.lit(f"(?s)(?=(.{{{k}}}))"), 1)
    return tiles(seq_lines, t, k - 1).select(F.explode(F.slice(cut, 1, t)).alias("kmer"))
