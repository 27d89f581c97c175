"""FASTA files as records, read from a table of landed lines.

A line starting with ``>`` opens a record; the header text after ``>``
splits at its first space into ``seq_id`` and ``description``.  The record's
sequence is its following lines, up to the next header or the end of the
file, concatenated unchanged (blank lines add nothing).  Lines before a
file's first header belong to no record.  One trailing carriage return is
dropped from every line.

The lines of one file can be spread over any number of tasks, so each line
finds its record's header with a two-level scan instead of a per-file window:

1. the file is cut into blocks of ``BLOCK_BYTES`` bytes; inside each
   (file, block) a running maximum of header offsets gives the latest header
   at or before every line;
2. lines whose block holds no earlier header take the latest header of the
   earlier blocks of their file, from a running maximum over one summary row
   per block.

Step 1 shuffles lines by (file, block), so a very large file spreads over
many tasks; step 2 works on one row per block, which is tiny next to the
lines.  Per-record counts then group lines by (file, header offset) without
ever assembling sequences; only ``records`` concatenates a record's lines,
which puts one whole record in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import drop_cr

# Size of the file blocks of the record scan.
BLOCK_BYTES = 1 << 20


def assign_records(lines: DataFrame, block_bytes: int | None = None, measures: dict[str, Column] | None = None) -> DataFrame:
    """Lines with ``text`` (CR dropped), ``is_header``, ``record`` and ``line_start``.

    With ``measures``, figures computed from ``line``, the result has those in
    place of ``text``, and only they and the length (``chars``) are shuffled.

    ``record`` is the byte offset of the header opening the line's record
    (a header is its own record's first line), or null before the first
    header of the file.  ``line_start`` is the position of the line's first
    character in its record's sequence, from 0: the characters before it in
    the file, less those before its header.
    """
    block_bytes = block_bytes or BLOCK_BYTES
    text = drop_cr("line")
    length = F.when(~F.coalesce(text.startswith(">"), F.lit(False)), F.coalesce(F.char_length(text), F.lit(0)))
    carried = {"text": text} if measures is None else {**measures, "_length": length}
    is_header = F.col("text").startswith(">") if measures is None else F.col("_length").isNull()
    chars = F.char_length("text") if measures is None else F.col("_length")
    # Lines are shuffled once by (file, block).  The header flag is derived
    # after the shuffle, so the line windows and the block summary read the
    # same exchange (Spark reuses it) instead of scanning the lines twice.
    df = (
        lines.where(F.col("path").isNotNull() & F.col("byte_offset").isNotNull())
        .select(
            "path",
            "byte_offset",
            *[c.alias(name) for name, c in carried.items()],
            F.floor(F.col("byte_offset") / F.lit(block_bytes)).alias("block"),
        )
        .repartition("path", "block")
        .withColumn("is_header", is_header)
        .withColumn("_chars", F.when(F.col("is_header"), F.lit(0)).otherwise(chars))
    )
    header_offset = F.when(F.col("is_header"), F.col("byte_offset"))
    header_start = F.when(F.col("is_header"), F.col("_before"))

    in_block = Window.partitionBy("path", "block").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_before", F.sum("_chars").over(in_block) - F.col("_chars"))
    df = df.withColumns({"_local": F.max(header_offset).over(in_block), "_local_start": F.max(header_start).over(in_block)})

    # One summary row per (file, block), grouped on the existing partitioning.
    blocks = df.groupBy("path", "block").agg(
        F.max(header_offset).alias("_last"), F.max(header_start).alias("_last_start"), F.sum("_chars").alias("_total")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_above", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    carry = blocks.select(
        "path",
        "block",
        "_above",
        F.max("_last").over(earlier).alias("_carry"),
        F.max(F.col("_above") + F.col("_last_start")).over(earlier).alias("_carry_start"),
    )

    joined = df.join(carry, ["path", "block"], "left")
    header_at = F.coalesce(F.col("_above") + F.col("_local_start"), "_carry_start")
    return joined.select(
        "path",
        "byte_offset",
        *(["text"] if measures is None else [*measures, F.col("_chars").alias("chars")]),
        "is_header",
        F.coalesce("_local", "_carry").alias("record"),
        (F.col("_above") + F.col("_before") - header_at).alias("line_start"),
    )


def headers(lines: DataFrame) -> DataFrame:
    """Header lines: ``path``, ``byte_offset``, ``seq_id``, ``description``."""
    text = drop_cr("line")
    h = lines.where(F.col("line").startswith(">")).select("path", "byte_offset", text.substr(F.lit(2), F.length(text)).alias("h"))
    parts = F.split("h", " ", 2)
    return h.select(
        "path",
        "byte_offset",
        parts.getItem(0).alias("seq_id"),
        F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit("")).alias("description"),
    )


def sequence_lines(lines: DataFrame) -> DataFrame:
    """Sequence lines inside records: ``path``, ``record``, ``byte_offset``, ``text``, ``line_start``."""
    a = assign_records(lines)
    return a.where(~F.col("is_header") & F.col("record").isNotNull()).select("path", "record", "byte_offset", "text", "line_start")


def record_lengths(lines: DataFrame) -> DataFrame:
    """Every record with its sequence ``length``: ``path``, ``byte_offset``, ``length``.

    Header rows contribute zero characters, so records without a sequence
    still appear, with length 0.
    """
    a = assign_records(lines, measures={}).where(F.col("record").isNotNull())
    return a.groupBy("path", F.col("record").alias("byte_offset")).agg(F.sum("chars").cast("bigint").alias("length"))


def record_sums(lines: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Sums of ``measures``, figures computed from ``line``, over each record's sequence lines: ``path``, ``byte_offset`` and the sums."""
    a = assign_records(lines, measures=measures).where(~F.col("is_header") & F.col("record").isNotNull())
    return a.groupBy("path", F.col("record").alias("byte_offset")).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def records(lines: DataFrame) -> DataFrame:
    """One row per header: path, byte_offset, seq_id, description, sequence, length."""
    seq = sequence_lines(lines)
    parts = seq.groupBy("path", F.col("record").alias("byte_offset")).agg(
        F.array_sort(F.collect_list(F.struct("byte_offset", "text"))).alias("_parts")
    )
    joined = headers(lines).join(parts, ["path", "byte_offset"], "left")
    sequence = F.coalesce(F.array_join(F.transform("_parts", lambda p: p["text"]), ""), F.lit(""))
    return joined.select(
        "path", "byte_offset", "seq_id", "description", sequence.alias("sequence")
    ).withColumn("length", F.char_length("sequence").cast("bigint"))


def scan_fasta(spark, path: str) -> DataFrame:
    """Read raw FASTA files: one row per record (path, seq_id, description, sequence, length).

    Spark's text reader splits the files at ``\\n>``, the start of every
    header but a file's first, so each row is one whole record and a large
    file is read by many tasks without cutting a record.  The first piece
    of a file keeps its ``>``; if it has none, it is text before the first
    header and is dropped.  Which piece comes first in a file is known from
    the split starting at byte 0 and the row order inside it.
    """
    raw = spark.read.option("lineSep", "\n>").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("chunk"),
    )
    firsts = raw.where(F.col("_block") == 0).groupBy("path").agg(F.min("_id").alias("_first"))
    marked = raw.join(firsts, "path", "left").withColumn("_is_first", F.col("_id") == F.col("_first"))
    records = marked.where(~F.coalesce("_is_first", F.lit(False)) | F.col("chunk").startswith(">"))
    body = F.when(F.col("_is_first"), F.col("chunk").substr(F.lit(2), F.length("chunk"))).otherwise(F.col("chunk"))
    parts = F.split(body, "\n", 2)
    header = F.regexp_replace(parts.getItem(0), r"\r\z", "")
    seq_text = F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit(""))
    head = F.split(header, " ", 2)
    out = records.select(
        "path",
        head.getItem(0).alias("seq_id"),
        F.coalesce(F.try_element_at(head, F.lit(2)), F.lit("")).alias("description"),
        F.regexp_replace(seq_text, r"\r?\n|\r\z", "").alias("sequence"),
    )
    return out.withColumn("length", F.char_length("sequence").cast("bigint"))
