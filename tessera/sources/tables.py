"""Readers for the landed input tables.

Inputs arrive as Parquet tables, one per kind of raw file, in a folder that
the caller names.  Each reader selects only the columns a job needs, so the
Parquet scan prunes the rest (``ReadSchema`` in the plan shows it).

* ``corpus_lines``  (path, byte_offset, line, source, modified): prose text files
* ``weather_lines`` (path, byte_offset, line, modified): headerless weather CSV files
* ``fasta_lines``   (path, byte_offset, line, modified): FASTA sequence files
* ``result_lines``  (path, byte_offset, line, modified): stored key<TAB>count results
* ``small_files``   (path, content, length, modified): whole small text files
* ``archives``      (path, content, length, modified): whole zip/tar/tar.gz uploads

Line tables carry the file path and the byte offset of each line, so jobs can
restore file order without reading the files again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or a folder of them, subfolders included: (path, line).

    Blank lines are kept.  Use this to run the text jobs on plain files
    instead of a landed line table.
    """
    from pyspark.sql import functions as F

    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
