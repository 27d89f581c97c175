"""Jobs over FASTA sequence files (``fasta_lines``): records, symbol counts,
Shannon entropy, base composition and k-mers.

The entropy job has two stages: stage A counts symbols and writes
``symbol<TAB>count`` text, stage B reads those counts back and computes the
entropy.  Symbols are sequence characters folded to upper case; ``N`` and
ambiguity codes are symbols too.  Headers and lines before a file's first
header are never symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import entropy, sequences
from tessera.operators.complexity import masked_sequence
from tessera.operators.reading_frames import reading_frames
from tessera.operators.shared_regions import shared_regions
from tessera.session import path_exists
from tessera.sinks.kv_text import scan_kv_text, write_kv_text
from tessera.sources import fasta
from tessera.sources.tables import read_table


def fasta_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fasta_lines", ["path", "byte_offset", "line"])


def fasta_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record: id, description, joined sequence and its length."""
    return fasta.records(fasta_lines(spark, tables_dir))


def base_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage A: occurrences of every symbol over all records."""
    counts = sequences.file_symbol_counts(fasta_lines(spark, tables_dir))
    return counts.groupBy("symbol").agg(F.sum("n").alias("n"))


def base_counts_by_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol occurrences within each record, with the record's id."""
    lines = fasta_lines(spark, tables_dir)
    counts = sequences.record_symbol_counts(lines)
    counts = counts.withColumnRenamed("record", "byte_offset")
    ids = fasta.headers(lines).select("path", "byte_offset", "seq_id")
    return counts.join(ids, ["path", "byte_offset"]).select("path", "byte_offset", "seq_id", "symbol", "n")


def entropy_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage B detail: each symbol's count, share and contribution in bits."""
    return entropy.entropy_terms(base_counts(spark, tables_dir))


def fasta_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole entropy job: bases and entropy of the symbol distribution."""
    h = entropy.entropy_total(base_counts(spark, tables_dir))
    return h.select(F.col("total").alias("bases"), "entropy_bits")


def entropy_by_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy of every non-empty record's symbol distribution."""
    lines = fasta_lines(spark, tables_dir)
    counts = sequences.record_symbol_counts(lines)
    h = entropy.entropy_total(counts, keys=["path", "record"]).withColumnRenamed("record", "byte_offset")
    ids = fasta.headers(lines).select("path", "byte_offset", "seq_id")
    return h.join(ids, ["path", "byte_offset"]).select(
        "path", "byte_offset", "seq_id", F.col("total").alias("length"), "entropy_bits"
    )


def entropy_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy of the symbol distribution of each file, all records together."""
    counts = sequences.file_symbol_counts(fasta_lines(spark, tables_dir))
    h = entropy.entropy_total(counts, keys=["path"])
    return h.select("path", F.col("total").alias("bases"), F.col("distinct").alias("distinct_symbols"), "entropy_bits")


def windowed_entropy(spark: SparkSession, tables_dir: str, w: int = 100) -> DataFrame:
    """Entropy of consecutive windows of ``w`` positions along every record."""
    counts = sequences.window_symbol_counts(fasta.sequence_lines(fasta_lines(spark, tables_dir)), w)
    h = entropy.entropy_total(counts, keys=["path", "record", "start"])
    return h.select(
        "path", F.col("record").alias("byte_offset"), "start", F.col("total").cast("int").alias("len"), "entropy_bits"
    )


def gc_content_by_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of G and C among the A, C, G and T of every record."""
    lines = fasta_lines(spark, tables_dir)
    comp = fasta.record_sums(lines, sequences.base_composition(F.col("line")))
    hdr = fasta.headers(lines).select("path", "byte_offset", "seq_id")
    joined = hdr.join(comp, ["path", "byte_offset"], "left")
    acgt = F.coalesce("acgt", F.lit(0)).cast("bigint")
    gc = F.coalesce("gc", F.lit(0)).cast("bigint")
    return joined.select("path", "byte_offset", "seq_id", acgt.alias("acgt"), gc.alias("gc")).withColumn(
        "gc_fraction", F.when(F.col("acgt") > 0, F.col("gc") / F.col("acgt"))
    )


def sequence_length_stats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: records, empty records, bases, shortest and longest record."""
    lengths = fasta.record_lengths(fasta_lines(spark, tables_dir))
    return lengths.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("length") == 0).cast("long")).cast("bigint").alias("empty_records"),
        F.sum("length").cast("bigint").alias("bases"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )


def duplicate_sequence_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by two or more header lines, with how many records and files."""
    h = fasta.headers(fasta_lines(spark, tables_dir)).where(F.col("seq_id") != "")
    per_file = h.groupBy("seq_id", "path").agg(F.count(F.lit(1)).alias("r"))
    agg = per_file.groupBy("seq_id").agg(F.sum("r").cast("bigint").alias("records"), F.count(F.lit(1)).alias("files"))
    return agg.where(F.col("records") >= 2)


def kmer_counts(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Occurrences of every k-mer (overlapping, within records), cut tile by tile."""
    km = sequences.kmers_from_lines(fasta.sequence_lines(fasta_lines(spark, tables_dir)), k)
    return km.groupBy("kmer").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_kmers(spark: SparkSession, tables_dir: str, k: int = 21, rsd: float = 0.01) -> DataFrame:
    """Exact k-mer occurrences and a HyperLogLog++ estimate of distinct k-mers."""
    km = sequences.kmers_from_lines(fasta.sequence_lines(fasta_lines(spark, tables_dir)), k)
    return km.agg(F.count(F.lit(1)).alias("kmers"), F.approx_count_distinct("kmer", rsd).cast("double").alias("distinct_est"))


def kmer_spectrum(spark: SparkSession, tables_dir: str, k: int = 21) -> DataFrame:
    """How many distinct k-mers occur exactly ``n`` times: ``n``, ``kmers``.

    The spectrum of k-mer multiplicities summarises repeats and coverage;
    it is two grouped aggregations over the k-mer counts.
    """
    counts = sequences.kmers_from_lines(fasta.sequence_lines(fasta_lines(spark, tables_dir)), k).groupBy("kmer").count()
    return counts.groupBy(F.col("count").alias("n")).agg(F.count(F.lit(1)).alias("kmers"))


def identical_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of non-empty records with the same sequence (case folded).

    Output: ``digest`` (SHA-256 of the upper-cased sequence), ``length``,
    ``records`` and ``files``, for every sequence held by two or more
    records.  Records are grouped by digest, so only 32-byte keys shuffle.
    """
    recs = fasta_records(spark, tables_dir).where(F.col("length") > 0)
    keyed = recs.select("path", F.sha2(F.upper("sequence"), 256).alias("digest"), "length")
    per_file = keyed.groupBy("digest", "length", "path").agg(F.count(F.lit(1)).alias("r"))
    agg = per_file.groupBy("digest", "length").agg(F.sum("r").cast("bigint").alias("records"), F.count(F.lit(1)).alias("files"))
    return agg.where(F.col("records") >= 2)


def mask_low_complexity(spark: SparkSession, tables_dir: str, w: int = 50, max_bits: float = 1.2) -> DataFrame:
    """Every record with its low-entropy stretches replaced by N, so that repeats don't swamp later searches.

    ``masked`` counts the characters in windows of ``w`` whose entropy is below
    ``max_bits``.  Records shorter than a window stay as they are.
    """
    return _masked_records(spark, tables_dir, w, max_bits).select("path", "byte_offset", "seq_id", "found.*")


def _masked_records(spark: SparkSession, tables_dir: str, w: int, max_bits: float) -> DataFrame:
    return fasta_records(spark, tables_dir).withColumn("found", masked_sequence(F.col("sequence"), w, max_bits))


def open_reading_frames(spark: SparkSession, tables_dir: str, min_codons: int = 30) -> DataFrame:
    """Stretches from a start codon to the next stop on either strand, with the protein they code for.

    ``start`` is the leftmost base in the stored sequence.  Codons with other symbols than A, C, G and T read ``X``.
    """
    return reading_frames(fasta.sequence_lines(fasta_lines(spark, tables_dir)), min_codons).withColumnRenamed("record", "byte_offset")


def shared_sequence_regions(spark: SparkSession, tables_dir: str, min_len: int = 20) -> DataFrame:
    """Stretches that different records have in common, to find overlaps, contamination and common origin."""
    return shared_regions(fasta_lines(spark, tables_dir), min_len)


def run_mask_low_complexity(spark: SparkSession, tables_dir: str, output: str, w: int = 50, max_bits: float = 1.2) -> None:
    """Write the masked records as FASTA text."""
    header = F.concat(F.lit(">"), F.rtrim(F.concat_ws(" ", "seq_id", "description")))
    text = F.concat_ws("\n", header, F.nullif("found.sequence", F.lit("")))
    _masked_records(spark, tables_dir, w, max_bits).select(text).write.mode("errorifexists").text(output)


def run_base_counts(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Stage A alone: write ``symbol<TAB>count`` text sorted by symbol."""
    write_kv_text(base_counts(spark, tables_dir), "symbol", "n", output)


def _refuse_existing(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def run_fasta_entropy(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Two-stage entropy job over the landed FASTA lines; see ``run_entropy``."""
    return run_entropy(spark, base_counts(spark, tables_dir), output)


def run_fasta_entropy_from_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Two-stage entropy job over a folder of plain FASTA files; see ``run_entropy``.  Also returns the number of records."""
    found = fasta.scan_fasta(spark, path)
    result = run_entropy(spark, entropy.symbol_counts(found, "sequence", fold_upper=True), output)
    return result.select(found.select(F.count("*")).scalar().alias("records"), "bases", "entropy_bits")


def run_entropy(spark: SparkSession, symbols: DataFrame, output: str) -> DataFrame:
    """Entropy of ``symbol`` counts (``n``), written into ``output``, which must not exist.

    Stage A writes ``symbol<TAB>count`` text to ``output/counts``; stage B
    reads it back and writes ``bases<TAB>entropy_bits`` to ``output/entropy``.
    """
    _refuse_existing(spark, output)
    counts_path = output.rstrip("/") + "/counts"
    entropy_path = output.rstrip("/") + "/entropy"
    write_kv_text(symbols, "symbol", "n", counts_path)
    counts = scan_kv_text(spark, counts_path, "bigint").select(F.col("key").alias("symbol"), F.col("value").alias("n"))
    result = entropy.entropy_total(counts).select(F.col("total").alias("bases"), "entropy_bits")
    write_kv_text(result.select(F.col("bases").cast("string").alias("bases"), "entropy_bits"), "bases", "entropy_bits", entropy_path)
    return result


# Expected-result SQL (DuckDB) for the sequence jobs.  Records are rebuilt with a
# per-file window and string_agg, an independent route from the block scan.
FASTA_RECORDS_SQL_BASE = r"""
fl AS (
  SELECT path, byte_offset, regexp_replace(line, '\r$', '') AS t FROM fasta_lines
), marked AS (
  SELECT *, starts_with(t, '>') AS hdr,
         max(CASE WHEN starts_with(t, '>') THEN byte_offset END)
           OVER (PARTITION BY path ORDER BY byte_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec
  FROM fl
), seqs AS (
  SELECT path, rec, string_agg(t, '' ORDER BY byte_offset) AS sequence
  FROM marked WHERE NOT hdr AND rec IS NOT NULL GROUP BY path, rec
), heads AS (
  SELECT path, byte_offset, substr(t, 2) AS h FROM marked WHERE hdr
), recs AS (
  SELECT h.path, h.byte_offset,
         CASE WHEN strpos(h.h, ' ') > 0 THEN substr(h.h, 1, strpos(h.h, ' ') - 1) ELSE h.h END AS seq_id,
         CASE WHEN strpos(h.h, ' ') > 0 THEN substr(h.h, strpos(h.h, ' ') + 1) ELSE '' END AS description,
         coalesce(s.sequence, '') AS sequence
  FROM heads h LEFT JOIN seqs s ON s.path = h.path AND s.rec = h.byte_offset
), syms AS (
  SELECT path, byte_offset, seq_id, unnest(string_split(upper(sequence), '')) AS symbol FROM recs WHERE sequence <> ''
)"""

FASTA_RECORDS_SQL = (
    f"WITH {FASTA_RECORDS_SQL_BASE} SELECT path, byte_offset, seq_id, description, sequence, length(sequence)::BIGINT AS length FROM recs"
)
BASE_COUNTS_SQL = f"WITH {FASTA_RECORDS_SQL_BASE} SELECT symbol, count(*)::BIGINT AS n FROM syms GROUP BY symbol"
BASE_COUNTS_BY_RECORD_SQL = (
    f"WITH {FASTA_RECORDS_SQL_BASE} SELECT path, byte_offset, seq_id, symbol, count(*)::BIGINT AS n FROM syms "
    "GROUP BY path, byte_offset, seq_id, symbol"
)
ENTROPY_TERMS_SQL = f"""WITH {FASTA_RECORDS_SQL_BASE},
c AS (SELECT symbol, count(*) AS n FROM syms GROUP BY symbol)
SELECT symbol, n::BIGINT AS n, n / sum(n) OVER () AS p, (n / sum(n) OVER ()) * log2(sum(n) OVER () / n) AS bits FROM c"""
FASTA_ENTROPY_SQL = f"""WITH {FASTA_RECORDS_SQL_BASE},
c AS (SELECT symbol, count(*) AS n FROM syms GROUP BY symbol),
t AS (SELECT n, sum(n) OVER () AS total FROM c)
SELECT sum(n)::BIGINT AS bases, sum((n / total) * log2(total / n)) AS entropy_bits FROM t HAVING sum(n) > 0"""
ENTROPY_BY_RECORD_SQL = f"""WITH {FASTA_RECORDS_SQL_BASE},
c AS (SELECT path, byte_offset, seq_id, symbol, count(*) AS n FROM syms GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY path, byte_offset) AS total FROM c)
SELECT path, byte_offset, seq_id, sum(n)::BIGINT AS length, sum((n / total) * log2(total / n)) AS entropy_bits
FROM t GROUP BY path, byte_offset, seq_id"""
ENTROPY_BY_FILE_SQL = f"""WITH {FASTA_RECORDS_SQL_BASE},
c AS (SELECT path, symbol, count(*) AS n FROM syms GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY path) AS total FROM c)
SELECT path, sum(n)::BIGINT AS bases, count(*)::BIGINT AS distinct_symbols,
       sum((n / total) * log2(total / n)) AS entropy_bits FROM t GROUP BY path"""
WINDOWED_ENTROPY_SQL = f"""WITH {FASTA_RECORDS_SQL_BASE},
pos AS (
  SELECT path, byte_offset, unnest(string_split(upper(sequence), '')) AS symbol,
         unnest(range(0, length(sequence))) AS i FROM recs WHERE sequence <> ''
), c AS (SELECT path, byte_offset, (i // 100) * 100 AS start, symbol, count(*) AS n FROM pos GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY path, byte_offset, start) AS total FROM c)
SELECT path, byte_offset, start::BIGINT AS start, sum(n)::INT AS len, sum((n / total) * log2(total / n)) AS entropy_bits
FROM t GROUP BY path, byte_offset, start"""
GC_CONTENT_BY_RECORD_SQL = f"""WITH {FASTA_RECORDS_SQL_BASE},
g AS (
  SELECT path, byte_offset, seq_id,
         length(regexp_replace(upper(sequence), '[^ACGT]', '', 'g'))::BIGINT AS acgt,
         length(regexp_replace(upper(sequence), '[^GC]', '', 'g'))::BIGINT AS gc FROM recs
)
SELECT *, CASE WHEN acgt > 0 THEN gc / acgt END AS gc_fraction FROM g"""
SEQUENCE_LENGTH_STATS_BY_FILE_SQL = f"""WITH {FASTA_RECORDS_SQL_BASE}
SELECT path, count(*)::BIGINT AS records, sum((length(sequence) = 0)::INT)::BIGINT AS empty_records,
       sum(length(sequence))::BIGINT AS bases, min(length(sequence))::BIGINT AS min_length,
       max(length(sequence))::BIGINT AS max_length
FROM recs GROUP BY path"""
DUPLICATE_SEQUENCE_IDS_SQL = f"""WITH {FASTA_RECORDS_SQL_BASE}
SELECT seq_id, count(*)::BIGINT AS records, count(DISTINCT path)::BIGINT AS files
FROM recs WHERE seq_id <> '' GROUP BY seq_id HAVING count(*) >= 2"""
KMER_COUNTS_SQL = f"""WITH {FASTA_RECORDS_SQL_BASE},
u AS (SELECT upper(sequence) AS s, length(sequence) AS n FROM recs WHERE length(sequence) >= 4),
k AS (SELECT unnest(list_transform(range(1, n - 2), lambda i: substr(s, i, 4))) AS kmer FROM u)
SELECT kmer, count(*)::BIGINT AS n FROM k GROUP BY kmer"""
KMER_SPECTRUM_SQL = f"""WITH {FASTA_RECORDS_SQL_BASE},
u AS (SELECT upper(sequence) AS s, length(sequence) AS n FROM recs WHERE length(sequence) >= 21),
k AS (SELECT unnest(list_transform(range(1, n - 19), lambda i: substr(s, i, 21))) AS kmer FROM u),
c AS (SELECT kmer, count(*) AS m FROM k GROUP BY kmer)
SELECT m::BIGINT AS n, count(*)::BIGINT AS kmers FROM c GROUP BY m"""
IDENTICAL_SEQUENCES_SQL = f"""WITH {FASTA_RECORDS_SQL_BASE}
SELECT sha256(upper(sequence)) AS digest, length(sequence)::BIGINT AS length, count(*)::BIGINT AS records,
       count(DISTINCT path)::BIGINT AS files
FROM recs WHERE sequence <> '' GROUP BY sha256(upper(sequence)), length(sequence) HAVING count(*) >= 2"""
