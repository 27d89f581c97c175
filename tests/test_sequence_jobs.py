import pytest

from tessera.operators import entropy
from tessera.plans import sequences
from tessera.sources import fasta
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (sequences.fasta_records, sequences.FASTA_RECORDS_SQL),
    (sequences.base_counts, sequences.BASE_COUNTS_SQL),
    (sequences.base_counts_by_record, sequences.BASE_COUNTS_BY_RECORD_SQL),
    (sequences.entropy_terms, sequences.ENTROPY_TERMS_SQL),
    (sequences.fasta_entropy, sequences.FASTA_ENTROPY_SQL),
    (sequences.entropy_by_record, sequences.ENTROPY_BY_RECORD_SQL),
    (sequences.entropy_by_file, sequences.ENTROPY_BY_FILE_SQL),
    (sequences.windowed_entropy, sequences.WINDOWED_ENTROPY_SQL),
    (sequences.gc_content_by_record, sequences.GC_CONTENT_BY_RECORD_SQL),
    (sequences.sequence_length_stats_by_file, sequences.SEQUENCE_LENGTH_STATS_BY_FILE_SQL),
    (sequences.duplicate_sequence_ids, sequences.DUPLICATE_SEQUENCE_IDS_SQL),
    (sequences.kmer_counts, sequences.KMER_COUNTS_SQL),
    (sequences.identical_sequences, sequences.IDENTICAL_SEQUENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_sequence_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables, rel=1e-9)


def test_records_survive_tiny_blocks(spark, tables_dir, monkeypatch):
    """Records stay whole when every file is cut into many small blocks."""
    monkeypatch.setattr(fasta, "BLOCK_BYTES", 200)
    assert_same_rows(sequences.fasta_records(spark, tables_dir), sequences.FASTA_RECORDS_SQL, tables_dir)


def _fasta_df(spark, text, path="/s/b-1/x.fasta"):
    rows, off = [], 0
    for line in text.split("\n"):
        rows.append((path, off, line))
        off += len(line.encode()) + 1
    return spark.createDataFrame(rows, "path string, byte_offset bigint, line string")


SMALL = ">s1 uniform\nAC\nGT\n>s2 constant a>b\naaAA\n>s3 empty\n>s4\nAACN"


def test_small_records_and_entropy(spark):
    lines = _fasta_df(spark, "junk before header\n" + SMALL)
    recs = {r["seq_id"]: r for r in fasta.records(lines).collect()}
    assert set(recs) == {"s1", "s2", "s3", "s4"}
    assert recs["s1"]["sequence"] == "ACGT" and recs["s1"]["description"] == "uniform"
    assert recs["s2"]["description"] == "constant a>b"
    assert recs["s3"]["sequence"] == "" and recs["s4"]["description"] == ""
    from tessera.operators import sequences as seqops

    counts = seqops.line_symbol_counts(fasta.sequence_lines(lines), keys=["record"])
    h = {r["record"]: r["entropy_bits"] for r in entropy.entropy_total(counts, keys=["record"]).collect()}
    by_id = {recs[k]["byte_offset"]: k for k in recs}
    got = {by_id[k]: v for k, v in h.items()}
    assert got == {"s1": pytest.approx(2.0), "s2": 0.0, "s4": pytest.approx(1.5)}
    assert str(got["s2"]) == "0.0"


def test_kmers_law(spark, tables_dir):
    """k-mer total equals the sum over records of L - k + 1."""
    recs = sequences.fasta_records(spark, tables_dir)
    got = sequences.approx_distinct_kmers(spark, tables_dir).collect()[0]
    exact = duckdb_frame(
        f"""WITH {sequences.FASTA_RECORDS_SQL_BASE},
        u AS (SELECT upper(sequence) AS s, length(sequence) AS n FROM recs WHERE length(sequence) >= 21),
        k AS (SELECT unnest(list_transform(range(1, n - 19), lambda i: substr(s, i, 21))) AS kmer FROM u)
        SELECT count(*) AS kmers, count(DISTINCT kmer) AS d FROM k""",
        tables_dir,
    ).iloc[0]
    assert got["kmers"] == exact["kmers"]
    assert abs(got["distinct_est"] - exact["d"]) <= 0.05 * exact["d"]
    assert recs.count() > 0


def test_windowed_entropy_with_tiny_blocks(spark, tables_dir, monkeypatch):
    """Window positions stay right when records span many blocks."""
    monkeypatch.setattr(fasta, "BLOCK_BYTES", 300)
    assert_same_rows(sequences.windowed_entropy(spark, tables_dir), sequences.WINDOWED_ENTROPY_SQL, tables_dir)


@pytest.mark.parametrize("k,tile", [(4, 64), (21, 40), (4, 4096)])
def test_line_level_kmers_equal_record_kmers(spark, tables_dir, monkeypatch, k, tile):
    """Cutting k-mers tile by tile equals cutting them from whole records."""
    from pyspark.sql import functions as F

    from tessera.operators import sequences as seqops

    monkeypatch.setattr(fasta, "BLOCK_BYTES", 500)
    lines = sequences.fasta_lines(spark, tables_dir)
    a = seqops.kmers_from_lines(fasta.sequence_lines(lines), k, tile).groupBy("kmer").agg(F.count(F.lit(1)).alias("n"))
    b = seqops.kmers(fasta.records(lines), k).groupBy("kmer").agg(F.count(F.lit(1)).alias("n"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _records_py(tables_dir):
    import hashlib

    rows = duckdb_frame(f"WITH {sequences.FASTA_RECORDS_SQL_BASE} SELECT path, sequence FROM recs", tables_dir)
    return [(p, s, hashlib.sha256(s.upper().encode()).hexdigest()) for p, s in zip(rows["path"], rows["sequence"])]


def test_kmer_spectrum_matches_direct_counting(spark, tables_dir):
    from collections import Counter

    counts = Counter()
    for _, seq, _ in _records_py(tables_dir):
        s = seq.upper()
        for i in range(len(s) - 20):
            counts[s[i : i + 21]] += 1
    want = Counter(counts.values())
    got = {r["n"]: r["kmers"] for r in sequences.kmer_spectrum(spark, tables_dir).collect()}
    assert got == dict(want)
    assert_same_rows(sequences.kmer_spectrum(spark, tables_dir), sequences.KMER_SPECTRUM_SQL, tables_dir)


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_identical_sequences_match_direct_grouping(spark, request, which):
    from collections import defaultdict

    tables = request.getfixturevalue(which)
    groups = defaultdict(list)
    for path, seq, digest in _records_py(tables):
        if seq:
            groups[(digest, len(seq))].append(path)
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(r["digest"], r["length"]): (r["records"], r["files"]) for r in sequences.identical_sequences(spark, tables).collect()}
    assert got == want


def test_text_before_the_first_header_is_not_counted(spark):
    from tessera.operators import sequences as seqops

    rows = [
        ("early", 0, "acg\r"), ("early", 5, ">x"), ("early", 8, "GG"), ("no header", 0, "TTT"), ("usual", 0, ">h"), ("usual", 3, "aN"), ("usual", 3, "aN"),
        ("usual", 6, ">k"), ("blank first", 0, ""), ("blank first", 1, ">z"), ("blank first", 4, "c"), (None, 0, "A"), ("usual", None, "A"),
    ]
    lines = spark.createDataFrame(rows, "path string, byte_offset long, line string")
    found = {tuple(r) for r in seqops.file_symbol_counts(lines).collect()}
    assert found == {("early", "G", 2), ("usual", "A", 2), ("usual", "N", 2), ("blank first", "C", 1)}
