import os
import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import files
from tessera.session import path_exists, qualified_path
from tessera.sources import fasta


def _fasta_text(rng, n_records, crlf=False, junk=False):
    nl = "\r\n" if crlf else "\n"
    out = ["junk line before any header"] if junk else []
    for i in range(n_records):
        desc = rng.choice(["", " sample a>b", " plain"])
        out.append(f">r{i}{desc}")
        seq = "".join(rng.choice("ACGTNacgt") for _ in range(rng.randint(0, 500)))
        out += [seq[j : j + 60] for j in range(0, len(seq), 60)]
    return nl.join(out)


def _lines_rows(path, text):
    rows, off = [], 0
    for line in text.split("\n"):
        rows.append((path, off, line))
        off += len(line.encode()) + 1
    return rows


def test_scan_fasta_matches_line_table_records(spark, workdir):
    rng = random.Random(3)
    folder = os.path.join(workdir, "fasta")
    os.makedirs(folder)
    texts = {
        "a.fasta": _fasta_text(rng, 40),
        "b.fasta": _fasta_text(rng, 25, crlf=True),
        "c.fasta": _fasta_text(rng, 30, junk=True),
    }
    rows = []
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
        rows += _lines_rows(name, text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = fasta.scan_fasta(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    lines = spark.createDataFrame(rows, "path string, byte_offset bigint, line string")
    want = fasta.records(lines).collect()
    def key(r):
        return (os.path.basename(r["path"]), r["seq_id"], r["description"], r["sequence"], r["length"])

    assert Counter(map(key, got)) == Counter(map(key, want))
    assert len(got) == 95


def test_compaction_from_a_folder_of_files(spark, workdir):
    src = os.path.join(workdir, "inbox")
    for d in ("drop-01", "drop-02"):
        os.makedirs(os.path.join(src, d))
    contents = {"drop-01/a.txt": "alpha\n", "drop-01/b.txt": "beta", "drop-01/c.txt": "", "drop-02/x.txt": "x\r\ny\r\n"}
    for rel, text in contents.items():
        with open(os.path.join(src, rel), "w", newline="") as fh:
            fh.write(text)
    df = files.read_small_files(spark, src)
    merged = {os.path.basename(r["dir"]): r["content"] for r in files.compact_by_folder(df, "|").collect()}
    assert merged == {"drop-01": "alpha\n|beta||", "drop-02": "x\r\ny\r\n|"}
    place = {os.path.basename(r["path"]): (r["part"], r["start"]) for r in files.place_in_parts(df, 2).collect()}
    assert place["a.txt"][1] == 0 and len({p for p, _ in place.values()}) <= 2


def test_bytes_that_are_not_text_are_replaced(spark):
    """The broken bytes are made up for the test."""
    df = spark.createDataFrame([(bytearray(b"caf\xc3\xa9 \xff end"),)], "content binary")
    assert df.select(files.lenient_text("content").alias("t")).first()["t"] == "café \ufffd end"


def test_placement_does_not_depend_on_exchange_reuse(spark):
    df = spark.range(300_000).select(F.format_string("/in/%08d.txt", F.xxhash64("id") % 10**8).alias("path"), (F.col("id") % 97).alias("length")).dropDuplicates(["path"])
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = sorted((r["part"], r["path"], r["start"], r["length"]) for r in files.place_in_parts(df, 5).join(df, "path").collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for before, after in zip(rows, rows[1:]):
        assert after[2] == (before[2] + before[3] if before[0] == after[0] else 0)


def test_paths_without_a_scheme_are_on_the_default_file_system(spark):
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://store/")
    conf.set("fs.viewfs.mounttable.store.link./data", "file:///tmp")
    try:
        assert qualified_path(spark, "/data/x") == "viewfs://store/data/x"
        assert path_exists(spark, "/data") and not path_exists(spark, "/tmp")
    finally:
        conf.set("fs.defaultFS", before)
