import gzip
import io
import os
import tarfile
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import files
from tessera.sources import archives as arc
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_compact_small_files_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(files.compact_small_files(spark, tables), files.COMPACT_SMALL_FILES_SQL, tables)


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_small_files_word_count_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(files.small_files_word_count(spark, tables), files.SMALL_FILES_WORD_COUNT_SQL, tables)


def test_compact_with_separator_and_written_files(spark, tables_dir, workdir):
    out = os.path.join(workdir, "merged")
    written = files.run_compact_small_files(spark, tables_dir, out, separator="\n--\n")
    expected = {r["dir"]: r for r in files.compact_small_files(spark, tables_dir, separator="\n--\n").collect()}
    assert written == len(expected)
    for d, r in expected.items():
        with open(os.path.join(out, d.lstrip("/") + ".txt"), "rb") as fh:
            data = fh.read()
        assert data == r["content"].encode("utf-8")
        assert len(data) == r["bytes"]
    with pytest.raises(FileExistsError):
        files.run_compact_small_files(spark, tables_dir, out, separator="\n--\n")
    assert not [name for name in os.listdir(out) if name.startswith("_")]


def test_bytes_that_are_not_text_are_copied(spark, workdir):
    """Latin-1 text, an empty file and a file beside the folders; all made up for the test."""
    contents = {"drop-01/a.txt": b"caf\xe9\r\n", "drop-01/deep/b.txt": b"", "drop-01/deep/c.txt": b"\x00\xff", "top.txt": b"", "top-2.txt": b"x"}
    for name, data in contents.items():
        os.makedirs(os.path.dirname(os.path.join(workdir, "inbox", name)), exist_ok=True)
        with open(os.path.join(workdir, "inbox", name), "wb") as fh:
            fh.write(data)
    found = files.read_small_files(spark, os.path.join(workdir, "inbox"))
    assert {r["path"].split("/inbox/")[1]: bytes(r["content"]) for r in found.collect()} == contents
    assert files.write_parts(found, os.path.join(workdir, "out"), m=1, separator="|") == 1
    with open(os.path.join(workdir, "out", "part-00000"), "rb") as fh:
        assert fh.read() == b"".join(contents[n] + b"|" for n in sorted(contents))


@pytest.mark.parametrize("m,sep", [(16, None), (3, "|"), (1, None)])
def test_compact_to_n_laws(spark, tables_dir, workdir, m, sep):
    place = files.compact_small_files_to_n(spark, tables_dir, m, sep).toPandas()
    src = pq.read_table(os.path.join(tables_dir, "small_files.parquet")).to_pandas()
    assert sorted(place["path"]) == sorted(src["path"])
    place = place.sort_values("path", key=lambda s: s.map(lambda p: p.encode())).reset_index(drop=True)
    assert place["part"].nunique() <= m
    assert place["part"].is_monotonic_increasing
    content = dict(zip(src["path"], src["content"]))
    seplen = len((sep or "").encode())
    for _, grp in place.groupby("part"):
        starts = list(grp["start"])
        assert starts[0] == 0
        for (p0, s0), s1 in zip(zip(grp["path"], starts), starts[1:]):
            assert s1 == s0 + len(content[p0].encode()) + seplen
    out = os.path.join(workdir, "parts")
    written = files.run_compact_small_files_to_n(spark, tables_dir, out, m, sep)
    assert written == place["part"].nunique() <= m
    for part, grp in place.groupby("part"):
        with open(os.path.join(out, f"part-{int(part):05d}"), "rb") as fh:
            data = fh.read()
        assert data == b"".join(content[p].encode() + (sep or "").encode() for p in grp["path"])


def _brute_members(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "archives.parquet")).to_pandas()
    rows, bad = [], set()
    for path, data in zip(t["path"], t["content"]):
        try:
            rows += [(path, m, c, len(c)) for m, c in arc.read_members(arc.archive_format(path), bytes(data))]
        except Exception:
            bad.add(path)
    return rows, bad, set(t["path"])


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_expand_archives_matches_direct_reading(spark, request, which):
    tables = request.getfixturevalue(which)
    rows, bad, allpaths = _brute_members(tables)
    got = [(r["archive"], r["member"], bytes(r["content"]), r["size"]) for r in files.expand_archives(spark, tables).collect()]
    assert Counter(got) == Counter(rows)
    q = {r["path"] for r in files.quarantine_archives(spark, tables).collect()}
    assert q == bad
    inv = {r["path"]: r for r in files.archive_inventory(spark, tables).collect()}
    assert set(inv) == allpaths
    for p, r in inv.items():
        assert r["readable"] == (p not in bad)
        if r["readable"]:
            mine = [x for x in rows if x[0] == p]
            assert r["members"] == len(mine) and r["bytes"] == sum(x[3] for x in mine)
        else:
            assert r["members"] is None and r["bytes"] is None


def test_archive_word_count_matches_direct_reading(spark, tables_dir):
    rows, _, _ = _brute_members(tables_dir)
    import re

    c = Counter()
    for _, member, content, _ in rows:
        if member.endswith(".txt"):
            for line in content.decode("utf-8", "replace").split("\n"):
                for tok in line.split(" "):
                    w = re.sub("[^A-Za-z0-9]", "", tok)
                    if w:
                        c[w] += 1
    got = {r["word"]: r["n"] for r in files.archive_word_count(spark, tables_dir).collect()}
    assert got == dict(c)


def _zip_bytes():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("docs/", "")
        z.writestr("docs/inner/a.txt", "hello zip\n")
        z.writestr("empty.bin", b"")
    return buf.getvalue()


def _tar_bytes():
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as t:
        d = tarfile.TarInfo("docs")
        d.type = tarfile.DIRTYPE
        t.addfile(d)
        data = b"hello tar\n"
        f = tarfile.TarInfo("docs/inner/b.txt")
        f.size = len(data)
        t.addfile(f, io.BytesIO(data))
    return buf.getvalue()


def test_small_archives_and_truncation(spark):
    z, t = _zip_bytes(), _tar_bytes()
    g = gzip.compress(t)
    rows = [
        ("/u/a.zip", len(z), z),
        ("/u/b.tar", len(t), t),
        ("/u/c.tar.gz", len(g), g),
        ("/u/d.zip", len(z) - 30, z[:-30]),
        ("/u/e.tar", 1024, t[:1024]),
        ("/u/f.tar.gz", len(g) - 10, g[:-10]),
    ]
    df = spark.createDataFrame(rows, "path string, length bigint, content binary")
    scan = arc.scan_archives(df)
    got = sorted((r["archive"], r["member"], bytes(r["content"])) for r in arc.members(scan).collect())
    assert got == [
        ("/u/a.zip", "docs/inner/a.txt", b"hello zip\n"),
        ("/u/a.zip", "empty.bin", b""),
        ("/u/b.tar", "docs/inner/b.txt", b"hello tar\n"),
        ("/u/c.tar.gz", "docs/inner/b.txt", b"hello tar\n"),
    ]
    bad = {r["path"] for r in arc.status(scan).where(~F.col("readable")).collect()}
    assert bad == {"/u/d.zip", "/u/e.tar", "/u/f.tar.gz"}
