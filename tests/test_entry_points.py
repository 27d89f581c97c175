import os

import pytest

from tessera.cli import main
from tessera.sinks.kv_text import scan_kv_text, write_kv_text
from tessera.plans import corpus, weather


def _lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out += fh.read().split("\n")[:-1]
    return out


def test_word_count_job_writes_sorted_key_value_text(spark, tables_dir, workdir):
    out = os.path.join(workdir, "wc")
    main(["word_count_clean", "--tables", tables_dir, "--output", out])
    lines = _lines(out)
    keys = [ln.split("\t")[0] for ln in lines]
    assert keys == sorted(keys, key=lambda k: k.encode())
    expected = {r["word"]: r["n"] for r in corpus.word_count_clean(spark, tables_dir).collect()}
    assert {k: int(v) for k, v in (ln.split("\t") for ln in lines)} == expected
    with pytest.raises(Exception):
        main(["word_count_clean", "--tables", tables_dir, "--output", out])


def test_text_input_and_smoke_job(spark, workdir):
    src = os.path.join(workdir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write('Do  it, do it. \n\n   \n "D-o" 1:11 11:1 ***\ncafé a\tb\n')
    out = os.path.join(workdir, "raw")
    main(["word_count_raw", "--text", src, "--output", out])
    got = dict(ln.rsplit("\t", 1) for ln in _lines(out))
    assert got[""] == "3" and got["Do"] == "1" and got['"D-o"'] == "1" and got["a\tb"] == "1"
    back = {r["key"]: r["value"] for r in scan_kv_text(spark, out).collect()}
    assert back["a\tb"] == 1 and back[""] == 3
    out2 = os.path.join(workdir, "term")
    main(["term_count", "--text", src, "--output", out2])
    assert _lines(out2) == ["Do\t2"]
    out3 = os.path.join(workdir, "smoke")
    main(["smoke_constant", "--text", src, "--output", out3])
    assert _lines(out3) == ["Big Data eh legal\t10"]


def test_weather_job_writes_report_and_quarantine(spark, tables_dir, workdir):
    out, q = os.path.join(workdir, "ext"), os.path.join(workdir, "q")
    main(["max_wind_temp_by_month", "--tables", tables_dir, "--output", out, "--quarantine", q])
    lines = _lines(out)
    expected = {r["month"]: r["report"] for r in weather.max_wind_temp_by_month(spark, tables_dir).collect()}
    assert dict(ln.split("\t") for ln in lines) == expected
    assert spark.read.parquet(q).count() == weather.quarantine_weather_lines(spark, tables_dir).count()


def test_kv_round_trip_keeps_odd_keys(spark, workdir):
    df = spark.createDataFrame([("", 3), ('"Hi', 1), ("a,b", 2)], "key string, n bigint")
    path = os.path.join(workdir, "kv")
    write_kv_text(df, "key", "n", path)
    back = sorted((r["key"], r["value"]) for r in scan_kv_text(spark, path).collect())
    assert back == [("", 3), ('"Hi', 1), ("a,b", 2)]
    with pytest.raises(Exception):
        write_kv_text(df, "key", "n", path)
    bad = spark.createDataFrame([("a\nb", 1)], "key string, n bigint")
    with pytest.raises(Exception):
        write_kv_text(bad, "key", "n", os.path.join(workdir, "bad"))


def test_fasta_entropy_job_two_stages(spark, tables_dir, workdir):
    from tessera.plans import sequences

    out = os.path.join(workdir, "ent")
    main(["fasta_entropy", "--tables", tables_dir, "--output", out])
    counts = dict(ln.split("\t") for ln in _lines(os.path.join(out, "counts")))
    expected = {r["symbol"]: r["n"] for r in sequences.base_counts(spark, tables_dir).collect()}
    assert {k: int(v) for k, v in counts.items()} == expected
    (line,) = _lines(os.path.join(out, "entropy"))
    bases, bits = line.split("\t")
    want = sequences.fasta_entropy(spark, tables_dir).collect()[0]
    assert int(bases) == want["bases"] and float(bits) == pytest.approx(want["entropy_bits"], rel=1e-12)


def test_folder_compaction_and_latest_store_commands(spark, tables_dir, workdir):
    from tessera.plans import results

    src = os.path.join(workdir, "inbox", "drop-01")
    os.makedirs(src)
    for name, text in (("a.txt", "one\n"), ("b.txt", "two")):
        with open(os.path.join(src, name), "w") as fh:
            fh.write(text)
    out = os.path.join(workdir, "merged")
    main(["compact_small_files", "--input", os.path.join(workdir, "inbox"), "--output", out, "--separator", "|"])
    written = [os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".txt")]
    assert len(written) == 1
    with open(written[0]) as fh:
        assert fh.read() == "one\n|two|"
    store = os.path.join(workdir, "latest")
    main(["latest_count_results", "--tables", tables_dir, "--store", store])
    stored = results.run_latest_count_results(spark, tables_dir, store)
    assert stored.count() == results.latest_count_results(spark, tables_dir).count()
