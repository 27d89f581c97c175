"""Nulls, ties, repeated rows, long and empty texts, clashing columns and empty tables, with their defined results."""

import base64
import gzip
import io
import random
import re
import zlib
from urllib.parse import quote, quote_plus

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import contamination, credentials, hosts, language, mixing, ngram_model, quality, sharding, simhash, warc
from tessera.llm.components import components

# Names that the operators use for columns of their own.
CLASHES = ["_row", "row", "_key", "_piece", "key", "size", "shard", "slot", "fp", "n", "rest", "end", "whole", "epoch", "level_0", "tokens", "text_", "_words", "_text", "_host", "component_id"]
PROSE = "the small river runs past an old mill and into the quiet valley where people still grow apples every summer"


def _documents(spark):
    """Made-up documents, with the same value in every clashing column."""
    rng = random.Random(1)
    words = PROSE.split()
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(6)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    rows += [
        (10, None, "en", "a", None), (11, "", None, None, 0), (12, " \n\t ", "en", "a", 3), (13, "!!! 123", "en", "b", 7),
        (14, "mill " * 60_000, "en", "b", 300_000), (15, texts[0], "en", "b", None), (15, texts[0], "en", "b", None), (None, texts[1], None, "a", 5), (None, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({c: F.lit("kept") for c in CLASHES})


def _benchmark(spark):
    return spark.createDataFrame([(1, PROSE), (2, None), (3, ""), (None, "grow pears"), (1, PROSE)], "item_id long, text string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("odd-rows"))
    docs = _documents(spark)
    docs.write.parquet(f"{root}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(6)] + [(None, 1, 1), (3, None, 0), (14, 0, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{root}/labels.parquet")
    _benchmark(spark).write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("position", range(5))
def test_stages_keep_other_columns(spark, folder, position, empty):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(not empty))
    rows = corpus_pipeline.STAGES[position][1](spark, docs, folder).collect()
    assert not (empty and rows)
    replaced = {"shard", "slot"} if position == 4 else set()
    assert all(r[c] == "kept" for r in rows for c in CLASHES if c not in replaced)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    other = "completely different words stand here and nothing else is like them at all"
    rows = [(3, PROSE), (5, PROSE), (5, other), (None, PROSE), (None, "a third text of its own that has no copy"), (7, None), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = [r["text"] or "" for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(texts) == sorted({t or "" for _, t in rows})


def test_shards_hold_every_row_once(spark):
    docs = _documents(spark)
    rows = sharding.shard_by_bytes(docs, F.octet_length("text"), ["doc_id"], shards=3).collect()
    assert len(rows) == docs.count()
    repeated = [(r["shard"], r["slot"]) for r in rows if r["doc_id"] == 15]
    assert repeated[0][0] == repeated[1][0] and abs(repeated[0][1] - repeated[1][1]) == 1


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(1000, 1300)]
    odd = [(5, 5), (None, 3), (3, None), (7, 1000)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(chain + hub + odd, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(1000, 1300)}}


def test_near_links_connect_the_same_fingerprints_as_all_pairs(spark):
    rng = random.Random(5)
    prints = {0, (1 << 63) + 5}
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randrange(7)))) for _ in range(25)}
    prints = sorted(prints)
    group = {p: p for p in prints}
    for _ in range(len(prints)):
        before = dict(group)
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    rows = [(signed(p), rng.randrange(1, 5)) for p in prints]
    found = {r["node"]: r["root"] for r in components(simhash.near_links(spark.createDataFrame(rows, "fp long, n long"), 4)).collect()}
    same = lambda groups: {frozenset(k for k in groups if groups[k] == root) for root in set(groups.values())}
    assert same({signed(p): found.get(signed(p), signed(p)) for p in prints}) == same({signed(p): signed(g) for p, g in group.items()})


def test_near_duplicates_of_odd_rows(spark):
    rows = simhash.near_duplicate_groups(_documents(spark)).collect()
    component = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None}
    assert len(rows) == 15 and component[15] == 0
    assert component[10] == component[11] == component[12] == 10  # texts without words


def test_overlap_removal(spark):
    texts = [f"Before. {PROSE.upper()}! After it all, much more is told here of other things, of ships and of far lands and their kings.", PROSE, "we grow pears too", None, "no passage"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in contamination.remove_overlaps(docs, _benchmark(spark), max_coverage=0.6).collect()}
    assert kept == {0: "Before. ! After it all, much more is told here of other things, of ships and of far lands and their kings.", 2: "we  too", 3: None, 4: "no passage"}


def test_overlaps_are_the_same_in_several_passes(spark, monkeypatch):
    words = PROSE.split()
    items = spark.createDataFrame([(i, " ".join(words[i : i + 12])) for i in range(8)], "item_id long, text string")
    docs = spark.createDataFrame([(0, f"x {PROSE} y {PROSE}"), (1, None)], "doc_id long, text string")
    once = contamination.find_overlaps(docs, items).collect()
    monkeypatch.setattr(contamination, "AUTOMATON_WORDS", 30)
    assert sorted(contamination.find_overlaps(docs, items).collect()) == sorted(once)
    assert once[0]["overlaps"]["items"] == [str(i) for i in range(8)]


def test_overlap_removal_is_the_same_in_several_passes(spark, monkeypatch):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rest = " ".join(f"r{i}" for i in range(50))
    items = spark.createDataFrame([(1, one), (2, two), (3, three)], "item_id long, text string")
    split = f"a0 a1 a2 a3 a4 {two} a5 a6 a7 a8 a9"  # the first passage comes together once the second is cut
    texts = [f"{one} {rest} {two[:119]}", f"{rest} {rest} {rest} {rest} {split}", f"{rest} {rest} {three}", rest, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    once = sorted(contamination.remove_overlaps(docs, items).collect())
    assert [r["doc_id"] for r in once] == [1, 2, 3, 4, 5]
    for words in (50, 90):
        monkeypatch.setattr(contamination, "AUTOMATON_WORDS", words)
        assert sorted(contamination.remove_overlaps(docs, items).collect()) == once


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("x", "a", 10), ("x", "b", 1000), ("y", "c", 1000), ("z", "d", 0)], "level_0 string, level_1 string, capacity long")
    found = {r["level_1"]: round(r["budget"], 6) for r in mixing.leaf_budgets(leaves, ["level_0", "level_1"], {}, 200).collect()}
    assert found == {"a": 10, "b": 90, "c": 100, "d": 0}  # b takes over what a lacks; y keeps its half
    found = {r["level_1"]: round(r["budget"], 6) for r in mixing.leaf_budgets(leaves, ["level_0", "level_1"], {"level_0": {"x": 9.0}}, 1900).collect()}
    assert found == {"a": 10, "b": 1000, "c": 890, "d": 0}  # x is full, so the rest rises to y


def test_languages(spark):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("texte", None)] * 3
    labelled = spark.createDataFrame(rows, "text string, lang string")
    asked = spark.createDataFrame([("the dog",), ("DIE KATZEN",), ("",), (None,), ("12 !",), ("中文",)], "text string")
    model = language.fit_languages(labelled)
    found = [r["x"]["lang"] for r in asked.select(language.language_of(F.col("text"), model, asked).alias("x")).collect()]
    assert found == ["en", "de", "und", "und", "und", "de"]  # unknown letters: a tie, so the first by alphabet
    nothing = language.fit_languages(labelled.where("false"))
    assert {r["x"]["lang"] for r in asked.select(language.language_of(F.col("text"), nothing, asked).alias("x")).collect()} == {"und"}


def test_small_languages_are_learned_from_all_their_rows(spark):
    rows = [(f"the cat and the dog number {i}", "en") for i in range(5000)] + [("der Hund und die Katze", "de"), ("le chien et le chat", "fr")]
    asked = spark.createDataFrame([("der Hund",), ("le chien",), ("the dog",)], "text string")
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample_chars=3000)
    assert [r["x"]["lang"] for r in asked.select(language.language_of(F.col("text"), model, asked).alias("x")).collect()] == ["de", "fr", "en"]


def test_credentials_in_layers():
    secret = "password=correct-horse-battery"  # made up for this test
    coded = base64.b64encode(zlib.compress(secret.encode())).decode()
    twice = base64.b64encode(f"see {coded} there".encode()).decode()
    escaped = "".join(f"%{b:02x}" for b in secret.encode())
    wide = "".join(f"\\u{ord(c):04x}" for c in secret)
    for part in (coded, twice, escaped, wide, base64.b64encode(gzip.compress(secret.encode())).decode()):
        scan = credentials.Scan(f"café {part} end")
        assert not {kind for *_, kind in scan.plain} & {"assign"}
        assert (5, 5 + len(part), "assign") in scan.found, part
    assert credentials.Scan("").found == set()


@pytest.mark.parametrize("width", [16, 64, 76])
@pytest.mark.parametrize("end", ["\n", "\r\n", "\n    "])
def test_credentials_in_wrapped_base64(width, end):
    secret = "password=correct-horse-battery"  # made up for this test
    noise = random.Random(3).randbytes(300).hex(" ", 1)
    for filled in range(0, 60, 7):
        data = f"{'.' * filled} {secret} {noise}".encode()
        for whole in (data, zlib.compress(f"{noise} {secret}".encode()), data[: len(data) // 57 * 57]):
            coded = base64.b64encode(whole).decode()
            part = end.join(coded[i : i + width] for i in range(0, len(coded), width))
            scan = credentials.Scan(f"-----BEGIN DATA-----\n{part}\n-----END DATA-----")
            assert (21, 21 + len(part), "assign") in scan.found


def test_credentials_beside_unprintable_characters():
    secret = "password=correct-horse-battery"  # made up for this test
    for odd in ("\ufeff", "\u00a0", "\u200b", "\0"):
        part = base64.b64encode(f"{odd}{secret}".encode()).decode()
        assert (4, 4 + len(part), "assign") in credentials.Scan(f"see {part} end").found


def test_credentials_in_compressed_data(monkeypatch):
    secret = b"password=correct-horse-battery"  # made up for this test
    noise = random.Random(3).randbytes(3000).hex(" ", 1).encode()
    small = zlib.compressobj(wbits=9)
    packed = {
        "twice": gzip.compress(gzip.compress(secret)),
        "zlib in gzip in gzip": gzip.compress(gzip.compress(zlib.compress(secret))),
        "second member": gzip.compress(b"first") + gzip.compress(secret),
        "padded member": gzip.compress(b"") + bytes(9) + gzip.compress(secret) + b"rest",
        "small window": small.compress(secret) + small.flush(),
        "coded inside": gzip.compress(b"%b %b %b" % (noise, base64.b64encode(gzip.compress(noise + secret)), noise)),
        "not UTF-8": gzip.compress("café ".encode("latin-1") + secret),
    }
    for size in (credentials.UNPACKED_CHARS, 7000):
        monkeypatch.setattr(credentials, "UNPACKED_CHARS", size)
        monkeypatch.setattr(credentials, "REPEATED_CHARS", 100)
        monkeypatch.setattr(credentials, "_PIECE", 1000)
        for name, data in packed.items():
            part = base64.b64encode(data).decode()
            scan = credentials.Scan(f"see {part} and {part} end")
            second = 9 + len(part)
            assert {(4, 4 + len(part), "assign"), (second, second + len(part), "assign")} <= scan.found, name
            assert scan.unread == 0
    for data in (packed["twice"], zlib.compress(secret)):
        for part in (quote(data), quote_plus(data), "".join(f"%{b:02x}" for b in data)):
            assert (4, 4 + len(part), "assign") in credentials.Scan(f"see {part} end").found


def test_credentials_behind_much_unpacked_data(monkeypatch):
    monkeypatch.setattr(credentials, "UNPACKED_CHARS", 1 << 20)
    monkeypatch.setattr(credentials, "REPEATED_CHARS", 1 << 10)
    secret = b"password=correct-horse-battery"  # made up for this test
    part = base64.b64encode(gzip.compress(b"no news. " * (credentials.UNPACKED_CHARS // 2) + secret)).decode()
    scan = credentials.Scan(part)
    assert (0, len(part), "assign") in scan.found and scan.unread == 0


def test_hosts_are_judged_by_shrunk_rates(spark):
    rows = [("bad", True)] * 40 + [("good", False)] * 400 + [("new", True)] + [(None, False), (None, True), ("good", None)]
    found = hosts.judge_hosts(spark.createDataFrame(rows + [("bad", False)], "host string, failed boolean"), "host", "failed").collect()
    assert [r["kept"] for r in found if r["host"] == "bad"] == [False] * 41
    assert all(r["kept"] for r in found if r["host"] == "good")
    assert sorted(r["kept"] for r in found if r["host"] is None) == [False, True]


def test_quality_without_labels(spark):
    docs = _documents(spark)
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["quality_score"] for r in quality.quality_score(docs, model).collect()} == {0.5}


def test_likelihoods_without_learning(spark):
    docs = _documents(spark).withColumn("role", F.lit(ngram_model.SCORED))
    rows = ngram_model.score_texts(docs).collect()
    assert len(rows) == 15 and {r["train_tokens"] for r in rows} == {0} and {r["n_known"] for r in rows} == {0}
    assert ngram_model.score_texts(docs.where("false")).count() == 0


def test_archives_of_odd_pages(spark, workdir):
    pages = spark.createDataFrame([(1, "http://x/a b\r\nc", "<p>"), (2, None, "<p>"), (3, "u", None), (4, "u", ""), (None, None, "<p>"), (2, None, "<p>")], "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"{workdir}/archives")
    rows = warc.read_archives(archives).collect()
    assert len(rows) == 6 and {r["error"] for r in rows} == {None}
    assert sorted((r["record_id"], r["refers_to"] or "") for r in rows) == [
        ("urn:page:", "urn:page:2"), ("urn:page:1", "urn:page:2"), ("urn:page:2", ""), ("urn:page:2", ""), ("urn:page:3", "urn:page:4"), ("urn:page:4", "")]
    assert warc.read_archives(warc.write_archives(pages.where("false"), f"{workdir}/none")).count() == 0


def test_damaged_archives():
    """The damage is made for this test."""
    one, two = (warc.page_record(f"urn:page:{i}", "u", b"text" * 1000, None) for i in (1, 2))
    kinds = lambda data: [r.row("a")[-1] for r in warc.records(io.BytesIO(data))]
    assert kinds(one + two) == [None, None]
    assert kinds(one + two[:-20]) == [None, "archive ends early"]
    assert kinds(one + b"not gzip")[1].startswith("unreadable")
    changed = gzip.compress(gzip.decompress(two).replace(b"texttext", b"textTEXT", 1))
    assert kinds(changed + one) == ["block digest differs", None]
    assert kinds(gzip.compress(gzip.decompress(two)[:-10])) == ["record ends early"]
    assert kinds(b"") == []


_SECRET = "password=hunter2hunter2"  # made up for these tests


def _plain(data) -> str:
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode().rstrip("=")


@pytest.mark.parametrize("before, coded, span", [
    ("GET /dl/", _plain(_SECRET), (8, 39)),
    ("id-", _plain(_SECRET), (3, 34)),
    ("key_", _plain(_SECRET), (4, 35)),
    ("see ", _plain(_SECRET.encode("utf-16-le")), (4, 66)),
    ("see ", _plain("é: ".encode("latin-1") + _SECRET.encode()), (8, 39)),
    ("see ", "%E9" + "".join(f"%{b:02X}" for b in _SECRET.encode()), (4, 76)),
    ("see ", "K0gsLi7PL0qxzSjNK0ktMoJSAA", (4, 30)),
    ("GET /dl/", "H4sIAAAAAAAC/ytILC4uzy9Ksc0ozStJLTKCUgA8FTZfFwAAAA", (8, 58)),
])
def test_credentials_in_awkward_encodings(before, coded, span):
    scan = credentials.Scan(f"{before}{coded} end")
    assert (*span, "assign") in scan.found and not scan.plain


def test_data_packed_many_times_is_unpacked():
    data = _SECRET.encode()
    for _ in range(300):
        data = zlib.compress(data)
    scan = credentials.Scan(f"see {_plain(data)} end")
    assert [kind for _, _, kind in scan.found] == ["assign"] and not scan.unread


def test_a_record_with_a_bad_length_is_reported_and_the_next_one_read():
    sound = warc.page_record("urn:page:1", "u", b"text", None)
    bad = gzip.compress(re.sub(rb"(?i)(?<=\r\ncontent-length: )[0-9]+", b"abc", gzip.decompress(sound), count=1))
    found = [r.row("a") for r in warc.records(io.BytesIO(bad + sound))]
    assert [row[-1] for row in found] == ["content length is not a number", None]
    assert [row[5] for row in found] == [b"text", b"text"]


def test_the_mixture_moves_no_documents(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "some text") for i in range(50)], "doc_id long, source string, text string")
    mixed = mixing.mix(docs, F.length("text"), {"source": F.col("source")}, {"source": {"a": 3.0}})
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan and "hashpartitioning" not in plan
