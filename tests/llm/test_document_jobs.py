"""Every job against a plain Python version over whole small tables, the odd one included."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from tessera.llm import queries

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def _by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def _fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_shards(spark, folder, docs):
    found = _by_id(queries.document_shards(spark, folder))
    assert set(found) == set(docs)
    shards, slots = Counter(), defaultdict(list)
    for key, r in found.items():
        data = (docs[key]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        shards[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(shards) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share, largest = sum(shards.values()) / 24, max(r["size"] for r in found.values())
    assert all(abs(s - share) <= largest + 0.002 * share for s in shards.values())


def test_near_duplicates(spark, folder, docs):
    def fingerprint(text):
        words = SPACE_WORD.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        votes = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
        return sum(1 << b for b, n in votes.items() if 2 * n > len(shingles))

    prints = {k: fingerprint(r["text"]) for k, r in docs.items()}
    component = {k: k for k in prints}
    ids, changed = sorted(prints), True
    near = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 4]
    while changed:
        changed = False
        for a, b in near:
            low = min(component[a], component[b])
            if component[a] != low or component[b] != low:
                component[a] = component[b] = low
                changed = True
    found = _by_id(queries.document_near_duplicates(spark, folder))
    assert {k: (r["fingerprint"], r["component_id"]) for k, r in found.items()} == {k: (f"{prints[k]:016x}", component[k]) for k in prints}
    assert near


def test_benchmark_overlaps(spark, folder, docs):
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = ITEM_WORD.findall((item["text"] or "").translate(LOWER))
        for i in range(max(1, len(words) - 9)) if words else []:
            windows[tuple(words[i : i + 10])].add(str(item["item_id"]))
    found = _by_id(queries.benchmark_overlaps(spark, folder))
    assert set(found) == set(docs)
    for key, doc in docs.items():
        words = ITEM_WORD.findall((doc["text"] or "").translate(LOWER))
        hit, items = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= names
        r = found[key]
        named = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (len(words), len(hit), len(items), named, bool(hit))
    assert any(r["contaminated"] for r in found.values())


def test_credentials(spark, folder, docs):
    assign = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = _by_id(queries.document_credentials(spark, folder))
    assert set(found) == set(docs)
    for key, doc in docs.items():
        text = doc["text"] or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        r, kinds = found[key], Counter(s[2] for s in spans)
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(","))


def test_host_rules(spark, folder, docs):
    found = _by_id(queries.document_host_rules(spark, folder))
    assert set(found) == set(docs)
    for key, doc in docs.items():
        text = doc["text"] or ""
        words = SPACE_WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if SPACE_WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = found[key]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == counts
        assert r["kept"] is (not failed)  # no source here is bad enough to be rejected as a whole


def test_likelihoods(spark, folder, docs):
    counts, tokens = Counter(), {}
    for key, doc in docs.items():
        tokens[key] = [*SPACE_WORD.findall((doc["text"] or "").translate(LOWER)), ""]
        if _fold(key, 10):
            counts.update(tokens[key])
    total, known = sum(counts.values()), len(counts)
    found = _by_id(queries.document_likelihoods(spark, folder))
    assert set(found) == set(docs)
    better = 0
    for key, own in tokens.items():
        r = found[key]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (_fold(key, 10) == 0, len(own), sum(t in counts for t in own), total)
        plain = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (known + 1))) for t in own)
        assert r["base_score"] == pytest.approx(plain, rel=1e-9)
        assert -math.inf < r["score"] < 0
        better += (r["score"] - r["base_score"]) * r["held_out"]
    assert better > 0  # on unseen documents, over all of them


def test_page_archives(spark, folder):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    latest = {}
    for key, data in sorted(pages.items()):
        latest[data] = key
    found = _by_id(queries.page_archives(spark, folder), "page_id")
    assert set(found) == set(pages)
    for key, data in pages.items():
        r, first = found[key], latest[data]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected = (len(data), digest, "response", None) if first == key else (len(data), digest, "revisit", first)
        assert (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) == expected
        assert r["error"] is None


def test_languages_of_held_out_documents(spark, folder, docs):
    found = _by_id(queries.document_languages(spark, folder))
    assert set(found) == set(docs)
    assert all(r["held_out"] is (_fold(k, 4) == 2) and 0 <= r["score"] <= 1 for k, r in found.items())
    assert all((r["lang_pred"] == "und") is not any(map(str.isalpha, docs[k]["text"] or "")) for k, r in found.items())
    known = [k for k, r in found.items() if r["held_out"] and docs[k]["lang"] and r["lang_pred"] != "und"]
    assert sum(found[k]["lang_pred"] == docs[k]["lang"] for k in known) >= 0.98 * len(known)


def test_quality_of_held_out_documents(spark, folder, docs):
    found = _by_id(queries.document_quality(spark, folder))
    assert set(found) == set(docs)
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    known = [k for k, r in found.items() if r["held_out"] and labels.get(k) is not None]
    assert all(r["predicted"] == (r["score"] >= 0.5) and 0 <= r["score"] <= 1 for r in found.values())
    for label in (0, 1):
        own = [found[k]["predicted"] == label for k in known if labels[k] == label]
        assert sum(own) >= 0.9 * len(own)


def test_mixture_follows_budgets(spark, folder, docs):
    rows = queries.document_mixture(spark, folder).collect()
    words = {k: len(re.findall(r"\S+", r["text"] or "")) for k, r in docs.items()}
    taken, budgets, seen = Counter(), {}, defaultdict(list)
    for r in rows:
        leaf = (r["form"], r["lang"], r["source"])
        taken[leaf] += r["tokens"]
        budgets[leaf] = r["leaf_budget"]
        seen[r["doc_id"]].append(r["epoch"])
    assert all(sorted(e) == list(range(len(e))) and len(e) <= 4 for e in seen.values())
    longest = max(words.values())
    assert all(budgets[leaf] - longest < n <= budgets[leaf] for leaf, n in taken.items())
    forms = Counter()
    for leaf, n in taken.items():
        forms[leaf[0]] += n
    assert forms["long"] / forms["short"] == pytest.approx(3 / 2, rel=0.3)
