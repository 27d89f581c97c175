"""Groups of similar documents against a comparison of all pairs."""

import random
import re
import tracemalloc

import numpy as np
import pytest

from tessera.llm.ngram_join import shingle_set, signatures, similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _sets(texts, size):
    for text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        yield frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def _expected(rows, size, percent):
    """(id, set size, smallest id of the group) of each row, by comparing all pairs of distinct sets."""
    sets = list(_sets([t for _, t in rows], size))
    distinct = sorted({s for s in sets if s}, key=len)
    group = {s: {s} for s in distinct}
    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if percent * len(b) > 100 * len(a):
                break
            shared = len(a & b)
            if 100 * shared >= percent * (len(a) + len(b) - shared) and group[a] is not group[b]:
                group[a] |= group[b]
                for s in group[b]:
                    group[s] = group[a]
    ids = {}
    for (key, _), s in zip(rows, sets):
        if s and key is not None:
            ids[id(group[s])] = min(key, ids.get(id(group[s]), key))
    return sorted(((key, len(s), ids.get(id(group[s])) if s else key) for (key, _), s in zip(rows, sets)), key=repr)


def _found(docs, **options):
    return sorted((tuple(r) for r in similar_groups(docs, **options).collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, data_root, scale):
    docs = spark.read.parquet(f"{data_root}/{scale}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert _found(docs, shingle_words=4, min_percent=85) == _expected(rows, 4, 85)


def test_variants_of_common_passages(spark):
    """Groups close to each other, chains of small changes, and passages that most texts have."""
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    passages = [rng.choices(vocabulary, k=30) for _ in range(3)]
    rows = []
    for _ in range(6):
        base = rng.choice(passages) + rng.choices(vocabulary, k=rng.choice([6, 25, 60])) + rng.choice(passages)
        words = list(base)
        for step in range(25):
            if step % 2:
                words = list(base)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((rng.randrange(10_000), " ".join(words).title() if step % 5 else " ".join(words)))
    rows += [(i, " ".join(p)) for i, p in enumerate(passages)] * 2
    rows += [(20_000, None), (20_001, ""), (20_002, " \t"), (None, rows[0][1]), (None, None), (20_003, "two words"), (20_004, "Two  words"), (20_005, "word " * 60_000), (None, "all alone here today")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS n", "3 AS `set`", "4 AS component_id")
    for size, percent in ((4, 85), (2, 60), (5, 80), (3, 100)):
        assert _found(docs, shingle_words=size, min_percent=percent) == _expected(rows, size, percent)


@pytest.mark.parametrize("percent", [1, 50, 60, 85, 99, 100])
def test_similar_sets_have_a_signature_in_common(percent):
    """However sizes and differences fall, also with shingles close together."""
    rng = np.random.default_rng(percent)
    for size in [*range(1, 40), *rng.integers(40, 600, 200)]:
        high = 2**64 if size % 2 else 2**40
        one = np.unique(rng.integers(0, high, size, dtype=np.uint64))
        kept = rng.permutation(one)[rng.integers(0, len(one) * (100 - percent) // 100 + 1) :]
        more = rng.integers(0, high, rng.integers(0, min(1000, max(0, 100 * len(kept) // percent - len(one))) + 1), dtype=np.uint64)
        other = np.union1d(kept, more)
        assert 100 * len(np.intersect1d(one, other)) >= percent * len(np.union1d(one, other))
        assert len(np.intersect1d(signatures(one, percent), signatures(other, percent)))


def test_common_shingles_bring_no_sets_together():
    """Texts made of the same few thousand shingles have nothing to be compared for, however many they are."""
    rng = np.random.default_rng(3)
    shingles = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    sets = [np.sort(rng.choice(shingles, 300, replace=False)) for _ in range(1000)]
    found = np.concatenate([signatures(s, 85) for s in sets])
    assert len(found) < 0.36 * sum(map(len, sets))
    assert len(np.unique(found)) > 0.95 * len(found)


def test_words_seen_are_not_kept():
    """Memory for a text is given back, however many words the texts before it had."""
    shingle_set("one two three four five", 4)
    tracemalloc.start()
    for i in range(20):
        shingle_set(" ".join(f"word{i}x{j}" for j in range(5000)), 4)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 1_000_000


def test_no_documents(spark):
    assert _found(spark.createDataFrame([], "doc_id long, text string")) == []
