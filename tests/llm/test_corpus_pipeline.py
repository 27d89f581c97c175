"""The stages in order, each over all that the one before it kept."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tessera.llm import simhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stages(spark, data_root, workdir, name):
    folder = f"{data_root}/{name}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, [docs.collect()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{workdir}/{i}")
        docs = spark.read.parquet(f"{workdir}/{i}")
        assert docs.columns == columns or i == 4
        kept.append(docs.collect())
    raw, good, distinct, clean, mixed, sharded = kept

    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    passed = {r["doc_id"] for r in good}
    assert all(r["doc_id"] in passed for r in raw if labels.get(r["doc_id"]) == 1)
    assert len(good) < len(raw)

    prints = {r["doc_id"]: simhash.fingerprint(r["text"], 4) % 2**64 for r in good}
    left = [prints[r["doc_id"]] for r in distinct]
    assert all((a ^ b).bit_count() > 4 for i, a in enumerate(left) for b in left[i + 1 :])
    assert all(any((p ^ q).bit_count() <= 4 for k, q in prints.items() if k != own) for own, p in prints.items() if p not in set(left))

    passages = set()
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = [w.lower() for w in WORD.findall(item["text"] or "")]
        passages |= {tuple(words[i : i + 10]) for i in range(len(words) - 9)}
    has_passage = lambda text: any(tuple(w[i : i + 10]) in passages for w in [[x.lower() for x in WORD.findall(text or "")]] for i in range(len(w)))
    before = {r["doc_id"]: r["text"] for r in distinct}
    assert any(map(has_passage, before.values())) and not any(has_passage(r["text"]) for r in clean)
    assert all(r["text"] == before[r["doc_id"]] for r in clean if not has_passage(before[r["doc_id"]]))
    assert {k for k, text in before.items() if not has_passage(text)} <= {r["doc_id"] for r in clean}

    words = lambda rows: sum(len((r["text"] or "").split()) for r in rows)
    assert 0.6 < words(mixed) / words(clean) <= 0.81
    assert sorted((r["doc_id"], r["text"] or "") for r in sharded) == sorted((r["doc_id"], r["text"] or "") for r in mixed)
    assert Counter(r["shard"] for r in sharded).keys() == set(range(24))
