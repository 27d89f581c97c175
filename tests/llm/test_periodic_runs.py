"""Repeating stretches against a search that tries every period at every word."""

import random

from tessera.llm.periodic_runs import repeated_stretches, runs


def _every_run(words, min_words=6, min_times=4):
    found = []
    for q in range(1, len(words) // min_times + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            length = at + q - start
            smallest = not any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, q))
            if at > start and length >= max(min_words, min_times * q) and smallest:
                found.append((start, start + length, q))
            at = max(at, start + 1)
    return sorted(found)


def test_runs_of_random_texts_with_repeats():
    rng = random.Random(3)
    n_found = 0
    for _ in range(1500):
        kinds, words = rng.choice([1, 2, 2, 3, 5]), []
        while len(words) < rng.randrange(1, 90):
            unit = [rng.randrange(kinds) for _ in range(rng.randrange(1, 9))]
            words += unit * rng.choice([1, 1, 2, 4, 5, 8])
        expected = _every_run(words)
        n_found += len(expected)
        assert runs(words, kinds) == expected
    assert n_found > 1000


def test_other_limits():
    assert runs([0, 1, 0, 1, 0], 2, min_words=4, min_times=2) == [(0, 5, 2)]
    assert runs([0, 1, 0, 1, 0], 2) == []


def test_long_periods_and_long_texts():
    rng = random.Random(4)
    unit = [rng.randrange(50) for _ in range(700)]
    assert runs([50, *unit * 5, 51], 52) == [(1, 3501, 700)]
    assert runs([0] * 100_000, 1) == [(0, 100_000, 1)]


def test_texts_with_odd_content(spark):
    texts = [None, "", " \n\t ", "one two", "a b a b\na b  a b a c", "    x", "ha " * 6 + "no", "so " * 50_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(4, texts[4])], "doc_id long, text string")
    rows = docs.select("doc_id", repeated_stretches(docs["text"]).alias("found")).orderBy("doc_id").collect()
    found = [([tuple(r) for r in row["found"]["runs"]], row["found"]["collapsed"]) for row in rows]
    runs_of_ab = ([(0, 9, 2)], "a b c")
    assert found == [([], ""), ([], ""), ([], ""), ([], "one two"), runs_of_ab, runs_of_ab, ([], "    x"), ([(0, 6, 1)], "ha no"), ([(0, 50_000, 1)], "so")]
    assert docs.limit(0).select(repeated_stretches(docs["text"])).collect() == []
