import re
from collections import defaultdict

import pytest

from tessera.plans import phrase_index
from tessera.plans.corpus import corpus


def _expected(rows, phrases):
    files = defaultdict(list)
    for path, offset, line in sorted(set(rows)):
        for pos, token in enumerate(line.removesuffix("\r").split(" ")):
            word = re.sub("[^A-Za-z0-9]", "", token)
            if word:
                files[path].append((word, offset, pos))
    for phrase in phrases:
        wanted = phrase.split(" ")
        for path, words in files.items():
            for i in range(len(words)):
                if [w[0] for w in words[i : i + len(wanted)]] == wanted:
                    yield phrase, path, *words[i][1:]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_phrases_of_the_corpus(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = [tuple(r) for r in corpus(spark, folder).collect()]
    found = sorted(map(tuple, phrase_index.phrase_occurrences(spark, folder).collect()))
    assert found == sorted(_expected(rows, phrase_index.PHRASES)) != []


def test_phrases_cross_lines_blocks_and_repeated_rows(spark, workdir):
    lines = ["tea and tea", "", " -- ", "and, tea\r", "and  tea and"]
    rows, offset = [], 0
    for line in lines:
        rows += [("/a", offset, line), ("/b", offset, line.upper())]
        offset += len(line) + 1
    rows += rows[:4]
    table = spark.createDataFrame(rows, "path string, byte_offset bigint, line string")
    phrases = ["tea and tea", "and", "AND TEA", "tea tea"]
    for block in (4, 13, 1 << 20):
        store = f"{workdir}/index-{block}"
        phrase_index.word_positions(table, block).write.parquet(store)
        assert sorted(map(tuple, phrase_index.find_phrases(spark, store, phrases).collect())) == sorted(_expected(rows, phrases))
    with pytest.raises(ValueError):
        phrase_index.find_phrases(spark, store, ["tea  and"])
