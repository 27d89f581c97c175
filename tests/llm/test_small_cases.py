"""Cases small enough to state by hand; all texts and tables are made up for the tests."""

import re
import time
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.hosts import judge_hosts
from tessera.llm.language import letter_words
from tessera.llm.queries import document_shards


def test_words_keep_their_marks():
    assert letter_words("हिन्दी भाषा में, हिन्दी") == {"हिन्दी": 2, "भाषा": 1, "में": 1}
    assert letter_words("Cafe\u0301 x2y_z \u0301 7") == {"cafe\u0301": 1, "x": 1, "y": 1, "z": 1}


def test_marks_cost_little_time():
    text = "très bien, déjà vu. " * 5000
    plain = re.compile(r"[^\W\d_]+")

    def seconds(cut):
        start = time.process_time()
        cut()
        return time.process_time() - start

    taken = min(seconds(lambda: letter_words(text)) for _ in range(7))
    assert taken < 3 * min(seconds(lambda: Counter(plain.findall(text.lower()))) for _ in range(7))
    assert letter_words(text) == Counter(plain.findall(text))


def test_hosts_that_mostly_fail_are_rejected(spark):
    rows = [(h, i, i < failing) for h, failing in (("good", 1), ("bad", 38), ("fair", 9)) for i in range(40)]
    rows += [(None, 1, True), (None, 2, False), (None, 3, None), ("good", 40, None), ("one", 1, True), ("one", 2, False)]
    table = spark.createDataFrame(rows, "source string, n int, failed boolean")
    clashing = table.withColumns({"_host": F.lit("a"), "host": F.lit("b"), "row": F.lit(1), "host_failure_rate": F.lit(2.0), "kept": F.lit("c")})
    for checked in (table, clashing):
        found = judge_hosts(checked, "source", "failed").collect()
        assert len(found) == len(rows)
        for r in found:
            assert r["kept"] == (not r["failed"] and r["source"] != "bad")
            assert (r["host_failure_rate"] is None) == (r["source"] is None)


def test_documents_without_ids_are_spread_too(spark, workdir):
    docs = spark.range(6000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"), F.concat(F.lit("text "), F.col("id") + 10_000).alias("text"))
    docs.write.parquet(f"{workdir}/documents.parquet")
    sizes = [r["sum(size)"] for r in document_shards(spark, workdir).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 24 and max(sizes) - min(sizes) <= 100
