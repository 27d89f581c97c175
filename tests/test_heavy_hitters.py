import pytest
from pyspark.sql import functions as F

from tessera.operators.heavy_hitters import frequent
from tessera.plans import corpus


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_frequent_words_meet_the_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    phi, eps = 0.001, 0.0001
    exact = {r["word"]: r["n"] for r in corpus.word_count_clean(spark, tables).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["n_est"] for r in corpus.approx_frequent_words(spark, tables, phi, eps).collect()}
    for w, n in exact.items():
        if n > phi * total:
            assert w in got
        if n < (phi - eps) * total:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - eps * total <= est <= exact[w] + eps * total


def test_small_summaries_stay_within_bounds(spark):
    # Made-up skewed words spread over many partitions, with tiny summaries.
    rows = [(f"w{i % 50}" if i % 3 else "hot",) for i in range(20000)]
    df = spark.createDataFrame(rows, "word string").repartition(13)
    eps, phi = 0.01, 0.05
    got = {r["word"]: r["n_est"] for r in frequent(df, phi, eps).collect()}
    exact = {r["word"]: r["count"] for r in df.groupBy("word").count().collect()}
    total = sum(exact.values())
    assert "hot" in got
    for w, n in exact.items():
        if n > phi * total:
            assert w in got
        if n < (phi - eps) * total:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - eps * total <= est <= exact[w]
    assert df.where(F.col("word").isNull()).count() == 0
