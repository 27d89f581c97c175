"""From raw documents to a sharded training corpus.

Each stage takes a Spark session, the documents that the stage before it kept and
the folder of the input tables, and returns the documents it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, quality, queries, sharding, simhash
from tessera.llm.lineage import stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely good than bad to a classifier learned from the labelled ones."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.quality_score(docs, model).where("quality_score >= 0.5").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that are mostly such passages go."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    cleaned = contamination.remove_overlaps(docs.withColumn("_chars", F.length("text")), benchmark, window=10, max_coverage=0.5)
    shortened = F.length("text") < F.col("_chars")
    return cleaned.withColumn("n_chars", F.when(shortened, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Four fifths of the tokens, picked so that forms, languages and sources come near their target weights."""
    return queries.mixed(docs, budget_share=0.8, max_epochs=1, seed=1).select(docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their shard and their slot in it; shards have nearly equal bytes."""
    return sharding.shard_by_bytes(docs, F.octet_length("text"), ["doc_id", "text"], shards=24)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole pipeline over the table ``documents``; each stage's result is stored before the next one starts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
