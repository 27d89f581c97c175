"""Jobs over the stored tables ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each takes a Spark session and the folder of the tables, runs one operator over
the whole table and reports its result per row, without the texts.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, credentials, hosts, language, mixing, ngram_join, ngram_model, periodic_runs, quality, sharding, simhash, vector_codes, warc
from tessera.llm.lineage import settled, stored
from tessera.session import fresh_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """The fold of a row, from a checksum of its key: the same in every table and run."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; one fold in four is kept out of learning, to measure accuracy on."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model, docs).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 shards of nearly equal bytes; a document takes its text's UTF-8 bytes and 8 more for its frame."""
    docs = _table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_by_bytes(rows, F.col("size"), ["doc_id", "text_crc32"], shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record."""
    pages = _table(spark, tables_dir, "pages")
    archives = warc.write_archives(pages, fresh_folder(spark, "page-archives"))
    page_of = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    return warc.read_archives(archives).select(
        page_of(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_of(F.col("refers_to")).alias("refers_to"),
        "error",
    )


def document_host_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep or reject each document by its own text statistics and its source's failure rate.

    A document fails with under 50 words, or with over half of its words in
    repeated three-word windows.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    checked = settled(hosts.text_statistics(docs).withColumn("base_failed", failed))
    return hosts.judge_hosts(checked, "source", "base_failed").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failure_rate"
    )


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of benchmark items, and in which items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_overlaps(docs, _table(spark, tables_dir, "benchmark")).select("doc_id", "overlaps.*")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


#: Share of the training tokens that each branch of the mixture should have, before shortages.
MIXTURE_WEIGHTS = {"form": {"long": 3.0, "short": 2.0}, "lang": {"en": 4.0, "(none)": 0.5}}


def mixed(docs: DataFrame, **options) -> DataFrame:
    """Documents mixed by form (long from 4,000 characters), then language, then source."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"\S+"))
    form = F.when(F.length(text) >= 4000, "long").otherwise("short")
    return mixing.mix(docs, words, {"form": form, "lang": F.col("lang"), "source": F.col("source")}, MIXTURE_WEIGHTS, **options)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training mixture as large as the corpus, where small sources repeat up to four times."""
    docs = _table(spark, tables_dir, "documents")
    return mixed(docs, budget_share=1.0, max_epochs=4, seed=1).select("doc_id", "mixture.*")


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind as written, and all spans with those in encoded parts."""
    found = _table(spark, tables_dir, "documents").select("doc_id", credentials.secrets_in(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [
        F.size(F.filter("found.plain", functools.partial(lambda kind, s: s["kind"] == kind, kind))).cast("long").alias(f"n_{kind}")
        for kind in credentials.KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(listed("found.plain").cast("binary"), 256).alias("base_sha256"), listed("found.all").alias("spans"), F.col("found.unread").alias("unread")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; one fold in three is kept out of learning, to measure accuracy on."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    labels = _table(spark, tables_dir, "labels")
    model = quality.fit_quality(docs, labels.where(_fold("doc_id", 3) != 1))
    scored = quality.quality_score(docs, model)
    return scored.select(
        "doc_id",
        F.coalesce(_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is; one fold in ten isn't learned from, and one more tunes the mixture."""
    fold = _fold("doc_id", 10)
    role = F.when(fold == 0, ngram_model.SCORED).when(fold == 1, ngram_model.TUNING).otherwise(ngram_model.COUNTED)
    scored = ngram_model.score_texts(_table(spark, tables_dir, "documents").withColumn("role", role))
    return scored.select(
        F.col("id").alias("doc_id"),
        F.coalesce(_fold("id", 10) == 0, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes for all embeddings, with their errors, also added up by label."""
    vectors = _table(spark, tables_dir, "embeddings")
    books = vector_codes.fit_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    coded = stored(vector_codes.encoded(vectors, books).select("vec_id", "label", "encoded.*"), "embedding-codes")
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def document_ngram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their distinct four-word shingles."""
    return ngram_join.similar_groups(_table(spark, tables_dir, "documents"), shingle_words=4, min_percent=85).select("doc_id", "n_shingles", "component_id")


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """Per document, how many stretches repeat the same words four times or more, the longest of them, and digests of all and of the text without them."""
    found = docs.select("doc_id", periodic_runs.repeated_stretches(F.col("text"), min_words=6, min_times=4).alias("found")).select("doc_id", "found.*")
    # Of equally long runs the first in the list has the smallest start, then the smallest period.
    longest = F.try_element_at(F.filter("runs", lambda r: r["length"] == F.array_max(F.col("runs.length"))), F.lit(1))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    return found.select("doc_id", "runs", longest.alias("longest"), F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
