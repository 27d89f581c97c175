"""A quality classifier: a factorisation machine over words, structure and metadata.

Besides a weight for each feature, the model has a short vector for each, and the
product of two features' vectors weighs their interaction.  All interactions are
summed in linear time as half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.lineage import settled

HASHED_WORDS = 1 << 11
STRUCTURE = ["upper", "symbols", "digits", "short_words", "long_words", "doubled_words", "distinct_words", "distinct_lines"]
LENGTH_CLASSES = 8


def _with_features(docs: DataFrame, text: Column, length: Column | None, *carried: Column) -> DataFrame:
    """The ``carried`` columns of ``docs`` with ``_words`` and a column per structure statistic and length class, all between 0 and 1.

    Statistics are roots of shares, which sets small shares apart from none.
    """
    docs = docs.select(*carried, F.coalesce(text, F.lit("")).alias("_text"), (F.lit(0) if length is None else F.coalesce(length, F.lit(0))).alias("_recorded"))
    content = F.col("_text")
    chars = F.greatest(F.length(content), F.lit(1))
    length_class = F.least(F.lit(LENGTH_CLASSES - 1), F.floor(F.log10(F.greatest("_recorded", F.lit(0)) + 1) * 1.5))
    split = docs.withColumns({"_words": F.split(content, r"\s+"), "_lines": F.split(content, "\n")})
    share = lambda pattern: F.regexp_count(content, F.lit(pattern)) / chars
    shares = [
        share(r"\p{Lu}"),
        share(r"[^\p{L}\p{N}\s.,;:'\"()-]"),
        share(r"[0-9]"),
        F.regexp_count(content, F.lit(r"(?<!\S)\S{1,2}(?!\S)")) / F.size("_words"),
        F.least(F.lit(1.0), chars / F.size("_words") / 20),
        F.regexp_count(content, F.lit(r"(?<!\S)(\S+)\s(?=\1(?!\S))")) / F.size("_words"),
        F.size(F.array_distinct("_words")) / F.size("_words"),
        F.size(F.array_distinct("_lines")) / F.size("_lines"),
    ]
    classes = [(length_class == i).cast("double") for i in range(LENGTH_CLASSES)]
    features = {f"_{n}": F.sqrt(s.cast("double")) for n, s in zip(STRUCTURE, shares)} | {f"_length_{i}": c for i, c in enumerate(classes)}
    return split.withColumns(features).drop("_lines", "_text", "_recorded")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    text_column: str = "text",
    label_column: str = "quality",
    length_column: str | None = "n_chars",
    key: str = "doc_id",
    sample_rows: int = 6000,
    factors: int = 4,
    seed: int = 11,
) -> PipelineModel | None:
    """Learn from labelled documents; None if no row has a label.

    ``labels`` has ``key`` and the label, 1 for good and 0 for bad.  About
    ``sample_rows`` rows, picked by a hash of the key, are used; the model's
    size is fixed, so neither grows with the corpus.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label_column).cast("double").alias("_label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    columns = {"text": F.col(text_column)} | ({"length": F.col(length_column)} if length_column else {})
    rows = docs.select(F.col(key).alias("_key"), *[c.alias(n) for n, c in columns.items()]).join(picked, "_key")
    rows = settled(_with_features(rows, F.col("text"), F.col("length") if length_column else None, F.col("_label")))
    if rows.isEmpty():
        return None
    stages = [
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=HASHED_WORDS),
        Normalizer(inputCol="_counts", outputCol="_hashed"),
        VectorAssembler(inputCols=["_hashed", *[f"_{n}" for n in STRUCTURE], *[f"_length_{i}" for i in range(LENGTH_CLASSES)]], outputCol="_features"),
        FMClassifier(
            featuresCol="_features", labelCol="_label", predictionCol="_predicted", probabilityCol="_probability", rawPredictionCol="_raw",
            factorSize=factors, stepSize=0.1, maxIter=200, regParam=3e-3, seed=seed,
        ),
    ]
    return Pipeline(stages=stages).fit(rows)


def quality_score(docs: DataFrame, model: PipelineModel | None, text_column: str = "text", length_column: str | None = "n_chars") -> DataFrame:
    """``docs`` with ``quality_score``, the probability (0 to 1) that a document is good.

    Null and empty texts are scored like any other, by their lack of words.
    Without a model every score is 0.5: nothing speaks against a document.
    """
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))
    own = docs.drop("quality_score")
    featured = _with_features(own, F.col(text_column), F.col(length_column) if length_column else None, F.struct("*").alias("_row"))
    return model.transform(featured).select("_row.*", vector_to_array("_probability")[1].alias("quality_score"))
