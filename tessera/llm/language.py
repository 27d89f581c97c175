"""Language identification: known words first, character n-grams for the rest.

The model holds the log frequency of frequent words in each language.  A word it
doesn't know is judged by its longest character n-grams that it does know, and
so on down to single characters.
"""

from __future__ import annotations

import itertools
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.lineage import settled

UNDETERMINED = "und"
LONGEST_GRAM = 5
SMOOTHING = 0.5
#: Signs that belong to the letter before them, as the vowels of many scripts do.
MARKS = "".join(c for c in map(chr, range(0x300, 0x1F000)) if unicodedata.category(c)[0] == "M")
# Python looks up characters of four hex digits in a table, but tries rarer marks one by one: only where one can be.
_COMMON, _RARE = ("".join(c for c in MARKS if (c > "\uffff") == rare) for rare in (False, True))
_RUN = re.compile(rf"[^\W\d_]+(?:(?:[{_COMMON}]|(?=[\U00010000-\U0001F000])[{_RARE}])+[^\W\d_]*)*")
_ASCII_LETTERS = {i: chr(i).lower() if chr(i).isalpha() else " " for i in range(128)}


def letter_words(text: str | None) -> Counter:
    """How often each lower-cased run of letters, with their marks, occurs in a whole text."""
    text = text or ""
    return Counter(text.translate(_ASCII_LETTERS).split() if text.isascii() else _RUN.findall(text.lower()))


def grams(word: str, size: int) -> list[str]:
    """The character n-grams of a word, its two ends marked by spaces."""
    padded = f" {word} " if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language; rows of ``weights`` belong to the entries of ``words`` and ``grams``."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray

    def unseen(self, word: str) -> np.ndarray | None:
        for size in range(LONGEST_GRAM, 0, -1):
            known = [self.grams[g] for g in grams(word, size) if g in self.grams]
            if known:
                return self.weights[known].sum(axis=0) / len(known)
        return None

    def scorer(self):
        """A function from a text to (language, probability)."""
        unseen = lru_cache(maxsize=1 << 16)(self.unseen)
        row_of = self.words.get

        def score(text: str | None) -> tuple[str, float]:
            counts = letter_words(text)
            if not self.languages or not any(c.isalpha() for word in counts for c in word):
                return UNDETERMINED, 0.0
            rows = np.array([row_of(word, -1) for word in counts])
            times = np.array(list(counts.values()))
            known = rows >= 0
            total = times[known] @ self.weights[rows[known]]
            if not known.all():
                for word in itertools.compress(counts, ~known):
                    if (found := unseen(word)) is not None:
                        total += counts[word] * found
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            return self.languages[best], float(odds[best] / odds.sum())

        return score


def _log_frequencies(table: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    """The entries, and a row of log frequencies for each, from a table of entries and their counts per language."""
    values = table.iloc[:, 1:].to_numpy(dtype=float) + SMOOTHING
    return list(table["entry"]), np.log(values / values.sum(axis=0))


def _sampling_rates(chars: dict[str, int], sample_chars: int) -> dict[str, float]:
    """The share of each language's characters to take: equally many of each, and what small ones lack goes to the others."""
    rates, left = {}, sample_chars
    for done, (lang, n) in enumerate(sorted(chars.items(), key=lambda x: (x[1], x[0]))):
        taken = min(n, left / (len(chars) - done))
        rates[lang] = taken / n if n else 1.0
        left -= taken
    return rates


def fit_languages(
    labelled: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    sample_chars: int = 12_000_000,
    max_words: int = 50_000,
    max_grams: int = 50_000,
) -> LanguageModel:
    """Learn from rows with a text and a language.

    Learning uses about ``sample_chars`` characters, of rows picked by a hash of
    their text.  Each language has an equal share of them, so that small ones are
    learned from all their rows.  Learning keeps the ``max_words`` most frequent words and, of each
    length, the ``max_grams`` most frequent n-grams per language.  So the model
    has a bounded size.  Without labelled rows it knows no language and calls
    every text undetermined.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("text is not null and lang is not null")
    chars = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect()}
    if not chars:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    limits = [F.lit(x) for lang, rate in _sampling_rates(chars, sample_chars).items() for x in (lang, math.ceil(rate * 1_000_000))]
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.create_map(*limits)[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals: dict[str, Counter] = {}
            for text, lang in zip(batch["text"], batch["lang"]):
                totals.setdefault(lang, Counter()).update(letter_words(text))
            yield pd.DataFrame([(lang, w, n) for lang, words in totals.items() for w, n in words.items()], columns=["lang", "entry", "n"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for lang, word, n in zip(batch["lang"], batch["entry"], batch["n"]):
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, size):
                        found[lang, size, gram] += n
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "size", "entry", "n"])

    words = settled(sample.mapInPandas(count, "lang string, entry string, n long").groupBy("lang", "entry").agg(F.sum("n").alias("n")))
    parts = settled(words.mapInPandas(cut, "lang string, size int, entry string, n long").groupBy("lang", "size", "entry").agg(F.sum("n").alias("n")))
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())

    def most_frequent(counts: DataFrame, limit: int) -> pd.DataFrame:
        """The entries most frequent in one language, with a column of counts for each language."""
        tops = [counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "entry").limit(limit).select("entry") for lang in languages]
        chosen = tops[0]
        for top in tops[1:]:
            chosen = chosen.union(top)
        by_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n_{i}") for i, lang in enumerate(languages)]
        return counts.join(chosen.distinct(), "entry").groupBy("entry").agg(*by_language).toPandas()

    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    entries, tables = [], []
    for counts, limit in [(words, max_words), *((parts.where(F.col("size") == s), max_grams) for s in range(1, LONGEST_GRAM + 1))]:
        names, table = _log_frequencies(most_frequent(counts, limit))
        entries.append(names)
        tables.append(table)
    offset = len(entries[0])
    return LanguageModel(
        languages,
        {w: i for i, w in enumerate(entries[0])},
        {g: i for i, g in enumerate((g for names in entries[1:] for g in names), offset)},
        np.concatenate(tables),
    )


def language_of(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """A struct column with ``lang`` and ``score`` (0 to 1) for whole texts.

    Null texts and texts without letters are ``und`` with score 0.  Equal scores
    go to the language that comes first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang:string,score:double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = shared.value.scorer()
        for texts in batches:
            yield pd.DataFrame([score(t) for t in texts], columns=["lang", "score"])

    return identify(text)
