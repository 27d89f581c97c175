"""Scoring text with a word-pair language model by deleted interpolation.

A word's probability after another is a mixture of three estimates: how often
the pair follows its first word, how often the word occurs, and one share for
every known word.  The mixture's weights depend on how often the first word was
seen, and are learned by expectation-maximisation on held-out documents, against
counts without them.

Counts can be too many to send to every task.  So documents are packed into
blocks of bounded size.  A block asks once for each of its distinct words and
pairs; requests are grouped by hash range, added up over all blocks and answered
in the same order.  A frequent word costs one request per block, not one per
occurrence, and no task holds more than a block or a range.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.llm.lineage import stored

#: Roles of documents: scored only, counted too, or counted and used to learn the weights.
SCORED, COUNTED, TUNING = 0, 1, 2

BLOCK_CHARS = 4 << 20
RANGE_CHARS = 4 << 20
BUCKETS = 24
FLOOR = 0.1
PARTS_PER_OCTAVE = 8
EM_ROUNDS = 60
END_OF_TEXT = np.uint64(xxhash.xxh64_intdigest(b"\n"))
PAIRED = np.uint64(0x9E3779B97F4A7C15)

BLOCKS = pa.schema({
    "block": pa.int64(), "role": pa.int32(), "ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()), "words": pa.binary(), "sequence": pa.binary(),
})
REQUESTS = "pairs boolean, range int, block long, role int, keys binary, counts binary"
ANSWERS = "pairs boolean, range int, block long, role int, totals binary, others binary, n_known long"
SCORES = "id long, n_tokens long, n_known long, base_score double, score double"


def packed(values: np.ndarray) -> bytes:
    """The bytes of an integer array, sorted by significance, which the shuffle's compression shrinks well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T.copy().view(dtype).ravel()


class _Block:
    """Documents as one sequence of word numbers, each document closed by an end token."""

    def __init__(self, role: int):
        self.role, self.chars, self.ids, self.sizes = role, 0, [], []
        self.numbers: dict[bytes, int] = {}
        self.sequence: list[np.ndarray] = []

    def add(self, doc_id: int | None, text: str) -> None:
        words = text.encode("utf-8", "replace").lower().split()
        numbers = self.numbers
        coded = [numbers.setdefault(w, len(numbers) + 1) for w in words]
        self.sequence.append(np.array([*coded, 0], dtype=np.int32))
        self.ids.append(doc_id)
        self.sizes.append(len(words) + 1)
        self.chars += len(text)

    def row(self) -> pa.RecordBatch:
        hashes = np.array([int(END_OF_TEXT), *map(xxhash.xxh64_intdigest, self.numbers)], dtype=np.uint64)
        values = (uuid4().int >> 65, self.role, self.ids, self.sizes, packed(hashes), packed(np.concatenate(self.sequence)))
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, BLOCKS.types)], schema=BLOCKS)


def _pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filling: dict[int, _Block] = {}
    for batch in batches:
        for doc_id, text, role in zip(batch["id"], batch["text"], batch["role"]):
            role = role.as_py()
            block = filling.setdefault(role, _Block(role))
            block.add(doc_id.as_py(), text.as_py())
            if block.chars >= BLOCK_CHARS:
                yield filling.pop(role).row()
    for block in filling.values():
        yield block.row()


def _keys(words: np.ndarray, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for every token's word, and for the pair it makes with the token before it."""
    word = words[sequence]
    before = np.concatenate([[END_OF_TEXT], word[:-1]])
    return word, before * PAIRED + word


def _ask(ranges: int):
    width = (1 << 64) // ranges

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, role, words, sequence in zip(batch["block"], batch["role"], batch["words"], batch["sequence"]):
                for pairs, keys in enumerate(_keys(unpacked(words, np.uint64), unpacked(sequence, np.int32))):
                    keys, counts = np.unique(keys, return_counts=True)
                    cuts = np.searchsorted(keys, np.array([i * width for i in range(ranges)], dtype=np.uint64))
                    rows = [
                        (bool(pairs), i, block, role, packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(counts[a:b].astype(np.int32)))
                        for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(keys)]))
                        if b > a
                    ]
                    yield pd.DataFrame(rows, columns=[f.split()[0] for f in REQUESTS.split(", ")])

    return ask


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of one range and give every block the totals of its keys."""
    keys = [np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in asked["keys"]]
    counts = np.concatenate([unpacked(c, np.int32) for c in asked["counts"]])
    role = np.repeat(asked["role"].to_numpy(), [len(k) for k in keys])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, weights=counts * (role != SCORED), minlength=len(distinct)).astype(np.int64)
    others = totals - np.bincount(at, weights=counts * (role == TUNING), minlength=len(distinct)).astype(np.int64)
    rows, start = [], 0
    for i, (k, own) in enumerate(zip(keys, asked["role"])):
        mine = at[start : start + len(k)]
        start += len(k)
        rows.append((packed(totals[mine]), packed(others[mine]) if own == TUNING else None, int((totals > 0).sum()) if i == 0 else 0))
    answers = pd.DataFrame(rows, columns=["totals", "others", "n_known"])
    return pd.concat([asked[["pairs", "range", "block", "role"]].reset_index(drop=True), answers], axis=1)


def _counts(block: pd.Series, answers: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a block: how often its word, the word before it and the pair of both were counted."""
    found = []
    answers = answers.sort_values(["pairs", "range"])
    for pairs, keys in enumerate(_keys(unpacked(block["words"], np.uint64), unpacked(block["sequence"], np.int32))):
        _, at = np.unique(keys, return_inverse=True)
        found.append(np.concatenate([unpacked(t, np.int64) for t in answers.loc[answers["pairs"] == bool(pairs), column]])[at])
    return found[0], np.concatenate([[-1], found[0][:-1]]), found[1]


def _estimates(word: np.ndarray, before: np.ndarray, pair: np.ndarray, first: int, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's context bucket and its pair and word estimates; ``first`` is how often a text begins."""
    before = np.where(before < 0, first, before)
    bucket = np.minimum(BUCKETS - 1, np.ceil(np.log2(before + 1.0))).astype(np.int64)
    return bucket, pair / np.maximum(before, 1), word / max(tokens, 1)


def _learn_weights(cells: pd.DataFrame, known: int) -> np.ndarray:
    """Mixture weights (pair, word, uniform) per context bucket, by expectation-maximisation."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    if cells.empty:
        return weights
    n = cells["n"].to_numpy(dtype=float)
    bucket = cells["bucket"].to_numpy()
    parts = np.stack([_from_cell(cells["pair"]), _from_cell(cells["word"]), np.full(len(cells), 1 / (known + 1))], axis=1)
    for _ in range(EM_ROUNDS):
        shares = weights[bucket] * parts
        shares *= (n / shares.sum(axis=1))[:, None]
        gathered = np.stack([np.bincount(bucket, weights=shares[:, i], minlength=BUCKETS) for i in range(3)], axis=1)
        # A little of the overall mixture keeps rare buckets from ruling an estimate out.
        gathered += FLOOR * gathered.sum(axis=0) / gathered.sum()
        weights = gathered / gathered.sum(axis=1, keepdims=True)
    return weights


def _to_cell(estimate: np.ndarray) -> np.ndarray:
    """Estimates rounded to an eighth of an octave, for counting; 1 stands for zero."""
    return np.where(estimate > 0, np.round(np.log2(np.maximum(estimate, 1e-300)) * PARTS_PER_OCTAVE), 1).astype(np.int64)


def _from_cell(cell: pd.Series) -> np.ndarray:
    values = cell.to_numpy(dtype=float)
    return np.where(values > 0, 0.0, np.exp2(np.minimum(values, 0) / PARTS_PER_OCTAVE))


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", role_column: str = "role") -> DataFrame:
    """Each document's log10 probability, with the figures of a plain word-frequency model beside it.

    ``role_column`` says which documents are scored only, counted too, or also
    used to learn the mixture (``SCORED``, ``COUNTED``, ``TUNING``).  Returns
    ``id``, ``n_tokens`` (words and one end), ``n_known`` (tokens counted at
    least once), ``train_tokens``, ``base_score`` (add-0.1 word frequencies) and
    ``score``.  Null texts are empty: an end token alone.  Every row is scored,
    repeated and null ids too.  Without counted documents, all tokens are equally
    likely; without tuning documents, the three estimates have equal weights.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), F.col(role_column).cast("int").alias("role"))
    blocks = stored(rows.mapInArrow(_pack_documents, from_arrow_schema(BLOCKS)), "token-blocks")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = 1 << (chars // RANGE_CHARS).bit_length()
    answers = stored(blocks.mapInPandas(_ask(ranges), REQUESTS).groupBy("pairs", "range").applyInPandas(_answer, ANSWERS), "token-counts")

    sizes = {r["role"]: (r["tokens"], r["texts"]) for r in blocks.groupBy("role").agg(
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("tokens"), F.sum(F.size("ids")).alias("texts")).collect()}
    tokens, texts = (sum(sizes.get(r, (0, 0))[i] for r in (COUNTED, TUNING)) for i in (0, 1))
    rest_tokens, rest_texts = sizes.get(COUNTED, (0, 0))
    known = answers.where("not pairs").agg(F.sum("n_known")).first()[0] or 0

    def gather(block: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        bucket, pair, word = _estimates(*_counts(block.iloc[0], own, "others"), rest_texts, rest_tokens)
        cells = pd.DataFrame({"bucket": bucket, "pair": _to_cell(pair), "word": _to_cell(word)})
        return cells.groupby(["bucket", "pair", "word"]).size().reset_index(name="n")

    def together(of: DataFrame, with_answers: DataFrame):
        return of.groupBy("block").cogroup(with_answers.groupBy("block"))

    tuning = F.col("role") == TUNING
    cells = together(blocks.where(tuning), answers.where(tuning)).applyInPandas(gather, "bucket long, pair long, word long, n long")
    weights = _learn_weights(cells.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas(), known)

    def score(block: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        counts = _counts(row, own, "totals")
        bucket, pair, word = _estimates(*counts, texts, tokens)
        mixture = weights[bucket]
        likely = np.log10(mixture[:, 0] * pair + mixture[:, 1] * word + mixture[:, 2] / (known + 1))
        plain = np.log10((counts[0] + 0.1) / (tokens + 0.1 * (known + 1)))
        starts = np.concatenate([[0], np.cumsum(row["sizes"])[:-1]]).astype(np.int64)
        return pd.DataFrame({
            "id": pd.array(row["ids"], dtype="Int64"), "n_tokens": row["sizes"], "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(plain, starts), "score": np.add.reduceat(likely, starts),
        })

    return together(blocks, answers.drop("others")).applyInPandas(score, SCORES).withColumn("train_tokens", F.lit(tokens).cast("long"))
