"""Codes and codebooks against plain arithmetic over all entries."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tessera.llm import queries
from tessera.llm.vector_codes import NearestEntries, encoded, fit_codebooks


def _usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def _plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of vectors in order of their ids."""
    whole = np.array([[math.floor(4096 * x) for x in v] for v in vectors], dtype=object)
    cut = np.split(whole, parts, axis=1)
    books = [c[:entries].copy() for c in cut]

    def nearest(part, book):
        distances = ((part[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
        best = [min(range(len(book)), key=lambda j: (row[j], j)) for row in distances]
        return best, [row[j] for row, j in zip(distances, best)]

    for _ in range(rounds):
        for part, book in zip(cut, books):
            best, _distance = nearest(part, book)
            for j, n in Counter(best).items():
                book[j] = [sum(part[i][k] for i in range(len(part)) if best[i] == j) // n for k in range(part.shape[1])]
    found = [nearest(part, book) for part, book in zip(cut, books)]
    codes = ["".join(f"{best[i]:02x}" for best, _ in found) for i in range(len(whole))]
    errors = [sum(distance[i] for _, distance in found) for i in range(len(whole))]
    return codes, errors, hashlib.sha256(",".join(str(x) for b in books for row in b for x in row).encode()).hexdigest()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_embedding_codes(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = sorted((r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if _usable(r["embedding"])), key=lambda r: r["vec_id"])
    codes, errors, digest = _plain([r["embedding"] for r in rows], 8, 16, 6)
    by_label = Counter()
    for row, error in zip(rows, errors):
        by_label[row["label"]] += error
    expected = {(r["vec_id"], code, error, by_label[r["label"]], digest) for r, code, error in zip(rows, codes, errors)}
    found = queries.embedding_codes(spark, folder).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


def test_remembered_cells_give_the_nearest_entry():
    rng = np.random.default_rng(1)
    for width, spread in ((1, 3), (2, 40), (8, 900)):
        entries = rng.integers(-spread, spread, (16, width))
        finder = NearestEntries(entries)
        for _ in range(3):
            parts = rng.integers(-2 * spread, 2 * spread, (500, width))
            distances = ((parts[:, None, :] - entries) ** 2).sum(axis=2)
            nearest, least = finder.find(parts)
            assert (nearest == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_odd_vectors(spark):
    rows = [(3, [1.0, 2.0], "kept"), (1, None, "kept"), (2, [1.0, None], "kept"), (4, [float("nan"), 1.0], "kept"), (5, [float("inf"), 1.0], "kept"), (6, [], "kept")]
    rows += [(None, [1.0, 2.0], "kept"), (3, [1.0, 2.0], "kept"), (7, [1.0], "kept"), (8, [1e30, -1e30], "kept")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")
    books = fit_codebooks(vectors, parts=2, entries=2, rounds=2)
    found = encoded(vectors, books).collect()
    assert sorted((r["vec_id"] or 0, r["vector"]) for r in found) == [(0, "kept"), (3, "kept"), (3, "kept"), (8, "kept")]
    nothing = vectors.limit(0)
    assert encoded(nothing, fit_codebooks(nothing)).collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        fit_codebooks(vectors, parts=3)
