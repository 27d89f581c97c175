"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

All arithmetic is on integers, so codebooks, codes and errors are the same on
every cluster.  The nearest entry is found through a grid: the first part that
falls into a cell has every entry compared with the cell's box by its least and
greatest distance.  An entry that is further from the whole box than another one
can't be nearest to anything in it.  The others are remembered for the cell, and
only their distances are evaluated for the parts in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Larger components count as this, so that squared distances stay exact in 64 bits.
LARGEST = 1 << 26
#: Cells remembered at a time by a task for one part; beyond that it starts anew.
MAX_CELLS = 1 << 17
#: Cells are about this many times smaller than the codebook is wide.
CELLS_ACROSS = 16


class NearestEntries:
    """Finds the nearest row of ``entries`` (integers, one row each); of equally near ones the first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        spread = int((entries.max(axis=0) - entries.min(axis=0)).mean()) if len(entries) else 0
        self.cell_bits = max(0, (spread // CELLS_ACROSS).bit_length())
        self.remembered: dict[bytes, int] = {}
        self.possible = np.zeros((0, len(entries)), dtype=bool)

    def _possible_in(self, cells: np.ndarray) -> np.ndarray:
        """For each cell (a row of grid coordinates) which entries may be nearest to something in it."""
        low = (cells << self.cell_bits)[:, None, :]
        high = low + (1 << self.cell_bits) - 1
        outside = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        across = np.maximum(np.abs(self.entries - low), np.abs(high - self.entries))
        return (outside**2).sum(axis=2) <= (across**2).sum(axis=2).min(axis=1, keepdims=True)

    def _rows_of(self, cells: np.ndarray) -> np.ndarray:
        """The row of ``possible`` for each cell; new cells get one."""
        if len(self.remembered) > MAX_CELLS:
            self.remembered, self.possible = {}, self.possible[:0]
        keys = [cell.tobytes() for cell in cells]
        new = [i for i, key in enumerate(keys) if key not in self.remembered]
        if new:
            self.remembered.update((keys[i], row) for row, i in enumerate(new, len(self.possible)))
            self.possible = np.concatenate([self.possible, self._possible_in(cells[new])])
        return np.fromiter((self.remembered[key] for key in keys), dtype=np.int64, count=len(keys))

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry, and the squared distance to it, for each row of ``parts``."""
        if not len(parts):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        in_grid = np.ascontiguousarray(parts >> self.cell_bits)
        whole = in_grid.view(np.dtype((np.void, in_grid.dtype.itemsize * in_grid.shape[1]))).ravel()
        _, first, cell_of = np.unique(whole, return_index=True, return_inverse=True)
        known = self._rows_of(in_grid[first])
        row, entry = np.nonzero(self.possible[known][cell_of])
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.minimum.reduceat(distance, starts)
        nearest = np.minimum.reduceat(np.where(distance == least[row], entry, len(self.entries)), starts)
        return nearest, least


@dataclass
class Codebooks:
    """``entries`` has one array for each part position, with a row of integers per entry."""

    entries: list[np.ndarray]
    scale: int

    @property
    def dimensions(self) -> int:
        return sum(e.shape[1] for e in self.entries)

    def sha256(self) -> str:
        """A digest of all components, by part, entry and position within the part."""
        return hashlib.sha256(",".join(str(x) for e in self.entries for x in e.ravel().tolist()).encode()).hexdigest()


def _integers(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """Equally long vectors as rows of integers, all rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64).reshape(-1, dimensions)


def _usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_column: str = "vec_id", vector_column: str = "embedding") -> Codebooks:
    """Codebooks learned from all vectors, by ``rounds`` of assigning every part and averaging the parts of each entry.

    Components are multiplied by ``scale`` and rounded down.  Each codebook
    starts as that part of the vectors with the smallest ids; if there are fewer
    vectors than ``entries``, it has fewer entries.  Averages are rounded down,
    and an entry without parts stays as it is.  Rows with a null vector or
    components that are null or not finite aren't used, nor are vectors of
    another length than the first one.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(_usable(F.col("vector")))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return Codebooks([], scale)
    dimensions = len(first[0]["vector"])
    if dimensions % parts:
        raise ValueError(f"vectors of {dimensions} components can't be cut into {parts} equal parts")
    start = _integers(pa.array([r["vector"] for r in first if len(r["vector"]) == dimensions]), dimensions, scale)
    books = Codebooks(np.split(start, parts, axis=1), scale)
    same_length = rows.where(F.size("vector") == dimensions).select("vector")
    for _ in range(rounds):
        books = Codebooks(_averaged(same_length, books), scale)
    return books


def _averaged(vectors: DataFrame, books: Codebooks) -> list[np.ndarray]:
    """The codebooks' next entries.  Each task adds up its own parts; what it sends on has a fixed size."""
    width = books.dimensions // len(books.entries)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntries(e) for e in books.entries]
        totals = np.zeros((len(finders), len(books.entries[0]), width + 1), dtype=np.int64)
        for batch in batches:
            whole = _integers(batch.column(0), books.dimensions, books.scale)
            for total, finder, part in zip(totals, finders, np.split(whole, len(finders), axis=1)):
                entry, _ = finder.find(part)
                np.add.at(total, entry, np.concatenate([part, np.ones((len(part), 1), dtype=np.int64)], axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["slot", "total"])

    summed = vectors.mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros(len(books.entries) * len(books.entries[0]) * (width + 1), dtype=np.int64)
    totals[[r["slot"] for r in summed]] = [r["total"] for r in summed]
    totals = totals.reshape(len(books.entries), -1, width + 1)
    return [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), old) for t, old in zip(totals, books.entries)]


def encoded(vectors: DataFrame, books: Codebooks, vector_column: str = "embedding", output: str = "encoded") -> DataFrame:
    """``vectors`` with a struct column ``output``: ``code``, two hex digits for each part, and ``error``.

    ``error`` is the squared distance between the vector and what its code
    stands for.  Rows that no codebook can be learned from are left out: those
    with a null vector, with components that are null or not finite, or of
    another length than the codebooks'.
    """
    if not books.entries:
        return vectors.withColumn(output, F.lit(None).cast("struct<code:string,error:bigint>")).where(F.lit(False))

    @F.arrow_udf("struct<code:string,error:bigint>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finders = [NearestEntries(e) for e in books.entries]
        for batch in batches:
            whole = _integers(batch, books.dimensions, books.scale)
            found = [finder.find(part) for finder, part in zip(finders, np.split(whole, len(finders), axis=1))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            errors = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            yield pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors, pa.int64())], names=["code", "error"])

    vector = F.col(vector_column).cast("array<double>")
    return vectors.where(_usable(vector) & (F.size(vector) == books.dimensions)).withColumn(output, encode(vector))
