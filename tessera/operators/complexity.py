"""Masking stretches of a sequence that few symbols make up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "N"


def low_complexity(sequence: str, width: int, max_bits: float) -> np.ndarray:
    """For each character, whether it lies in a window of ``width`` whose entropy is below ``max_bits``.

    Windows start at every character; case doesn't matter.
    """
    windows = len(sequence) - width + 1
    if windows < 1:
        return np.zeros(len(sequence), dtype=bool)
    distinct, at = np.unique(np.frombuffer(sequence.encode("utf-32-le"), dtype=np.uint32), return_inverse=True)
    numbers: dict[str, int] = {}
    symbol = np.array([numbers.setdefault(chr(c).upper(), len(numbers)) for c in distinct])[at]
    share = np.arange(1, width + 1) / width
    bits_of_count = np.concatenate([[0.0], -share * np.log2(share)])
    bits = np.zeros(windows)
    for number in range(len(numbers)):
        seen = np.concatenate([[0], np.cumsum(symbol == number)])
        bits += bits_of_count[seen[width:] - seen[:-width]]
    low = np.concatenate([[0], np.cumsum(bits < max_bits)])
    place = np.arange(len(sequence))
    return low[np.minimum(place, windows - 1) + 1] > low[np.maximum(place - width + 1, 0)]


def masked_sequence(sequence: Column, width: int, max_bits: float) -> Column:
    """A struct column: ``sequence`` with low-entropy stretches replaced by N, and ``masked``, how many characters they have."""

    @F.pandas_udf("struct<sequence:string,masked:long>")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for sequences in batches:
            rows = []
            for text in sequences:
                low = low_complexity(text, width, max_bits)
                codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
                rows.append((np.where(low, np.uint32(ord(MASK)), codes).tobytes().decode("utf-32-le"), int(low.sum())))
            yield pd.DataFrame(rows, columns=["sequence", "masked"])

    return mask(sequence)
