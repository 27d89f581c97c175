import math
import os
import random
from collections import Counter

import pytest

from tessera.operators.complexity import low_complexity
from tessera.plans import sequences
from tessera.sources import fasta


def _brute_force(text, width, max_bits):
    hit = set()
    for start in range(len(text) - width + 1):
        counts = Counter(c.upper() for c in text[start : start + width])
        if sum(n / width * math.log2(width / n) for n in counts.values()) < max_bits:
            hit.update(range(start, start + width))
    return [i in hit for i in range(len(text))]


@pytest.mark.parametrize("text", ["", "AC", "A" * 10, "acgtACGT" * 5 + "aAaAaAaAaAaA" + "acgtn" * 6, "ß" * 12 + "ACGT" * 4, "\U0001f9ec" * 11 + "ACGTACGT"])
def test_windows_match_brute_force(text):
    assert low_complexity(text, 10, 1.2).tolist() == _brute_force(text, 10, 1.2)


def test_random_sequences_match_brute_force():
    rng = random.Random(3)
    for _ in range(30):
        text = "".join(rng.choice("ACGTacgtN"[: rng.randint(1, 9)]) for _ in range(rng.randint(1, 90)) for _ in range(rng.randint(1, 9)))
        assert low_complexity(text, 20, 1.2).tolist() == _brute_force(text, 20, 1.2)


def test_masking_keeps_records_and_is_written_as_fasta(spark, tables_dir, workdir):
    before = {(r["path"], r["byte_offset"]): r for r in sequences.fasta_records(spark, tables_dir).collect()}
    after = sequences.mask_low_complexity(spark, tables_dir).collect()
    assert len(after) == len(before) and any(r["masked"] for r in after)
    for r in after:
        text = before[r["path"], r["byte_offset"]]["sequence"]
        low = _brute_force(text, 50, 1.2)
        assert r["masked"] == sum(low)
        assert r["sequence"] == "".join("N" if hit else c for hit, c in zip(low, text))
    out = os.path.join(workdir, "masked")
    sequences.run_mask_low_complexity(spark, tables_dir, out)
    written = sorted((r["seq_id"], r["sequence"]) for r in fasta.scan_fasta(spark, out).collect())
    assert written == sorted((r["seq_id"], r["sequence"]) for r in after)
