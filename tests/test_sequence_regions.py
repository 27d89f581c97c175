"""Reading frames and shared stretches of sequences against plain Python over whole records."""

import random
import re

import numpy as np
import pytest

from tessera.operators.reading_frames import reading_frames
from tessera.operators.shared_regions import _tile_runs, shared_regions
from tessera.plans import sequences
from tessera.sources import fasta

TURN = str.maketrans("ACGT", "TGCA")
CODE = dict(zip((a + b + c for a in "TCAG" for b in "TCAG" for c in "TCAG"), "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"))


def _frames(text, min_codons):
    for strand, read in (("+", text), ("-", text.translate(TURN)[::-1])):
        for phase in range(3):
            letters = "".join(CODE.get(read[i : i + 3], "X") for i in range(phase, len(read) - 2, 3))
            for m in re.finditer(r"M([^*]*)\*", letters):
                if len(m[0]) - 1 >= min_codons:
                    start, length = phase + 3 * m.start(), 3 * len(m[0])
                    yield strand, start if strand == "+" else len(text) - start - length, length, m[0][:-1]


def _stretches(a, b, k):
    for strand, other in (("+", b), ("-", b.translate(TURN)[::-1])):
        runs = {}
        for i, x in enumerate(a):
            now = {j: runs.get(j - 1, 0) + 1 for j, y in enumerate(other) if x == y and x in "ACGT"}
            for j, length in runs.items():
                if j + 1 not in now and length >= k:
                    yield i - length, j + 1 - length if strand == "+" else len(b) - j - 1, strand, length
            runs = now
        for j, length in runs.items():
            if length >= k:
                yield len(a) - length, j + 1 - length if strand == "+" else len(b) - j - 1, strand, length


def _file(path, texts, width):
    """Lines of a FASTA file and the offsets of its headers."""
    rows, offset, headers = [(path, 0, "ACGTACGTACGT")], 13, []
    for text in texts:
        headers.append(offset)
        for line in [">same id", *(text[i : i + width] for i in range(0, len(text), width))]:
            rows.append((path, offset, line))
            offset += len(line) + 1
    return rows, headers


@pytest.fixture(scope="module")
def made_up(spark):
    """Sequences with common parts, gaps, odd symbols and repeats; and their texts by path and header."""
    rng = random.Random(5)
    draw = lambda n: "".join(rng.choices("ACGT", k=n))
    common, turned = draw(70), draw(40)
    texts = [
        draw(50) + common + "N" + turned + draw(30),
        common[:35] + "R" + common[36:] + draw(20) + turned.translate(TURN)[::-1],
        "", "AC", "A" * 30, draw(9) + "A" * 25, common, common, "ATG" + "GCN" * 60 + "TAA" + "TTA" + "é" + "C" * 88 + "CAT", draw(400),
    ]
    texts[1] = texts[1].lower()
    rows, found = [], {}
    for name, part, width in (("/b.fasta", texts[:5], 7), ("/a.fasta", texts[5:], 60)):
        lines, headers = _file(name, part, width)
        rows += lines
        found |= {(name, h): t.upper() for h, t in zip(headers, part)}
    return spark.createDataFrame(rows, "path string, byte_offset bigint, line string"), found


def test_reading_frames_of_any_tile_size(made_up):
    lines, texts = made_up
    expected = sorted((*key, *frame) for key, text in texts.items() for frame in _frames(text, 4))
    assert {f[2] for f in expected} == {"+", "-"} and max(f[4] for f in expected) > 90
    for tile in (3, 30, 3 << 14):
        assert sorted(map(tuple, reading_frames(fasta.sequence_lines(lines), 4, tile).collect())) == expected


def test_shared_regions_of_all_pairs(made_up):
    lines, texts = made_up
    keys = sorted(texts)
    for min_len, tile in ((12, 16), (12, 4096), (33, 4096)):
        expected = sorted(
            (*a, s, *b, t, strand, n) for i, a in enumerate(keys) for b in keys[i + 1 :] for s, t, strand, n in _stretches(texts[a], texts[b], min_len)
        )
        assert {r[6] for r in expected} == {"+", "-"}
        assert sorted(map(tuple, shared_regions(lines, min_len, tile).collect())) == expected


@pytest.mark.parametrize("k", [12, 20, 31])
def test_neighbouring_words_travel_together(k):
    text = "".join(random.Random(1).choices("ACGT", k=20_000))
    runs, turned = (_tile_runs("." + t, k, len(t)) for t in (text, text.translate(TURN)[::-1]))
    counts = (runs["place"] >> 6) & 63
    assert counts.sum() == len(text) - k + 1 and counts.max() <= k
    # A row for each word would make the shuffle many times as large as the sequences.
    assert len(counts) < counts.sum() / (5 if k > 12 else 1.5)
    met = lambda r: np.sort(np.repeat(r["marker"], (r["place"] >> 6) & 63))
    assert (met(runs) == met(turned)).all()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    texts = {(r["path"], r["byte_offset"]): r["sequence"].upper() for r in sequences.fasta_records(spark, folder).collect()}
    frames = sorted(map(tuple, sequences.open_reading_frames(spark, folder).collect()))
    assert frames == sorted((*key, *frame) for key, text in texts.items() for frame in _frames(text, 30))
    for r in sequences.shared_sequence_regions(spark, folder).collect():
        a = texts[r["path_a"], r["offset_a"]][r["start_a"] :][: r["len"]]
        b = texts[r["path_b"], r["offset_b"]][r["start_b"] :][: r["len"]]
        assert len(a) == r["len"] >= 20 and a == (b if r["strand"] == "+" else b.translate(TURN)[::-1])
