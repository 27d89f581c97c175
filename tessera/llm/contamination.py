"""Finding and removing benchmark passages in training text.

All benchmark items go into one suffix automaton over words.  A document's words
are streamed through it; after each word its state is the longest run of words
that also stands in some item.  A run of ``window`` words, or a whole shorter
item, is an overlap, and every document word in one is hit.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.lineage import settled

# A word is a run of digits, letters and anything beyond ASCII; A-Z count as a-z.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TO_WORDS = bytes(ord(chr(b).lower()) if WORD.match(bytes([b])) and b < 128 else b if b >= 128 else 32 for b in range(256))

#: Item words held in one automaton (about 1 kB each while it is built); more items are matched in further passes.
AUTOMATON_WORDS = 200_000

OVERLAPS = "struct<n_words:long,hits:array<struct<start:int,end:int>>,items:array<string>>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


@dataclass
class ItemAutomaton:
    """A generalised suffix automaton of items, with the passages to look for at their states."""

    window: int
    step: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    #: By state: the word counts of passages that end there, with the items that hold them.
    passages: dict[int, dict[int, set[str | None]]] = field(default_factory=dict)
    #: By state: itself or its closest suffix state with passages, else -1.
    nearest: list[int] = field(default_factory=list)

    def _state(self, step: dict[bytes, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the strings that end in ``word`` after ``state``, apart from longer ones at ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._state(dict(self.step[target]), self.link[target], self.length[state] + 1)
        self.link[target] = short
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = short
            state = self.link[state]
        return short

    def _append(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new, state = self._state({}, 0, self.length[last] + 1), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.step[state][word])
        return new

    def finish(self, items: list[tuple[str | None, list[bytes]]]) -> ItemAutomaton:
        """Add all items, then mark where their passages end."""
        for _, words in items:
            last = 0
            for word in words:
                last = self._append(last, word)
        for name, words in items:
            size = min(self.window, len(words))
            for end, state, matched in self.matches(words):
                if end + 1 >= size > 0:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.passages.setdefault(state, {}).setdefault(size, set()).add(name)
        self.nearest = [-1] * len(self.step)
        for state in sorted(range(len(self.step)), key=self.length.__getitem__):
            above = self.link[state]
            self.nearest[state] = state if state in self.passages else self.nearest[above] if above >= 0 else -1
        return self

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(position, state, words matched) after each word that any item has."""
        step, link, length = self.step, self.link, self.length
        state = matched = 0
        for at, word in enumerate(words):
            following = step[state].get(word)
            while following is None and state:
                state = link[state]
                matched = length[state]
                following = step[state].get(word)
            if following is not None:
                state = following
                matched += 1
                yield at, state, matched

    def overlaps(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Word spans of ``words`` in any passage, apart and in order, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()
        nearest = self.nearest
        for at, state, matched in self.matches(words):
            state = nearest[state]
            while state >= 0:
                for size, names in self.passages[state].items():
                    if size <= matched:
                        items |= names
                        spans.append((at + 1 - size, at + 1))
                state = nearest[self.link[state]] if state else -1
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """A text's bytes without the given spans of its words."""
    places = [m.span() for m in WORD.finditer(data)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]])


def without_overlaps(text: str, automaton: ItemAutomaton, max_coverage: float) -> str | None:
    """``text`` without its overlaps, or None if they cover more than ``max_coverage`` of its words.

    Words that a cut brings together are looked at again, until nothing is left to cut.
    """
    data = text.encode("utf-8", "replace")
    total, removed = None, 0
    while True:
        words = data.translate(_TO_WORDS).split()
        total = total or len(words)
        spans, _ = automaton.overlaps(words)
        if not spans:
            return data.decode("utf-8") if removed else text
        removed += sum(end - start for start, end in spans)
        if removed > max_coverage * total:
            return None
        data = _without(data, spans)


def _automata(items: DataFrame, window: int, item_id: str, text: str) -> Iterator[ItemAutomaton]:
    """Automata of at most ``AUTOMATON_WORDS`` words, or one longer item, that hold all items between them."""
    held, size = [], 0
    for name, content in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        words = split_words(content)
        if held and size + len(words) > AUTOMATON_WORDS:
            yield ItemAutomaton(window).finish(held)
            held, size = [], 0
        if words:
            held.append((name, words))
            size += len(words)
    yield ItemAutomaton(window).finish(held)


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = 10, text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``overlaps``: ``n_words``, ``hits`` and ``items``.

    ``hits`` are the word spans (end exclusive) inside passages of ``window``
    words that some item has, or inside a whole item that is shorter; ``items``
    are the ids of the items those passages stand in, as sorted strings.  Null
    texts have no words, items without words match nothing, and an item without
    an id leaves hits but no name.
    """
    spark = docs.sparkSession
    marked = docs.withColumn("overlaps", F.lit(None).cast(OVERLAPS))
    for passes, automaton in enumerate(_automata(items, window, item_id, item_text)):
        shared = spark.sparkContext.broadcast(automaton)
        marked = (settled(marked) if passes else marked).withColumn("overlaps", _overlaps(shared)(F.col(text_column), F.col("overlaps.hits"), F.col("overlaps.items")))
    return marked


def _overlaps(shared):
    @F.pandas_udf(OVERLAPS)
    def find(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = shared.value
        for texts, hits, items in batches:
            rows = []
            for text, old_hits, old_items in zip(texts, hits, items):
                words = split_words(text)
                spans, names = automaton.overlaps(words)
                if old_hits is not None and len(old_hits):
                    spans = merged(spans + [(h["start"], h["end"]) for h in old_hits])
                names = names.union(() if old_items is None else old_items) - {None}
                rows.append((len(words), [{"start": s, "end": e} for s, e in spans], sorted(names)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return find


def remove_overlaps(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5, text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with all overlaps cut out of their texts.

    A document whose overlaps cover more than ``max_coverage`` of its words is
    dropped.  Texts without overlaps stay as they are, null ones too.
    """
    automata = _automata(items, window, item_id, item_text)
    automaton = next(automata)
    if next(automata, None):
        return _removed_in_rounds(docs, items, window, max_coverage, text_column, item_id, item_text)
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    cleaned = docs.select(F.struct("*").alias("row")).withColumn("text", _cleaned(shared, max_coverage)(F.col(f"row.{text_column}")))
    kept = cleaned.where(F.col("text").isNotNull() | F.col(f"row.{text_column}").isNull())
    return kept.select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])


def _removed_in_rounds(docs: DataFrame, items: DataFrame, window: int, max_coverage: float, text_column: str, item_id: str, item_text: str) -> DataFrame:
    """``remove_overlaps`` for items that take several automata.

    Each round finds the overlaps with all items before it cuts any.  Texts that
    were cut go through another round, until nothing is left to cut.
    """
    changed = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"), F.lit(None).cast("long").alias("total"), F.lit(0).cast("long").alias("removed"))
    finished = []
    while not finished or not changed.isEmpty():
        found = settled(find_overlaps(changed, items, window, "text", item_id, item_text))
        finished.append(found.where(F.size("overlaps.hits") == 0).select("row", "text"))
        n_hit = F.aggregate("overlaps.hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
        counted = found.where(F.size("overlaps.hits") > 0).select(
            "row", "text", "overlaps.hits", F.coalesce("total", "overlaps.n_words").alias("total"), (F.col("removed") + n_hit).alias("removed")
        )
        kept = counted.where(F.col("removed") <= F.lit(float(max_coverage)) * F.col("total"))
        changed = settled(kept.select("row", _cut()("text", "hits").alias("text"), "total", "removed"))
    rows = functools.reduce(DataFrame.union, finished)
    return rows.select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])


def _cut():
    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        spans = ([(h["start"], h["end"]) for h in own] for own in hits)
        return pd.Series([_without(t.encode("utf-8", "replace"), own).decode("utf-8") for t, own in zip(texts, spans)], dtype=object)

    return cut


def _cleaned(shared, max_coverage: float):
    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = shared.value
        for texts in batches:
            yield texts.map(lambda t: t if t is None else without_overlaps(t, automaton, max_coverage))

    return clean.asNondeterministic()  # else the filter on the result would run it a second time
