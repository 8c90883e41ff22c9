"""Removing test items from training texts with a generalised suffix automaton.

The automaton holds every run of words of all test items.  The words of a
training text stream through it, and after each word it knows the longest run
that ends there and stands in some item.  A run is a leak when it is long
enough, or when it covers a whole shorter item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.llm.texts import text_fields
from clicklens.session import checkpointed

# A-Z become a-z; digits, letters and everything beyond ASCII stay; the rest separates words.
_NORMAL = bytes(byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32
                for byte in range(256))
_WORD = re.compile(r"[^\x00-/:-@\[-`{-\x7F]+")


def words_of(text: str) -> list[bytes]:
    """Normalised words of a text."""
    return text.encode("utf-8", "surrogatepass").translate(_NORMAL).split()


class ItemAutomaton:
    """Suffix automaton over the words of several items.

    ``items`` are pairs of an id and words.  A state stands for runs of words
    that end at the same places; ``longest`` is the length of its longest run,
    ``link`` the state of the longest shorter run that ends at more places.
    Windows are runs of ``window`` words, and whole items that are shorter.
    """

    def __init__(self, items: Sequence[tuple[str | None, list[bytes]]], window: int):
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, self.codes.setdefault(word, len(self.codes) + 1))
        # Items by the state and the width of each window.
        self.windows: dict[int, dict[int, set[str | None]]] = {}
        for name, words in items:
            state, length, width = 0, 0, min(window, len(words))
            for word in words:
                state, length = self.next[state][self.codes[word]], length + 1
                if length > width:
                    length = width
                    if self.longest[self.link[state]] == width:
                        state = self.link[state]
                if length == width:
                    self.windows.setdefault(state, {}).setdefault(width, set()).add(name)
        # From each state, the nearest one along the links that has a window, or the root.
        self.nearest = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]
        self.shortest = min((min(window, len(words)) for _, words in items if words), default=0)
        codes = [list(map(self.codes.__getitem__, words)) for _, words in items]
        self.pairs = np.array(sorted({first * (len(self.codes) + 1) + second for run in codes
                                      for first, second in zip(run, run[1:])}), np.int64)

    def _extend(self, last: int, code: int) -> int:
        """Add a word after the run of state ``last``; the new run's state."""
        known = self.next[last].get(code)
        if known is not None and self.longest[known] == self.longest[last] + 1:
            return known
        if known is not None:
            return self._split(last, code, known)
        new = self._state({}, 0, self.longest[last] + 1)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][code]
            whole = self.longest[known] == self.longest[last] + 1
            self.link[new] = known if whole else self._split(last, code, known)
        return new

    def _state(self, following: dict[int, int], link: int, longest: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.next) - 1

    def _split(self, last: int, code: int, known: int) -> int:
        """Give the shorter runs of ``known``, which now end at more places, a state of their own."""
        new = self._state(dict(self.next[known]), self.link[known], self.longest[last] + 1)
        self.link[known] = new
        while last >= 0 and self.next[last].get(code) == known:
            self.next[last][code] = new
            last = self.link[last]
        return new

    def _stretches(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Parts of a text outside which no window can lie.

        Every pair of neighbours in a part stands in some item, or every word
        where an item is a single word.
        """
        known, reach = codes > 0, 0
        if self.shortest > 1:
            pairs = codes[:-1] * (len(self.codes) + 1) + codes[1:]
            known, reach = self.pairs[np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)] == pairs, 1
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known, [False]))))
        starts, ends = edges[::2], edges[1::2] + reach
        long = ends - starts >= self.shortest
        return zip(starts[long].tolist(), ends[long].tolist())

    def leaks(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Ranges of words that windows cover, in order and apart, and the items whose windows occur."""
        ranges: list[tuple[int, int]] = []
        found: set[tuple[int, int]] = set()
        codes = np.fromiter(map(self.codes.get, words, repeat(0)), np.int64, len(words))
        for start, end in self._stretches(codes) if self.shortest and len(words) else ():
            state = length = 0
            for at, code in enumerate(codes[start:end].tolist(), start + 1):
                while code not in self.next[state]:
                    state = self.link[state]
                    length = self.longest[state]
                state, length = self.next[state][code], length + 1
                widest, reached = 0, self.nearest[state]
                while reached:
                    for width in self.windows[reached]:
                        if width <= length:
                            found.add((reached, width))
                            widest = max(widest, width)
                    reached = self.nearest[self.link[reached]]
                if widest:
                    ranges.append((at - widest, at))
        return merged(ranges), set().union(*(self.windows[state][width] for state, width in found))


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as ranges that lie apart, in order."""
    apart: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if apart and start <= apart[-1][1]:
            apart[-1] = (apart[-1][0], max(end, apart[-1][1]))
        else:
            apart.append((start, end))
    return apart


def _pieces(items: DataFrame, window: int, size: int = 10_000) -> DataFrame:
    """Words of the items as ``name`` and ``piece``.

    A very long item comes in pieces, which overlap so that each window lies
    within one.
    """
    def cut(text: str) -> tuple[list[str]]:
        words = words_of(text)
        return ([b" ".join(words[at:at + size + window - 1]).decode() for at in range(0, max(1, len(words) - window + 1), size)]
                if words else [],)

    named = items.select(F.col("item_id").cast("string").alias("name"), "text")
    return text_fields(named, "text", ("name",), {"pieces": "array<string>"}, lambda: cut).select("name", F.explode("pieces").alias("piece"))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, keep: tuple[str, ...] = ("doc_id",),
               part_words: int = 250_000) -> DataFrame:
    """Where whole texts repeat test items.

    ``docs`` has ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  Returns the ``keep`` columns with ``n_words``,
    ``ranges`` (first word and end of each covered range in turn), ``n_hit``
    (words in them) and ``items`` (ids found, as sorted strings).  A range is
    covered by runs of ``window`` words of an item, or by a whole shorter one.

    A-Z are lower-cased, and ASCII characters other than letters and digits
    separate words.  A null text has no words, and an item without words is
    never found.  An item without an id marks words but is not listed.
    Repeated items count once by id, and repeated rows are searched each.
    An automaton holds about ``part_words`` words: a larger set of items is
    dealt into several, and the texts pass through one after the other.
    """
    pieces = checkpointed(_pieces(items, window), "item_pieces")
    total = pieces.agg(F.sum(F.size(F.split("piece", " ")))).first()[0] or 0
    parts = max(1, -(-total // part_words))
    marked = docs.select(*keep, "text", F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<bigint>").alias("ranges"),
                         F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        rows = pieces.where(F.pmod(F.xxhash64("piece"), F.lit(parts)) == part).distinct().collect()
        automaton = ItemAutomaton([(row.name, row.piece.encode().split()) for row in rows], window)
        marked = _through(marked if part == 0 else checkpointed(marked, "searched_texts"), automaton, len(keep), part < parts - 1)
    # Ends count up and starts count down, which leaves the words between.
    signed = F.transform("ranges", lambda at, place: F.when(place % 2 == 1, at).otherwise(-at))
    hits = F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, at: total + at)
    return marked.select(*keep, "n_words", "ranges", hits.alias("n_hit"), "items")


def _through(marked: DataFrame, automaton: ItemAutomaton, ahead: int, more: bool) -> DataFrame:
    """Add an automaton's findings to earlier ones; the text goes along only if ``more`` follow."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ranges, names = [], [], []
            for text, before, known in zip(batch.column(ahead), batch.column(ahead + 2).to_pylist(), batch.column(ahead + 3).to_pylist()):
                words = words_of(text.as_py() or "")
                found, items = automaton.leaks(words)
                counts.append(len(words))
                ranges.append([at for pair in merged([*zip(before[::2], before[1::2]), *found]) for at in pair])
                names.append(sorted({*known, *items} - {None}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(ahead + more)]
                + [pa.array(counts, pa.int64()), pa.array(ranges, pa.list_(pa.int64())), pa.array(names, pa.list_(pa.string()))],
                schema.names)

    schema = T.StructType([field for field in marked.schema if more or field.name != "text"])
    return marked.mapInArrow(run, schema)


def without_words(text: str, places: Sequence[int]) -> str:
    """The text without some ranges of its words: first word and end of each in turn."""
    spans = [match.span() for match in _WORD.finditer(text)]
    cuts = [0, *(at for start, end in zip(places[::2], places[1::2]) for at in (spans[start][0], spans[end - 1][1])), len(text)]
    return "".join(text[start:end] for start, end in zip(cuts[::2], cuts[1::2]))


@F.pandas_udf(T.StringType())
def _cut(texts: pd.Series, places: pd.Series) -> pd.Series:
    return pd.Series([text and without_words(text, at) for text, at in zip(texts, places)], dtype=object)


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` without the parts that repeat test items.

    A document of whose words more than ``max_share`` repeat items goes as a
    whole.  Another one loses the covered ranges, from the first character of
    their first word to the last of their last.  All others stay as they are.
    """
    found = find_leaks(docs.select(F.struct(*docs.columns).alias("row"), "text"), items, window, keep=("row",))
    text, leaks = F.col("row.text"), F.size("ranges") > 0
    clean = F.when(leaks, _cut(F.when(leaks, text), "ranges")).otherwise(text)
    return (found.where(F.col("n_hit") <= max_share * F.col("n_words")).withColumn("clean", clean)
            .select(*[(F.col("clean") if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns]))
