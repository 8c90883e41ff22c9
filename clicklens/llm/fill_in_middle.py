"""Fill-in-the-middle examples, cut with a learned index of token boundaries.

Two of a text's token boundaries are drawn as cuts.  A boundary's offset grows
almost in proportion to its rank, so a few straight segments predict the
offsets of all boundaries within a fixed error.  The index stores what each
prediction misses by, and so returns every cut exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Marks(NamedTuple):
    """Texts that announce the parts of an example."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class RankIndex:
    """Offsets by rank, as line segments and one residual byte per rank.

    ``offsets`` ascend; a segment never crosses one of the ``starts``, which
    are the first ranks of the texts.  A segment that misses a point by more
    than ``error`` is halved, so each ends up within it.
    """

    def __init__(self, offsets: np.ndarray, starts: np.ndarray, error: int = 127):
        self.residuals = np.zeros(len(offsets), np.int8)
        fitted = []
        first, last = starts, np.append(starts[1:], len(offsets)) - 1
        while len(first):
            sizes = last - first + 1
            slopes = (offsets[last] - offsets[first]) / np.maximum(last - first, 1)
            begins = np.cumsum(sizes) - sizes
            steps = np.arange(sizes.sum()) - np.repeat(begins, sizes)
            ranks = np.repeat(first, sizes) + steps
            missed = offsets[ranks] - np.repeat(offsets[first], sizes) - (steps * np.repeat(slopes, sizes)).astype(np.int64)
            fits = np.maximum.reduceat(np.abs(missed), begins) <= error
            inside = np.repeat(fits, sizes)
            self.residuals[ranks[inside]] = missed[inside]
            fitted.append((first[fits], slopes[fits]))
            first, last = first[~fits], last[~fits]
            halves = (first + last) // 2
            first, last = np.concatenate((first, halves + 1)), np.concatenate((halves, last))
        firsts, slopes = (np.concatenate(parts) for parts in zip(*fitted)) if fitted else (starts, starts)
        order = np.argsort(firsts)
        self.firsts, self.slopes = firsts[order], slopes[order]
        self.bases = offsets[self.firsts]

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Exact offsets of these ranks: prediction plus residual."""
        at = np.searchsorted(self.firsts, ranks, side="right") - 1
        return self.bases[at] + ((ranks - self.firsts[at]) * self.slopes[at]).astype(np.int64) + self.residuals[ranks]


def token_boundaries(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offsets of all token boundaries, first rank and first byte per text.

    A token is a run of letters A-Z in either case, or any other single
    character.  The texts stand in a row with one line feed after each, whose
    offset is the text's last boundary.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    letters = (data | 32) - np.uint8(97) < 26
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letters[1:] & letters[:-1])
    offsets = np.flatnonzero(begins)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    firsts = np.cumsum(sizes) - sizes
    return offsets, np.searchsorted(offsets, firsts), firsts


def _examples(texts: list[bytes], draws: list[str], marks: list[bytes], plain: int, suffix_first: int) -> Iterator[tuple]:
    """Values of the result fields for each text; ``draws`` are hexadecimal digests."""
    offsets, starts, firsts = token_boundaries(texts)
    counts = np.diff(np.append(starts, len(offsets))) - 1
    drawn = np.array([[int(draw[i:i + 8], 16) for i in (0, 8, 16, 24)] for draw in draws], np.int64).reshape(-1, 4)
    ranks = np.sort(drawn[:, :2] % (counts[:, None] + 1), axis=1) + starts[:, None]
    cuts = RankIndex(offsets, starts).offsets(ranks.ravel()).reshape(-1, 2) - firsts[:, None]
    before, after, between = marks
    for text, count, (start, end), (_, _, third, fourth) in zip(texts, counts.tolist(), cuts.tolist(), drawn.tolist()):
        if not text or third % 100 >= 100 - plain or any(mark in text for mark in marks):
            yield count, "plain", None, None, text
            continue
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        if fourth % 100 < suffix_first:
            form, output = "spm", b"".join((after, suffix, before, prefix, between, middle))
        else:
            form, output = "psm", b"".join((before, prefix, after, suffix, between, middle))
        yield count, form, len(prefix.decode()), len(middle.decode()), output


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20, marks: Marks = Marks(),
                   keep: tuple[str, ...] = ("doc_id",), block_bytes: int = 8_000_000) -> DataFrame:
    """Turn every whole text into a fill-in-the-middle example.

    Returns the ``keep`` columns with ``n`` (tokens), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.  ``plain`` percent of
    the texts stay as they are, and so do empty ones and those that hold one
    of the ``marks``; their two lengths are null.  Of the others
    ``suffix_first`` percent have form ``spm`` (suffix, prefix, middle), the
    rest ``psm``.

    All draws come from the SHA-256 of ``seed:doc_id``, so a repeated task or
    run gives the same examples.  A null text counts as empty, a null id as an
    empty one.  Repeated rows come out alike; other columns are ignored.
    ``block_bytes`` bounds the texts that are indexed together, not the length
    of a text.
    """
    ahead = len(keep)
    signs = [mark.encode() for mark in marks]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = [*keep, "n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(ahead).cast(pa.binary()).to_pylist()]
            draws = batch.column(ahead + 1).to_pylist()
            blocks = np.cumsum([0, *map(len, texts)])[:-1] // block_bytes
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
            for start, end in zip(edges, edges[1:]):
                if start < end:
                    values = zip(*_examples(texts[start:end], draws[start:end], signs, plain, suffix_first))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(i).slice(start, end - start) for i in range(ahead)]
                        + [pa.array(column, kind) for column, kind in zip(values, kinds)], names)

    schema = T.StructType([*[docs.schema[name] for name in keep], *T.StructType.fromDDL(
        "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")])
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.select(*keep, "text", draw).mapInArrow(run, schema)


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text from which an example was made."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in marks))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
