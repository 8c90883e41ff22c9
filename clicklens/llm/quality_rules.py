"""Quality rules: word and line counts, then compression bands.

Natural prose compresses by a factor that depends mainly on its length.
Repetitive text compresses far better, random characters hardly at all.  Each
document is compressed with zstandard as a whole and in fixed chunks, and the
ratios must lie inside the band for their length.  The bands given here suit
any prose; ``fit_limits`` narrows them to clean texts like those to be judged.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.texts import WORD, repeated_run_words, text_fields

SYMBOLS = "#*$%&|<>"

# Smallest length in bytes, the lowest and highest ratio of original to
# compressed size from that length on, and the lowest for text mostly beyond
# ASCII.  Short texts carry the frame's overhead.  The lowest ratios lie
# between base64 data and natural text of each length; below 150 bytes both
# compress alike, so there is none.  Chinese prose compresses less than base64,
# which is pure ASCII, and so has lower ones.
BANDS = ((0, 0.0, 2.2, 0.0), (150, 1.08, 2.2, 0.0), (200, 1.13, 2.5, 0.9), (300, 1.24, 2.5, 0.9), (500, 1.3, 2.7, 1.15),
         (700, 1.32, 2.7, 1.15), (1_000, 1.36, 3.0, 1.25), (2_000, 1.4, 3.0, 1.25), (4_000, 1.42, 3.5, 1.3),
         (16_000, 1.42, 4.0, 1.35), (64_000, 1.42, 4.5, 1.35))
_ASCII = bytes(range(128))


class Limits(NamedTuple):
    """Settings of the compression check."""

    bands: tuple[tuple[int, float, float, float], ...] = BANDS
    chunk_bytes: int = 8192
    bad_chunk_share: float = 0.25
    level: int = 3


def _outside(data: bytes, ratio: float, bands) -> bool:
    _, low, high, beyond_ascii = bands[bisect_right(bands, len(data), key=lambda band: band[0]) - 1]
    if ratio < low and 2 * len(data.translate(None, _ASCII)) > len(data):
        low = beyond_ascii
    return not low <= ratio <= high


def compression_verdict(text: str, limits: Limits, compressor) -> tuple[float, float, bool]:
    """Whole-document ratio, share of chunks outside their band, and whether
    the text passes.  An empty text has ratio 1 and passes.

    The last chunk joins the one before it when it is shorter than half a
    chunk, so that no ratio comes from a small remainder.
    """
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return 1.0, 0.0, True
    ratio = len(data) / len(compressor.compress(data))
    step = limits.chunk_bytes
    starts = list(range(0, max(1, len(data) - step // 2), step))
    bad = 0
    if len(starts) > 1:
        for start, end in zip(starts, [*starts[1:], len(data)]):
            chunk = data[start:end]
            bad += _outside(chunk, len(chunk) / len(compressor.compress(chunk)), limits.bands)
    share = bad / len(starts)
    return ratio, share, not _outside(data, ratio, limits.bands) and share <= limits.bad_chunk_share


def measure_compression(docs: DataFrame, keep: tuple[str, ...] = (), level: int = Limits().level) -> DataFrame:
    """The ``keep`` columns with ``bytes`` and ``ratio`` of each whole text; an empty text has ratio 1."""
    def make():
        compressor = zstandard.ZstdCompressor(level=level)

        def measure(text: str) -> tuple[int, float]:
            data = text.encode("utf-8", "surrogatepass")
            return len(data), len(data) / len(compressor.compress(data)) if data else 1.0
        return measure

    return text_fields(docs, "text", keep, {"bytes": "bigint", "ratio": "double"}, make)


def fit_limits(clean: DataFrame, limits: Limits = Limits(), spread: float = 3.5, least: int = 50) -> Limits:
    """Bands as narrow as the ratios of clean texts allow.

    ``clean`` has ``text``, or the ``bytes`` and ``ratio`` that
    ``measure_compression`` found.  Each band spans half a doubling of the length and
    reaches ``spread`` standard deviations to both sides of the mean ratio, and
    at least down to the lowest ratio of ``limits``: a text in several
    languages compresses less than most, and is still no encoded data.
    Lengths with fewer than ``least`` clean texts keep the band of ``limits``,
    and so does text mostly beyond ASCII.  One combining
    aggregate reads all clean texts; a row per band reaches the driver.
    """
    measured = clean if "ratio" in clean.columns else measure_compression(clean, level=limits.level)
    band = F.floor(2 * F.log2("bytes")).cast("int")
    found = (measured.where("bytes > 0")
             .groupBy(band.alias("band")).agg(F.count("*").alias("n"), F.avg("ratio").alias("mean"), F.stddev("ratio").alias("spread"))
             .where(F.col("n") >= least).collect())
    fitted = {row.band: (row["mean"] - spread * row["spread"], row["mean"] + spread * row["spread"]) for row in found}
    starts = {band: math.ceil(2 ** (band / 2)) for known in fitted for band in (known, known + 1)}
    edges = sorted({band[0] for band in limits.bands} | set(starts.values()))
    bands = []
    for edge in edges:
        _, low, high, beyond_ascii = limits.bands[bisect_right(limits.bands, edge, key=lambda band: band[0]) - 1]
        lowest, high = fitted.get(math.floor(2 * math.log2(edge)) if edge else None, (low, high))
        bands.append((edge, min(low, lowest), high, beyond_ascii))
    return limits._replace(bands=tuple(bands))


def duplicate_lines(text: str) -> int:
    """Lines with at least one word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def judge_quality(docs: DataFrame, limits: Limits = Limits(), keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Measure and judge every document.

    Returns the ``keep`` columns with ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under
    ten words, or over a fifth of the words in repeated five-word runs),
    ``kept``, ``ratio`` and ``bad_chunk_share``.  A null text counts as empty
    and fails.  Repeated rows are judged each; other columns are ignored.
    """
    def make():
        compressor = zstandard.ZstdCompressor(level=limits.level)

        def measure(text: str) -> tuple:
            words = WORD.findall(text)
            repeated = repeated_run_words(words)
            failed = len(words) < 10 or 100 * repeated > 20 * len(words)
            ratio, share, passed = compression_verdict(text, limits, compressor)
            return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), duplicate_lines(text),
                    repeated, failed, passed and not failed, ratio, share)
        return measure

    fields = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
              "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean",
              "ratio": "double", "bad_chunk_share": "double"}
    return text_fields(docs, "text", keep, fields, make)
