"""Text rendering of scores for headerless score files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score_text(score: str | Column, decimals: int = 10) -> Column:
    """Fixed-notation text with exactly ``decimals`` decimals (no exponent)."""
    c = F.col(score) if isinstance(score, str) else score
    return F.format_string(f"%.{decimals}f", c.cast("double"))


def score_line(id_col: str | Column, score: str | Column, decimals: int = 10) -> Column:
    """``<id in decimal digits>,<score with fixed decimals>``.

    The id is formatted from its 64-bit integer value, so ids above 2^53 keep
    every digit.
    """
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(i.cast("bigint").cast("string"), F.lit(","), score_text(score, decimals))
