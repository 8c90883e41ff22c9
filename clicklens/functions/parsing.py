"""Validation and parsing of raw ``<click_id>,<probability>`` score lines.

All checks are built-in string and cast expressions, so parsing runs inside
generated code on the executors.  The rules:

* blanks (spaces, tabs) and carriage returns or newlines are trimmed at both
  ends; other characters, such as a no-break space, are kept and make the
  line invalid;
* exactly two comma-separated fields;
* the id is decimal digits only and fits a signed 64-bit integer (so ids
  written as floats, ``123.0``, are rejected);
* the score is a finite decimal or exponent number (``0.25``, ``1e-05``;
  not ``nan`` or ``inf``) between 0 and 1 inclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters trimmed from both ends of a line: space, tab, CR, LF.
TRIM_CHARACTERS = " \t\r\n"
ID_PATTERN = r"^[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole good line: an id, one comma, a number.  Patterns end in \z (end of
# input): Java's $ would also match before a final line terminator.
LINE_PATTERN = r"^[0-9]+,[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Reasons a line is rejected, in the order they are tested.
REASONS = ("empty", "field_count", "bad_id", "bad_score", "out_of_range")


def trimmed(line: str | Column) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.btrim(c, F.lit(TRIM_CHARACTERS))


def parse_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason``, ``click_id`` and ``score`` parsed from the ``line`` column.

    ``reason`` is the first rule the line breaks, or null when it parses;
    ``click_id`` (64-bit) and ``score`` are set only for lines that parse.

    A line parses exactly when the trimmed text matches ``LINE_PATTERN``
    (digits, one comma, a decimal or exponent number), the id fits 64 bits
    and the score lies in [0, 1].  That test is one guard expression; the
    rule-by-rule classification sits behind it and runs only for lines that
    fail.  The optimizer copies these expressions into the filters it pushes
    towards the scan, so keeping the common path to one regular expression
    and two casts keeps those filters cheap as well.
    """
    text = trimmed(line)
    id_text = F.substring_index(text, ",", 1)
    score_text = F.substring_index(text, ",", -1)
    id_value = id_text.try_cast("bigint")
    score_value = score_text.try_cast("double")
    valid = text.rlike(LINE_PATTERN) & id_value.isNotNull() & score_value.between(0.0, 1.0)
    fields = F.split(text, ",", -1)
    first = F.get(fields, 0)
    second = F.get(fields, 1)
    bad_id = ~F.coalesce(first.rlike(ID_PATTERN) & first.try_cast("bigint").isNotNull(),
                         F.lit(False))
    number = F.when(second.rlike(NUMBER_PATTERN), second.try_cast("double"))
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    rules = (F.when(F.length(text) == 0, F.lit("empty"))
             .when(F.size(fields) != 2, F.lit("field_count"))
             .when(bad_id, F.lit("bad_id"))
             .when(~finite, F.lit("bad_score"))
             .otherwise(F.lit("out_of_range")))
    return df.withColumns({
        "reason": F.when(~valid, rules),
        "click_id": F.when(valid, id_value),
        "score": F.when(valid, score_value),
    })
