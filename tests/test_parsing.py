"""Score-line validation, first-line-wins parsing and score formatting."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklens.functions.formatting import score_line
from clicklens.plans.submission import accepted_scores, rejected_lines

# Made-up score-file lines covering every rejection rule.
LINES = [
    (0, "click_id,is_attributed"),        # header
    (1, "9007199254740993,0.1234567890"),  # id above 2^53 must stay exact
    (2, ""),                               # empty
    (3, "  12,0.5 \r"),                   # blanks and CR are trimmed
    (4, "13,1e-05"),                       # exponent form
    (5, "14,nan"),                         # not finite
    (6, "15,1.5"),                         # above 1
    (7, "16.0,0.2"),                       # id written as a float
    (8, "17,0.1,0.1"),                     # third field
    (9, "12,0.7"),                         # repeated id, later line
    (10, "\u00a018,0.3"),                  # a no-break space is not a blank
    (11, "99999999999999999999,0.4"),      # beyond 64-bit
    (12, "19,-0.1"),                       # below 0
    (13, "20,inf"),                        # not finite
    (14, "21,1"),                          # exactly 1
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_no bigint, line string")


def test_accepted_scores(spark):
    got = {r.click_id: r.is_attributed for r in accepted_scores(_lines(spark)).collect()}
    assert got == {9007199254740993: 0.123456789, 12: 0.5, 13: 1e-05, 21: 1.0}


def test_rejected_lines_with_reasons(spark):
    got = {r.line_no: r.reason for r in rejected_lines(_lines(spark)).collect()}
    assert got == {0: "bad_id", 2: "empty", 5: "bad_score", 6: "out_of_range", 7: "bad_id",
                   8: "field_count", 9: "repeated_id", 10: "bad_id", 11: "bad_id",
                   12: "out_of_range", 13: "bad_score"}


def test_score_line_format(spark):
    df = spark.createDataFrame([(9007199254740993, 0.1234), (5, 1.0), (6, 0.00048828125)],
                               "id bigint, s double")
    lines = [r.l for r in df.select(score_line("id", "s").alias("l")).orderBy("id").collect()]
    assert lines[0] == "5,1.0000000000"
    assert lines[1].startswith("6,0.000488281")
    assert lines[2] == "9007199254740993,0.1234000000"
    parsed = accepted_scores(df.select(F.monotonically_increasing_id().alias("line_no"),
                                       score_line("id", "s").alias("line")))
    assert {r.click_id for r in parsed.collect()} == {5, 6, 9007199254740993}
