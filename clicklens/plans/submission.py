"""Score files: parse raw ``id,score`` lines, reject bad ones, write the submission.

Parsing is built-in string expressions.  When an id has several valid lines
the one with the smallest ``line_no`` wins; this is a ``min_by`` aggregate
per id, combined inside each task before the shuffle, so even an id repeated
across a third of the file costs one partial row per task.  Lines are
trimmed with ``btrim`` rather than a regular expression: the optimizer
copies the parsing expressions into pushed-down filters, so they must be
cheap to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.parsing import parse_lines
from clicklens.operators.profiling import score_summary
from clicklens.session import checkpointed, run_folder
from clicklens.sources.parquet import read_table, write_parquet
from clicklens.sources.scorefiles import write_submission_csv


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``line_no, line, reason, click_id, score`` for every raw line.

    ``reason`` is the first failed rule, or null for a line that parses;
    ``click_id`` and ``score`` are set only for lines that parse.
    """
    return parse_lines(lines.select("line_no", "line"))


def accepted_from_parsed(parsed: DataFrame) -> DataFrame:
    """One row per id from parsed lines: the score of its first valid line."""
    valid = parsed.where(F.col("reason").isNull())
    return valid.groupBy("click_id").agg(F.min_by("score", "line_no").alias("is_attributed"))


def rejected_from_parsed(parsed: DataFrame) -> DataFrame:
    """Rejected or superseded lines from parsed lines, with their first 40 characters.

    A valid line whose id already has a valid line with a smaller
    ``line_no`` is ``repeated_id``: valid lines are anti-joined with the
    first line of each id on ``(click_id, line_no)``, a key unique per line,
    so an id repeated across many lines does not concentrate in one task.
    """
    valid = parsed.where(F.col("reason").isNull())
    firsts = valid.groupBy("click_id").agg(F.min("line_no").alias("line_no"))
    repeated = (valid.join(firsts, ["click_id", "line_no"], "left_anti")
                .withColumn("reason", F.lit("repeated_id")))
    bad = parsed.where(F.col("reason").isNotNull())
    return bad.unionByName(repeated).select("line_no", "reason", "head")


def _with_head(parsed: DataFrame) -> DataFrame:
    return parsed.select("line_no", "reason", "click_id", "score",
                         F.substring("line", 1, 40).alias("head"))


def accepted_scores(lines: DataFrame) -> DataFrame:
    """One row per id: the score of its first valid line (``click_id, is_attributed``)."""
    return accepted_from_parsed(parsed_lines(lines))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line rejected or superseded, with ``reason`` and its first 40 characters."""
    return rejected_from_parsed(_with_head(parsed_lines(lines)))


def submission_from_score_lines(spark: SparkSession, folder: str,
                                out_folder: str | None = None) -> DataFrame:
    """Parse the raw score file; quarantine rejects; write the headered submission.

    Lines are parsed once into a checkpointed table in the shared checkpoint
    folder; the quarantine table, the submission file and the returned rows
    all read from it.
    """
    lines = read_table(spark, folder, "score_lines")
    out = out_folder or run_folder(spark, "submission_from_score_lines")
    parsed = checkpointed(_with_head(parsed_lines(lines)), "parsed_score_lines")
    write_parquet(rejected_from_parsed(parsed), f"{out}/rejected_lines.parquet")
    accepted = accepted_from_parsed(parsed)
    write_submission_csv(accepted, f"{out}/submission.csv")
    return accepted


_VALID = r"""
WITH t AS (SELECT line_no, line, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS x FROM score_lines),
f AS (SELECT *, string_split(x, ',') AS parts FROM t),
v AS (SELECT *, CASE
        WHEN length(x) = 0 THEN 'empty'
        WHEN len(parts) <> 2 THEN 'field_count'
        WHEN NOT regexp_full_match(parts[1], '[0-9]+') OR TRY_CAST(parts[1] AS BIGINT) IS NULL THEN 'bad_id'
        WHEN NOT regexp_full_match(parts[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             OR NOT isfinite(TRY_CAST(parts[2] AS DOUBLE)) THEN 'bad_score'
        WHEN TRY_CAST(parts[2] AS DOUBLE) < 0 OR TRY_CAST(parts[2] AS DOUBLE) > 1 THEN 'out_of_range'
      END AS reason FROM f),
ok AS (SELECT line_no, line, CAST(parts[1] AS BIGINT) AS click_id, CAST(parts[2] AS DOUBLE) AS score FROM v WHERE reason IS NULL)
"""

SUBMISSION_FROM_SCORE_LINES_SQL = _VALID + """
SELECT click_id, arg_min(score, line_no) AS is_attributed FROM ok GROUP BY click_id
"""

SCORE_LINE_REJECTS_SQL = _VALID + """
SELECT line_no, reason, substr(line, 1, 40) AS head FROM v WHERE reason IS NOT NULL
UNION ALL
SELECT line_no, 'repeated_id', substr(line, 1, 40) FROM
  (SELECT *, min(line_no) OVER (PARTITION BY click_id) AS m FROM ok) WHERE line_no > m
"""


def score_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every score-file line the submission job rejects or supersedes, with why."""
    return rejected_lines(read_table(spark, folder, "score_lines"))


def score_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ids scored and the minimum, maximum and mean of their accepted scores."""
    acc = accepted_scores(read_table(spark, folder, "score_lines"))
    return score_summary(acc, "is_attributed", "click_id")


SCORE_LINE_SUMMARY_SQL = _VALID + """,
a AS (SELECT click_id, arg_min(score, line_no) AS s FROM ok GROUP BY click_id)
SELECT count(*)::BIGINT AS n_scored, min(s) AS min_score, max(s) AS max_score, avg(s) AS mean_score FROM a
"""


def conflicting_repeat_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with several valid lines whose scores differ."""
    valid = parsed_lines(read_table(spark, folder, "score_lines")).where(F.col("reason").isNull())
    return (valid.groupBy("click_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                 F.min("score").alias("min_score"), F.max("score").alias("max_score"),
                 F.min_by("score", "line_no").alias("first_score"))
            .where((F.col("n_lines") >= 2) & (F.col("min_score") != F.col("max_score"))))


CONFLICTING_REPEAT_SCORES_SQL = _VALID + """
SELECT click_id, count(*)::BIGINT AS n_lines, min(score) AS min_score, max(score) AS max_score,
       arg_min(score, line_no) AS first_score
FROM ok GROUP BY click_id HAVING count(*) >= 2 AND min(score) <> max(score)
"""


def test_ids_without_score(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled clicks with no accepted score (holes in the submission)."""
    test = read_table(spark, folder, "test_clicks")
    acc = accepted_scores(read_table(spark, folder, "score_lines"))
    return test.join(acc, "click_id", "left_anti").select("click_id", "ip", "click_time")


TEST_IDS_WITHOUT_SCORE_SQL = _VALID + """
SELECT click_id, ip, click_time FROM test_clicks t
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.click_id = t.click_id)
"""


def scores_for_unknown_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted scores whose id is not an unlabelled click."""
    test = read_table(spark, folder, "test_clicks").select("click_id")
    acc = accepted_scores(read_table(spark, folder, "score_lines"))
    return acc.join(test, "click_id", "left_anti")


SCORES_FOR_UNKNOWN_IDS_SQL = _VALID + """
SELECT click_id, arg_min(score, line_no) AS is_attributed FROM ok
WHERE click_id NOT IN (SELECT click_id FROM test_clicks) GROUP BY click_id
"""
