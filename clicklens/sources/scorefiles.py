"""Score files: headerless ``id,score`` lines and the headered submission.

Scores are written from the executors, one part file per partition; nothing
is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.formatting import score_line


def write_score_lines(df: DataFrame, uri: str, *, id_col: str = "click_id",
                      score_col: str = "is_attributed") -> str:
    """Write ``<id>,<score with 10 decimals>`` lines with no header."""
    lines = df.select(score_line(id_col, score_col).alias("value"))
    lines.write.mode("overwrite").text(uri)
    return uri


def write_submission_csv(df: DataFrame, uri: str, *, id_col: str = "click_id",
                         score_col: str = "is_attributed") -> str:
    """Write the submission table: header ``click_id,is_attributed``, no index column.

    Scores are written as fixed 10-decimal text.  Each part file carries the
    header, so every part is a valid CSV on its own.
    """
    out = df.select(F.col(id_col).cast("bigint").alias("click_id"),
                    F.format_string("%.10f", F.col(score_col).cast("double"))
                    .alias("is_attributed"))
    out.write.mode("overwrite").option("header", True).csv(uri)
    return uri


def read_headerless_csv(spark: SparkSession, uri: str, columns: list[str],
                        types: list[str]) -> DataFrame:
    """Read a headerless CSV and name its columns by position."""
    ddl = ", ".join(f"`{c}` {t}" for c, t in zip(columns, types))
    return spark.read.schema(ddl).option("header", False).csv(uri)
