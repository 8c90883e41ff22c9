"""Table profiles returned as DataFrames: shape, nulls, time range, balance.

Each profile is one aggregate over the table, so it costs one pass with a
partial aggregate per task and a single-row final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.time import utc_date


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name``, ``n_rows`` (all rows) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"),
        F.col("n_rows").cast("bigint"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"))


def null_profile(df: DataFrame) -> DataFrame:
    """One row with, per column, the number of rows where it is null.

    ``count_if`` gives 0 on an empty table, where a ``sum`` would give null.
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c)
                    for c in df.columns])


def time_range(df: DataFrame, ts: str, name: str) -> DataFrame:
    """One row: earliest and latest ``ts`` and the UTC date of the earliest."""
    return (df.agg(F.min(ts).alias("first_click"), F.max(ts).alias("last_click"))
            .select(F.lit(name).alias("table_name"), "first_click", "last_click",
                    utc_date("first_click").alias("origin_date")))


def class_balance(df: DataFrame, label: str = "is_attributed") -> DataFrame:
    """One row: rows, positives (label 1), negatives and (N - P) / P.

    The weight is null when there is no positive; any label other than 1
    counts as negative.
    """
    positive = F.col(label) == 1
    return (df.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(positive).alias("n_positive"))
            .select(F.col("n_rows").cast("bigint"),
                    F.col("n_positive").cast("bigint"),
                    (F.col("n_rows") - F.col("n_positive")).cast("bigint").alias("n_negative"),
                    F.try_divide(F.col("n_rows") - F.col("n_positive"),
                                 F.col("n_positive")).cast("double").alias("positive_weight")))


def score_summary(df: DataFrame, score: str, id_col: str | None = None) -> DataFrame:
    """One row: scored rows (distinct ids when ``id_col`` is given), min, max, mean."""
    n = F.count_distinct(id_col) if id_col else F.count(score)
    return df.agg(n.cast("bigint").alias("n_scored"),
                  F.min(score).cast("double").alias("min_score"),
                  F.max(score).cast("double").alias("max_score"),
                  F.avg(score).cast("double").alias("mean_score"))


def preview(df: DataFrame, n: int, order_by: list[str | Column]) -> DataFrame:
    """The first ``n`` rows in a repeatable order (nulls first).

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``n`` best rows and one task merges them, so no full sort is needed.
    """
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*cols).limit(n)
