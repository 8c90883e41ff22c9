"""Bounded-memory estimates: distinct counts, quantiles, heavy hitters.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  register array per group, merged across tasks, whatever the group size.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary):
  memory grows with ``accuracy``, not with the row count, and the rank error
  is at most ``1 / accuracy`` of the rows.
* Heavy hitters are found exactly with a combining aggregate: each task
  pre-aggregates its rows per key before the shuffle, so a key holding a
  third of all rows costs one partial row per task; the share threshold is
  a scalar subquery over the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ estimates (2^14 registers).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group_cols: list, target: str,
                       rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and estimated distinct ``target`` values per group."""
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_clicks"),
        F.approx_count_distinct(target, rsd).cast("bigint").alias("approx_ips"))


def approx_quantiles(df: DataFrame, value: str, probabilities: list[float],
                     names: list[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: ``n`` (exact) and one approximate quantile per probability."""
    q = F.percentile_approx(value, probabilities, accuracy)
    return (df.agg(F.count(value).cast("bigint").alias("n"), q.alias("__q"))
            .select("n", *[F.col("__q").getItem(i).cast("bigint").alias(nm)
                           for i, nm in enumerate(names)]))


def heavy_hitters(df: DataFrame, key: str, min_share: float,
                  count_col: str = "est_clicks") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    return counts.where(F.col(count_col) >= total * F.lit(min_share))
