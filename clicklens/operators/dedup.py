"""Removal of repeated deliveries.

Rows are shuffled by every key column before they are compared, as few of them
repeat.  Because the whole row is the key, even a click farm that owns a large
share of the rows spreads over all shuffle partitions.  Nulls compare equal, as
grouping keys do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, columns: list[str] | None = None,
                drop: list[str] | None = None) -> DataFrame:
    """Drop ``drop`` columns, then keep one row per distinct ``columns`` tuple.

    With ``columns`` unset every remaining column is part of the key.  Columns
    are dropped first, so rows that differed only in a dropped column merge.
    """
    if drop:
        df = df.drop(*drop)
    keys = columns or df.columns
    return by_key(df.select(*keys), keys).dropDuplicates(keys)


def by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Bring equal ``keys`` together before they are grouped, for keys that seldom repeat.

    Grouping then needs no first pass over the files, which would hold nearly
    every row of a file split in memory and merge hardly any.
    """
    return df.repartition(*keys)


def copy_groups(df: DataFrame, columns: list[str] | None = None,
                count_col: str = "n_copies") -> DataFrame:
    """One row per distinct tuple of ``columns`` with the number of its copies."""
    keys = columns or df.columns
    return by_key(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def copy_count_histogram(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """How many distinct rows were delivered exactly ``c`` times, for each ``c``.

    Output: ``copies``, ``distinct_rows`` and ``total_rows`` (c x distinct_rows).
    Two shuffles: one on the row, one on the small copy count.
    """
    groups = copy_groups(df, columns, "copies")
    return (groups.groupBy("copies")
            .agg(F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.col("copies").cast("bigint"),
                    F.col("distinct_rows").cast("bigint"),
                    (F.col("copies") * F.col("distinct_rows")).cast("bigint").alias("total_rows")))
