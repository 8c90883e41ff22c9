"""Splits and samples that repeat exactly: hash buckets and seeded draws.

A hash bucket depends only on the row's own key columns, so a split or
sample is the same whatever the partitioning, and it is recomputed
identically when a task is retried after an executor loss.  The bucket of a
row is ``md5('<seed>:<key parts joined by ':'>')``, first 8 hex digits read
as an unsigned number, modulo 100.

``random_split`` and ``stored_sample`` draw at random by a seed, and repeat
exactly for the same rows or files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_bucket(keys: list[str | Column], seed: int, buckets: int = 100) -> Column:
    """Bucket in ``[0, buckets)`` from the MD5 of ``'<seed>:' || keys joined by ':'``."""
    parts = [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    text = F.concat_ws(":", F.lit(str(seed)), *parts)
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"),
                  F.lit(buckets)).cast("int")


def hash_split(df: DataFrame, keys: list[str | Column], seed: int,
               fit_percent: int = 66, split_col: str = "split") -> DataFrame:
    """Tag rows ``'fit'`` (bucket below ``fit_percent``) or ``'validation'``."""
    b = hash_bucket(keys, seed)
    return df.withColumn(split_col, F.when(b < fit_percent, F.lit("fit"))
                         .otherwise(F.lit("validation")))


def hash_sample(df: DataFrame, keys: list[str | Column], seed: int,
                percent: int = 10) -> DataFrame:
    """Rows whose hash bucket is below ``percent``."""
    return df.where(hash_bucket(keys, seed) < percent)


def _draw(seed: int, *identity: Column) -> Column:
    """Uniform number in [0, 1) that depends only on the seed and a row's identity."""
    return F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 40)) / float(1 << 40)


def random_split(df: DataFrame, weights: tuple[float, float], seed: int,
                 split_col: str = "split", names: tuple[str, str] = ("fit", "validation"),
                 keys: list[str] | None = None) -> DataFrame:
    """Tag each row with one of two sides, at random by ``weights``, in one pass.

    The draw is a seeded hash of the ``keys``, or of the whole row, so a
    repeated task draws the same side, and rows with equal keys never lie on
    both sides.
    """
    side = _draw(seed, *[F.col(c) for c in keys or df.columns]) < weights[0] / sum(weights)
    return df.withColumn(split_col, F.when(side, names[0]).otherwise(names[1]))


def stored_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Rows of a Parquet table, each kept independently with probability ``fraction``.

    ``df`` reads the table directly.  The draw depends on the seed and the
    row's place in its file, so copies of a row are drawn apart, and the
    sample is the same however the files are split into tasks and wherever
    the table lies.  Partition folders count, as their files may share names.
    """
    file = F.regexp_extract("_metadata.file_path", r"((?:[^/]+=[^/]*/)*[^/]*)$", 1)
    place = [file, F.col("_metadata.row_index")]
    return df.where(_draw(seed, *place) < fraction)
