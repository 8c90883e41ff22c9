"""Development samples of the click tables, written as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.columns import SPLIT_SEED, TEST_COLUMNS, TRAIN_COLUMNS
from clicklens.operators.sampling import hash_sample, stored_sample
from clicklens.session import run_folder
from clicklens.sources.parquet import read_table, write_parquet


def write_dev_sample(spark: SparkSession, folder: str, out_folder: str | None = None,
                     fraction: float = 0.10) -> DataFrame:
    """Save a seeded random tenth of the raw labelled clicks; return it read back."""
    sample = stored_sample(read_table(spark, folder, "train_clicks"), fraction, SPLIT_SEED).select(*TRAIN_COLUMNS)
    out = out_folder or run_folder(spark, "write_dev_sample")
    path = write_parquet(sample, f"{out}/train_sample.parquet")
    return spark.read.parquet(path)


def hash_dev_sample(spark: SparkSession, folder: str, out_folder: str | None = None,
                    percent: int = 10) -> DataFrame:
    """Save the unlabelled clicks whose click-id hash bucket is below ``percent``."""
    raw = read_table(spark, folder, "test_clicks").select(*TEST_COLUMNS)
    out = out_folder or run_folder(spark, "hash_dev_sample")
    path = write_parquet(hash_sample(raw, ["click_id"], SPLIT_SEED, percent),
                         f"{out}/test_sample.parquet")
    return spark.read.parquet(path)


HASH_DEV_SAMPLE_SQL = """
SELECT * FROM test_clicks
WHERE ('0x' || substr(md5('1234:' || CAST(click_id AS VARCHAR)), 1, 8))::UBIGINT % 100 < 10
"""
