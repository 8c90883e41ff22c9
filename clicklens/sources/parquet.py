"""Parquet scans and sinks.

Scans stay lazy so that Catalyst can push filters into the Parquet reader and
prune unread columns.  Writes replace earlier output at the target path and
go through Spark's commit protocol, so a rerun after a stop replaces partial
output.  Vector columns keep their ML attribute metadata (their widths) in the
Parquet schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.columns import EXPECTED_SCHEMAS
from clicklens.operators.quality import require_table_schema
from clicklens.session import SPLIT_BYTES, table_path


def read_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Read one Parquet dataset (a file or a folder of part files)."""
    return spark.read.parquet(uri)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<folder>/<name>.parquet``.

    A raw table whose columns or types are not the expected ones raises
    ``SchemaMismatch``, before any of its rows is read.
    """
    df = spark.read.parquet(table_path(folder, name))
    if name in EXPECTED_SCHEMAS:
        require_table_schema(df, name)
    return df


def write_parquet(df: DataFrame, uri: str, *, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``uri``, replacing earlier output there."""
    writer = df.write.mode("overwrite").option("parquet.block.size", SPLIT_BYTES)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)
    return uri
