"""Readers and writers for the click tables, processed tables and score files."""

from clicklens.sources.parquet import read_parquet, read_table, write_parquet
from clicklens.sources.scorefiles import (read_headerless_csv, write_score_lines,
                                          write_submission_csv)

__all__ = ["read_parquet", "read_table", "write_parquet", "read_headerless_csv",
           "write_score_lines", "write_submission_csv"]
