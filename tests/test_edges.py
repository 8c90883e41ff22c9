"""Empty tables, single-value categories, quarantine and rerun behaviour."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clicklens.plans import checks, encode, upsert
from conftest import TEST_DDL, TRAIN_DDL


@pytest.fixture
def empty_folder(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], TRAIN_DDL).write.parquet(os.path.join(folder, "train_clicks.parquet"))
    spark.createDataFrame([], TEST_DDL).write.parquet(os.path.join(folder, "test_clicks.parquet"))
    return folder


def test_empty_tables_profile_to_zeros_and_nulls(spark, empty_folder):
    nulls = checks.train_null_profile(spark, empty_folder).collect()
    assert len(nulls) == 1 and all(v == 0 for v in nulls[0])
    ranges = checks.click_time_ranges(spark, empty_folder).collect()
    assert {r.table_name for r in ranges} == {"train_clicks", "test_clicks"}
    assert all(r.first_click is None and r.origin_date is None for r in ranges)
    shapes = {r.table_name: (r.n_rows, r.n_columns) for r in
              checks.raw_table_shapes(spark, empty_folder).collect()}
    assert shapes == {"train_clicks": (0, 8), "test_clicks": (0, 7)}
    balance = checks.train_class_balance(spark, empty_folder).first()
    assert (balance.n_rows, balance.n_positive, balance.positive_weight) == (0, 0, None)


def test_single_value_category_fails_naming_the_column(spark, golden_folder, tmp_path):
    folder = str(tmp_path)
    for name in ("train_clicks", "test_clicks"):
        df = spark.read.parquet(os.path.join(golden_folder, f"{name}.parquet"))
        df.withColumn("os", F.lit(7)).write.parquet(os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(Exception, match="'os'"):
        encode.one_hot_widths(spark, folder).collect()


def test_quarantine_and_clean_rows_give_the_input_back(spark, small_folder, tmp_path):
    out = str(tmp_path / "validated")
    tagged = checks.validate_train_clicks(spark, small_folder, out)
    clean = spark.read.parquet(os.path.join(out, "status=clean"))
    quarantine = spark.read.parquet(os.path.join(out, "status=quarantine"))
    raw = spark.read.parquet(os.path.join(small_folder, "train_clicks.parquet"))
    assert clean.where(F.col("reason").isNotNull()).count() == 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    both = clean.unionByName(quarantine).drop("reason")
    assert both.count() == raw.count() == tagged.count()
    assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0


def test_upsert_rerun_changes_nothing(spark, small_folder, tmp_path):
    table = str(tmp_path / "ip_table")
    first = upsert.upsert_ip_count_table(spark, small_folder, table).collect()
    again = upsert.upsert_ip_count_table(spark, small_folder, table).collect()
    assert sorted(first) == sorted(again)
    stored = spark.read.parquet(os.path.join(table, "clicks"))
    assert stored.count() == stored.distinct().count() == sum(row.n_clicks for row in again)
