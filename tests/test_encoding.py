"""Shared vocabularies, one-hot layout and assembled vectors."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clicklens.columns import CATEGORY_COLUMNS
from clicklens.operators.encoding import (assemble, build_vocabularies,
                                          fit_encoder)
from clicklens.plans.encode import (INDEX_COLUMNS, VECTOR_COLUMNS,
                                    build_processed_tables, feature_entries)
from clicklens.plans.modeling import model_frame
from conftest import GOLDEN_TEST, GOLDEN_TRAIN, TEST_DDL, TRAIN_DDL, ts


def test_golden_vocabulary_order(spark, golden_folder, tmp_path):
    tables = build_processed_tables(spark, golden_folder, str(tmp_path))
    labels = {c: [str(r.value) for r in tables.encoder.vocabulary.where(F.col("column_name") == c)
                  .orderBy("vocab_index").collect()] for c in CATEGORY_COLUMNS}
    # apps 10 and 9 tie at four rows; '10' sorts before '9' as text
    assert labels["app"] == ["10", "9", "2"]
    assert labels["device"] == ["1", "2"]
    assert labels["os"] == ["13", "19"]
    assert labels["channel"] == ["100", "200", "300", "400"]
    assert [tables.encoder.vector_width(c) for c in CATEGORY_COLUMNS] == [2, 1, 1, 3]


def test_golden_feature_vectors(spark, golden_folder, tmp_path):
    tables = build_processed_tables(spark, golden_folder, str(tmp_path))
    test = spark.read.parquet(tables.test_path)
    vectors = {r.click_id: r.v for r in model_frame(test, label=None, keep=["click_id"])
               .select("click_id", vector_to_array("features").alias("v")).collect()}
    assert vectors[2] == [4, 1, 0, 0, 5, 6, 0, 1, 1, 0, 1, 0, 0, 0, 0]
    train = spark.read.parquet(tables.train_path)
    row_a = [r.v for r in model_frame(train).select(vector_to_array("features").alias("v"), "label")
             .collect() if r.v[:2] == [1, 0] and r.label == 0 and r.v[2] == 59][0]
    assert [round(x, 6) for x in row_a] == [1, 0, 59, 59, 23, 1, 0.693147, 3, 0, 1, 1, 1, 1, 0, 0]


def test_feature_entries_match_assembled_vectors(spark, small_folder, tmp_path):
    tables = build_processed_tables(spark, small_folder, str(tmp_path))
    entries = {(r.click_id, r.position): r.value for r in
               feature_entries(tables.test_indexed, tables.encoder, "click_id").collect()}
    test = spark.read.parquet(tables.test_path)
    assembled = model_frame(test, label=None, keep=["click_id"]).select(
        "click_id", vector_to_array("features").alias("v"))
    expected = {}
    for r in assembled.collect():
        for i, x in enumerate(r.v):
            if x != 0.0:
                expected[(r.click_id, i)] = x
    assert entries == expected


def test_vector_widths_survive_parquet(spark, golden_folder, tmp_path):
    tables = build_processed_tables(spark, golden_folder, str(tmp_path))
    schema = spark.read.parquet(tables.train_path).schema
    sizes = [schema[c].metadata["ml_attr"]["num_attrs"] for c in VECTOR_COLUMNS]
    assert sizes == [2, 1, 1, 3]


def test_single_value_column_fails_naming_it(spark):
    df = spark.createDataFrame([(1, 7), (2, 7)], "app int, os int")
    enc = fit_encoder(build_vocabularies([df], ["app", "os"]), ["app", "os"])
    with pytest.raises(ValueError, match="'os'"):
        enc.one_hot(enc.index(df))


def test_unseen_and_null_values_with_training_vocabulary(spark):
    train = spark.createDataFrame([(1,), (1,), (2,), (3,)], "app int")
    test = spark.createDataFrame([(1,), (3,), (9,), (None,)], "app int")
    enc = fit_encoder(build_vocabularies([train], ["app"]), ["app"], keep_unseen=True)
    out = enc.one_hot(enc.index(test)).select("app", "app_index",
                                              vector_to_array("app_vector").alias("v")).collect()
    got = {r.app: (r.app_index, r.v) for r in out}
    assert got[1] == (0, [1.0, 0.0, 0.0])
    assert got[3] == (2, [0.0, 0.0, 1.0])     # the last known value keeps its slot
    assert got[9] == (None, [0.0, 0.0, 0.0])  # unseen
    assert got[None] == (None, [0.0, 0.0, 0.0])


def test_null_category_gets_null_index_and_zero_vector(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "app int")
    enc = fit_encoder(build_vocabularies([df], ["app"]), ["app"])
    out = {r.app: (r.app_index, r.v) for r in enc.one_hot(enc.index(df)).select(
        "app", "app_index", vector_to_array("app_vector").alias("v")).collect()}
    assert out[1] == (0, [1.0]) and out[2] == (1, [0.0]) and out[None] == (None, [0.0])


def test_assembler_rejects_null_numbers(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    with pytest.raises(Exception):
        assemble(df, ["a", "b"], []).collect()
    assert assemble(df, ["a", "b"], [], fill_null=["b"]).count() == 1


def test_index_columns_present(spark, golden_folder, tmp_path):
    tables = build_processed_tables(spark, golden_folder, str(tmp_path))
    assert set(INDEX_COLUMNS) <= set(tables.test_indexed.columns)
    assert tables.train_indexed.where(F.col("app_index").isNull()).count() == 0


def test_one_broken_clock_leaves_the_model_days_alone(spark, tmp_path):
    # The made-up clicks of the fixture, and one stamped 1970.
    spark.createDataFrame([*GOLDEN_TRAIN, (9, 9, 1, 13, 100, ts("1970-01-01 00:00:00"), None, 0)], TRAIN_DDL).write.parquet(
        str(tmp_path / "train_clicks.parquet"))
    spark.createDataFrame(GOLDEN_TEST, TEST_DDL).write.parquet(str(tmp_path / "test_clicks.parquet"))
    build_processed_tables(spark, str(tmp_path), str(tmp_path / "out"))
    for name, days in (("train", {(1, 0), (1, 1), (2, 1), (2, 2), (3, 2), (9, -18322)}), ("test", {(1, 0), (4, 1)})):
        processed = spark.read.parquet(str(tmp_path / "out" / f"processed_{name}.parquet"))
        values = [r.v for r in model_frame(processed, label=None).select(vector_to_array("features").alias("v")).collect()]
        assert {(v[0], v[1]) for v in values} == days
