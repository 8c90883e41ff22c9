"""Hash buckets, splits and samples."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from clicklens.operators.sampling import (hash_bucket, hash_sample, hash_split,
                                          random_split, stored_sample)


def python_bucket(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 100


def test_bucket_matches_md5_rule(spark):
    df = spark.createDataFrame([(i * 7919, i) for i in range(200)], "a bigint, b int")
    got = df.select("a", "b", hash_bucket(["a", "b"], 1234).alias("k")).collect()
    for r in got:
        assert r.k == python_bucket(f"1234:{r.a}:{r.b}")


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r.k: r.split for r in hash_split(df.repartition(3), ["k"], 1234).collect()}
    b = {r.k: r.split for r in hash_split(df.repartition(7), ["k"], 1234).collect()}
    assert a == b
    share = sum(v == "fit" for v in a.values()) / len(a)
    assert 0.6 < share < 0.72


def test_hash_sample_keeps_rows_unchanged(spark):
    df = spark.range(1000).withColumnRenamed("id", "click_id")
    kept = {r.click_id for r in hash_sample(df, ["click_id"], 1234, 10).collect()}
    assert kept == {i for i in range(1000) if python_bucket(f"1234:{i}") < 10}


def test_random_split_is_complete_and_disjoint(spark):
    df = spark.range(5000)
    s = random_split(df, (0.66, 0.34), 1234)
    assert s.count() == 5000
    assert s.select("id").distinct().count() == 5000
    n_val = s.where(F.col("split") == "validation").count()
    assert abs(n_val - 0.34 * 5000) < 4 * (0.2244 * 5000) ** 0.5 + 1


def test_stored_sample_does_not_depend_on_file_splits(spark, tmp_path):
    # Repeated rows are drawn apart, so some values keep part of their copies.
    rows = spark.range(4000).select((F.col("id") % 400).alias("v"))
    rows.coalesce(1).write.option("parquet.block.size", 1024).parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first = sorted(r.v for r in stored_sample(table, 0.1, 1234).collect())
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
        second = sorted(r.v for r in stored_sample(spark.read.parquet(f"{tmp_path}/t"), 0.1, 1234).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert first == second and 300 < len(first) < 500
    assert any(0 < first.count(v) < 10 for v in range(400))
