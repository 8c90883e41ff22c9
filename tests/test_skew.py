"""A key holding most rows is spread over many join tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicklens.operators.counts import attach_count, attach_counts

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16"}


@pytest.fixture
def shuffled_joins(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _largest_partition(df) -> int:
    return max(r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect())


def test_hot_key_is_spread_over_join_tasks(shuffled_joins):
    spark = shuffled_joins
    # made-up clicks: key 0 holds 8,000 of 10,000 rows
    rows = [(0, i) for i in range(8000)] + [(k, i) for k in range(1, 201) for i in range(10)]
    df = spark.createDataFrame(rows, "ip bigint, v int").repartition(8)
    salted = attach_count(df, ["ip"], "n", min_heavy_rows=1000, rows_per_salt=500)
    unsalted = attach_count(df, ["ip"], "n", min_heavy_rows=10**9)
    assert "SortMergeJoin" in salted._jdf.queryExecution().executedPlan().toString()
    assert _largest_partition(unsalted) >= 8000
    assert _largest_partition(salted) < 2000
    assert salted.where("ip = 0 AND n = 8000").count() == 8000


def test_many_equally_hot_keys_are_all_spread(shuffled_joins):
    # made-up clicks: 100 keys hold 200 rows each
    df = shuffled_joins.createDataFrame([(k, i) for k in range(100) for i in range(200)], "ip bigint, v int").repartition(8)
    salted = attach_count(df, ["ip"], "n", min_heavy_rows=100, rows_per_salt=20)
    spread = salted.withColumn("p", F.spark_partition_id()).groupBy("ip").agg(F.count_distinct("p").alias("tasks"))
    assert spread.agg(F.min("tasks")).first()[0] >= 3
    assert salted.where("n = 200").count() == 20_000


def test_thousands_of_hot_keys_leave_no_oversized_task(shuffled_joins):
    # made-up clicks: 2,000 keys hold 50 rows each, and another one holds 20,000
    rows = [(k, i) for k in range(1, 2001) for i in range(50)] + [(0, i) for i in range(20_000)]
    df = shuffled_joins.createDataFrame(rows, "ip bigint, v int").repartition(8)
    counted = attach_count(df, ["ip"], "n", min_heavy_rows=100, rows_per_salt=500)
    assert _largest_partition(counted) < 1.5 * len(rows) / 16
    several = attach_counts(df, [(["ip"], "n", False), (["ip", "v"], "m", True)], min_heavy_rows=100, rows_per_salt=500)
    assert several.where("n = if(ip = 0, 20000, 50) and m = 0").count() == len(rows)
