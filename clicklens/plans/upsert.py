"""A per-IP activity table kept current as clicks arrive.

Under the table's folder lie two Parquet tables, both partitioned by UTC date:

* ``clicks`` holds every distinct click once.  A run adds those it lacks;
* ``daily`` holds the activity of each IP on each date.  A run computes the
  dates of its clicks anew and replaces them.

The current table sums up ``daily``.  So dates may come in any order, late
clicks count on a date that is already there, and a run that is repeated or
was stopped half-way ends with the same rows as one run over everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import utc_date
from clicklens.operators.dedup import deduplicate
from clicklens.plans.featurize import deduplicated_train
from clicklens.session import checkpointed, run_folder


def daily_ip_activity(clicks: DataFrame) -> DataFrame:
    """Activity per IP and ``click_date``."""
    return clicks.groupBy("click_date", "ip").agg(
        F.count(F.lit(1)).alias("n_clicks"),
        F.count_if(F.col("is_attributed") == 1).alias("n_downloads"),
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"))


def current_ip_activity(daily: DataFrame) -> DataFrame:
    """One row per IP over all dates."""
    return daily.groupBy("ip").agg(
        F.sum("n_clicks").alias("n_clicks"), F.sum("n_downloads").alias("n_downloads"),
        F.min("first_click").alias("first_click"), F.max("last_click").alias("last_click"),
        F.max("click_date").alias("last_batch_date"))


def upsert_days(spark: SparkSession, clicks: DataFrame, table: str) -> DataFrame:
    """Merge ``clicks`` into the table at ``table`` and return it."""
    columns = clicks.columns
    clicks = checkpointed(clicks.withColumn("click_date", utc_date("click_time")), "arrived_clicks")
    dates = [row[0] for row in clicks.select("click_date").distinct().collect()]

    def stored() -> DataFrame:
        return spark.read.schema(clicks.schema).parquet(f"{table}/clicks").where(F.col("click_date").isin(dates))

    def add(rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy("click_date").parquet(f"{table}/clicks")

    add(clicks.limit(0))  # makes the folder on the first run
    known = stored().select(*[F.col(name).alias(f"known_{name}") for name in columns])
    add(clicks.join(known, [F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in columns], "left_anti"))
    daily = daily_ip_activity(deduplicate(stored()))
    (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("click_date").parquet(f"{table}/daily"))
    return current_ip_activity(spark.read.schema(daily.schema).parquet(f"{table}/daily"))


def upsert_ip_count_table(spark: SparkSession, folder: str,
                          out_folder: str | None = None) -> DataFrame:
    """Per-IP activity table built by daily merges of deduplicated clicks."""
    table = out_folder or run_folder(spark, "upsert_ip_count_table")
    return upsert_days(spark, deduplicated_train(spark, folder), table)


UPSERT_IP_COUNT_TABLE_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks)
SELECT ip, count(*)::BIGINT AS n_clicks, (count(*) FILTER (WHERE is_attributed = 1))::BIGINT AS n_downloads,
       min(click_time) AS first_click, max(click_time) AS last_click,
       max(DATE '1970-01-01' + CAST(floor(epoch(click_time) / 86400) AS INTEGER)) AS last_batch_date
FROM d GROUP BY ip
"""
