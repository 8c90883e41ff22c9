"""Approximate distinct counts, quantiles and heavy IPs in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import hour_start
from clicklens.operators.sketches import (approx_distinct_by, approx_quantiles,
                                          heavy_hitters)
from clicklens.plans.featurize import deduplicated_train
from clicklens.plans.reports import conversion_delays
from clicklens.sources.parquet import read_table


def approx_distinct_ips_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-null app: exact raw clicks and estimated distinct IPs."""
    t = read_table(spark, folder, "train_clicks").where(F.col("app").isNotNull())
    return approx_distinct_by(t, ["app"], "ip").select("app", "n_clicks", "approx_ips")


def approx_distinct_ips_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC clock hour: exact raw clicks and estimated distinct IPs."""
    t = read_table(spark, folder, "train_clicks")
    return approx_distinct_by(t, [hour_start("click_time").alias("hour_start")], "ip")


def ip_click_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of deduplicated clicks per IP: quartiles, 99th, maximum."""
    per_ip = deduplicated_train(spark, folder).groupBy("ip").agg(
        F.count(F.lit(1)).alias("c"))
    q = approx_quantiles(per_ip, "c", [0.25, 0.5, 0.75, 0.99],
                         ["p25_clicks", "p50_clicks", "p75_clicks", "p99_clicks"])
    mx = per_ip.agg(F.max("c").cast("bigint").alias("max_clicks"))
    return (q.withColumnRenamed("n", "n_ips")
            .withColumn("max_clicks", mx.select("max_clicks").scalar())
            .select("n_ips", "max_clicks", "p25_clicks", "p50_clicks", "p75_clicks",
                    "p99_clicks"))


def attribution_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of the click-to-download delay."""
    q = approx_quantiles(conversion_delays(spark, folder), "delay_s", [0.5, 0.9, 0.99],
                         ["p50_delay_s", "p90_delay_s", "p99_delay_s"])
    return q.withColumnRenamed("n", "n_downloads")


def approx_heavy_ips(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """IPs producing at least ``min_share`` of all raw labelled clicks."""
    t = read_table(spark, folder, "train_clicks").select("ip")
    return heavy_hitters(t, "ip", min_share, "est_clicks")


APPROX_HEAVY_IPS_SQL = """
SELECT ip, count(*)::BIGINT AS est_clicks FROM train_clicks GROUP BY ip
HAVING count(*) >= 0.01 * (SELECT count(*) FROM train_clicks)
"""
