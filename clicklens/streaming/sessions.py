"""Click sessions of a stream, whatever the order in which clicks arrive.

Clicks of one user within the same half hour always belong together.  So the
stream only keeps running figures per user, half hour and app, which late
clicks can join at any time, and sessions are put together from them when the
table is read: half hours whose clicks lie close enough become one session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.session import run_folder
from clicklens.sources.parquet import read_table
from clicklens.streaming.clicks import click_stream, latest_per_key, start_dedup, start_update_log, table_stream

USER = ["ip", "device", "os"]
PAUSE_SECONDS = 1800
_FIGURES = ["n_clicks", "n_downloads", "first", "last"]


def slot_updates(clicks: DataFrame) -> DataFrame:
    """Running figures per user, slot as long as the pause, and app (streaming aggregate)."""
    second = F.unix_seconds("click_time")
    return clicks.groupBy(*USER, F.floor(second / PAUSE_SECONDS).alias("slot"), "app").agg(
        F.count(F.lit(1)).alias("n_clicks"), F.count_if(F.col("is_attributed") == 1).alias("n_downloads"),
        F.min("click_time").alias("first"), F.max("click_time").alias("last"))


def merge_slots(slots: DataFrame) -> DataFrame:
    """Sessions from the current figures of all slots.

    A user has at most one row per slot and app, so even one that never stops
    clicking stays small here.
    """
    ordered = Window.partitionBy(*USER).orderBy("first", "last", "app")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("first") - F.unix_micros(reached) >= PAUSE_SECONDS * 1_000_000
    numbered = slots.withColumn("opens", F.coalesce(pause, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*USER, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n_clicks").alias("n_clicks"),
        F.count_distinct("app").alias("n_apps"), F.sum("n_downloads").alias("n_downloads")).drop("session")


def stream_click_sessions(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Sessions of each user's streamed clicks, repeated deliveries counted once.

    A first stream drops the repeats, a second one keeps the figures; both go
    on from their checkpoints in ``out_folder`` after a stop.  The sessions are
    written to ``<out_folder>/sessions``.
    """
    out = out_folder or run_folder(spark, "stream_click_sessions")
    start_dedup(table_stream(spark, folder, "train_clicks"), f"{out}/clicks", f"{out}/clicks_checkpoint").awaitTermination()
    schema = read_table(spark, folder, "train_clicks").drop("attributed_time").schema
    start_update_log(slot_updates(click_stream(spark, f"{out}/clicks", schema)), f"{out}/slots",
                     f"{out}/slots_checkpoint").awaitTermination()
    merge_slots(latest_per_key(spark, f"{out}/slots", [*USER, "slot", "app"], _FIGURES)).write.mode("overwrite").parquet(f"{out}/sessions")
    return spark.read.parquet(f"{out}/sessions")


STREAM_CLICK_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks),
g AS (SELECT *, coalesce(click_time - lag(click_time) OVER (PARTITION BY ip, device, os ORDER BY click_time) >= INTERVAL 30 MINUTE, true)::INT AS opens FROM d),
s AS (SELECT *, sum(opens) OVER (PARTITION BY ip, device, os ORDER BY click_time) AS session FROM g)
SELECT ip, device, os, min(click_time) AS session_start, max(click_time) AS session_end, count(*)::BIGINT AS n_clicks,
       count(DISTINCT app)::BIGINT AS n_apps, (count(*) FILTER (WHERE is_attributed = 1))::BIGINT AS n_downloads
FROM s GROUP BY ip, device, os, session
"""
