"""Which clicks a download can be credited to, and how long downloads take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.operators.metrics import cumulative
from clicklens.operators.quality import broken_clock
from clicklens.session import checkpointed
from clicklens.sources.parquet import read_table

CLICK_COLUMNS = ["ip", "app", "device", "os", "channel", "click_time"]
USER_AND_APP = ["ip", "app", "device", "os"]


def competing_clicks(clicks: DataFrame, hours: int = 24) -> DataFrame:
    """Per winning click and channel, the earlier clicks of the same user and app.

    ``clicks`` has ``CLICK_COLUMNS`` and whether a row ``won`` a download; rows
    that repeat a click count once.  Only users with a download in an app are
    looked at further.  Their clicks meet in time bins as long as the span, of
    which each click enters its own and the next.  Inside a bin the clicks before a moment
    are counted with running sums, so no pair of clicks is ever formed, and a
    bin holds at most one click per channel and second, however busy its user.
    """
    span = hours * 3_600_000_000
    known = [F.col(name).isNotNull() for name in USER_AND_APP]
    timed = clicks.where(known[0] & known[1] & known[2] & known[3]).withColumn("at", F.unix_micros("click_time"))
    own_bin = F.floor(F.col("at") / span)
    winners = checkpointed(timed.where("won").select(*CLICK_COLUMNS, "at", own_bin.alias("bin")).distinct(), "winning_clicks")
    asked = winners.select(*USER_AND_APP, "bin", "at").distinct()
    rivals = timed.select(*USER_AND_APP, "at", "channel").join(winners.select(*USER_AND_APP).distinct(), USER_AND_APP, "left_semi")
    near = checkpointed(rivals.distinct().select("*", F.explode(F.array(own_bin, own_bin + 1)).alias("bin"))
                        .join(asked.select(*USER_AND_APP, "bin").distinct(), [*USER_AND_APP, "bin"], "left_semi"), "near_clicks")
    channels = near.select(*USER_AND_APP, "bin", "channel").distinct()
    rows = near.withColumn("clicked", F.col("at")).unionByName(
        asked.join(channels, [*USER_AND_APP, "bin"]).withColumn("clicked", F.lit(None).cast("bigint")))

    cell = Window.partitionBy(*USER_AND_APP, "bin", "channel")
    before = cell.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    too_old = cell.orderBy("at").rangeBetween(Window.unboundedPreceding, -span - 1)
    recent = cell.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, span)
    counted = rows.select("*", (F.count("clicked").over(before) - F.count("clicked").over(too_old)).alias("n_clicks"),
                          F.min("clicked").over(recent).alias("first"), F.max("clicked").over(before).alias("last"))
    found = counted.where("clicked is null and n_clicks > 0").withColumnRenamed("channel", "competing_channel")
    return winners.drop("bin").join(found.drop("bin", "clicked"), [*USER_AND_APP, "at"]).select(
        *CLICK_COLUMNS, "competing_channel", "n_clicks", F.timestamp_micros("first").alias("first_click"),
        F.timestamp_micros("last").alias("last_click"))


def competing_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channels that had clicked for the same user and app in the day before a download."""
    won = F.coalesce(F.col("is_attributed") == 1, F.lit(False))
    return competing_clicks(read_table(spark, folder, "train_clicks").select(*CLICK_COLUMNS, won.alias("won")))


COMPETING_CHANNELS_SQL = """
WITH c AS (SELECT ip, app, device, os, channel, click_time, max(coalesce(is_attributed = 1, false)::INT) AS won
           FROM train_clicks GROUP BY ALL)
SELECT w.ip, w.app, w.device, w.os, w.channel, w.click_time, c.channel AS competing_channel, count(*)::BIGINT AS n_clicks,
       min(c.click_time) AS first_click, max(c.click_time) AS last_click
FROM c w JOIN c ON w.ip = c.ip AND w.app = c.app AND w.device = c.device AND w.os = c.os
  AND c.click_time < w.click_time AND c.click_time >= w.click_time - INTERVAL 24 HOUR
WHERE w.won = 1 GROUP BY ALL
"""


def share_over_time(durations: DataFrame) -> DataFrame:
    """Share of cases with an event after each duration, with open cases.

    ``durations`` has the seconds ``delay_s`` for which each case was observed
    and whether it ended with the ``event``.  Cases count as at risk as long as
    they are observed; each duration with an event multiplies the share still
    without one (the product-limit estimate).  Cases are summed per duration
    first, so the running sums hold one row per second at most.
    """
    counts = durations.groupBy("delay_s").agg(F.count(F.lit(1)).alias("n"), F.count_if("event").alias("n_downloads"))
    at_risk = cumulative(counts.withColumn("all", F.lit(1)), ["all"], "delay_s", ["n"], descending=True)
    events = at_risk.where("n_downloads > 0").select("all", "delay_s", F.col("cum_n").alias("n_at_risk"), "n_downloads")
    stays = F.when(F.col("n_downloads") == F.col("n_at_risk"), float("-inf")).otherwise(
        F.log1p(-F.col("n_downloads") / F.col("n_at_risk")))
    return cumulative(events.withColumn("stays", stays), ["all"], "delay_s", ["stays"]).select(
        "delay_s", "n_at_risk", "n_downloads", (1 - F.exp("cum_stays")).alias("share_downloaded"))


def download_delay_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of clicks that have led to a download after any waiting time.

    Clicks without a download by the end of the table are open cases, observed
    until then.
    """
    raw = read_table(spark, folder, "train_clicks").where(~broken_clock())
    positive = F.coalesce(F.col("is_attributed") == 1, F.lit(False))
    end = F.unix_seconds(raw.select(F.max("click_time")).scalar())
    clicks = (raw.groupBy(*CLICK_COLUMNS)
              .agg(F.max(positive).alias("positive"),
                   F.min(F.when(positive & (F.col("attributed_time") >= F.col("click_time")), F.col("attributed_time"))).alias("download"))
              .where("download is not null or not positive")
              .select(F.unix_seconds("click_time").alias("start"), F.unix_seconds("download").alias("download"), end.alias("end")))
    observed = F.coalesce(F.least("download", "end"), "end") - F.col("start")
    return share_over_time(clicks.select(observed.alias("delay_s"), F.coalesce(F.col("download") <= F.col("end"), F.lit(False)).alias("event")))


DOWNLOAD_DELAY_CURVE_SQL = """
WITH r AS (SELECT * FROM train_clicks WHERE epoch(click_time) >= 946684800),
e AS (SELECT max(click_time) AS ends FROM r),
c AS (SELECT ip, app, device, os, channel, click_time, coalesce(bool_or(is_attributed = 1), false) AS positive,
             min(attributed_time) FILTER (WHERE is_attributed = 1 AND attributed_time >= click_time) AS download
      FROM r GROUP BY ALL),
o AS (SELECT epoch(CASE WHEN download <= ends THEN download ELSE ends END)::BIGINT - epoch(click_time)::BIGINT AS delay_s,
             coalesce(download <= ends, false) AS event
      FROM c, e WHERE download IS NOT NULL OR NOT positive),
n AS (SELECT delay_s, count(*) AS n, count(*) FILTER (WHERE event) AS n_downloads FROM o GROUP BY delay_s),
k AS (SELECT delay_s, sum(n) OVER (ORDER BY delay_s DESC) AS n_at_risk, n_downloads FROM n)
SELECT delay_s, n_at_risk::BIGINT AS n_at_risk, n_downloads::BIGINT AS n_downloads,
       1 - exp(sum(CASE WHEN n_downloads = n_at_risk THEN '-inf'::DOUBLE ELSE ln(1 - n_downloads / n_at_risk) END)
               OVER (ORDER BY delay_s)) AS share_downloaded
FROM k WHERE n_downloads > 0
"""
