"""Click-log reports over deduplicated labelled clicks and raw unlabelled clicks.

Every report is one or two aggregates with partial (map-side) combining, so a
click farm owning a large share of the rows costs one partial row per task
before any shuffle.  Exact distinct counts are planned by Spark as a
two-level aggregate (first on ``(group, ip)``, then on ``group``).  Each job
has an oracle SQL constant beside it, stated over views named like the raw
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.columns import CATEGORY_COLUMNS, TRAIN_COLUMNS
from clicklens.functions.time import hour_start, utc_date
from clicklens.operators.counts import attach_count, attach_counts, count_by
from clicklens.operators.dedup import by_key, copy_count_histogram, deduplicate
from clicklens.operators.encoding import category_counts
from clicklens.plans.featurize import deduplicated_train
from clicklens.sources.parquet import read_table


def _download():
    return F.col("is_attributed") == 1


def _rate(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


# -- conversion rates --------------------------------------------------------

def conversion_rate(df: DataFrame, keys: list[str]) -> DataFrame:
    """Clicks, downloads and download rate per ``keys`` (null its own group)."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_clicks"),
                 F.count_if(_download()).cast("bigint").alias("n_downloads"))
            .withColumn("download_rate", _rate("n_downloads", "n_clicks")))


def conversion_rate_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, downloads and download rate per advertised app."""
    return conversion_rate(deduplicated_train(spark, folder), ["app"])


CONVERSION_RATE_BY_APP_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks)
SELECT app, count(*)::BIGINT AS n_clicks,
       count(*) FILTER (WHERE is_attributed = 1)::BIGINT AS n_downloads,
       (count(*) FILTER (WHERE is_attributed = 1))::DOUBLE / count(*) AS download_rate
FROM d GROUP BY app
"""


def conversion_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: clicks, distinct IPs, downloads, rate and clicks per IP."""
    d = deduplicated_train(spark, folder)
    return (d.groupBy("channel")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_clicks"),
                 F.count_distinct("ip").cast("bigint").alias("n_ips"),
                 F.count_if(_download()).cast("bigint").alias("n_downloads"))
            .select("channel", "n_clicks", "n_ips", "n_downloads",
                    _rate("n_downloads", "n_clicks").alias("download_rate"),
                    _rate("n_clicks", "n_ips").alias("clicks_per_ip")))


CONVERSION_RATE_BY_CHANNEL_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks)
SELECT channel, count(*)::BIGINT AS n_clicks, count(DISTINCT ip)::BIGINT AS n_ips,
       count(*) FILTER (WHERE is_attributed = 1)::BIGINT AS n_downloads,
       (count(*) FILTER (WHERE is_attributed = 1))::DOUBLE / count(*) AS download_rate,
       count(*)::DOUBLE / count(DISTINCT ip) AS clicks_per_ip
FROM d GROUP BY channel
"""


def conversion_rate_by_device_os(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, downloads and download rate per (device, os) pair."""
    return conversion_rate(deduplicated_train(spark, folder), ["device", "os"])


CONVERSION_RATE_BY_DEVICE_OS_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks)
SELECT device, os, count(*)::BIGINT AS n_clicks,
       count(*) FILTER (WHERE is_attributed = 1)::BIGINT AS n_downloads,
       (count(*) FILTER (WHERE is_attributed = 1))::DOUBLE / count(*) AS download_rate
FROM d GROUP BY device, os
"""


def daily_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, downloads, rate and positive-class weight per UTC click date."""
    d = deduplicated_train(spark, folder)
    return (conversion_rate(d.withColumn("click_date", utc_date("click_time")), ["click_date"])
            .select("click_date", "n_clicks", "n_downloads", "download_rate",
                    F.when(F.col("n_downloads") > 0,
                           (F.col("n_clicks") - F.col("n_downloads")).cast("double")
                           / F.col("n_downloads")).alias("positive_weight")))


DAILY_CLASS_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks)
SELECT DATE '1970-01-01' + CAST(floor(epoch(click_time) / 86400) AS INTEGER) AS click_date,
       count(*)::BIGINT AS n_clicks,
       count(*) FILTER (WHERE is_attributed = 1)::BIGINT AS n_downloads,
       (count(*) FILTER (WHERE is_attributed = 1))::DOUBLE / count(*) AS download_rate,
       CASE WHEN count(*) FILTER (WHERE is_attributed = 1) > 0 THEN
         (count(*) - count(*) FILTER (WHERE is_attributed = 1))::DOUBLE
         / count(*) FILTER (WHERE is_attributed = 1) END AS positive_weight
FROM d GROUP BY 1
"""


# -- time profile ------------------------------------------------------------

def hourly_click_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and UTC clock hour: clicks, distinct IPs and downloads."""
    train = deduplicated_train(spark, folder)
    test = read_table(spark, folder, "test_clicks")

    def per_hour(df: DataFrame, tag: str, downloads) -> DataFrame:
        return (df.groupBy(hour_start("click_time").alias("hour_start"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("n_clicks"),
                     F.count_distinct("ip").cast("bigint").alias("n_ips"),
                     downloads.cast("bigint").alias("n_downloads"))
                .select(F.lit(tag).alias("source"), "hour_start", "n_clicks", "n_ips",
                        "n_downloads"))

    return per_hour(train, "train", F.count_if(_download())).unionByName(
        per_hour(test, "test", F.lit(None)))


HOURLY_CLICK_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks)
SELECT 'train' AS source, to_timestamp(floor(epoch(click_time) / 3600) * 3600) AS hour_start,
       count(*)::BIGINT AS n_clicks, count(DISTINCT ip)::BIGINT AS n_ips,
       (count(*) FILTER (WHERE is_attributed = 1))::BIGINT AS n_downloads
FROM d GROUP BY 2
UNION ALL
SELECT 'test', to_timestamp(floor(epoch(click_time) / 3600) * 3600),
       count(*)::BIGINT, count(DISTINCT ip)::BIGINT, NULL::BIGINT
FROM test_clicks GROUP BY 2
"""


# -- IP activity -------------------------------------------------------------

def ip_activity(df: DataFrame) -> DataFrame:
    """Per ip: volume, breadth over apps/devices/channels, downloads, period."""
    return (df.groupBy("ip")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_clicks"),
                 F.count_distinct("app").cast("bigint").alias("n_apps"),
                 F.count_distinct("device").cast("bigint").alias("n_devices"),
                 F.count_distinct("channel").cast("bigint").alias("n_channels"),
                 F.count_if(_download()).cast("bigint").alias("n_downloads"),
                 F.min("click_time").alias("first_click"),
                 F.max("click_time").alias("last_click"))
            .withColumn("download_rate", _rate("n_downloads", "n_clicks"))
            .select("ip", "n_clicks", "n_apps", "n_devices", "n_channels", "n_downloads",
                    "download_rate", "first_click", "last_click"))


def ip_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every IP's clicking over deduplicated labelled clicks."""
    return ip_activity(deduplicated_train(spark, folder))


IP_ACTIVITY_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks)
SELECT ip, count(*)::BIGINT AS n_clicks, count(DISTINCT app)::BIGINT AS n_apps,
       count(DISTINCT device)::BIGINT AS n_devices, count(DISTINCT channel)::BIGINT AS n_channels,
       (count(*) FILTER (WHERE is_attributed = 1))::BIGINT AS n_downloads,
       (count(*) FILTER (WHERE is_attributed = 1))::DOUBLE / count(*) AS download_rate,
       min(click_time) AS first_click, max(click_time) AS last_click
FROM d GROUP BY ip
"""


def heavy_ips_never_converting(spark: SparkSession, folder: str, min_clicks: int = 50
                               ) -> DataFrame:
    """IPs with at least ``min_clicks`` clicks and no download (click farms)."""
    d = deduplicated_train(spark, folder)
    return (d.groupBy("ip")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_clicks"),
                 F.count_if(_download()).alias("__dl"),
                 F.count_distinct("app").cast("bigint").alias("n_apps"),
                 F.min("click_time").alias("first_click"),
                 F.max("click_time").alias("last_click"))
            .where((F.col("n_clicks") >= min_clicks) & (F.col("__dl") == 0))
            .select("ip", "n_clicks", "n_apps", "first_click", "last_click"))


HEAVY_IPS_NEVER_CONVERTING_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks)
SELECT ip, count(*)::BIGINT AS n_clicks, count(DISTINCT app)::BIGINT AS n_apps,
       min(click_time) AS first_click, max(click_time) AS last_click
FROM d GROUP BY ip
HAVING count(*) >= 50 AND count(*) FILTER (WHERE is_attributed = 1) = 0
"""


def top_ips_by_clicks(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` IPs with the most deduplicated clicks, and their share.

    A top-k report: per-IP counts, then ``TakeOrderedAndProject`` keeps ``n``
    rows per task and merges them; the total is a scalar subquery.
    """
    d = deduplicated_train(spark, folder)
    total = d.select(F.count(F.lit(1))).scalar()
    top = (d.groupBy("ip").agg(F.count(F.lit(1)).cast("bigint").alias("n_clicks"))
           .orderBy(F.col("n_clicks").desc(), F.col("ip").asc()).limit(n))
    w = Window.orderBy(F.col("n_clicks").desc(), F.col("ip").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ip", "n_clicks",
                      (F.col("n_clicks") / total).cast("double").alias("click_share"))


TOP_IPS_BY_CLICKS_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks),
c AS (SELECT ip, count(*)::BIGINT AS n_clicks FROM d GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY n_clicks DESC, ip ASC) AS INTEGER) AS rank, ip, n_clicks,
       n_clicks::DOUBLE / (SELECT count(*) FROM d) AS click_share
FROM c ORDER BY n_clicks DESC, ip ASC LIMIT 20
"""


def top_channels_per_app(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """For each app, its ``n`` channels with the most clicks, with downloads.

    Counts are aggregated per (app, channel) first, so the ranking window per
    app holds one row per channel, however many clicks the app has.
    """
    d = deduplicated_train(spark, folder).where(
        F.col("app").isNotNull() & F.col("channel").isNotNull())
    counts = d.groupBy("app", "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_clicks"),
        F.count_if(_download()).cast("bigint").alias("n_downloads"))
    w = Window.partitionBy("app").orderBy(F.col("n_clicks").desc(), F.col("channel").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("app", "rank", "channel", "n_clicks", "n_downloads"))


TOP_CHANNELS_PER_APP_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks
           WHERE app IS NOT NULL AND channel IS NOT NULL),
c AS (SELECT app, channel, count(*)::BIGINT AS n_clicks,
             (count(*) FILTER (WHERE is_attributed = 1))::BIGINT AS n_downloads FROM d GROUP BY app, channel),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY app ORDER BY n_clicks DESC, channel ASC) AS INTEGER) AS rank FROM c)
SELECT app, rank, channel, n_clicks, n_downloads FROM r WHERE rank <= 3
"""


def ip_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated labelled clicks per IP."""
    return count_by(deduplicated_train(spark, folder), ["ip"], "ip_click_count")


IP_CLICK_COUNTS_SQL = """
SELECT ip, count(*)::BIGINT AS ip_click_count
FROM (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks) d
GROUP BY ip
"""


def ip_device_app_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated labelled clicks per (ip, device, app), with their log."""
    counts = count_by(deduplicated_train(spark, folder), ["ip", "device", "app"], "n_clicks")
    return counts.withColumn("log_clicks", F.ln("n_clicks"))


IP_DEVICE_APP_COUNTS_SQL = """
SELECT ip, device, app, count(*)::BIGINT AS n_clicks, ln(count(*)) AS log_clicks
FROM (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks) d
GROUP BY ip, device, app
"""


# -- attached counts ---------------------------------------------------------

def attach_composite_log_count(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated labelled clicks with ln(clicks sharing ip, device, app)."""
    d = deduplicated_train(spark, folder)
    return attach_count(d, ["ip", "device", "app"], "click_count", log=True)


ATTACH_COMPOSITE_LOG_COUNT_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks),
c AS (SELECT ip, device, app, ln(count(*)) AS click_count FROM d GROUP BY ip, device, app)
SELECT d.ip, d.app, d.device, d.os, d.channel, d.click_time, d.is_attributed, c.click_count
FROM d LEFT JOIN c ON d.ip = c.ip AND d.device = c.device AND d.app = c.app
"""


def attach_ip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every unlabelled click with the number of test clicks from its IP."""
    t = read_table(spark, folder, "test_clicks")
    return attach_count(t, ["ip"], "ip_click_count").select("click_id", "ip_click_count")


ATTACH_IP_COUNT_SQL = """
SELECT t.click_id, c.n::BIGINT AS ip_click_count
FROM test_clicks t LEFT JOIN (SELECT ip, count(*) AS n FROM test_clicks GROUP BY ip) c ON t.ip = c.ip
"""


def attach_all_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every unlabelled click with its ip, app, os and channel click counts."""
    t = read_table(spark, folder, "test_clicks")
    specs = [([k], f"{k}_click_count", False) for k in ("ip", "app", "os", "channel")]
    return attach_counts(t, specs).select("click_id", *[s[1] for s in specs])


ATTACH_ALL_KEY_COUNTS_SQL = """
SELECT t.click_id, a.n::BIGINT AS ip_click_count, b.n::BIGINT AS app_click_count,
       c.n::BIGINT AS os_click_count, d.n::BIGINT AS channel_click_count
FROM test_clicks t
LEFT JOIN (SELECT ip, count(*) AS n FROM test_clicks GROUP BY ip) a ON t.ip = a.ip
LEFT JOIN (SELECT app, count(*) AS n FROM test_clicks GROUP BY app) b ON t.app = b.app
LEFT JOIN (SELECT os, count(*) AS n FROM test_clicks GROUP BY os) c ON t.os = c.os
LEFT JOIN (SELECT channel, count(*) AS n FROM test_clicks GROUP BY channel) d ON t.channel = d.channel
"""


def train_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated labelled clicks with raw ip, app, os and channel click counts.

    The single-key count features that can join the composite count as model
    inputs; each count covers the deduplicated labelled clicks, and a null key
    gives a null count.
    """
    d = deduplicated_train(spark, folder)
    specs = [([k], f"{k}_click_count", False) for k in ("ip", "app", "os", "channel")]
    return attach_counts(d, specs)


TRAIN_KEY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks)
SELECT d.*, a.n::BIGINT AS ip_click_count, b.n::BIGINT AS app_click_count,
       c.n::BIGINT AS os_click_count, e.n::BIGINT AS channel_click_count
FROM d
LEFT JOIN (SELECT ip, count(*) AS n FROM d GROUP BY ip) a ON d.ip = a.ip
LEFT JOIN (SELECT app, count(*) AS n FROM d GROUP BY app) b ON d.app = b.app
LEFT JOIN (SELECT os, count(*) AS n FROM d GROUP BY os) c ON d.os = c.os
LEFT JOIN (SELECT channel, count(*) AS n FROM d GROUP BY channel) e ON d.channel = e.channel
"""


# -- category values across tables -------------------------------------------

def category_share_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each category value among train versus test clicks."""
    train = deduplicated_train(spark, folder)
    test = read_table(spark, folder, "test_clicks")
    n_train = train.select(F.count(F.lit(1))).scalar()
    n_test = test.select(F.count(F.lit(1))).scalar()
    a = category_counts([train], CATEGORY_COLUMNS).withColumnRenamed("n_rows", "train_rows")
    b = category_counts([test], CATEGORY_COLUMNS).withColumnRenamed("n_rows", "test_rows")
    both = a.join(b, ["column_name", "value"], "full_outer")
    return both.select(
        "column_name", F.col("value").cast("int"),
        F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
    ).select("*",
             (F.col("train_rows") / n_train).cast("double").alias("train_share"),
             (F.col("test_rows") / n_test).cast("double").alias("test_share"),
             ).withColumn("share_change", F.col("test_share") - F.col("train_share"))


CATEGORY_SHARE_SHIFT_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks),
tr AS (SELECT column_name, value::INTEGER AS value, count(*) AS n FROM
        (UNPIVOT (SELECT app, device, os, channel FROM d) ON app, device, os, channel INTO NAME column_name VALUE value)
       GROUP BY ALL),
te AS (SELECT column_name, value::INTEGER AS value, count(*) AS n FROM
        (UNPIVOT (SELECT app, device, os, channel FROM test_clicks) ON app, device, os, channel INTO NAME column_name VALUE value)
       GROUP BY ALL),
j AS (SELECT coalesce(tr.column_name, te.column_name) AS column_name, coalesce(tr.value, te.value) AS value,
             coalesce(tr.n, 0)::BIGINT AS train_rows, coalesce(te.n, 0)::BIGINT AS test_rows
      FROM tr FULL OUTER JOIN te ON tr.column_name = te.column_name AND tr.value = te.value)
SELECT column_name, value, train_rows, test_rows,
       train_rows::DOUBLE / (SELECT count(*) FROM d) AS train_share,
       test_rows::DOUBLE / (SELECT count(*) FROM test_clicks) AS test_share,
       test_rows::DOUBLE / (SELECT count(*) FROM test_clicks) - train_rows::DOUBLE / (SELECT count(*) FROM d) AS share_change
FROM j
"""


def test_only_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Category values of unlabelled clicks never seen among labelled clicks."""
    train = read_table(spark, folder, "train_clicks")
    test = read_table(spark, folder, "test_clicks")
    seen = category_counts([train], CATEGORY_COLUMNS).select("column_name", "value")
    test_counts = category_counts([test], CATEGORY_COLUMNS)
    return (test_counts.join(seen, ["column_name", "value"], "left_anti")
            .select("column_name", F.col("value").cast("int"),
                    F.col("n_rows").cast("bigint").alias("test_rows")))


TEST_ONLY_CATEGORY_VALUES_SQL = """
WITH te AS (SELECT column_name, value::INTEGER AS value, count(*)::BIGINT AS test_rows FROM
        (UNPIVOT (SELECT app, device, os, channel FROM test_clicks) ON app, device, os, channel INTO NAME column_name VALUE value)
       GROUP BY ALL),
tr AS (SELECT DISTINCT column_name, value::INTEGER AS value FROM
        (UNPIVOT (SELECT app, device, os, channel FROM train_clicks) ON app, device, os, channel INTO NAME column_name VALUE value))
SELECT te.column_name, te.value, te.test_rows FROM te
WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.column_name = te.column_name AND tr.value = te.value)
"""


# -- conversion delay ----------------------------------------------------------

def conversion_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labelled rows with a plausible download, and its delay in seconds."""
    raw = read_table(spark, folder, "train_clicks")
    d = deduplicate(raw, TRAIN_COLUMNS)
    return (d.where(_download() & F.col("attributed_time").isNotNull()
                    & (F.col("attributed_time") >= F.col("click_time")))
            .withColumn("delay_s", (F.unix_seconds("attributed_time")
                                    - F.unix_seconds("click_time")).cast("bigint")))


def attribution_delay_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Per app: downloads and min, max and mean click-to-download delay."""
    return (conversion_delays(spark, folder).groupBy("app")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_downloads"),
                 F.min("delay_s").cast("bigint").alias("min_delay_s"),
                 F.max("delay_s").cast("bigint").alias("max_delay_s"),
                 F.avg("delay_s").cast("double").alias("mean_delay_s")))


ATTRIBUTION_DELAY_BY_APP_SQL = """
WITH d AS (SELECT DISTINCT * FROM train_clicks),
x AS (SELECT app, (epoch(attributed_time) - epoch(click_time))::BIGINT AS delay_s FROM d
      WHERE is_attributed = 1 AND attributed_time IS NOT NULL AND attributed_time >= click_time)
SELECT app, count(*)::BIGINT AS n_downloads, min(delay_s)::BIGINT AS min_delay_s,
       max(delay_s)::BIGINT AS max_delay_s, avg(delay_s)::DOUBLE AS mean_delay_s
FROM x GROUP BY app
"""


# -- repeated deliveries -----------------------------------------------------

def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw labelled rows were delivered once, twice, ... c times."""
    return copy_count_histogram(read_table(spark, folder, "train_clicks"))


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH g AS (SELECT count(*) AS c FROM train_clicks
           GROUP BY ip, app, device, os, channel, click_time, attributed_time, is_attributed)
SELECT c::BIGINT AS copies, count(*)::BIGINT AS distinct_rows, (c * count(*))::BIGINT AS total_rows
FROM g GROUP BY c
"""


def conflicting_label_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks delivered with both labels (kept as two rows by deduplication)."""
    raw = read_table(spark, folder, "train_clicks")
    keys = ["ip", "app", "device", "os", "channel", "click_time"]
    return (by_key(raw, keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                 F.count_if(_download()).cast("bigint").alias("n_positive"),
                 F.count_if(F.col("is_attributed") == 0).alias("__neg"))
            .where((F.col("n_positive") > 0) & (F.col("__neg") > 0))
            .select(*keys, "n_rows", "n_positive"))


CONFLICTING_LABEL_CLICKS_SQL = """
SELECT ip, app, device, os, channel, click_time, count(*)::BIGINT AS n_rows,
       (count(*) FILTER (WHERE is_attributed = 1))::BIGINT AS n_positive
FROM train_clicks GROUP BY ip, app, device, os, channel, click_time
HAVING count(*) FILTER (WHERE is_attributed = 1) > 0 AND count(*) FILTER (WHERE is_attributed = 0) > 0
"""
