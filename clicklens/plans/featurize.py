"""Raw clicks to featured clicks: deduplicate, time parts, activity counts.

Labelled clicks drop ``attributed_time`` first and are then deduplicated on
the seven remaining columns, so repeated deliveries that differ only in the
conversion time merge while rows that differ in the label stay apart.
Unlabelled clicks are deduplicated on all seven columns; their ids are unique,
so every id survives and repeated content counts in the activity features.

Features, all in UTC:

* ``time_index`` -- calendar days from the date of the table's own earliest
  click (a scalar subquery, so the plan stays lazy);
* ``second_of_minute``, ``minute_of_hour``, ``hour_of_day``, ``day_of_month``;
* ``click_count`` -- ln(rows with the same ip, device and app), null when
  device or app is null;
* ``ip_click_count`` -- rows with the same ip.

Both counts come from one aggregate per (ip, device, app), joined back to the
clicks once, with the heaviest keys salted (``operators.counts``).

Counts cover one table after deduplication, including the row itself and
later clicks.  The load report (row and column counts, null counts per column
and the click-time range) is gathered with an ``Observation`` on the raw scan,
so it costs no extra pass.
"""

from __future__ import annotations

import logging
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clicklens.columns import (COMPOSITE_COUNT_KEYS, FEATURED_TEST_COLUMNS,
                               FEATURED_TRAIN_COLUMNS, TEST_COLUMNS,
                               TRAIN_DEDUP_COLUMNS)
from clicklens.functions.time import SECONDS_PER_DAY, epoch_seconds, time_parts
from clicklens.operators.counts import attach_nested_counts
from clicklens.operators.dedup import deduplicate
from clicklens.operators.quality import broken_clock
from clicklens.sources.parquet import read_table

log = logging.getLogger(__name__)


@dataclass
class Featured:
    """A featured table and the load report observed on its raw scan."""

    frame: DataFrame
    report: Observation

    def first_model_day(self) -> int:
        """``time_index`` of the first click whose clock is not broken, once an action has run."""
        return self.report.get["days_before_plausible"] or 0

    def report_row(self) -> dict:
        """The load report; available once an action on ``frame`` has run."""
        return dict(self.report.get)


def log_when_ready(observation: Observation, name: str) -> None:
    """Log an observed load report as soon as the job that fills it finishes.

    A daemon thread waits on the observation, so reporting costs no action of
    its own and never delays the job.
    """
    def report() -> None:
        log.info("load report %s: %s", name, dict(observation.get))
    threading.Thread(target=report, name=f"load-report-{name}", daemon=True).start()


def _days_before_plausible(ts: str) -> Column:
    """Days from the first click to the first one whose clock is not broken."""
    def first_day(second: Column) -> Column:
        return F.floor(F.min(second) / SECONDS_PER_DAY)

    second = epoch_seconds(ts)
    return first_day(F.when(~broken_clock(ts), second)) - first_day(second)


def observe_load_report(df: DataFrame, name: str, ts: str = "click_time"
                        ) -> tuple[DataFrame, Observation]:
    """Attach row, column and null counts and the time range to ``df``'s scan."""
    obs = Observation(f"load_report_{name}_{uuid.uuid4().hex[:12]}")
    metrics = [F.count(F.lit(1)).alias("n_rows"),
               F.lit(len(df.columns)).alias("n_columns"),
               F.min(ts).alias("first_click"), F.max(ts).alias("last_click"),
               _days_before_plausible(ts).alias("days_before_plausible"),
               *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in df.columns]]
    return df.observe(obs, *metrics), obs


def earliest(df: DataFrame, ts: str = "click_time"):
    """Scalar-subquery column holding the earliest ``ts`` of ``df``."""
    return df.select(F.min(ts)).scalar()


def add_time_features(df: DataFrame, ts: str = "click_time", origin=None) -> DataFrame:
    """Add the five time features.

    The day origin defaults to the earliest ``ts`` of ``df`` itself.
    """
    origin = earliest(df, ts) if origin is None else origin
    return df.withColumns(time_parts(ts, origin))


def add_activity_counts(df: DataFrame, **count_options) -> DataFrame:
    """Add ``click_count`` (ln, by ip/device/app) and ``ip_click_count`` (by ip).

    Both come from one aggregate per (ip, device, app) -- the ip count is its
    sum over devices and apps -- and one join of the clicks.
    """
    return attach_nested_counts(df, COMPOSITE_COUNT_KEYS, ["ip"], "click_count",
                                "ip_click_count", log_fine=True, **count_options)


def featurize_train(raw: DataFrame, *, observe: bool = True, **count_options) -> Featured:
    """Featured labelled clicks: one row per distinct click after dedup."""
    origin = earliest(raw)
    raw, obs = observe_load_report(raw, "train") if observe else (raw, Observation())
    clicks = deduplicate(raw, TRAIN_DEDUP_COLUMNS, drop=["attributed_time"])
    featured = add_activity_counts(add_time_features(clicks, origin=origin), **count_options)
    return Featured(featured.select(*FEATURED_TRAIN_COLUMNS), obs)


def featurize_test(raw: DataFrame, *, observe: bool = True, **count_options) -> Featured:
    """Featured unlabelled clicks: one row per click id."""
    origin = earliest(raw)
    raw, obs = observe_load_report(raw, "test") if observe else (raw, Observation())
    clicks = deduplicate(raw, TEST_COLUMNS)
    featured = add_activity_counts(add_time_features(clicks, origin=origin), **count_options)
    return Featured(featured.select(*FEATURED_TEST_COLUMNS), obs)


def deduplicated_train(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled clicks without ``attributed_time``, one row per distinct click."""
    return deduplicate(read_table(spark, folder, "train_clicks"), TRAIN_DEDUP_COLUMNS,
                       drop=["attributed_time"])


def featurize_train_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Job: featured labelled clicks from ``<folder>/train_clicks.parquet``.

    The load report is logged once the returned plan has run.
    """
    featured = featurize_train(read_table(spark, folder, "train_clicks"))
    log_when_ready(featured.report, "train_clicks")
    return featured.frame


def featurize_test_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Job: featured unlabelled clicks from ``<folder>/test_clicks.parquet``.

    The load report is logged once the returned plan has run.
    """
    featured = featurize_test(read_table(spark, folder, "test_clicks"))
    log_when_ready(featured.report, "test_clicks")
    return featured.frame


def deduplicate_train_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Job: labelled clicks with repeated deliveries removed."""
    return deduplicated_train(spark, folder)


DEDUPLICATE_TRAIN_CLICKS_SQL = """
SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks
"""

# Time parts in UTC from the epoch second; the day origin is the table's
# earliest click date; counts join on non-null keys.
FEATURIZE_TRAIN_CLICKS_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks),
o AS (SELECT CAST(floor(epoch(min(click_time)) / 86400) AS INTEGER) AS d0 FROM train_clicks),
c1 AS (SELECT ip, device, app, ln(count(*)) AS click_count FROM d WHERE device IS NOT NULL AND app IS NOT NULL GROUP BY ALL),
c2 AS (SELECT ip, count(*)::BIGINT AS ip_click_count FROM d GROUP BY ip)
SELECT d.ip, d.app, d.device, d.os, d.channel,
       CAST(floor(epoch(click_time) / 86400) AS INTEGER) - (SELECT d0 FROM o) AS time_index,
       CAST(floor(epoch(click_time)) % 60 AS INTEGER) AS second_of_minute,
       CAST(floor(epoch(click_time) / 60) % 60 AS INTEGER) AS minute_of_hour,
       CAST(floor(epoch(click_time) / 3600) % 24 AS INTEGER) AS hour_of_day,
       CAST(dayofmonth(DATE '1970-01-01' + CAST(floor(epoch(click_time) / 86400) AS INTEGER)) AS INTEGER) AS day_of_month,
       c1.click_count, c2.ip_click_count, d.is_attributed
FROM d LEFT JOIN c1 ON d.ip = c1.ip AND d.device = c1.device AND d.app = c1.app
       LEFT JOIN c2 ON d.ip = c2.ip
"""

FEATURIZE_TEST_CLICKS_SQL = """
WITH d AS (SELECT DISTINCT click_id, ip, app, device, os, channel, click_time FROM test_clicks),
o AS (SELECT CAST(floor(epoch(min(click_time)) / 86400) AS INTEGER) AS d0 FROM test_clicks),
c1 AS (SELECT ip, device, app, ln(count(*)) AS click_count FROM d WHERE device IS NOT NULL AND app IS NOT NULL GROUP BY ALL),
c2 AS (SELECT ip, count(*)::BIGINT AS ip_click_count FROM d GROUP BY ip)
SELECT d.click_id, d.ip, d.app, d.device, d.os, d.channel,
       CAST(floor(epoch(click_time) / 86400) AS INTEGER) - (SELECT d0 FROM o) AS time_index,
       CAST(floor(epoch(click_time)) % 60 AS INTEGER) AS second_of_minute,
       CAST(floor(epoch(click_time) / 60) % 60 AS INTEGER) AS minute_of_hour,
       CAST(floor(epoch(click_time) / 3600) % 24 AS INTEGER) AS hour_of_day,
       CAST(dayofmonth(DATE '1970-01-01' + CAST(floor(epoch(click_time) / 86400) AS INTEGER)) AS INTEGER) AS day_of_month,
       c1.click_count, c2.ip_click_count
FROM d LEFT JOIN c1 ON d.ip = c1.ip AND d.device = c1.device AND d.app = c1.app
       LEFT JOIN c2 ON d.ip = c2.ip
"""
