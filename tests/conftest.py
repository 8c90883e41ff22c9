"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("clicklens-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return os.path.join(data_dir(), "odd")


def ts(text: str) -> dt.datetime:
    """A UTC instant."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


TRAIN_DDL = ("ip bigint, app int, device int, os int, channel int, click_time timestamp, "
             "attributed_time timestamp, is_attributed int")
TEST_DDL = "click_id bigint, ip bigint, app int, device int, os int, channel int, click_time timestamp"

# The golden fixture, made up for the tests: eight labelled and three
# unlabelled clicks that pin deduplication, time features, counts and the
# shared vocabulary.
GOLDEN_TRAIN = [
    (1, 9, 1, 13, 100, ts("2020-03-01 23:59:59"), None, 0),
    (1, 9, 1, 13, 100, ts("2020-03-01 23:59:59"), None, 0),
    (1, 9, 1, 13, 100, ts("2020-03-01 23:59:59"), ts("2020-03-02 00:05:00"), 1),
    (1, 9, 1, 13, 100, ts("2020-03-01 23:59:59"), ts("2020-03-02 00:09:00"), 1),
    (1, 10, 1, 19, 100, ts("2020-03-02 00:00:01"), None, 0),
    (2, 10, 2, 19, 200, ts("2020-03-02 12:30:45"), None, 0),
    (2, 10, 2, 13, 200, ts("2020-03-03 06:07:08"), None, 0),
    (3, 2, 1, 13, 300, ts("2020-03-03 06:07:08"), None, 0),
]
GOLDEN_TEST = [
    (0, 1, 9, 1, 13, 100, ts("2020-03-05 04:00:00")),
    (1, 1, 9, 1, 13, 100, ts("2020-03-05 04:00:00")),
    (2, 4, 10, 1, 19, 400, ts("2020-03-06 05:00:00")),
]


@pytest.fixture(scope="session")
def golden_folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("golden"))
    spark.createDataFrame(GOLDEN_TRAIN, TRAIN_DDL).coalesce(1).write.parquet(
        os.path.join(folder, "train_clicks.parquet"))
    spark.createDataFrame(GOLDEN_TEST, TEST_DDL).coalesce(1).write.parquet(
        os.path.join(folder, "test_clicks.parquet"))
    return folder
