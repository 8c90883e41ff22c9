"""Clicks that compete for a download."""

from __future__ import annotations

from clicklens.plans.attribution import competing_clicks
from conftest import ts


def test_repeated_rows_of_a_click_count_once(spark):
    # Made-up clicks of one user and app: one delivered three times, then one that won a download, delivered twice.
    rows = ([(1, 9, 1, 13, 100, ts("2020-03-01 10:00:00"), False)] * 3
            + [(1, 9, 1, 13, 200, ts("2020-03-01 11:00:00"), True)] * 2)
    clicks = spark.createDataFrame(rows, "ip bigint, app int, device int, os int, channel int, click_time timestamp, won boolean")
    found = competing_clicks(clicks).collect()
    assert [(row.channel, row.competing_channel, row.n_clicks) for row in found] == [(200, 100, 1)]
