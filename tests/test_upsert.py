"""The per-IP table equals one aggregate over all clicks, however they arrive."""

from __future__ import annotations

from clicklens.plans.upsert import current_ip_activity, daily_ip_activity, upsert_days
from clicklens.functions.time import utc_date

from conftest import ts


def test_late_and_unordered_days(spark, tmp_path):
    # made-up clicks of two IPs on four days
    clicks = [(1, 5, ts(f"2026-05-{day} 10:00:00"), 0) for day in (10, 11, 12, 13)]
    late = (1, 6, ts("2026-05-11 23:00:00"), 1)
    broken = (2, 5, ts("1970-01-01 00:00:00"), 0)
    runs = [[clicks[0], clicks[1], clicks[3]], [clicks[2]], [late, broken], [*clicks, late, broken]]
    seen = []
    for run in runs:
        frame = spark.createDataFrame(run, "ip long, app int, click_time timestamp, is_attributed int")
        table = upsert_days(spark, frame, f"{tmp_path}/ips").collect()
        seen += [row for row in run if row not in seen]
        everything = spark.createDataFrame(seen, frame.schema).withColumn("click_date", utc_date("click_time"))
        assert sorted(table) == sorted(current_ip_activity(daily_ip_activity(everything)).collect())
    assert {row.ip: (row.n_clicks, str(row.last_batch_date)) for row in table} == {1: (5, "2026-05-13"), 2: (1, "1970-01-01")}
