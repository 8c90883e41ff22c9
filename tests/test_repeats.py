"""Reports on repeated deliveries."""

from __future__ import annotations

import pytest

from clicklens.operators.dedup import deduplicate
from clicklens.plans import reports


@pytest.mark.parametrize("job", [reports.duplicate_delivery_report, reports.conflicting_label_clicks])
def test_rows_are_spread_before_they_are_grouped(spark, golden_folder, job):
    plan = job(spark, golden_folder)._jdf.queryExecution().executedPlan().toString()
    first_shuffle = plan.rindex("Exchange")
    assert "Aggregate" in plan[:first_shuffle] and "Aggregate" not in plan[first_shuffle:]


def test_rows_are_spread_before_they_are_deduplicated(spark):
    plan = deduplicate(spark.range(9).selectExpr("id % 3 AS a", "id % 2 AS b"))._jdf.queryExecution().executedPlan().toString()
    first_shuffle = plan.rindex("Exchange")
    assert "Aggregate" in plan[:first_shuffle] and "Aggregate" not in plan[first_shuffle:]
