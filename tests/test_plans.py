"""Physical plans: no Python in the hot path, pruned scans."""

from __future__ import annotations

from clicklens.plans.featurize import featurize_train_clicks
from clicklens.plans.reports import conversion_rate_by_app


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_featurization_runs_without_python_udfs(spark, small_folder):
    plan = _plan(featurize_train_clicks(spark, small_folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan or "BroadcastExchange" in plan


def test_narrow_report_prunes_the_scan(spark, small_folder):
    plan = _plan(conversion_rate_by_app(spark, small_folder))
    schemas = [line.split("ReadSchema:")[1] for line in plan.split("\n") if "ReadSchema:" in line]
    assert schemas and all("attributed_time" not in s for s in schemas)


def _window_partition_specs(plan: str) -> list[str]:
    import re
    return re.findall(r"Window \[.*? AS [\w#]+\], \[([^\]]*)\]", plan)


def test_no_window_runs_in_a_single_partition(spark, small_folder):
    from clicklens.plans.checks import preview_train_rows
    from clicklens.plans.featurize import featurize_test_clicks
    from clicklens.plans.reports import top_channels_per_app, train_key_counts
    for job in (featurize_train_clicks, featurize_test_clicks, top_channels_per_app,
                train_key_counts, preview_train_rows):
        df = job(spark, small_folder)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        specs = _window_partition_specs(plan)
        assert len(specs) == plan.count("Window ["), job.__name__
        assert all(s.strip() for s in specs), (job.__name__, specs)
