"""Jobs without a SQL statement of their result, checked by brute force or laws."""

from __future__ import annotations

import bisect
import itertools
import os

import pytest
from pyspark.sql import functions as F

from clicklens.plans import (checks, encode, estimates, evaluation, modeling,
                             samples)
from oracle import duck


def _within_rank(sorted_values, value, q, tolerance):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    return lo - tolerance * n <= q * n <= hi + tolerance * n


def test_distinct_ip_estimates(spark, small_folder):
    exact = dict(duck(small_folder).execute(
        "SELECT app, count(DISTINCT ip) FROM train_clicks WHERE app IS NOT NULL GROUP BY app").fetchall())
    got = {r.app: r.approx_ips for r in estimates.approx_distinct_ips_by_app(spark, small_folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[a] - e) <= max(0.10 * e, 3) for a, e in exact.items())


def test_click_count_quantiles_within_rank_error(spark, small_folder):
    counts = sorted(r[0] for r in duck(small_folder).execute(
        "SELECT count(*) FROM (SELECT DISTINCT ip, app, device, os, channel, click_time, "
        "is_attributed FROM train_clicks) GROUP BY ip").fetchall())
    q = estimates.ip_click_count_quantiles(spark, small_folder).first()
    assert q.n_ips == len(counts) and q.max_clicks == counts[-1]
    for p, v in ((0.25, q.p25_clicks), (0.5, q.p50_clicks), (0.75, q.p75_clicks), (0.99, q.p99_clicks)):
        assert _within_rank(counts, v, p, 0.01)


def test_delay_quantiles_within_rank_error(spark, small_folder):
    delays = sorted(r[0] for r in duck(small_folder).execute(
        "SELECT (epoch(attributed_time) - epoch(click_time))::BIGINT FROM (SELECT DISTINCT * FROM "
        "train_clicks) WHERE is_attributed = 1 AND attributed_time >= click_time").fetchall())
    q = estimates.attribution_delay_quantiles(spark, small_folder).first()
    assert q.n_downloads == len(delays)
    for p, v in ((0.5, q.p50_delay_s), (0.9, q.p90_delay_s), (0.99, q.p99_delay_s)):
        assert _within_rank(delays, v, p, 0.01)


def test_auc_by_fold_matches_pairs(spark, small_folder):
    rows = duck(small_folder).execute(
        "SELECT fold, label, logistic_score FROM holdout_scores").fetchall()
    got = {(r.fold, r.model): r.auc for r in
           evaluation.holdout_auc_by_fold(spark, small_folder).collect()}
    for fold in {r[0] for r in rows}:
        pos = [s for f, lab, s in rows if f == fold and lab == 1]
        neg = [s for f, lab, s in rows if f == fold and lab != 1]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
        assert got[(fold, "logistic")] == pytest.approx(wins / (len(pos) * len(neg)))


def test_binned_auc_close_to_exact(spark, small_folder):
    exact = {r.model: r.auc for r in evaluation.holdout_roc_auc(spark, small_folder).collect()}
    binned = {r.model: r.auc for r in evaluation.holdout_roc_auc_binned(spark, small_folder).collect()}
    assert set(binned) == set(exact)
    assert all(abs(binned[m] - exact[m]) <= 0.005 for m in exact)


def test_random_split_law(spark, small_folder):
    split = modeling.random_validation_split(spark, small_folder)
    n = split.count()
    n_val = split.where(F.col("split") == "validation").count()
    assert abs(n_val - 0.34 * n) <= 4 * (0.2244 * n) ** 0.5 + 1
    assert split.drop("split").exceptAll(
        modeling.hash_validation_split(spark, small_folder).drop("split")).count() == 0


def test_dev_sample_law(spark, small_folder, tmp_path):
    sample = samples.write_dev_sample(spark, small_folder, str(tmp_path))
    raw = spark.read.parquet(os.path.join(small_folder, "train_clicks.parquet"))
    n = raw.count()
    assert abs(sample.count() - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1
    assert sample.exceptAll(raw).count() == 0
    again = samples.write_dev_sample(spark, small_folder, str(tmp_path / "again"))
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0


def test_preview_is_the_ordered_head(spark, small_folder):
    rows = checks.preview_train_rows(spark, small_folder).collect()
    order = ["ip", "time_index", "hour_of_day", "minute_of_hour", "second_of_minute",
             "app", "device", "os", "channel", "is_attributed"]
    keys = [tuple((v is not None, v) for v in (r[c] for c in order)) for r in rows]
    assert len(rows) == 5 and keys == sorted(keys)


def test_schema_check_flags_nothing_on_good_tables(spark, small_folder):
    report = checks.raw_schema_check(spark, small_folder)
    assert report.where(~F.col("ok")).count() == 0
    assert report.count() == 8 + 7 + 5 + 2


def test_stacked_sources_keep_every_row(spark, small_folder):
    stacked = encode.stacked_sources(spark, small_folder)
    counts = {r.source: r["count"] for r in stacked.groupBy("source").count().collect()}
    test_rows = spark.read.parquet(os.path.join(small_folder, "test_clicks.parquet")).count()
    assert counts["test"] == test_rows
    assert stacked.where((F.col("source") == "train") & F.col("click_id").isNotNull()).count() == 0


def test_end_to_end_submission_scores_every_click(spark, small_folder, tmp_path):
    sub = modeling.end_to_end_submission(spark, small_folder, str(tmp_path))
    test_ids = spark.read.parquet(os.path.join(small_folder, "test_clicks.parquet")).select("click_id")
    assert sub.count() == test_ids.count() == sub.select("click_id").distinct().count()
    assert test_ids.exceptAll(sub.select("click_id")).count() == 0
    assert sub.where((F.col("is_attributed") < 0) | (F.col("is_attributed") > 1)).count() == 0
    with open(next(p for p in (tmp_path / "submission.csv").iterdir()
                   if p.name.startswith("part-"))) as fh:
        assert fh.readline().strip() == "click_id,is_attributed"
