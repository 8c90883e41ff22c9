"""Deduplication, time features and attached counts on the golden fixture."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clicklens.operators.counts import attach_count
from clicklens.operators.dedup import deduplicate
from clicklens.plans.featurize import featurize_test, featurize_train
from clicklens.sources.parquet import read_table

LN2 = math.log(2)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_train_features_match_golden(spark, golden_folder):
    f = featurize_train(read_table(spark, golden_folder, "train_clicks")).frame
    cols = ["ip", "app", "is_attributed", "time_index", "second_of_minute", "minute_of_hour",
            "hour_of_day", "day_of_month", "click_count", "ip_click_count"]
    got = _rows(f, cols)
    expected = sorted([
        (1, 9, 0, 0, 59, 59, 23, 1, LN2, 3),   # exact copies merge
        (1, 9, 1, 0, 59, 59, 23, 1, LN2, 3),   # conversion time ignored, label kept
        (1, 10, 0, 1, 1, 0, 0, 2, 0.0, 3),     # two seconds later is day 1; ln(1)
        (2, 10, 0, 1, 45, 30, 12, 2, LN2, 2),  # the later click counts
        (2, 10, 0, 2, 8, 7, 6, 3, LN2, 2),     # os is not in the count key
        (3, 2, 0, 2, 8, 7, 6, 3, 0.0, 1),      # a lone IP
    ])
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:8] == e[:8]
        assert math.isclose(g[8], e[8], abs_tol=1e-12)
        assert g[9] == e[9]


def test_test_features_use_own_origin_and_keep_ids(spark, golden_folder):
    f = featurize_test(read_table(spark, golden_folder, "test_clicks")).frame
    got = {r.click_id: (r.time_index, r.hour_of_day, r.day_of_month, r.click_count,
                        r.ip_click_count) for r in f.collect()}
    assert got[0] == (0, 4, 5, LN2, 2)
    assert got[1] == (0, 4, 5, LN2, 2)
    assert got[2] == (1, 5, 6, 0.0, 1)


def test_load_report_is_observed(spark, golden_folder):
    featured = featurize_train(read_table(spark, golden_folder, "train_clicks"))
    featured.frame.collect()
    report = featured.report_row()
    assert report["n_rows"] == 8 and report["n_columns"] == 8
    assert report["nulls_attributed_time"] == 6


def test_deduplicate_is_idempotent(spark, small_folder):
    raw = read_table(spark, small_folder, "train_clicks")
    once = deduplicate(raw, drop=["attributed_time"])
    twice = deduplicate(once)
    assert once.count() == twice.count()
    assert once.count() == once.distinct().count()


def test_null_key_gets_null_count(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 5), (2, 5)], "ip bigint, device int")
    out = attach_count(df, ["ip", "device"], "n").collect()
    assert sorted((r.ip, r.device, r.n) for r in out if r.device is not None) == [(1, 5, 1), (2, 5, 1)]
    assert [r.n for r in out if r.device is None] == [None, None]


def test_salted_heavy_keys_agree_with_plain_counts(spark, small_folder):
    raw = read_table(spark, small_folder, "train_clicks")
    salted = attach_count(raw, ["ip"], "n", min_heavy_rows=1, rows_per_salt=5)
    plain = raw.groupBy("ip").agg(F.count(F.lit(1)).alias("m"))
    joined = salted.join(plain, "ip")
    assert joined.count() == raw.count()
    assert joined.where(F.col("n") != F.col("m")).count() == 0


def test_hot_key_rows_spread_over_salt_buckets(spark):
    hot = [(0, i) for i in range(400)] + [(i, i) for i in range(1, 50)]
    df = spark.createDataFrame(hot, "ip bigint, v int").repartition(4)
    out = attach_count(df, ["ip"], "n", min_heavy_rows=100, rows_per_salt=50)
    assert {r.n for r in out.where("ip = 0").collect()} == {400}
    assert out.count() == 449


def test_wrong_schema_stops_the_job(spark, tmp_path):
    import pytest
    from clicklens.operators.quality import SchemaMismatch
    from clicklens.plans.featurize import featurize_train_clicks
    spark.createDataFrame([(1, "x")], "ip string, app string").write.parquet(
        str(tmp_path / "train_clicks.parquet"))
    with pytest.raises(SchemaMismatch, match="train_clicks.ip"):
        featurize_train_clicks(spark, str(tmp_path))


def test_nested_counts_match_brute_force_with_hot_and_null_keys(spark):
    from collections import Counter

    from clicklens.operators.counts import attach_nested_counts
    # made-up clicks: one hot ip, null devices and apps, repeated groups
    rows = [(0, i % 3 if i % 7 else None, i % 5 if i % 11 else None, i) for i in range(3000)]
    rows += [(ip, 1, ip % 4, ip) for ip in range(1, 400)]
    df = spark.createDataFrame(rows, "ip bigint, device int, app int, v int").repartition(6)
    out = attach_nested_counts(df, ["ip", "device", "app"], ["ip"], "fine", "coarse",
                               min_heavy_rows=50, rows_per_salt=20).collect()
    fine = Counter((r[0], r[1], r[2]) for r in rows)
    coarse = Counter(r[0] for r in rows)
    assert len(out) == len(rows)
    for r in out:
        expect_fine = None if r.device is None or r.app is None else fine[(r.ip, r.device, r.app)]
        assert r.fine == expect_fine
        assert r.coarse == coarse[r.ip]


def test_heavy_keys_get_buckets_in_proportion_to_their_rows(spark):
    from clicklens.operators.counts import heavy_key_set
    table = spark.createDataFrame([(1, 10_000), (2, 2_500), (3, 600), (4, 50)], "k int, n bigint")

    def buckets(min_share):
        return {r["__h_k"]: r["__buckets"] for r in heavy_key_set(
            table, ["k"], "n", min_share=min_share, min_heavy_rows=100, rows_per_salt=1000).collect()}

    assert buckets(0.001) == {1: 10, 2: 3, 3: 2}
    assert buckets(0.1) == {1: 10, 2: 3}
