"""ROC metrics against a hand-computed fixture and brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from clicklens.operators.metrics import (confusion_at, cumulative, roc_auc,
                                         roc_auc_binned, roc_auc_of_counts, roc_curve,
                                         score_histogram)

# Made-up labels and scores with a tie across classes.
FIXTURE = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.4), (0, 0.3), (0, 0.1)]


def _frame(spark, rows):
    return spark.createDataFrame([("m", lab, s) for lab, s in rows],
                                 "model string, label int, score double")


def brute_auc(rows):
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab != 1]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_fixture_auc(spark):
    auc = roc_auc(_frame(spark, FIXTURE), ["model"], "score", "label").first()
    assert (auc.n_rows, auc.n_positive) == (6, 3)
    assert auc.auc == pytest.approx(7.5 / 9)


def test_curve_points_and_area(spark):
    df = _frame(spark, FIXTURE)
    pts = sorted(((r.threshold, r.fpr, r.tpr) for r in
                  roc_curve(df, ["model"], "score", "label").collect()), reverse=True)
    third, two_thirds = 1 / 3, 2 / 3
    expected = [(0.0, third), (third, two_thirds), (third, 1.0), (two_thirds, 1.0), (1.0, 1.0)]
    assert [x for _, f, t in pts for x in (f, t)] == pytest.approx(
        [x for pair in expected for x in pair])
    area, prev = 0.0, (0.0, 0.0)
    for _, f, t in pts:
        area += (f - prev[0]) * (t + prev[1]) / 2
        prev = (f, t)
    assert area == pytest.approx(7.5 / 9)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_matches_brute_force_with_ties(spark, seed):
    rng = random.Random(seed)
    rows = [(int(rng.random() < 0.2), round(rng.random(), 1)) for _ in range(300)]
    got = roc_auc(_frame(spark, rows), ["model"], "score", "label").first().auc
    assert got == pytest.approx(brute_auc(rows))
    binned = roc_auc_binned(_frame(spark, rows), ["model"], "score", "label", 1000).first().auc
    assert binned == pytest.approx(brute_auc(rows))


def test_binned_auc_close_when_downsampled(spark):
    rng = random.Random(7)
    rows = [(int(rng.random() < 0.3), rng.random()) for _ in range(3000)]
    exact = brute_auc(rows)
    binned = roc_auc_binned(_frame(spark, rows), ["model"], "score", "label", 100).first().auc
    assert abs(binned - exact) < 0.01


def test_single_class_gives_null_auc(spark):
    df = _frame(spark, [(0, 0.1), (0, 0.5)])
    assert roc_auc(df, ["model"], "score", "label").first().auc is None


def test_cumulative_is_a_running_sum(spark):
    df = spark.createDataFrame([("a", i, 1) for i in range(100)] + [("b", i, 2) for i in range(50)],
                               "g string, k int, v int").repartition(5)
    out = cumulative(df, ["g"], "k", ["v"], partitions=4).collect()
    for r in out:
        assert r.cum_v == (r.k + 1) * (1 if r.g == "a" else 2)


def test_histogram_and_confusion(spark):
    df = _frame(spark, FIXTURE + [(1, 1.0), (0, 0.5)])
    hist = {r.bin: (r.n_rows, r.n_positive) for r in
            score_histogram(df, ["model"], "score", "label").collect()}
    assert len(hist) == 10 and hist[9] == (2, 2) and hist[2] == (0, 0) and hist[5] == (1, 0)
    c = confusion_at(df, ["model"], "score", "label").first()
    assert (c.tp, c.fp, c.tn, c.fn) == (3, 1, 3, 1)
    assert c.precision == pytest.approx(0.75) and c.recall == pytest.approx(0.75)
    assert df.where(F.col("score") == 0.5).count() == 1


def test_auc_of_more_pairs_than_a_long_holds(spark):
    counts = spark.createDataFrame([("m", 0.2, 10**9, 75 * 10**9), ("m", 0.7, 4 * 10**9, 25 * 10**9)],
                                   "model string, score double, pos long, neg long")
    found = roc_auc_of_counts(counts, ["model"]).first()
    assert found.auc == pytest.approx(0.2 * 0.375 + 0.8 * 0.875)
