"""Calibration, grading, the schema guard, and streams that stop and start again."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F
from clicklens.plans import checks, evaluation, late_labels, submission
from clicklens.sources.parquet import read_table
from oracle import duck


def _isotonic(rows):
    """Pool adjacent violators over (score, n, positives), by the textbook loop."""
    blocks = []
    for score, n, pos in sorted(rows):
        blocks.append([[score], n, pos])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            scores, n, pos = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + n, blocks[-1][2] + pos]
    return {s: pos / n for scores, n, pos in blocks for s in scores}


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_calibrated_rates_are_the_isotonic_fit(spark, folder, request):
    rows = evaluation.calibrate_model_scores(spark, request.getfixturevalue(folder)).collect()
    assert {r.model for r in rows} == {"logistic", "forest"}
    for model in ("logistic", "forest"):
        mine = [r for r in rows if r.model == model]
        want = _isotonic([(r.score, r.n_rows, r.n_positive) for r in mine])
        assert len(want) == len(mine)
        assert all(r.calibrated_rate == pytest.approx(want[r.score], abs=1e-9) for r in mine)


def test_score_file_grade_matches_all_pairs(spark, small_folder):
    row = late_labels.grade_score_file(spark, small_folder).first()
    scores = {r.click_id: r.is_attributed for r in
              submission.accepted_scores(read_table(spark, small_folder, "score_lines")).collect()}
    known = duck(small_folder).execute("SELECT l.click_id, l.is_attributed FROM test_labels l JOIN test_clicks USING (click_id) "
                                       "WHERE l.is_attributed IN (0, 1)").fetchall()
    pos = [scores[i] for i, label in known if label == 1 and i in scores]
    neg = [scores[i] for i, label in known if label == 0 and i in scores]
    wins = sum((p > n) + 0.5 * (p == n) for p, n in itertools.product(pos, neg))
    assert (row.n_labelled, row.n_missing, row.n_positive) == (len(known), len(known) - len(pos) - len(neg), len(pos))
    assert row.auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_empty_table_validates_to_an_empty_result(spark, small_folder, tmp_path):
    read_table(spark, small_folder, "train_clicks").limit(0).write.parquet(str(tmp_path / "train_clicks.parquet"))
    assert checks.validate_train_clicks(spark, str(tmp_path), str(tmp_path / "out")).count() == 0


def _halves(spark, folder, name):
    rows = read_table(spark, folder, name)
    return [rows.where(F.pmod(F.xxhash64("click_id"), F.lit(2)) == part) for part in (0, 1)]
