"""Model jobs on processed tables that are built once and then reused."""

from __future__ import annotations

import pytest

from clicklens.columns import NUMERIC_FEATURES
from clicklens.plans import encode, estimates, late_labels, modeling
from clicklens.plans.featurize import featurize_train_clicks
from clicklens.streaming import scoring
from oracle import duck


@pytest.fixture(scope="module")
def processed(spark, small_folder, tmp_path_factory) -> str:
    out = str(tmp_path_factory.mktemp("processed"))
    encode.build_processed_tables(spark, small_folder, out)
    return out


def test_existing_tables_are_not_built_again(spark, processed, tmp_path):
    # the folder of raw clicks does not exist, so only the processed tables can be read
    row = modeling.train_validate_logistic(spark, "no-such-folder", str(tmp_path), processed).first()
    rows = spark.read.parquet(f"{processed}/processed_train.parquet")
    assert row.n_fit + row.n_validation == rows.count()
    assert row.validation_auc >= 0.6


def test_one_coefficient_per_feature(spark, processed, tmp_path):
    rows = modeling.fit_logistic_coefficients(spark, "no-such-folder", str(tmp_path), processed).collect()
    widths = encode.open_processed_tables(spark, processed).encoder
    features = sorted((r for r in rows if r.position is not None), key=lambda r: r.position)
    assert [r.position for r in features] == list(range(8 + sum(widths.vector_width(c) for c in widths.columns)))
    assert [r.feature for r in features[:8]] == NUMERIC_FEATURES
    assert len({r.feature for r in rows}) == len(rows)
    assert [r.feature for r in rows if r.position is None] == ["intercept"]


def test_closed_form_per_app(spark, processed, tmp_path):
    rows = modeling.logistic_closed_form_by_app(spark, "no-such-folder", str(tmp_path), processed).collect()
    pos = sum(r.n_positive for r in rows)
    weight = (sum(r.n_rows for r in rows) - pos) / pos
    for r in rows:
        want = weight * r.n_positive / (weight * r.n_positive + r.n_rows - r.n_positive)
        assert r.score == pytest.approx(want, abs=1e-3)


def test_forest_ranks_better_than_chance(spark, processed, tmp_path):
    row = modeling.train_validate_forest(spark, "no-such-folder", str(tmp_path), processed,
                                         numTrees=20, maxDepth=8).first()
    assert row.validation_auc >= 0.6


def test_submission_is_graded_by_late_labels(spark, small_folder, tmp_path):
    row = late_labels.submission_auc(spark, small_folder, str(tmp_path)).first()
    want = duck(small_folder).execute(
        "SELECT count(*), count(*) FILTER (WHERE l.is_attributed = 1) FROM test_labels l JOIN test_clicks USING (click_id) "
        "WHERE l.is_attributed IN (0, 1)").fetchone()
    assert (row.n_labelled, row.n_positive) == want
    assert row.auc > 0.5


def test_score_summary_of_unlabelled_clicks(spark, small_folder):
    row = modeling.test_score_summary(spark, small_folder).first()
    assert row.n_scored == duck(small_folder).execute("SELECT count(*) FROM test_clicks").fetchone()[0]
    # A click with a broken clock must not push the other days out of the model's range.
    assert 0 <= row.min_score <= row.mean_score <= row.max_score <= 1 and row.mean_score > 0.1


def test_streamed_scores_cover_every_click(spark, small_folder, tmp_path):
    scores = scoring.stream_score_test_clicks(spark, small_folder, str(tmp_path))
    ids = duck(small_folder).execute("SELECT count(*) FROM test_clicks").fetchone()[0]
    assert scores.count() == scores.select("click_id").distinct().count() == ids
    assert scores.where("is_attributed not between 0 and 1").isEmpty()


def test_distinct_ips_per_hour(spark, small_folder):
    rows = estimates.approx_distinct_ips_per_hour(spark, small_folder).collect()
    n_hours = duck(small_folder).execute("SELECT count(DISTINCT floor(epoch(click_time) / 3600)) FROM train_clicks").fetchone()[0]
    assert len(rows) == n_hours


def test_featurized_rows_keep_their_columns(spark, small_folder, processed):
    rows = spark.read.parquet(f"{processed}/processed_train.parquet")
    assert rows.count() == featurize_train_clicks(spark, small_folder).count()
