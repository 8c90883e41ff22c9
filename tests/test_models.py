"""Class weights, the converged closed form, and the validation AUC floor."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clicklens.operators.models import (fit_logistic, positive_class_weight,
                                        saved, score, with_class_weights)
from clicklens.plans import modeling
from clicklens.plans.modeling import logistic_hash_split_auc
from clicklens.session import SPLIT_BYTES
from clicklens.sources.parquet import write_parquet


def test_classes_carry_equal_weight(spark, small_folder):
    df = spark.read.parquet(os.path.join(small_folder, "train_clicks.parquet")) \
        .withColumnRenamed("is_attributed", "label")
    w = with_class_weights(df, "label", "w")
    totals = {r.label: r.t for r in w.groupBy("label").agg(F.sum("w").alias("t")).collect()}
    assert totals[1] == pytest.approx(totals[0])


def test_single_class_fails_clearly(spark):
    df = spark.createDataFrame([(0,), (0,)], "label int")
    with pytest.raises(ValueError, match="both classes"):
        positive_class_weight(df, "label")


def test_converged_logistic_matches_closed_form(spark, tmp_path):
    # made-up rows: three categories one-hot encoded with the last dropped
    rows = ([(Vectors.dense([1.0, 0.0]), 1)] * 6 + [(Vectors.dense([1.0, 0.0]), 0)] * 14
            + [(Vectors.dense([0.0, 1.0]), 1)] * 2 + [(Vectors.dense([0.0, 1.0]), 0)] * 38
            + [(Vectors.dense([0.0, 0.0]), 1)] * 1 + [(Vectors.dense([0.0, 0.0]), 0)] * 39)
    df = spark.createDataFrame(rows, ["features", "label"])
    w = positive_class_weight(df, "label")
    model = saved(fit_logistic(with_class_weights(df, "label", "attrib_weights", w),
                               maxIter=100, tol=1e-12), str(tmp_path / "m"))
    got = {tuple(r.features): r.score for r in
           score(model, df.dropDuplicates(["features"]), ["features"]).collect()}
    for vec, pos, neg in (((1.0, 0.0), 6, 14), ((0.0, 1.0), 2, 38), ((0.0, 0.0), 1, 39)):
        assert got[vec] == pytest.approx(w * pos / (w * pos + neg), abs=1e-6)


def test_hash_split_logistic_reaches_auc_floor(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    row = logistic_hash_split_auc(spark, folder).first()
    assert row.n_fit + row.n_validation > 0
    assert row.validation_auc >= 0.70


def test_forest_importances_match_the_saved_forest(spark, small_folder, tmp_path):
    from pyspark.ml.classification import RandomForestClassificationModel

    from clicklens.columns import NUMERIC_FEATURES
    from clicklens.plans.modeling import forest_feature_importances

    out = str(tmp_path / "forest")
    rows = forest_feature_importances(spark, small_folder, out).orderBy("position").collect()
    expected = RandomForestClassificationModel.load(f"{out}/forest_model").featureImportances
    assert len(rows) == expected.size
    assert [r["position"] for r in rows] == list(range(expected.size))
    assert [r["importance"] for r in rows] == pytest.approx(expected.toArray().tolist(), abs=0)
    assert all(r["importance"] >= 0 for r in rows)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    ranked = sorted(rows, key=lambda r: r["importance_rank"])
    assert [r["importance_rank"] for r in ranked] == list(range(1, len(rows) + 1))
    assert all((a["importance"], -a["position"]) >= (b["importance"], -b["position"])
               for a, b in zip(ranked, ranked[1:]))
    names = [r["feature"] for r in rows]
    assert names[:8] == NUMERIC_FEATURES
    assert all(n is not None and "=" in n for n in names[8:])


def test_closed_form_fits_one_row_per_app_and_label(spark, golden_folder, monkeypatch):
    fitted = []
    monkeypatch.setattr(modeling, "fit_logistic", lambda rows, **params: fitted.append(rows) or fit_logistic(rows, **params))
    found = modeling.logistic_closed_form_by_app(spark, golden_folder)
    assert sum(row.n_rows for row in found.collect()) == 6
    assert fitted[0].count() == 4


def test_fit_splits_stored_tables_finely(spark, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, rows: seen.append(spark.conf.get("spark.sql.files.maxPartitionBytes")))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    fit_logistic(spark.range(1))
    assert seen == [str(SPLIT_BYTES)] and spark.conf.get("spark.sql.files.maxPartitionBytes") == before
    values = spark.range(6_000_000).select(F.xxhash64("id").alias("value")).coalesce(1)
    stored = pq.ParquetFile(glob.glob(f"{write_parquet(values, str(tmp_path / 'values'))}/*.parquet")[0])
    assert stored.num_row_groups > 1
