"""Model jobs: weighted logistic regression, random forest, test scoring.

Models read the processed tables written by the encoding job: those in the
folder ``processed`` when it is given, else tables built from the raw clicks.
Class weights are (N - P) / P over all processed training rows, computed
before the split.  Validation AUC is the exact,
distributed computation of ``clicklens.operators.metrics``.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.columns import (CATEGORY_COLUMNS, FIT_WEIGHTS, NUMERIC_FEATURES,
                               SPLIT_SEED)
from clicklens.operators.encoding import CategoryEncoder, assemble
from clicklens.operators.metrics import roc_auc
from clicklens.operators.models import (fit_forest, fit_logistic,
                                        positive_class_weight, saved, score,
                                        with_class_weights)
from clicklens.operators.profiling import score_summary
from clicklens.operators.sampling import hash_split, random_split
from clicklens.plans.encode import (FIRST_DAY, VECTOR_COLUMNS,
                                    ProcessedTables, build_processed_tables,
                                    open_processed_tables)
from clicklens.plans.featurize import featurize_train
from clicklens.session import checkpointed, run_folder
from clicklens.sources.parquet import read_parquet, read_table, write_parquet
from clicklens.sources.scorefiles import (write_score_lines,
                                          write_submission_csv)

log = logging.getLogger(__name__)

# Key of the repeatable hash split of labelled clicks, which have no id.
HASH_SPLIT_KEYS = ["ip", "time_index", "hour_of_day", "minute_of_hour", "second_of_minute"]
# Plain columns that the seeded random split of a model frame draws by.
SPLIT_LEAD_COLUMNS = HASH_SPLIT_KEYS


def model_frame(processed: DataFrame, *, label: str | None = "is_attributed",
                keep: list[str] | None = None) -> DataFrame:
    """``features`` (+ ``label``, + ``keep``) from processed rows.

    Features are the eight numeric columns then the four one-hot vectors;
    a null ``click_count`` reads as 0.  Days count from the table's first click
    without a broken clock, so that labelled and unlabelled clicks both begin
    at day 0.
    """
    first_day = processed.schema["time_index"].metadata.get(FIRST_DAY, 0)
    numeric = ["__day" if name == "time_index" else name for name in NUMERIC_FEATURES]
    df = assemble(processed.withColumn("__day", F.col("time_index") - first_day), numeric, VECTOR_COLUMNS,
                  "features", fill_null=["click_count"])
    cols = [*(keep or []), "features"]
    if label:
        cols.append(F.col(label).alias("label"))
    return df.select(*cols)


def weighted_training_frame(processed_train: DataFrame, keep: list[str] | None = None
                            ) -> tuple[DataFrame, float]:
    """Model frame with ``attrib_weights`` over all processed training rows.

    Returns the frame and the positive-class weight (N - P) / P.
    """
    frame = model_frame(processed_train, keep=keep)
    weight = positive_class_weight(frame, "label")
    return with_class_weights(frame, "label", "attrib_weights", weight), weight


VALIDATION_SCHEMA = ("n_fit bigint, n_validation bigint, positive_weight double, "
                     "validation_auc double")


def validate_model(split: DataFrame, model_path: str, *, model: str = "logistic",
                   **params) -> tuple[int, int, float | None]:
    """Fit on the ``fit`` rows of ``split``, save the model, and score the rest.

    Returns ``(n_fit, n_validation, validation AUC)``.
    """
    fit_rows = split.where(F.col("split") == "fit")
    fit = fit_logistic if model == "logistic" else fit_forest
    fitted = saved(fit(fit_rows, **params), model_path)
    validation = score(fitted, split.where(F.col("split") == "validation"), ["label"])
    auc = roc_auc(validation.withColumn("__all", F.lit(1)), ["__all"], "score", "label").first()
    return fit_rows.count(), auc["n_rows"] if auc else 0, auc["auc"] if auc else None


def processed_tables(spark: SparkSession, folder: str, out: str, processed: str | None) -> ProcessedTables:
    """The tables in the folder ``processed``, or new ones written to ``out``."""
    return open_processed_tables(spark, processed) if processed else build_processed_tables(spark, folder, out)


def _processed_train(spark: SparkSession, folder: str, out: str, processed: str | None) -> DataFrame:
    return read_parquet(spark, processed_tables(spark, folder, out, processed).train_path)


def train_validate_logistic(spark: SparkSession, folder: str,
                            out_folder: str | None = None, processed: str | None = None) -> DataFrame:
    """Weighted logistic regression on a seeded 66/34 random split; validation AUC.

    The fitted model is saved under ``<out_folder>/logistic_model`` for
    scoring the unlabelled clicks.
    """
    out = out_folder or run_folder(spark, "train_validate_logistic")
    frame, weight = weighted_training_frame(_processed_train(spark, folder, out, processed),
                                            keep=SPLIT_LEAD_COLUMNS)
    split = random_split(frame, FIT_WEIGHTS, SPLIT_SEED, keys=SPLIT_LEAD_COLUMNS)
    n_fit, n_val, auc = validate_model(split, f"{out}/logistic_model")
    return spark.createDataFrame([(n_fit, n_val, weight, auc)], VALIDATION_SCHEMA)


def logistic_hash_split_auc(spark: SparkSession, folder: str,
                            out_folder: str | None = None, processed: str | None = None) -> DataFrame:
    """Weighted logistic regression on the repeatable hash split; validation AUC."""
    out = out_folder or run_folder(spark, "logistic_hash_split_auc")
    frame, weight = weighted_training_frame(_processed_train(spark, folder, out, processed),
                                            keep=HASH_SPLIT_KEYS)
    split = hash_split(frame, HASH_SPLIT_KEYS, SPLIT_SEED)
    n_fit, n_val, auc = validate_model(split, f"{out}/logistic_model")
    return spark.createDataFrame([(n_fit, n_val, weight, auc)], VALIDATION_SCHEMA)


def train_validate_forest(spark: SparkSession, folder: str,
                          out_folder: str | None = None, processed: str | None = None, **params) -> DataFrame:
    """Unweighted random forest (200 trees, depth 20) on the seeded random split."""
    out = out_folder or run_folder(spark, "train_validate_forest")
    frame = model_frame(_processed_train(spark, folder, out, processed), keep=SPLIT_LEAD_COLUMNS)
    split = random_split(frame, FIT_WEIGHTS, SPLIT_SEED, keys=SPLIT_LEAD_COLUMNS)
    n_fit, n_val, auc = validate_model(split, f"{out}/forest_model", model="forest", **params)
    return spark.createDataFrame([(n_fit, n_val, auc)],
                                 "n_fit bigint, n_validation bigint, validation_auc double")


def feature_names(encoder: CategoryEncoder) -> DataFrame:
    """``position, feature``: the name of every position of the feature vector.

    The eight numeric columns come first, then one ``<column>=<value>`` entry
    per one-hot slot in vocabulary order (the dropped last value has none).
    """
    vocabulary = encoder.vocabulary
    names = vocabulary.sparkSession.createDataFrame(list(enumerate(NUMERIC_FEATURES)), "position int, feature string")
    start = len(NUMERIC_FEATURES)
    for c in CATEGORY_COLUMNS:
        slots = vocabulary.where((F.col("column_name") == c) & (F.col("vocab_index") < encoder.vector_width(c)))
        names = names.union(slots.select(F.col("vocab_index") + start, F.concat(F.lit(f"{c}="), "value")))
        start += encoder.vector_width(c)
    return names


def fit_logistic_coefficients(spark: SparkSession, folder: str,
                              out_folder: str | None = None, processed: str | None = None) -> DataFrame:
    """Coefficients and intercept of the weighted logistic regression.

    One row per feature position with its source column, then the intercept
    (position null).
    """
    out = out_folder or run_folder(spark, "fit_logistic_coefficients")
    tables = processed_tables(spark, folder, out, processed)
    frame, _ = weighted_training_frame(read_parquet(spark, tables.train_path),
                                       keep=SPLIT_LEAD_COLUMNS)
    split = random_split(frame, FIT_WEIGHTS, SPLIT_SEED, keys=SPLIT_LEAD_COLUMNS)
    fitted = saved(fit_logistic(split.where(F.col("split") == "fit")), f"{out}/logistic_model")
    weights = spark.createDataFrame(list(enumerate(fitted.coefficients.toArray().tolist())),
                                    "position int, coefficient double")
    intercept = spark.createDataFrame([(None, "intercept", fitted.intercept)],
                                      "position int, feature string, coefficient double")
    return (weights.join(feature_names(tables.encoder), "position", "left")
            .select("position", "feature", "coefficient").union(intercept))


def forest_feature_importances(spark: SparkSession, folder: str,
                               out_folder: str | None = None, processed: str | None = None, **params) -> DataFrame:
    """Impurity importance of every processed feature in the random forest.

    The forest is the one the forest validation job fits (unweighted, 200
    trees, depth 20, seeded) on the fit side of the same seeded split.  Its
    importances are the mean decrease in impurity per feature, normalised to
    sum to 1.  One row per feature position, with the feature's name and its
    rank (1 = most important, ties by position), so the ranking can be set
    beside the logistic coefficients.  The model is saved under
    ``<out_folder>/forest_model``; only the importance vector, one value per
    feature, reaches the driver.
    """
    out = out_folder or run_folder(spark, "forest_feature_importances")
    tables = processed_tables(spark, folder, out, processed)
    frame = model_frame(read_parquet(spark, tables.train_path), keep=SPLIT_LEAD_COLUMNS)
    split = random_split(frame, FIT_WEIGHTS, SPLIT_SEED, keys=SPLIT_LEAD_COLUMNS)
    fitted = saved(fit_forest(split.where(F.col("split") == "fit").drop("split"), **params),
                   f"{out}/forest_model")
    values = fitted.featureImportances.toArray().tolist()
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    ranked = spark.createDataFrame([(i, values[i], r + 1) for r, i in enumerate(order)],
                                   "position int, importance double, importance_rank int")
    return (ranked.join(feature_names(tables.encoder), "position", "left")
            .select("position", "feature", "importance", "importance_rank"))


def score_test_clicks(spark: SparkSession, folder: str,
                      out_folder: str | None = None, processed: str | None = None) -> DataFrame:
    """Score every unlabelled click with the validated logistic model.

    Writes ``scores.csv`` (headerless ``id,score`` lines with 10 decimals)
    under ``out_folder`` and logs the score summary.  Returns
    ``click_id, is_attributed`` with the model's probabilities unrounded,
    saved once as ``scores.parquet``.
    """
    out = out_folder or run_folder(spark, "score_test_clicks")
    train_validate_logistic(spark, folder, out, processed).collect()
    model = LogisticRegressionModel.load(f"{out}/logistic_model")
    processed_test = read_parquet(spark, f"{processed or out}/processed_test.parquet")
    scores = score(model, model_frame(processed_test, label=None, keep=["click_id"]),
                   ["click_id"], "is_attributed")
    scores = read_parquet(spark, write_parquet(scores, f"{out}/scores.parquet"))
    write_score_lines(scores, f"{out}/scores.csv")
    log.info("score summary: %s", score_summary(scores, "is_attributed", "click_id").first())
    return scores


def test_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, minimum, maximum and mean of the test-click scores."""
    return score_summary(score_test_clicks(spark, folder), "is_attributed", "click_id")


def end_to_end_submission(spark: SparkSession, folder: str,
                          out_folder: str | None = None, processed: str | None = None) -> DataFrame:
    """Raw clicks to a headered submission file, through every stage.

    Featurize, encode, fit the weighted logistic regression, validate, score
    the unlabelled clicks and write ``submission.csv`` with the header
    ``click_id,is_attributed``.  Returns the submission rows read back.
    """
    out = out_folder or run_folder(spark, "end_to_end_submission")
    scores = score_test_clicks(spark, folder, out, processed)
    write_submission_csv(scores, f"{out}/submission.csv")
    return (spark.read.option("header", True)
            .schema("click_id bigint, is_attributed double").csv(f"{out}/submission.csv"))


def logistic_closed_form_by_app(spark: SparkSession, folder: str,
                                out_folder: str | None = None, processed: str | None = None) -> DataFrame:
    """Converged weighted logistic regression on the app vector alone, per app.

    The last-ranked app and a null app share the all-zero vector and form
    one group, reported with a null app.  Each group's fitted probability
    converges to w*pos / (w*pos + neg).  Clicks of one app and label are alike
    to the model, so they enter as one row with their summed weight.
    """
    out = out_folder or run_folder(spark, "logistic_closed_form_by_app")
    tables = processed_tables(spark, folder, out, processed)
    clicks = read_parquet(spark, tables.train_path).select(F.col("app_vector").alias("features"), F.col("is_attributed").alias("label"))
    weight = positive_class_weight(clicks)
    alike = checkpointed(clicks.groupBy("features", "label").agg(F.count(F.lit(1)).alias("n")), "clicks_by_app")
    frame = with_class_weights(alike, weight=weight).withColumn("attrib_weights", F.col("attrib_weights") * F.col("n"))
    fitted = saved(fit_logistic(frame, maxIter=100, tol=1e-12), f"{out}/app_only_model")
    width = tables.encoder.vector_width("app")
    pos = F.array_position(vector_to_array("features"), F.lit(1.0)) - 1
    scored = score(fitted, frame.withColumn("__slot", pos.cast("int")), ["__slot", "label", "n"])
    groups = scored.groupBy("__slot").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("n_positive"),
        F.first("score").alias("score"))
    apps = (tables.encoder.vocabulary.where((F.col("column_name") == "app") & (F.col("vocab_index") < width))
            .select(F.col("vocab_index").alias("__slot"), F.col("value").alias("app")))
    return (groups.join(apps, "__slot", "left")
            .select("app", "n_rows", "n_positive", F.col("score").cast("double")))


def hash_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Featured labelled clicks tagged ``fit``/``validation`` by a key hash."""
    f = featurize_train(read_table(spark, folder, "train_clicks"), observe=False).frame
    return hash_split(f, HASH_SPLIT_KEYS, SPLIT_SEED)


HASH_VALIDATION_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks),
o AS (SELECT CAST(floor(epoch(min(click_time)) / 86400) AS INTEGER) AS d0 FROM train_clicks),
f AS (SELECT *, CAST(floor(epoch(click_time) / 86400) AS INTEGER) - (SELECT d0 FROM o) AS time_index,
             CAST(floor(epoch(click_time)) % 60 AS INTEGER) AS second_of_minute,
             CAST(floor(epoch(click_time) / 60) % 60 AS INTEGER) AS minute_of_hour,
             CAST(floor(epoch(click_time) / 3600) % 24 AS INTEGER) AS hour_of_day,
             CAST(dayofmonth(DATE '1970-01-01' + CAST(floor(epoch(click_time) / 86400) AS INTEGER)) AS INTEGER) AS day_of_month
      FROM d),
c1 AS (SELECT ip, device, app, ln(count(*)) AS click_count FROM d WHERE device IS NOT NULL AND app IS NOT NULL GROUP BY ALL),
c2 AS (SELECT ip, count(*)::BIGINT AS ip_click_count FROM d GROUP BY ip)
SELECT f.ip, f.app, f.device, f.os, f.channel, time_index, second_of_minute, minute_of_hour, hour_of_day, day_of_month,
       c1.click_count, c2.ip_click_count, f.is_attributed,
       CASE WHEN ('0x' || substr(md5(concat_ws(':', '1234', f.ip, time_index, hour_of_day, minute_of_hour, second_of_minute)), 1, 8))::UBIGINT % 100 < 66
            THEN 'fit' ELSE 'validation' END AS split
FROM f LEFT JOIN c1 ON f.ip = c1.ip AND f.device = c1.device AND f.app = c1.app
       LEFT JOIN c2 ON f.ip = c2.ip
"""


def random_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Featured labelled clicks split 0.66/0.34 at random with seed 1234."""
    f = featurize_train(read_table(spark, folder, "train_clicks"), observe=False).frame
    return random_split(f, FIT_WEIGHTS, SPLIT_SEED)
