"""Scoring raw clicks as they arrive, from state saved at training time.

A click's features come from itself and from the labelled clicks: how often
its IP, and its IP, device and app, occur there, and their vocabularies.
Other new clicks have no influence, so a click scores the same whenever and
with whatever it arrives.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.columns import (CATEGORY_COLUMNS, COMPOSITE_COUNT_KEYS,
                               FIT_WEIGHTS, SPLIT_SEED)
from clicklens.functions.time import time_parts
from clicklens.operators.encoding import CategoryEncoder, build_vocabularies, fit_encoder
from clicklens.operators.models import score
from clicklens.operators.quality import broken_clock
from clicklens.operators.sampling import random_split
from clicklens.plans.featurize import add_activity_counts, deduplicated_train
from clicklens.plans.modeling import (SPLIT_LEAD_COLUMNS, model_frame,
                                      validate_model, weighted_training_frame)
from clicklens.session import checkpointed, path_exists, run_folder
from clicklens.sources.parquet import read_parquet, write_parquet
from clicklens.streaming.clicks import table_stream


def _encoder(spark: SparkSession, state: str) -> CategoryEncoder:
    return fit_encoder(read_parquet(spark, f"{state}/vocabulary.parquet"), CATEGORY_COLUMNS, keep_unseen=True)


def _time_features(clicks: DataFrame, state: str) -> DataFrame:
    """Time features with the saved first day as day 0."""
    first = read_parquet(clicks.sparkSession, f"{state}/first_click.parquet").first()[0]
    return clicks.withColumns(time_parts("click_time", F.timestamp_seconds(F.lit(first))))


def save_scoring_state(spark: SparkSession, folder: str, state: str) -> None:
    """Save counts, vocabularies, the first day and a fitted model under ``state``.

    A state that was saved completely before stays as it is.
    """
    if path_exists(spark, f"{state}/complete.parquet"):
        return
    clicks = deduplicated_train(spark, folder)
    first = clicks.where(~broken_clock()).agg(F.unix_seconds(F.min("click_time")))
    write_parquet(first.toDF("first_click"), f"{state}/first_click.parquet")
    rows = checkpointed(add_activity_counts(_time_features(clicks, state)), "arriving_training_rows")
    write_parquet(rows.groupBy("ip").agg(F.count(F.lit(1)).alias("ip_click_count")), f"{state}/ip_counts.parquet")
    write_parquet(rows.dropna(subset=COMPOSITE_COUNT_KEYS).groupBy(*COMPOSITE_COUNT_KEYS)
                  .agg(F.log(F.count(F.lit(1))).alias("click_count")), f"{state}/click_counts.parquet")
    write_parquet(build_vocabularies([rows], CATEGORY_COLUMNS), f"{state}/vocabulary.parquet")
    encoder = _encoder(spark, state)
    processed = read_parquet(spark, write_parquet(encoder.one_hot(encoder.index(rows)), f"{state}/training_rows.parquet"))
    frame, _ = weighted_training_frame(processed, keep=SPLIT_LEAD_COLUMNS)
    validate_model(random_split(frame, FIT_WEIGHTS, SPLIT_SEED, keys=SPLIT_LEAD_COLUMNS), f"{state}/logistic_model")
    write_parquet(spark.range(1), f"{state}/complete.parquet")


def score_clicks(clicks: DataFrame, state: str) -> DataFrame:
    """Scores of raw clicks, batch or stream, from the state that was saved."""
    spark = clicks.sparkSession
    rows = (_time_features(clicks, state)
            .join(read_parquet(spark, f"{state}/ip_counts.parquet"), "ip", "left")
            .join(read_parquet(spark, f"{state}/click_counts.parquet"), COMPOSITE_COUNT_KEYS, "left")
            .withColumns({"ip_click_count": F.coalesce("ip_click_count", F.lit(0)), "known_count": F.col("click_count")}))
    encoder = _encoder(spark, state)
    features = model_frame(encoder.one_hot(encoder.index(rows)), label=None,
                           keep=["click_id", "ip_click_count", "known_count"])
    model = LogisticRegressionModel.load(f"{state}/logistic_model")
    return (score(model, features, ["click_id", "ip_click_count", "known_count"], "is_attributed")
            .withColumnRenamed("known_count", "click_count"))


def start_scoring(clicks: DataFrame, state: str, out: str, checkpoint: str) -> StreamingQuery:
    """Append the score of every streamed raw click to ``out``, once each, also after a restart."""
    return (score_clicks(clicks, state).writeStream.outputMode("append").format("parquet").trigger(availableNow=True)
            .option("checkpointLocation", checkpoint).option("path", out).start())


def score_arriving_clicks(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Save the state from the labelled clicks, then score the unlabelled ones as a stream.

    A later call with the same ``out_folder`` goes on with the saved state and
    scores only new clicks.
    """
    out = out_folder or run_folder(spark, "score_arriving_clicks")
    save_scoring_state(spark, folder, f"{out}/state")
    start_scoring(table_stream(spark, folder, "test_clicks"), f"{out}/state", f"{out}/scores",
                  f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/scores")
