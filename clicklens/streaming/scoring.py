"""Streaming scoring of processed unlabelled clicks with a fitted model.

New processed test files are assembled into feature vectors and scored by a
fitted logistic model as they arrive; ``click_id`` and the class-1
probability are appended to a Parquet file sink, exactly once across
restarts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicklens.operators.models import score
from clicklens.plans.modeling import model_frame, train_validate_logistic
from clicklens.session import run_folder


def start_scoring(spark: SparkSession, model: LogisticRegressionModel, processed_source: str,
                  out: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Score processed test rows streamed from ``processed_source``."""
    schema = spark.read.parquet(processed_source).schema
    rows = spark.readStream.schema(schema).parquet(processed_source)
    scored = score(model, model_frame(rows, label=None, keep=["click_id"]), ["click_id"],
                   "is_attributed")
    writer = (scored.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_score_test_clicks(spark: SparkSession, folder: str,
                             out_folder: str | None = None) -> DataFrame:
    """Fit the validated model, then score streamed processed test clicks."""
    base = out_folder or run_folder(spark, "stream_score_test_clicks")
    train_validate_logistic(spark, folder, base).collect()
    model = LogisticRegressionModel.load(f"{base}/logistic_model")
    start_scoring(spark, model, f"{base}/processed_test.parquet", f"{base}/scores",
                  f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/scores")
