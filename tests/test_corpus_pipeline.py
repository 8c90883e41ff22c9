"""The quality stage of the corpus pipeline."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_quality_stage_learns_from_every_labelled_document(spark, tmp_path):
    # Made up for the test: 30,000 texts labelled as good, of which 50 are long, just enough for a band of their own.
    ids = spark.range(30_000).withColumnRenamed("id", "doc_id")
    ids.withColumn("quality", F.lit(1)).write.parquet(str(tmp_path / "labels.parquet"))
    long = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.sha1((F.col("doc_id") * 40 + i).cast("string"))))
    good = ids.withColumn("text", F.when(F.col("doc_id") < 50, long).otherwise("a short text"))
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghijklmnoprstuvw", k=6)) for _ in range(150)]
    other = " ".join(draw.choice(words) for _ in range(250))
    docs = good.union(spark.createDataFrame([(40_000, other)], good.schema)).select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").alias("n_chars"))
    kept = {row.doc_id for row in corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).select("doc_id").collect()}
    assert kept == set(range(50))
