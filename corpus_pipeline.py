"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, folder)``, works on every row that the stage
before it kept, and returns the columns of ``documents``; the last returns
token ids.  ``folder`` holds the tables that a stage reads besides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import bpe, exact_dedup, jobs, mixing, quality_rules, simhash
from clicklens.session import checkpointed, table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    columns = ("doc_id", "text", "lang", "source", "n_chars")
    limits = jobs.quality_limits(spark, folder, docs)
    return quality_rules.judge_quality(docs, limits, columns).where("kept").select(*columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates.

    Documents without an id cannot be told apart, so all of them stay.
    """
    groups = simhash.near_duplicate_groups(docs.where("doc_id is not null"), jobs.SHINGLE_WORDS, jobs.MAX_BITS)
    first = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return first.select(*docs.columns).union(docs.where("doc_id is null"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated until the languages have their wanted token shares."""
    return mixing.repeat_rows(mixing.mix(docs, jobs.labelled_languages(spark, folder, docs), jobs.LANGUAGE_SHARES))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode_and_decode(docs, jobs.tokenizer_path(), keep=("doc_id", "lang", "source"))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_to_targets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, saving each result in between."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
