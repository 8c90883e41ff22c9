"""Jobs over the document, page and conversation tables of a folder.

Each job takes ``(spark, folder)`` and returns one row per document, page or
dialogue perspective.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import (bpe, chat, decontamination, exact_dedup, fill_in_middle, html_text, mixing, quality_classifier,
                           quality_rules, simhash, toxicity, url_filters)
from clicklens.session import table_path

ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")

# Wanted shares of the tokens by language.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.18, "es": 0.12}

SHINGLE_WORDS = 3
MAX_BITS = 3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules and link-graph trust."""
    return url_filters.filter_urls(_table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def quality_limits(spark: SparkSession, folder: str, docs: DataFrame) -> quality_rules.Limits:
    """Compression bands of all documents that are labelled as good.

    The texts are measured where they are read, so only ids and ratios meet the labels.
    """
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return quality_rules.fit_limits(quality_rules.measure_compression(docs, ("doc_id",)).join(good, "doc_id", "left_semi"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repetition and compression verdict of every document."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judge_quality(docs, quality_limits(spark, folder, docs))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, learned from labels.

    A fifth of the documents, by CRC-32 of the id, is held out: their labels
    are never read.  Another fifth calibrates.
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    described = quality_classifier.describe(_table(spark, folder, "documents"))
    labels = _table(spark, folder, "labels").where(fold != 0).select("doc_id", "quality")
    model = quality_classifier.fit_quality(described.join(labels, "doc_id").withColumn("fold", fold), F.col("fold") == 1)
    return quality_classifier.score_rows(described, model).select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    encoded = bpe.encode_and_decode(_table(spark, folder, "documents"), tokenizer_path())
    return encoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from labels."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, _table(spark, folder, "labels")))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def labelled_languages(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """Texts of the labelled documents with their language as domain."""
    return (docs.select("doc_id", "text", F.col("lang").alias("domain"))
            .join(_table(spark, folder, "labels").select("doc_id"), "doc_id", "left_semi"))


def mix_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Rate at which each document enters a mix with the wanted language shares."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    mixed = mixing.mix(docs, labelled_languages(spark, folder, docs), LANGUAGE_SHARES)
    return mixed.select("row.doc_id", "row.lang", "tokens", "memberships", "rate", "copies")


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.find_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def rotate_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a chat example from each participant's side."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def cut_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its cuts, and digests of the example and of the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of their ids."""
    leaks = decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
