"""Exact deduplication with a stream whose keyed state lives on disk.

Documents stream in; the state keeps one entry per content digest:
how many rows have it, the stable identifier of the row that stays and the
locator of that row's content.  State is held by RocksDB and saved with the
stream's checkpoint.  Every call reads its whole table into a new state.  A
digest that is seen again is a hit, and its whole bytes are compared with the
located row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.session import checkpointed, scratch_folder

# State on local disk, saved with the stream's checkpoint.  Without preallocation a
# nearly empty partition of the state takes kilobytes instead of megabytes.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
RESULTS = ("keep_id", "group_size", "kept", "text_sha256")


def normalized(text: Column) -> Column:
    """Text without ASCII white space; null counts as empty."""
    return F.coalesce(F.translate(text, " \t\n\v\f\r", ""), F.lit(""))


def _summary() -> tuple[Column, Column]:
    """The row that stays, smallest by shortness, id and locator, and the number of rows."""
    return F.min(F.struct("shortness", "doc_id", "locator")).alias("stays"), F.count("*").alias("size")


def digest_state(spark: SparkSession, folder: str, schema: T.StructType, checkpoint: str,
                 trigger_bytes: int = 1 << 38) -> DataFrame:
    """Stream the rows under ``folder`` into the digest state; return its entries.

    Rows have ``digest``, ``shortness``, ``doc_id`` and ``locator``.  Copies
    are combined inside each task before they reach the state.  A replayed
    micro-batch overwrites its own output.  ``checkpoint`` must be new, as only
    the changes of this call are read back.
    """
    changes = scratch_folder(spark, "digest_changes")

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={number}")

    rows = spark.readStream.schema(schema).option("maxBytesPerTrigger", trigger_bytes).parquet(folder)
    state = rows.groupBy("digest").agg(*_summary())
    before = {name: spark.conf.get(name, None) for name in _STATE}
    for name, value in _STATE.items():
        spark.conf.set(name, value)
    try:
        (state.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
         .option("checkpointLocation", checkpoint).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    entries = spark.read.schema(T.StructType([*state.schema, T.StructField("batch", T.LongType())])).parquet(changes)
    return entries.groupBy("digest").agg(F.max_by("stays", "batch").alias("stays"), F.max_by("size", "batch").alias("size"))


def find_duplicates(docs: DataFrame, digest_digits: int = 64) -> DataFrame:
    """Mark exact duplicates: the columns of ``docs`` and ``RESULTS``.

    Texts are equal when identical without ASCII white space.  Of equal texts
    the longest original stays, then the smallest ``doc_id``, then one of the
    repeated rows.  A null text counts as empty, and all empty texts are
    equal; a null id sorts first.  Input columns named like a result are
    replaced.  The digest is the first ``digest_digits`` of the text's
    SHA-256.  Should different texts share it, the byte comparison finds them,
    and their rows are grouped by the text itself.
    """
    spark = docs.sparkSession
    names = [name for name in docs.columns if name not in RESULTS]
    text = F.coalesce("text", F.lit(""))
    # The rows are saved once with their locators, so that these stay valid when a task is repeated.
    folder = scratch_folder(spark, "located_rows")
    located = docs.select(F.sha2(normalized(text), 256).alias("text_sha256"), (-F.length(text)).alias("shortness"), "doc_id",
                          F.monotonically_increasing_id().alias("locator"), F.struct(*names).alias("row"))
    located = located.withColumn("digest", F.substring("text_sha256", 1, digest_digits))
    located.write.option("compression", "zstd").parquet(folder)
    located = spark.read.schema(located.schema).parquet(folder)
    keys = located.select("digest", "shortness", "doc_id", "locator")
    state = checkpointed(digest_state(spark, folder, keys.schema, scratch_folder(spark, "digest_stream")), "digest_state")

    body = normalized(F.col("row.text"))
    hits = checkpointed(located.join(state.where("size > 1").select("digest", F.col("stays.locator").alias("first")), "digest")
                        .select("digest", "locator", "first", body.alias("body")), "digest_hits")
    kept = hits.where("locator = first").select("first", F.col("body").alias("kept_body"))
    differing = checkpointed(hits.where("locator <> first").join(kept, "first").where("body <> kept_body")
                             .select("digest").distinct(), "digest_collisions")

    def marked(rows: DataFrame) -> DataFrame:
        return rows.select("row.*", F.col("stays.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                           (F.col("locator") == F.col("stays.locator")).alias("kept"), "text_sha256")

    if differing.isEmpty():
        return marked(located.join(state, "digest"))
    apart = located.join(differing, "digest", "left_semi").withColumn("body", body)
    return (marked(located.join(differing, "digest", "left_anti").join(state, "digest"))
            .union(marked(apart.join(apart.groupBy("body").agg(*_summary()), "body"))))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns."""
    return find_duplicates(docs).where("kept").select(*docs.columns)
