"""Shared vocabularies and the processed feature tables.

Vocabularies are fitted on featured train and test clicks together, so test
frequencies shape the indices and no test value is unseen.  Both featured
tables are written once as Parquet tables in the shared checkpoint folder,
because each feeds three consumers (vocabulary counts, the written table and the returned
rows); without that the deduplication and count joins would run three times.
The vocabulary is written beside the processed tables, so later jobs can open
all three instead of encoding the clicks again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.columns import CATEGORY_COLUMNS, TIME_FEATURES
from clicklens.operators.encoding import (CategoryEncoder, build_vocabularies,
                                          fit_encoder)
from clicklens.operators.stacking import stack
from clicklens.plans.featurize import (deduplicated_train, featurize_test,
                                       featurize_train, log_when_ready)
from clicklens.session import checkpointed, run_folder
from clicklens.sources.parquet import read_parquet, read_table, write_parquet

log = logging.getLogger(__name__)

PROCESSED_NUMERIC = ["ip", *TIME_FEATURES, "click_count"]
VECTOR_COLUMNS = [f"{c}_vector" for c in CATEGORY_COLUMNS]
INDEX_COLUMNS = [f"{c}_index" for c in CATEGORY_COLUMNS]
# Metadata of ``time_index``: the day on which the table's clicks really begin.
FIRST_DAY = "first_day"
# Column order of the processed tables.
PROCESSED_TRAIN_COLUMNS = [*PROCESSED_NUMERIC, "is_attributed", "ip_click_count", *VECTOR_COLUMNS]
PROCESSED_TEST_COLUMNS = [*PROCESSED_NUMERIC, "click_id", "ip_click_count", *VECTOR_COLUMNS]
STACKED_COLUMNS = ["click_id", "is_attributed", "ip", "app", "device", "os", "channel",
                   *TIME_FEATURES, "click_count", "ip_click_count"]


@dataclass
class ProcessedTables:
    """Paths of the written processed tables, the encoder and, when just built, indexed rows."""

    train_path: str
    test_path: str
    encoder: CategoryEncoder
    train_indexed: DataFrame | None = None
    test_indexed: DataFrame | None = None


def category_vocabulary_frames(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Rows the shared vocabulary counts: featured train and test clicks.

    Featured rows are exactly the deduplicated rows, so the category columns
    are taken before the count features are joined on.
    """
    return [deduplicated_train(spark, folder),
            read_table(spark, folder, "test_clicks").dropDuplicates()]


def category_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Shared frequency-ranked vocabulary of app, device, os and channel."""
    return build_vocabularies(category_vocabulary_frames(spark, folder), CATEGORY_COLUMNS)


CATEGORY_VOCABULARIES_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks),
u AS (SELECT app, device, os, channel FROM d UNION ALL SELECT app, device, os, channel FROM test_clicks),
l AS (UNPIVOT u ON app, device, os, channel INTO NAME column_name VALUE value),
c AS (SELECT column_name, value::INTEGER AS value, count(*)::BIGINT AS n_rows FROM l GROUP BY ALL)
SELECT column_name, value, n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, CAST(value AS VARCHAR) ASC) - 1 AS INTEGER) AS vocab_index
FROM c
"""


def one_hot_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary size and one-hot width (size - 1) per category column.

    A column with a single value cannot be encoded with its last value
    dropped; the query then fails with an error naming the column.
    """
    vocab = category_vocabularies(spark, folder)
    k = F.count(F.lit(1))
    sizes = vocab.groupBy("column_name").agg(k.cast("int").alias("n_values"))
    check = F.when(F.col("n_values") < 2, F.raise_error(F.concat(
        F.lit("column '"), F.col("column_name"),
        F.lit("' has a single value; one-hot encoding needs at least two"))))
    return sizes.select("column_name", "n_values",
                        F.coalesce(check.cast("int"), F.col("n_values") - 1).alias("vector_width"))


ONE_HOT_WIDTHS_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks),
u AS (SELECT app, device, os, channel FROM d UNION ALL SELECT app, device, os, channel FROM test_clicks),
l AS (UNPIVOT u ON app, device, os, channel INTO NAME column_name VALUE value)
SELECT column_name, count(DISTINCT value)::INTEGER AS n_values, (count(DISTINCT value) - 1)::INTEGER AS vector_width
FROM l GROUP BY column_name
"""


def open_processed_tables(spark: SparkSession, processed: str) -> ProcessedTables:
    """The processed tables and vocabulary that an earlier run wrote to ``processed``."""
    base = processed.rstrip("/")
    vocabulary = read_parquet(spark, f"{base}/vocabulary.parquet")
    return ProcessedTables(f"{base}/processed_train.parquet", f"{base}/processed_test.parquet",
                           fit_encoder(vocabulary, CATEGORY_COLUMNS))


def build_processed_tables(spark: SparkSession, folder: str, out_folder: str) -> ProcessedTables:
    """Featurize, fit the shared vocabulary, and write both processed tables.

    Writes ``vocabulary.parquet``, ``processed_train.parquet`` (label, no id)
    and ``processed_test.parquet`` (id, no label) under ``out_folder``,
    replacing earlier output; the one-hot vectors carry their widths as
    metadata, and ``time_index`` the day of the first click without a broken
    clock, from which models count.  Deduplication and the count join run once: the vocabulary, both
    writes and the returned indexed rows read the saved featured rows.
    """
    train = featurize_train(read_table(spark, folder, "train_clicks"))
    test = featurize_test(read_table(spark, folder, "test_clicks"))
    log_when_ready(train.report, "train_clicks")
    log_when_ready(test.report, "test_clicks")
    train_rows = checkpointed(train.frame, "featured_train")
    test_rows = checkpointed(test.frame, "featured_test")
    write_parquet(build_vocabularies([train_rows, test_rows], CATEGORY_COLUMNS),
                  f"{out_folder.rstrip('/')}/vocabulary.parquet")
    tables = open_processed_tables(spark, out_folder)
    tables.encoder.check_widths()
    tables.train_indexed = tables.encoder.index(train_rows)
    tables.test_indexed = tables.encoder.index(test_rows)
    for featured, indexed, columns, path in ((train, tables.train_indexed, PROCESSED_TRAIN_COLUMNS, tables.train_path),
                                             (test, tables.test_indexed, PROCESSED_TEST_COLUMNS, tables.test_path)):
        rows = tables.encoder.one_hot(indexed).select(*columns)
        write_parquet(rows.withMetadata("time_index", {FIRST_DAY: featured.first_model_day()}), path)
    return tables


def encoded_rows(tables: ProcessedTables) -> DataFrame:
    """Featured train and test rows stacked, with index columns in place of values."""
    cols = [c for c in STACKED_COLUMNS if c not in CATEGORY_COLUMNS] + INDEX_COLUMNS
    return stack({"train": tables.train_indexed, "test": tables.test_indexed}, cols)


def encode_feature_tables(spark: SparkSession, folder: str,
                          out_folder: str | None = None) -> DataFrame:
    """Write both processed tables; return the encoded rows of both sides."""
    out = out_folder or run_folder(spark, "encode_feature_tables")
    return encoded_rows(build_processed_tables(spark, folder, out))


def stacked_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Featured train and test clicks in one tagged table, matched by name."""
    train = featurize_train(read_table(spark, folder, "train_clicks")).frame
    test = featurize_test(read_table(spark, folder, "test_clicks")).frame
    return stack({"train": train, "test": test}, STACKED_COLUMNS)


def train_only_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Index featured test clicks with vocabularies learned from training only.

    Unseen and null values get a null index (their vectors, of width k, are
    all zeros).
    """
    train = deduplicated_train(spark, folder)
    vocabulary = checkpointed(build_vocabularies([train], CATEGORY_COLUMNS), "train_vocabulary")
    encoder = fit_encoder(vocabulary, CATEGORY_COLUMNS, keep_unseen=True)
    test = featurize_test(read_table(spark, folder, "test_clicks"), observe=False).frame
    return encoder.index(test).select("click_id", *INDEX_COLUMNS)


TRAIN_ONLY_VOCABULARIES_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks),
l AS (UNPIVOT (SELECT app, device, os, channel FROM d) ON app, device, os, channel INTO NAME column_name VALUE value),
c AS (SELECT column_name, value::INTEGER AS value, count(*) AS n FROM l GROUP BY ALL),
v AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, CAST(value AS VARCHAR)) - 1 AS INTEGER) AS idx FROM c)
SELECT t.click_id,
  (SELECT idx FROM v WHERE column_name = 'app' AND value = t.app) AS app_index,
  (SELECT idx FROM v WHERE column_name = 'device' AND value = t.device) AS device_index,
  (SELECT idx FROM v WHERE column_name = 'os' AND value = t.os) AS os_index,
  (SELECT idx FROM v WHERE column_name = 'channel' AND value = t.channel) AS channel_index
FROM test_clicks t
"""


def feature_entries(indexed: DataFrame, encoder: CategoryEncoder, id_col: str) -> DataFrame:
    """Non-zero ``(id, position, value)`` entries of each row's feature vector.

    The layout is the assembled one: positions 0-7 hold ip, the five time
    features, click_count (null read as 0) and ip_click_count; then one block
    per category vector, as wide as its one-hot width, where a value with
    index ``i`` sets offset ``i`` and the dropped last index or a null sets
    nothing.  Entries are generated from the columns directly, at most twelve
    per row, instead of expanding the whole vector.
    """
    numeric = ["ip", *TIME_FEATURES, "click_count", "ip_click_count"]
    entries = [F.struct(F.lit(i).alias("position"),
                        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value"))
               for i, c in enumerate(numeric)]
    offset = len(numeric)
    for c in CATEGORY_COLUMNS:
        width = encoder.vector_width(c)
        idx = F.col(f"{c}_index")
        entries.append(F.struct(
            F.when(idx < width, F.lit(offset) + idx).alias("position"),
            F.when(idx < width, F.lit(1.0)).otherwise(F.lit(0.0)).alias("value")))
        offset += width
    return (indexed.select(F.col(id_col), F.explode(F.array(*entries)).alias("e"))
            .select(id_col, F.col("e.position").cast("int").alias("position"),
                    F.col("e.value").alias("value"))
            .where(F.col("value") != 0.0))


def assembled_feature_entries(spark: SparkSession, folder: str,
                              out_folder: str | None = None) -> DataFrame:
    """Non-zero entries of every processed test click's feature vector."""
    out = out_folder or run_folder(spark, "assembled_feature_entries")
    tables = build_processed_tables(spark, folder, out)
    return feature_entries(tables.test_indexed, tables.encoder, "click_id")


def _encoded_sql() -> str:
    from clicklens.plans.featurize import (FEATURIZE_TEST_CLICKS_SQL,
                                           FEATURIZE_TRAIN_CLICKS_SQL)
    parts = ", ".join(TIME_FEATURES)
    return f"""
WITH ft AS ({FEATURIZE_TRAIN_CLICKS_SQL}),
fs AS ({FEATURIZE_TEST_CLICKS_SQL}),
u AS (SELECT app, device, os, channel FROM ft UNION ALL SELECT app, device, os, channel FROM fs),
l AS (UNPIVOT u ON app, device, os, channel INTO NAME column_name VALUE value),
c AS (SELECT column_name, value::INTEGER AS value, count(*) AS n FROM l GROUP BY ALL),
v AS (SELECT column_name, value, count(*) OVER (PARTITION BY column_name) AS k,
             CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, CAST(value AS VARCHAR)) - 1 AS INTEGER) AS idx
      FROM c),
s AS (SELECT 'train' AS source, NULL::BIGINT AS click_id, is_attributed, ip, app, device, os, channel,
             {parts}, click_count, ip_click_count FROM ft
      UNION ALL
      SELECT 'test', click_id, NULL::INTEGER, ip, app, device, os, channel,
             {parts}, click_count, ip_click_count FROM fs),
e AS (SELECT s.*, va.idx AS app_index, vd.idx AS device_index, vo.idx AS os_index, vc.idx AS channel_index,
             (SELECT max(k) FROM v WHERE column_name = 'app') - 1 AS app_width,
             (SELECT max(k) FROM v WHERE column_name = 'device') - 1 AS device_width,
             (SELECT max(k) FROM v WHERE column_name = 'os') - 1 AS os_width,
             (SELECT max(k) FROM v WHERE column_name = 'channel') - 1 AS channel_width
      FROM s
      LEFT JOIN v va ON va.column_name = 'app' AND va.value = s.app
      LEFT JOIN v vd ON vd.column_name = 'device' AND vd.value = s.device
      LEFT JOIN v vo ON vo.column_name = 'os' AND vo.value = s.os
      LEFT JOIN v vc ON vc.column_name = 'channel' AND vc.value = s.channel)
"""


# Shared vocabulary over featured train and test rows, applied to both.
ENCODE_FEATURE_TABLES_SQL = _encoded_sql() + f"""
SELECT source, click_id, is_attributed, ip, {", ".join(TIME_FEATURES)}, click_count, ip_click_count,
       app_index, device_index, os_index, channel_index
FROM e
"""

# Non-zero entries of the assembled test feature vectors: eight numbers,
# then one one-hot block per category, the last index dropped.
ASSEMBLED_FEATURE_ENTRIES_SQL = _encoded_sql() + """,
t AS (SELECT * FROM e WHERE source = 'test'),
x AS (
  SELECT click_id, 0 AS position, ip::DOUBLE AS value FROM t
  UNION ALL SELECT click_id, 1, time_index::DOUBLE FROM t
  UNION ALL SELECT click_id, 2, second_of_minute::DOUBLE FROM t
  UNION ALL SELECT click_id, 3, minute_of_hour::DOUBLE FROM t
  UNION ALL SELECT click_id, 4, hour_of_day::DOUBLE FROM t
  UNION ALL SELECT click_id, 5, day_of_month::DOUBLE FROM t
  UNION ALL SELECT click_id, 6, coalesce(click_count, 0.0) FROM t
  UNION ALL SELECT click_id, 7, ip_click_count::DOUBLE FROM t
  UNION ALL SELECT click_id, 8 + app_index, 1.0 FROM t WHERE app_index < app_width
  UNION ALL SELECT click_id, 8 + app_width + device_index, 1.0 FROM t WHERE device_index < device_width
  UNION ALL SELECT click_id, 8 + app_width + device_width + os_index, 1.0 FROM t WHERE os_index < os_width
  UNION ALL SELECT click_id, 8 + app_width + device_width + os_width + channel_index, 1.0 FROM t
    WHERE channel_index < channel_width)
SELECT click_id, CAST(position AS INTEGER) AS position, value FROM x WHERE value <> 0
"""
