"""Load-time checks and profiles of the raw click tables.

Profiles are single aggregates (one pass, partial per task).  Validation
tags rows with the first rule they break instead of dropping them, so clean
plus quarantined rows always give the input back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.columns import (EXPECTED_SCHEMAS, FEATURED_TRAIN_COLUMNS,
                               TEST_COLUMNS, TRAIN_COLUMNS)
from clicklens.functions.time import time_parts
from clicklens.operators.models import with_class_weights
from clicklens.operators.profiling import (class_balance, null_profile, preview,
                                           table_shape, time_range)
from clicklens.operators.quality import (SchemaMismatch, attribution_rule_counts,
                                         schema_report,
                                         table_columns, test_row_issue,
                                         train_row_reason)
from clicklens.plans.featurize import (deduplicated_train, earliest,
                                       featurize_train)
from clicklens.session import run_folder, table_path
from clicklens.sources.parquet import read_parquet, read_table, write_parquet


def raw_table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of both raw click tables."""
    return table_shape(read_table(spark, folder, "train_clicks"), "train_clicks").unionByName(
        table_shape(read_table(spark, folder, "test_clicks"), "test_clicks"))


RAW_TABLE_SHAPES_SQL = """
SELECT 'train_clicks' AS table_name, count(*)::BIGINT AS n_rows, 8 AS n_columns FROM train_clicks
UNION ALL SELECT 'test_clicks', count(*)::BIGINT, 7 FROM test_clicks
"""


def train_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every raw labelled-click column, in one row."""
    return null_profile(read_table(spark, folder, "train_clicks").select(*TRAIN_COLUMNS))


TRAIN_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS {c}" for c in TRAIN_COLUMNS) + " FROM train_clicks"


def test_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every raw unlabelled-click column, in one row."""
    return null_profile(read_table(spark, folder, "test_clicks").select(*TEST_COLUMNS))


TEST_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS {c}" for c in TEST_COLUMNS) + " FROM test_clicks"


def click_time_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest click of each raw table and its day origin."""
    return time_range(read_table(spark, folder, "train_clicks"), "click_time", "train_clicks") \
        .unionByName(time_range(read_table(spark, folder, "test_clicks"), "click_time",
                                "test_clicks"))


CLICK_TIME_RANGES_SQL = """
SELECT 'train_clicks' AS table_name, min(click_time) AS first_click, max(click_time) AS last_click,
       DATE '1970-01-01' + CAST(floor(epoch(min(click_time)) / 86400) AS INTEGER) AS origin_date FROM train_clicks
UNION ALL
SELECT 'test_clicks', min(click_time), max(click_time),
       DATE '1970-01-01' + CAST(floor(epoch(min(click_time)) / 86400) AS INTEGER) FROM test_clicks
"""


def train_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated labelled clicks by class, and the positive-class weight."""
    return class_balance(deduplicated_train(spark, folder), "is_attributed")


TRAIN_CLASS_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks)
SELECT count(*)::BIGINT AS n_rows, (count(*) FILTER (WHERE is_attributed = 1))::BIGINT AS n_positive,
       (count(*) - count(*) FILTER (WHERE is_attributed = 1))::BIGINT AS n_negative,
       CASE WHEN count(*) FILTER (WHERE is_attributed = 1) > 0 THEN
         (count(*) - count(*) FILTER (WHERE is_attributed = 1))::DOUBLE / count(*) FILTER (WHERE is_attributed = 1)
       END AS positive_weight
FROM d
"""


def class_weighted_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated labelled clicks with ``label`` and a class-balancing weight."""
    d = deduplicated_train(spark, folder).withColumnRenamed("is_attributed", "label")
    return with_class_weights(d, "label", "attrib_weights")


CLASS_WEIGHTED_LABELS_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks),
w AS (SELECT (count(*) - count(*) FILTER (WHERE is_attributed = 1))::DOUBLE
             / count(*) FILTER (WHERE is_attributed = 1) AS pw FROM d)
SELECT ip, app, device, os, channel, click_time, is_attributed AS label,
       CASE WHEN is_attributed = 1 THEN (SELECT pw FROM w) ELSE 1.0 END::DOUBLE AS attrib_weights
FROM d
"""


def click_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Time features of every unlabelled click; day 0 is the table's first date."""
    t = read_table(spark, folder, "test_clicks")
    return t.select("click_id", *[c.alias(n) for n, c in
                                  time_parts("click_time", earliest(t)).items()])


CLICK_TIME_FEATURES_SQL = """
WITH o AS (SELECT CAST(floor(epoch(min(click_time)) / 86400) AS INTEGER) AS d0 FROM test_clicks)
SELECT click_id,
       CAST(floor(epoch(click_time) / 86400) AS INTEGER) - (SELECT d0 FROM o) AS time_index,
       CAST(floor(epoch(click_time)) % 60 AS INTEGER) AS second_of_minute,
       CAST(floor(epoch(click_time) / 60) % 60 AS INTEGER) AS minute_of_hour,
       CAST(floor(epoch(click_time) / 3600) % 24 AS INTEGER) AS hour_of_day,
       CAST(dayofmonth(DATE '1970-01-01' + CAST(floor(epoch(click_time) / 86400) AS INTEGER)) AS INTEGER) AS day_of_month
FROM test_clicks
"""


def attribution_consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw labelled rows breaking each label / conversion-time / clock rule."""
    return attribution_rule_counts(read_table(spark, folder, "train_clicks"))


ATTRIBUTION_CONSISTENCY_REPORT_SQL = """
SELECT rule, n_rows::BIGINT AS n_rows FROM (
 SELECT 'positive_without_time' AS rule, count(*) FILTER (WHERE is_attributed = 1 AND attributed_time IS NULL) AS n_rows FROM train_clicks
 UNION ALL SELECT 'negative_with_time', count(*) FILTER (WHERE is_attributed = 0 AND attributed_time IS NOT NULL) FROM train_clicks
 UNION ALL SELECT 'conversion_before_click', count(*) FILTER (WHERE attributed_time < click_time) FROM train_clicks
 UNION ALL SELECT 'label_not_binary', count(*) FILTER (WHERE is_attributed IS NULL OR is_attributed NOT IN (0, 1)) FROM train_clicks
 UNION ALL SELECT 'broken_clock', count(*) FILTER (WHERE epoch(click_time) < 946684800) FROM train_clicks
 UNION ALL SELECT 'null_category', count(*) FILTER (WHERE app IS NULL OR device IS NULL OR os IS NULL OR channel IS NULL) FROM train_clicks)
"""


def validated_train(spark: SparkSession, folder: str) -> DataFrame:
    """Raw labelled clicks with ``reason``: the first failed check, or null."""
    raw = read_table(spark, folder, "train_clicks").select(*TRAIN_COLUMNS)
    return raw.withColumn("reason", train_row_reason())


def validate_train_clicks(spark: SparkSession, folder: str,
                          out_folder: str | None = None) -> DataFrame:
    """Tag every raw labelled click; write clean and quarantined rows apart.

    The tagged rows are written once, partitioned into ``clean`` and
    ``quarantine`` folders by a status column, so the input is read once.
    """
    tagged = validated_train(spark, folder)
    out = out_folder or run_folder(spark, "validate_train_clicks")
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    write_parquet(tagged.withColumn("status", status), out, partition_by=["status"])
    return spark.read.schema(tagged.schema).parquet(out).drop("status")


VALIDATE_TRAIN_CLICKS_SQL = """
SELECT *, CASE WHEN app IS NULL OR device IS NULL OR os IS NULL OR channel IS NULL THEN 'null_category'
               WHEN is_attributed IS NULL OR is_attributed NOT IN (0, 1) THEN 'label_not_binary'
               WHEN epoch(click_time) < 946684800 THEN 'broken_clock' END AS reason
FROM train_clicks
"""


def validate_test_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled clicks with a field that would break featurization (none dropped)."""
    t = read_table(spark, folder, "test_clicks")
    return t.select("click_id", test_row_issue().alias("issue")).where(F.col("issue").isNotNull())


VALIDATE_TEST_CLICKS_SQL = """
SELECT click_id, issue FROM (
  SELECT click_id, CASE WHEN app IS NULL OR device IS NULL OR os IS NULL OR channel IS NULL THEN 'null_category'
                        WHEN epoch(click_time) < 946684800 THEN 'broken_clock' END AS issue
  FROM test_clicks) WHERE issue IS NOT NULL
"""


def raw_schema_check(spark: SparkSession, folder: str, *, strict: bool = False) -> DataFrame:
    """Expected versus found column types of the raw click and score tables.

    With ``strict`` the check raises ``SchemaMismatch`` when any row is not
    ok, which stops the jobs that depend on the tables.
    """
    expected = {name: EXPECTED_SCHEMAS[name] for name in ("train_clicks", "test_clicks", "holdout_scores", "score_lines")}
    found = {name: table_columns(read_parquet(spark, table_path(folder, name))) for name in expected}
    report = schema_report(spark, found, expected)
    if strict:
        require_schemas(report)
    return report


def require_schemas(report: DataFrame) -> None:
    """Raise ``SchemaMismatch`` listing the failing rows of a schema report."""
    bad = report.where(~F.col("ok")).collect()
    if bad:
        raise SchemaMismatch("; ".join(
            f"{r.table_name}.{r.column_name}: expected {r.expected_type}, found {r.found_type}"
            for r in bad))


def preview_train_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` featured labelled rows in a fixed column order."""
    f = featurize_train(read_table(spark, folder, "train_clicks")).frame
    order = ["ip", "time_index", "hour_of_day", "minute_of_hour", "second_of_minute",
             "app", "device", "os", "channel", "is_attributed"]
    return preview(f, n, order).select(*FEATURED_TRAIN_COLUMNS)

