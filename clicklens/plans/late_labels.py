"""Judging scores and blacklists by labels that became known after scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.metrics import roc_auc
from clicklens.plans.featurize import deduplicated_train
from clicklens.plans.modeling import score_test_clicks
from clicklens.plans.submission import accepted_scores
from clicklens.session import checkpointed, run_folder
from clicklens.sources.parquet import read_parquet, read_table, write_parquet

# Highest share of downloads with which an IP or device is still blacklisted:
# none at all, or a stray one on a click farm.
DOWNLOAD_RATES = (0.0, 0.001)
MIN_CLICKS = 50


def settled_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``click_id, label`` of the late labels that are 0 or 1."""
    labels = read_table(spark, folder, "test_labels").where(F.col("is_attributed").isin(0, 1))
    return labels.select("click_id", F.col("is_attributed").alias("label"))


def _auc(graded: DataFrame):
    """ROC AUC over the rows with a score, as a scalar column."""
    return roc_auc(graded.withColumn("__all", F.lit(1)), ["__all"], "score", "label").select("auc").scalar()


def submission_auc(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """How well the submitted scores rank the clicks whose label is known by now.

    The model is fitted and the clicks are scored without the late labels.
    """
    scores = score_test_clicks(spark, folder, out_folder).select("click_id", F.col("is_attributed").alias("score"))
    graded = checkpointed(scores.join(settled_labels(spark, folder), "click_id"), "graded_scores")
    return graded.agg(F.count(F.lit(1)).alias("n_labelled"),
                      F.count_if(F.col("label") == 1).alias("n_positive")).withColumn("auc", _auc(graded))


def grade_score_file(spark: SparkSession, folder: str) -> DataFrame:
    """Grade a raw score file by the late labels of the unlabelled clicks.

    Labels without an accepted score are counted as missing and left out of
    the AUC.
    """
    clicks = read_table(spark, folder, "test_clicks").select("click_id")
    scores = accepted_scores(read_table(spark, folder, "score_lines")).withColumnRenamed("is_attributed", "score")
    graded = checkpointed(settled_labels(spark, folder).join(clicks, "click_id", "left_semi")
                          .join(scores, "click_id", "left"), "graded_lines")
    scored = F.col("score").isNotNull()
    return graded.agg(F.count(F.lit(1)).alias("n_labelled"), F.count_if(~scored).alias("n_missing"),
                      F.count_if(scored & (F.col("label") == 1)).alias("n_positive")).withColumn("auc", _auc(graded))


def blacklist(clicks: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` with many clicks and next to no downloads, with their rate."""
    rate = F.count_if(F.col("is_attributed") == 1) / F.count(F.lit(1))
    return (clicks.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_clicks"), rate.alias(f"{column}_rate"))
            .where((F.col("n_clicks") >= MIN_CLICKS) & (F.col(f"{column}_rate") <= max(DOWNLOAD_RATES))))


def blacklist_backtest(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """What blocking suspicious IPs and devices would do to later clicks and downloads.

    Writes ``ip_blacklist.parquet`` and ``device_blacklist.parquet`` under
    ``out_folder``; a stricter limit takes the rows with a lower rate.
    """
    out = out_folder or run_folder(spark, "blacklist_backtest")
    train = deduplicated_train(spark, folder)
    lists = {c: read_parquet(spark, write_parquet(blacklist(train, c), f"{out}/{c}_blacklist.parquet"))
             for c in ("ip", "device")}
    clicks = read_table(spark, folder, "test_clicks").select("click_id", "ip", "device")
    for column, listed in lists.items():
        clicks = clicks.join(listed.drop("n_clicks"), column, "left")
    blocked = clicks.where("ip_rate is not null or device_rate is not null")
    blocked = blocked.join(settled_labels(spark, folder), "click_id", "left")

    counts, rows = [], []
    for limit in DOWNLOAD_RATES:
        hits = {c: F.coalesce(F.col(f"{c}_rate") <= limit, F.lit(False)) for c in lists}
        listed = {c: df.where(F.col(f"{c}_rate") <= limit).agg(F.count(F.lit(1))).scalar() for c, df in lists.items()}
        hits["either"] = hits["ip"] | hits["device"]
        listed["either"] = listed["ip"] + listed["device"]
        for name, hit in hits.items():
            at = len(rows)
            counts += [F.count_if(hit).alias(f"blocked_{at}"),
                       F.count_if(hit & F.col("label").isNotNull()).alias(f"labelled_{at}"),
                       F.count_if(hit & (F.col("label") == 1)).alias(f"lost_{at}")]
            rows.append(F.struct(F.lit(limit).alias("max_download_rate"), F.lit(name).alias("blacklist"),
                                 listed[name].alias("n_listed"), F.col(f"blocked_{at}").alias("n_blocked"),
                                 F.col(f"labelled_{at}").alias("n_labelled"), F.col(f"lost_{at}").alias("n_lost_downloads")))
    return blocked.agg(*counts).select(F.inline(F.array(*rows)))


BLACKLIST_BACKTEST_SQL = """
WITH d AS (SELECT DISTINCT ip, app, device, os, channel, click_time, is_attributed FROM train_clicks),
r AS (SELECT unnest([0.0, 0.001])::DOUBLE AS max_download_rate),
i AS (SELECT ip, count(*) FILTER (WHERE is_attributed = 1) / count(*) AS rate FROM d GROUP BY ip HAVING count(*) >= 50),
v AS (SELECT device, count(*) FILTER (WHERE is_attributed = 1) / count(*) AS rate FROM d
      WHERE device IS NOT NULL GROUP BY device HAVING count(*) >= 50),
t AS (SELECT r.max_download_rate AS m, coalesce(i.rate <= m, false) AS by_ip, coalesce(v.rate <= m, false) AS by_device, l.is_attributed AS label
      FROM r CROSS JOIN test_clicks t LEFT JOIN i ON i.ip = t.ip LEFT JOIN v ON v.device = t.device
      LEFT JOIN (SELECT * FROM test_labels WHERE is_attributed IN (0, 1)) l ON l.click_id = t.click_id),
b AS (SELECT m, 'ip' AS blacklist, by_ip AS hit, label FROM t UNION ALL SELECT m, 'device', by_device, label FROM t
      UNION ALL SELECT m, 'either', by_ip OR by_device, label FROM t)
SELECT m AS max_download_rate, blacklist,
       CASE WHEN blacklist <> 'device' THEN (SELECT count(*) FROM i WHERE rate <= m) ELSE 0 END
       + CASE WHEN blacklist <> 'ip' THEN (SELECT count(*) FROM v WHERE rate <= m) ELSE 0 END AS n_listed,
       count(*) FILTER (WHERE hit) AS n_blocked, count(label) FILTER (WHERE hit) AS n_labelled,
       count(*) FILTER (WHERE hit AND label = 1) AS n_lost_downloads
FROM b GROUP BY m, blacklist
"""
