"""Distributed ROC metrics over scored rows.

Scores are first aggregated to one row per ``(group, score)`` with positive
and negative counts -- a partial aggregate, so ties and hot scores cost one
row per task.  Cumulative counts in score order are then computed without a
global window:

1. range-partition the aggregated rows by ``(group, score)``;
2. tag each row with its partition id and write the result as a table in
   the shared checkpoint folder, so partition membership is fixed even if a
   task is retried after an executor loss;
3. total each partition per group (at most partitions x groups rows), turn
   the totals into per-partition offsets with a small window, and broadcast
   them back;
4. add a running sum within each partition.

Every task holds one range of scores, and the only broadcast is bounded by
the number of partitions times the number of groups.  Exact AUC is then a
plain sum: each positive scores against the negatives strictly below it,
plus one half for each tied negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.session import checkpointed

_PID = "__pid"


def score_counts(df: DataFrame, group_cols: list[str], score: str, label: str) -> DataFrame:
    """One row per ``group_cols`` and distinct score: ``pos`` and ``neg`` counts."""
    return (df.where(F.col(score).isNotNull())
            .groupBy(*group_cols, F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) != 1).alias("neg")))


def cumulative(df: DataFrame, group_cols: list[str], order_col,
               sum_cols: list[str], *, descending: bool = False,
               partitions: int | None = None) -> DataFrame:
    """Add ``cum_<c>``: running sums of ``sum_cols`` in ``order_col`` order per group.

    ``order_col`` is a column name or a list of sort columns; the order must
    be total within a group (aggregate ties first).  The running sum includes
    the row itself.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if isinstance(order_col, str):
        orders = [F.col(order_col).desc() if descending else F.col(order_col).asc()]
    else:
        orders = list(order_col)
    ranged = (df.repartitionByRange(n, *[F.col(g) for g in group_cols], *orders)
              .withColumn(_PID, F.spark_partition_id()))
    ranged = checkpointed(ranged, "ranged_scores")

    totals = ranged.groupBy(_PID, *group_cols).agg(*[F.sum(c).alias(f"__t_{c}") for c in sum_cols])
    w_offset = (Window.partitionBy(*group_cols).orderBy(_PID)
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(_PID, *group_cols, *[
        F.coalesce(F.sum(f"__t_{c}").over(w_offset), F.lit(0)).alias(f"__o_{c}")
        for c in sum_cols])

    w_local = (Window.partitionBy(_PID, *group_cols).orderBy(*orders)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({f"__l_{c}": F.sum(c).over(w_local) for c in sum_cols})
    joined = local.join(offsets, [_PID, *group_cols], "inner")
    return joined.select(*df.columns, *[
        (F.col(f"__l_{c}") + F.col(f"__o_{c}")).alias(f"cum_{c}") for c in sum_cols])


def class_totals(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    return counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def roc_auc(df: DataFrame, group_cols: list[str], score: str, label: str) -> DataFrame:
    """Exact ROC AUC per group: ``n_rows``, ``n_positive`` and ``auc``.

    ``auc`` is the probability that a random positive outscores a random
    negative, ties counting one half; null when a class is absent.
    """
    return roc_auc_of_counts(score_counts(df, group_cols, score, label), group_cols)


def roc_auc_of_counts(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """``roc_auc`` from ``pos`` and ``neg`` rows per distinct ``score``."""
    cum = cumulative(counts, group_cols, "score", ["neg"])
    per_group = cum.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") * 0.5)).alias("wins"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return per_group.select(
        *group_cols,
        (F.col("P") + F.col("N")).cast("bigint").alias("n_rows"),
        F.col("P").cast("bigint").alias("n_positive"),
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("wins") / (F.col("P").cast("double") * F.col("N"))).cast("double").alias("auc"))


def roc_curve(df: DataFrame, group_cols: list[str], score: str, label: str) -> DataFrame:
    """``threshold, fpr, tpr`` per group and distinct score.

    At threshold ``t`` the rates count rows scoring at least ``t``.
    """
    counts = score_counts(df, group_cols, score, label)
    cum = cumulative(counts, group_cols, "score", ["pos", "neg"], descending=True)
    totals = class_totals(counts, group_cols)
    return (cum.join(totals, group_cols, "inner")
            .select(*group_cols, F.col("score").alias("threshold"),
                    F.try_divide(F.col("cum_neg"), F.col("N")).cast("double").alias("fpr"),
                    F.try_divide(F.col("cum_pos"), F.col("P")).cast("double").alias("tpr")))


def roc_auc_binned(df: DataFrame, group_cols: list[str], score: str, label: str,
                   num_bins: int = 1000) -> DataFrame:
    """ROC AUC from a curve down-sampled to about ``num_bins`` points per group.

    Distinct scores, in descending order, are merged into runs of
    ``floor(distinct / num_bins)`` consecutive scores when that is at least 2
    (otherwise the curve is exact); each run contributes one curve point, and
    the area is the trapezoid sum from (0, 0) to (1, 1).
    """
    counts = score_counts(df, group_cols, score, label).withColumn("one", F.lit(1))
    cum = cumulative(counts, group_cols, "score", ["one"], descending=True)
    sizes = counts.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("D"),
                                           F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grouping = F.floor(F.col("D") / num_bins)
    run = F.when(grouping >= 2, F.floor((F.col("cum_one") - 1) / grouping)).otherwise(F.col("cum_one"))
    runs = (cum.join(sizes, group_cols, "inner")
            .groupBy(*group_cols, run.alias("run"))
            .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
                 F.first("P").alias("P"), F.first("N").alias("N")))
    # Runs are in descending-score order; the trapezoid area of the curve
    # through the run ends equals sum(neg_run * (cum_pos_before + pos_run / 2)).
    curve = cumulative(runs.select(*group_cols, "run", "pos", "neg", "P", "N"),
                       group_cols, "run", ["pos"])
    area = curve.groupBy(*group_cols).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") * 0.5)).alias("a"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return area.select(*group_cols, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                           F.col("a") / (F.col("P").cast("double") * F.col("N")))
                       .cast("double").alias("auc"))


def score_histogram(df: DataFrame, group_cols: list[str], score: str, label: str,
                    bins: int = 10) -> DataFrame:
    """Rows and positives per equal-width score bin in [0, 1], empty bins included.

    Bin ``b = floor(bins * score)``, with a score of exactly 1 in the last bin.
    Empty bins come from joining the observed groups with the fixed bin range.
    """
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    scored = df.where(F.col(score).isNotNull())
    counts = scored.groupBy(*group_cols, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 1).alias("n_positive"))
    groups = scored.select(*group_cols).distinct()
    grid = groups.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (grid.join(counts, [*group_cols, "bin"], "left")
            .select(*group_cols, "bin",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive")))


def confusion_at(df: DataFrame, group_cols: list[str], score: str, label: str,
                 threshold: float = 0.5) -> DataFrame:
    """True/false positives/negatives when ``score > threshold`` predicts 1."""
    pred = F.col(score) > threshold
    pos = F.col(label) == 1
    agg = df.where(F.col(score).isNotNull()).groupBy(*group_cols).agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"), F.count_if(~pred & pos).alias("fn"))
    return agg.select(*group_cols, *[F.col(c).cast("bigint") for c in ("tp", "fp", "tn", "fn")],
                      F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
                      F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"))
