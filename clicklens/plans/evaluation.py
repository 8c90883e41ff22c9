"""Evaluation of model scores on labelled hold-out clicks.

The hold-out table has one row per validation click with the true label, a
logistic-model score and a forest score (null when not scored).  Both models
are evaluated together: the two score columns are unpivoted into
``(model, score)`` rows, and every metric is grouped by model (and fold).
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.formatting import score_line
from clicklens.functions.vectors import positive_probability
from clicklens.operators.metrics import (confusion_at, cumulative, roc_auc,
                                         roc_auc_binned, roc_curve,
                                         score_histogram)
from clicklens.session import checkpointed, run_folder
from clicklens.sources.parquet import read_table

MODELS = {"logistic": "logistic_score", "forest": "forest_score"}


def model_scores(holdout: DataFrame) -> DataFrame:
    """``row_id, label, fold, model, score``: one row per hold-out row and model."""
    pairs = ", ".join(f"'{m}', CAST({c} AS DOUBLE)" for m, c in MODELS.items())
    return holdout.selectExpr("row_id", "label", "fold",
                              f"stack({len(MODELS)}, {pairs}) AS (model, score)")


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return model_scores(read_table(spark, folder, "holdout_scores"))


def holdout_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each model's hold-out scores."""
    return roc_auc(_scores(spark, folder), ["model"], "score", "label")


_LONG = """
WITH s AS (SELECT row_id, label, fold, 'logistic' AS model, logistic_score AS score FROM holdout_scores
           UNION ALL SELECT row_id, label, fold, 'forest', forest_score FROM holdout_scores),
u AS (SELECT * FROM s WHERE score IS NOT NULL)
"""

HOLDOUT_ROC_AUC_SQL = _LONG + """,
pairs AS (SELECT p.model, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
          FROM u p JOIN u n ON p.model = n.model AND p.label = 1 AND n.label <> 1 GROUP BY p.model),
t AS (SELECT model, count(*)::BIGINT AS n_rows, (count(*) FILTER (WHERE label = 1))::BIGINT AS n_positive,
             count(*) FILTER (WHERE label <> 1) AS n_negative FROM u GROUP BY model)
SELECT t.model, n_rows, n_positive,
       CASE WHEN n_positive > 0 AND n_negative > 0 THEN pairs.w / (n_positive * n_negative) END AS auc
FROM t LEFT JOIN pairs ON t.model = pairs.model
"""


def holdout_auc_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each model on each hold-out fold."""
    return roc_auc(_scores(spark, folder), ["fold", "model"], "score", "label")


def holdout_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """False- and true-positive rates at every distinct score of each model."""
    return roc_curve(_scores(spark, folder), ["model"], "score", "label")


HOLDOUT_ROC_CURVE_SQL = _LONG + """,
c AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM u GROUP BY model, score),
r AS (SELECT model, score, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
             sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
      FROM c WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
SELECT model, score AS threshold,
       CASE WHEN N > 0 THEN cn::DOUBLE / N END AS fpr, CASE WHEN P > 0 THEN cp::DOUBLE / P END AS tpr
FROM r
"""


def holdout_roc_auc_binned(spark: SparkSession, folder: str, num_bins: int = 1000) -> DataFrame:
    """ROC AUC of each model from a curve down-sampled to about ``num_bins`` points."""
    return roc_auc_binned(_scores(spark, folder), ["model"], "score", "label", num_bins)


def holdout_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and positives per tenth of the score range, per model."""
    return score_histogram(_scores(spark, folder), ["model"], "score", "label", 10)


HOLDOUT_SCORE_HISTOGRAM_SQL = _LONG + """,
g AS (SELECT DISTINCT model FROM u),
b AS (SELECT model, b.bin::INTEGER AS bin FROM g, range(10) b(bin)),
h AS (SELECT model, LEAST(floor(score * 10), 9)::INTEGER AS bin, count(*) AS n, count(*) FILTER (WHERE label = 1) AS p
      FROM u GROUP BY ALL)
SELECT b.model, b.bin, coalesce(h.n, 0)::BIGINT AS n_rows, coalesce(h.p, 0)::BIGINT AS n_positive
FROM b LEFT JOIN h ON b.model = h.model AND b.bin = h.bin
"""


def holdout_confusion_at_half(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision and recall when score > 0.5 predicts 1."""
    return confusion_at(_scores(spark, folder), ["model"], "score", "label", 0.5)


HOLDOUT_CONFUSION_AT_HALF_SQL = _LONG + """,
c AS (SELECT model, count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score > 0.5 AND label <> 1) AS fp,
             count(*) FILTER (WHERE score <= 0.5 AND label <> 1) AS tn,
             count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn FROM u GROUP BY model)
SELECT model, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall
FROM c
"""


def holdout_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: scored and missing rows, score range and means by label."""
    s = _scores(spark, folder)
    sc = F.col("score")
    return s.groupBy("model").agg(
        F.count(sc).cast("bigint").alias("n_scored"),
        F.count_if(sc.isNull()).cast("bigint").alias("n_missing"),
        F.min(sc).alias("min_score"), F.max(sc).alias("max_score"),
        F.avg(sc).alias("mean_score"),
        F.avg(F.when(F.col("label") == 1, sc)).alias("mean_positive"),
        F.avg(F.when(F.col("label") == 0, sc)).alias("mean_negative"))


HOLDOUT_SCORE_SUMMARY_SQL = """
WITH s AS (SELECT label, 'logistic' AS model, logistic_score AS score FROM holdout_scores
           UNION ALL SELECT label, 'forest', forest_score FROM holdout_scores)
SELECT model, count(score)::BIGINT AS n_scored, (count(*) FILTER (WHERE score IS NULL))::BIGINT AS n_missing,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       avg(score) FILTER (WHERE label = 1) AS mean_positive, avg(score) FILTER (WHERE label = 0) AS mean_negative
FROM s GROUP BY model
"""


def holdout_lift_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Positive rate and lift per tenth of rows ranked by score, per model.

    Ranks come from a distributed running count over range partitions of
    (model, score desc, row_id), not from a single global window.
    """
    s = _scores(spark, folder).where(F.col("score").isNotNull()).withColumn("one", F.lit(1))
    ranked = cumulative(s.select("model", "row_id", "label", "score", "one"), ["model"],
                        [F.col("score").desc(), F.col("row_id").asc()], ["one"])
    totals = s.groupBy("model").agg(F.count(F.lit(1)).alias("n"),
                                    F.count_if(F.col("label") == 1).alias("p"))
    dec = (F.floor(F.lit(10) * (F.col("cum_one") - 1) / F.col("n")) + 1).cast("int")
    per = (ranked.join(F.broadcast(totals), "model")
           .groupBy("model", dec.alias("decile"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                F.count_if(F.col("label") == 1).cast("bigint").alias("n_positive"),
                F.min("score").alias("min_score"), F.max("score").alias("max_score"),
                F.first(F.col("p") / F.col("n")).alias("__base")))
    rate = F.col("n_positive") / F.col("n_rows")
    return per.select("model", "decile", "n_rows", "n_positive", "min_score", "max_score",
                      rate.cast("double").alias("positive_rate"),
                      F.when(F.col("__base") > 0, rate / F.col("__base")).cast("double").alias("lift"))


HOLDOUT_LIFT_BY_DECILE_SQL = _LONG + """,
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC, row_id ASC) AS rn,
             count(*) OVER (PARTITION BY model) AS n,
             count(*) FILTER (WHERE label = 1) OVER (PARTITION BY model) AS p FROM u),
d AS (SELECT *, CAST(floor(10 * (rn - 1) / n) + 1 AS INTEGER) AS decile FROM r)
SELECT model, decile, count(*)::BIGINT AS n_rows, (count(*) FILTER (WHERE label = 1))::BIGINT AS n_positive,
       min(score) AS min_score, max(score) AS max_score,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS positive_rate,
       CASE WHEN max(p) > 0 THEN ((count(*) FILTER (WHERE label = 1))::DOUBLE / count(*)) / (max(p)::DOUBLE / max(n)) END AS lift
FROM d GROUP BY model, decile
"""


def positive_probability_pairs(scored: DataFrame, id_col: str = "row_id",
                               probability: str = "probability") -> DataFrame:
    """Class-1 element of each scored row's probability vector, with the row's id.

    Id and element come from the same row of one projection, so they can
    never be paired by position, and the id keeps its 64-bit value.
    """
    return scored.select(F.col(id_col), positive_probability(probability).alias("probability"))


def format_score_lines(spark: SparkSession, folder: str,
                       out_folder: str | None = None) -> DataFrame:
    """Render hold-out ids and logistic scores as headerless CSV lines, and write them."""
    h = read_table(spark, folder, "holdout_scores")
    lines = h.select("row_id", score_line("row_id", "logistic_score").alias("line"))
    out = out_folder or run_folder(spark, "format_score_lines")
    lines.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{out}/scores.csv")
    return lines


FORMAT_SCORE_LINES_SQL = """
SELECT row_id, CAST(row_id AS VARCHAR) || ',' || printf('%.10f', logistic_score) AS line FROM holdout_scores
"""


def calibrate_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The download rate that each score of each model stands for.

    Isotonic regression: rates never fall as the score rises and are closest
    to the labels in squared error.  Rows with equal scores are combined
    first, so the fit works on distinct scores.
    """
    scores = _scores(spark, folder).where(F.col("score").isNotNull())
    counts = checkpointed(scores.groupBy("model", "score").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1).alias("n_positive")), "score_counts")
    rated = counts.withColumns({"rate": F.col("n_positive") / F.col("n_rows"), "weight": F.col("n_rows").cast("double")})
    isotonic = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="calibrated_rate")
    calibrated = counts.limit(0).withColumn("calibrated_rate", F.lit(0.0))
    for model in MODELS:
        rows = rated.where(F.col("model") == model)
        if not rows.isEmpty():
            calibrated = calibrated.union(isotonic.fit(rows).transform(rows).select(*calibrated.columns))
    return calibrated


def model_auc_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Difference of the two models' ROC AUC with its standard error and 95 % interval.

    A positive's placement is the share of negatives that score below it, a
    negative's the share of positives above it.  The spread of the difference
    between a row's two placements gives the error, as both models scored the
    same rows.  Rows with equal labels and scores are combined first.
    """
    positive = F.coalesce(F.col("label") == 1, F.lit(False)).alias("positive")
    names = list(MODELS.values())
    pairs = checkpointed(read_table(spark, folder, "holdout_scores").dropna(subset=names)
                         .groupBy(positive, *names).agg(F.count(F.lit(1)).alias("n")), "score_pairs")
    found = pairs.agg(F.sum("n"), F.sum(F.when(F.col("positive"), F.col("n")))).first()
    rows, positives = (value or 0 for value in found)
    for name in names:
        counts = pairs.groupBy(F.col(name).alias("score")).agg(*[
            F.sum(F.when(F.col("positive") == side, F.col("n")).otherwise(0)).alias(column) for column, side in (("pos", True), ("neg", False))])
        ranked = cumulative(counts.withColumn("all", F.lit(1)), ["all"], "score", ["pos", "neg"])
        below = F.try_divide(F.col("cum_neg") - F.col("neg") / 2, F.lit(rows - positives))
        above = F.try_divide(positives - F.col("cum_pos") + F.col("pos") / 2, F.lit(positives))
        pairs = pairs.join(ranked.select(F.col("score").alias(name), below.alias("below"), above.alias("above")), name).withColumn(
            f"{name}_place", F.when(F.col("positive"), F.col("below")).otherwise(F.col("above"))).drop("below", "above")

    logistic, forest = (F.col(f"{name}_place") for name in names)

    def error(side: bool, count: int) -> Column:
        """Variance of the differences on one side, over its rows."""
        weight = F.when(F.col("positive") == side, F.col("n"))
        squares = F.sum(weight * (logistic - forest) ** 2) - F.sum(weight * (logistic - forest)) ** 2 / max(1, count)
        return F.greatest(squares, F.lit(0.0)) / (count - 1) / count if count > 1 else F.lit(None).cast("double")

    def auc(place: Column) -> Column:
        return F.try_divide(F.sum(F.when(F.col("positive"), F.col("n") * place)), F.lit(positives))

    result = pairs.agg(auc(logistic).alias("logistic_auc"), auc(forest).alias("forest_auc"),
                       F.sqrt(error(True, positives) + error(False, rows - positives)).alias("standard_error"))
    difference = F.col("logistic_auc") - F.col("forest_auc")
    return result.select(F.lit(rows).cast("bigint").alias("n_rows"), F.lit(positives).cast("bigint").alias("n_positive"),
                         "logistic_auc", "forest_auc", difference.alias("auc_difference"), "standard_error",
                         (difference - 1.96 * F.col("standard_error")).alias("low"), (difference + 1.96 * F.col("standard_error")).alias("high"))


MODEL_AUC_DIFFERENCE_SQL = """
WITH h AS (SELECT row_id, coalesce(label = 1, false) AS positive, logistic_score AS l, forest_score AS f FROM holdout_scores
           WHERE logistic_score IS NOT NULL AND forest_score IS NOT NULL),
w AS (SELECT p.row_id AS p, n.row_id AS n, CASE WHEN p.l > n.l THEN 1.0::DOUBLE WHEN p.l = n.l THEN 0.5 ELSE 0 END AS l,
             CASE WHEN p.f > n.f THEN 1.0::DOUBLE WHEN p.f = n.f THEN 0.5 ELSE 0 END AS f
      FROM h p JOIN h n ON p.positive AND NOT n.positive),
a AS (SELECT avg(l) AS l, avg(f) AS f, avg(l - f) AS d FROM w GROUP BY p),
b AS (SELECT avg(l - f) AS d FROM w GROUP BY n),
r AS (SELECT (SELECT avg(l) FROM a) AS l, (SELECT avg(f) FROM a) AS f,
             sqrt((SELECT var_samp(d) / count(*) FROM a) + (SELECT var_samp(d) / count(*) FROM b)) AS e)
SELECT (SELECT count(*) FROM h)::BIGINT AS n_rows, (SELECT count(*) FROM h WHERE positive)::BIGINT AS n_positive, l AS logistic_auc,
       f AS forest_auc, l - f AS auc_difference, e AS standard_error, l - f - 1.96 * e AS low, l - f + 1.96 * e AS high
FROM r
"""
