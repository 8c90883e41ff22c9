"""Model fitting and scoring with ``pyspark.ml``.

Logistic regression aggregates gradients across tasks each iteration
(``treeAggregate``), so it scales with the cluster.  Spark's trainers keep
their own packed copy of the input for the iterations, so none is cached here.
That copy is many times larger than the files, and a task holds all rows of its
split, so stored tables are split finely for it.
"""

from __future__ import annotations

from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassifier)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.columns import FOREST_PARAMS, LOGISTIC_PARAMS
from clicklens.functions.vectors import positive_probability
from clicklens.session import checkpoint_root, small_tasks


def positive_class_weight(df: DataFrame, label: str = "label") -> float:
    """(N - P) / P over all rows of ``df``; raises unless both classes occur.

    One aggregate job returns the two counts; the weight is then a constant
    of every later plan.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col(label) == 1).alias("p")).first()
    n, p = row["n"], row["p"]
    if p == 0 or p == n:
        raise ValueError(f"class weights need both classes: {p} positive of {n} rows")
    return (n - p) / p


def with_class_weights(df: DataFrame, label: str = "label",
                       weight_col: str = "attrib_weights",
                       weight: float | None = None) -> DataFrame:
    """Add ``weight_col``: (N - P) / P for label 1 and 1.0 otherwise."""
    w = positive_class_weight(df, label) if weight is None else weight
    return df.withColumn(weight_col, F.when(F.col(label) == 1, F.lit(float(w)))
                         .otherwise(F.lit(1.0)))


def saved(model, path: str):
    """Save ``model`` at ``path`` and return the copy loaded from there.

    The loaded copy carries no training summary, whose reference to the
    session would otherwise travel with every scoring task, and it is the
    model later jobs load for scoring.
    """
    model.write().overwrite().save(path)
    return type(model).load(path)


def fit_logistic(df: DataFrame, *, features: str = "features", label: str = "label",
                 weight: str | None = "attrib_weights", **params) -> LogisticRegressionModel:
    """Fit a binary logistic regression (defaults: 10 iterations, no penalty)."""
    settings = {**LOGISTIC_PARAMS, **params}
    lr = LogisticRegression(featuresCol=features, labelCol=label, family="binomial",
                            **settings)
    if weight:
        lr = lr.setWeightCol(weight)
    with small_tasks(df.sparkSession):
        return lr.fit(df)


# Execution settings of forest training: larger node batches per pass over
# the data and cached node ids (checkpointed every 10 levels) suit deep trees.
FOREST_EXECUTION = dict(maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10)


def fit_forest(df: DataFrame, *, features: str = "features", label: str = "label",
               seed: int = 1234, **params):
    """Fit an unweighted random forest (defaults: 200 trees, depth 20)."""
    checkpoint_root(df.sparkSession)
    settings = {**FOREST_PARAMS, **FOREST_EXECUTION, **params}
    rf = RandomForestClassifier(featuresCol=features, labelCol=label, seed=seed, **settings)
    return rf.fit(df)


def score(model, df: DataFrame, keep: list[str], score_col: str = "score") -> DataFrame:
    """Apply ``model`` and keep ``keep`` columns plus the class-1 probability.

    Ids and scores come from the same row of one projection, so they can
    never be paired by position.
    """
    return model.transform(df).select(*keep, positive_probability("probability")
                                      .cast("double").alias(score_col))
