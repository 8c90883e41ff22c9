"""Toxicity grades by cumulative-link ordinal regression on sparse features.

A text's features are its distinct words and word beginnings.  One weight
vector is shared by all thresholds between grades: the odds of lying above a
threshold are the weighted sum plus that threshold's own constant.  Weights and
thresholds maximise the likelihood of the labelled texts' grades, less a
penalty that leaves most weights at zero.  The result is the expected grade.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.texts import labelled_texts, text_fields
from clicklens.session import checkpointed

_LETTERS = re.compile(r"[^\W\d_]+")


def features(text: str) -> set[str]:
    """Distinct lower-case words, and their first three to seven letters."""
    words = set(_LETTERS.findall(text.lower()))
    return words.union(*({word[:size] + "-" for word in words if len(word) > size} for size in range(3, 8)))


class SeverityModel(NamedTuple):
    """Shared feature weights, the constant of each threshold, and the probability from which a text is toxic."""

    weights: dict[str, float]
    thresholds: list[float]
    cut: float = 0.5

    def above(self, text: str) -> list[float]:
        """Probability that the text's grade lies above each threshold."""
        weight = math.fsum(self.weights.get(feature, 0.0) for feature in features(text))
        return [0.5 + 0.5 * math.tanh((weight + constant) / 2) for constant in self.thresholds]


def _telling(labelled: DataFrame, toxic: int, rows: int) -> DataFrame:
    """Per feature: its rows, its toxic rows, and how far the two classes' rates lie apart in standard errors."""
    counts = (labelled.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.count("*").alias("rows"), F.sum("toxic").alias("hits")))
    base = toxic / rows
    expected = F.col("rows") * base
    return counts.withColumn("z", (F.col("hits") - expected) / F.sqrt(expected * (1 - base) + 1e-9))


def with_grades(labelled: DataFrame, telling: DataFrame, grades: int) -> DataFrame:
    """Turn toxic yes or no into ordered grades from 0 (not toxic) to ``grades``.

    A toxic text's grade rises with the share of its features that occur
    almost only in toxic texts; the toxic texts are cut into equal parts.
    """
    markers = telling.where("hits >= 0.9 * rows and z > 3").agg(F.collect_set("feature")).first()[0]
    share = F.size(F.array_intersect("features", F.lit(markers).cast("array<string>"))) / F.greatest(F.size("features"), F.lit(1))
    dense = labelled.withColumn("share", F.when(F.col("toxic") == 1, share))
    cuts = dense.where("toxic = 1").approxQuantile("share", [i / grades for i in range(1, grades)], 0.01)
    return dense.withColumn("grade", F.when(F.col("toxic") == 1, sum(
        ((F.col("share") > cut).cast("int") for cut in cuts), F.lit(1))).otherwise(0))


def likelihood(rows: list[np.ndarray], grades: np.ndarray, weights: np.ndarray, thresholds: np.ndarray) -> tuple[float, np.ndarray]:
    """Negative log-likelihood of the grades, and its gradient by weights and thresholds.

    ``rows`` holds the numbers of each text's features.  Grade ``g`` lies
    above threshold ``g`` and not above threshold ``g + 1``.
    """
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    places = np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), sizes)
    sums = np.bincount(owner, weights[places], len(rows))
    bounds = np.concatenate(([np.inf], thresholds, [-np.inf]))
    above, beyond = (0.5 + 0.5 * np.tanh((sums + bounds[grades + step]) / 2) for step in (0, 1))
    likely = np.maximum(above - beyond, 1e-12)
    by_weight = np.bincount(places, (above + beyond - 1)[owner], len(weights))
    last = len(thresholds)
    by_threshold = (np.bincount(grades + 1, beyond * (1 - beyond) / likely, last + 2)
                    - np.bincount(grades, above * (1 - above) / likely, last + 2))[1:last + 1]
    return -np.log(likely).sum(), np.concatenate((by_weight, by_threshold))


def minimize_sparse(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, penalty: np.ndarray,
                    tolerance: float = 3e-4, memory: int = 8) -> np.ndarray:
    """Minimise a smooth function plus ``penalty`` times the sizes of the values.

    Quasi-Newton steps inside one orthant at a time, so that values stop at
    exactly zero.  ``evaluate`` returns the smooth part and its gradient.
    """
    values, past = start, deque(maxlen=memory)
    smooth, gradient = evaluate(values)
    cost = smooth + penalty @ np.abs(values)
    while True:
        # The steepest way down, if there is one beside the kink at zero.
        slope = np.where(values != 0, gradient + penalty * np.sign(values),
                         np.sign(gradient) * np.maximum(np.abs(gradient) - penalty, 0))
        if not slope.any():
            return values
        way, shares = -slope, []
        for moved, changed in reversed(past):
            shares.append(moved @ way / (moved @ changed))
            way = way - shares[-1] * changed
        way = way * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / np.linalg.norm(slope))
        for (moved, changed), share in zip(past, reversed(shares)):
            way = way + (share - changed @ way / (moved @ changed)) * moved
        way = np.where(way * slope < 0, way, 0)
        side, length = np.where(values != 0, np.sign(values), -np.sign(slope)), 1.0
        while True:
            tried = values + length * way
            tried[(tried * side < 0) & (penalty > 0)] = 0
            smooth, steeper = evaluate(tried)
            reached = smooth + penalty @ np.abs(tried)
            if reached <= cost + 1e-4 * (slope @ (tried - values)):
                break
            length /= 2
            if length < 1e-6:
                return values
        if (tried - values) @ (steeper - gradient) > 1e-10:
            past.append((tried - values, steeper - gradient))
        gain, values, gradient, cost = cost - reached, tried, steeper, reached
        if gain <= tolerance * cost:
            return values


def _numbered(graded: DataFrame, names: list[str]) -> DataFrame:
    """Rows of ``graded`` with their features as numbers, in few enough partitions to sum up per step."""
    numbers = {name: number for number, name in enumerate(names)}

    def places(text: str) -> tuple[list[int]]:
        return (sorted(numbers[name] for name in features(text) if name in numbers),)

    return checkpointed(text_fields(graded.repartition(8), "text", ("grade",), {"places": "array<int>"}, lambda: places), "severity_rows")


def fit_weights(rows: DataFrame, size: int, grades: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and descending thresholds; each step sums the likelihood over all partitions.

    The weights sent out for a step are removed after it, so that many steps take no more disk than one.
    """
    def evaluate(values: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = values[:size], np.exp(values[size + 1:])
        sent = rows.sparkSession.sparkContext.broadcast((weights, values[size] - np.concatenate(([0.0], np.cumsum(gaps)))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, gradient = 0.0, np.zeros(size + grades)
            for batch in batches:
                if batch.num_rows:
                    found = likelihood([row.values.to_numpy() for row in batch.column(1)], batch.column(0).to_numpy(), *sent.value)
                    total, gradient = total + found[0], gradient + found[1]
            yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([gradient.astype(np.float32).tobytes()])], ["loss", "gradient"])

        parts = rows.mapInArrow(run, "loss double, gradient binary").collect()
        sent.destroy()
        gradient = sum(np.frombuffer(part.gradient, np.float32).astype(np.float64) for part in parts)
        # The first threshold moves all others, and each gap those below it.
        tails = np.cumsum(gradient[size:][::-1])[::-1]
        return sum(part.loss for part in parts), np.concatenate((gradient[:size], tails[:1], -gaps * tails[1:]))

    start = np.concatenate((np.zeros(size), [-2.0], np.zeros(grades - 1)))
    values = minimize_sparse(evaluate, start, np.concatenate((np.full(size, penalty), np.zeros(grades))))
    return values[:size], values[size] - np.concatenate(([0.0], np.cumsum(np.exp(values[size + 1:]))))


def best_cut(scored: list[tuple[float, int]], false_alarm_cost: float) -> float:
    """The probability from which to call texts toxic, for the most finds less ``false_alarm_cost`` times false alarms.

    Both count as shares of their class.  The cut lies midway to the next lower probability.
    """
    toxic = sum(label for _, label in scored)
    worth = best = 0.0
    cut = 0.5
    ordered = sorted(scored, reverse=True)
    for (probability, label), (following, _) in zip(ordered, [*ordered[1:], (0.0, 0)]):
        worth += 1 / toxic if label else -false_alarm_cost / max(1, len(scored) - toxic)
        if worth > best and following < probability:
            best, cut = worth, (probability + following) / 2
    return cut


def fit_severity(docs: DataFrame, labels: DataFrame, grades: int = 3, max_rows: int = 10_000, penalty: float = 1.0,
                 false_alarm_cost: float = 5.0) -> SeverityModel:
    """Fit the ordinal model on documents with a ``toxic`` label of 0 or 1.

    About ``max_rows`` labelled rows, chosen by a hash of the id, bound the
    fit.  A fifth of them is not fitted but decides from which probability on
    a text is called toxic.  ``penalty`` is the pull of each weight towards
    zero, in rows: a feature of fewer rows can never have a weight, and all
    others are weighed.  Null labels are ignored, and of repeated ones the
    larger counts.  Labels of one kind, or none at all, give a model that has
    no weights and calls nothing toxic, unless all labelled texts are.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = checkpointed(labelled_texts(docs, labels, max_rows), "labelled_texts")
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    fitted = text_fields(sample.where(~held), "text", ("toxic", "text"), {"features": "array<string>"}, lambda: lambda text: (sorted(features(text)),))
    toxic, rows = (value or 0 for value in sample.where(~held).agg(F.sum("toxic"), F.count("*")).first())
    if toxic in (0, rows):
        constant = 10.0 if toxic else -10.0
        return SeverityModel({}, [constant] * grades)
    telling = checkpointed(_telling(fitted, toxic, rows), "telling_features")
    names = telling.where(F.col("rows") > penalty).select("feature").toArrow()["feature"].to_pylist()
    weights, thresholds = fit_weights(_numbered(with_grades(fitted, telling, grades), names), len(names), grades, penalty)
    model = SeverityModel({names[i]: float(weights[i]) for i in np.flatnonzero(weights)}, thresholds.tolist())
    rated = text_fields(sample.where(held), "text", ("toxic",), {"probability": "double"}, lambda: lambda text: (model.above(text)[0],))
    scored = [(row.probability, row.toxic) for row in rated.collect()]
    return model._replace(cut=best_cut(scored, false_alarm_cost)) if any(label for _, label in scored) else model


def score_severity(docs: DataFrame, model: SeverityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Grade every whole text: ``keep`` columns, ``severity``, ``toxic_probability``, ``toxic``.

    ``severity`` is the expected grade, ``toxic`` whether the probability of
    a grade above 0 reaches the model's cut.  A null or empty text has only the thresholds' own
    constants.  Repeated rows score alike; other columns are ignored.
    """
    def measure(text: str) -> tuple[float, float, bool]:
        above = model.above(text)
        return math.fsum(above), above[0], above[0] >= model.cut

    return text_fields(docs, "text", keep, {"severity": "double", "toxic_probability": "double", "toxic": "boolean"},
                       lambda: measure)
