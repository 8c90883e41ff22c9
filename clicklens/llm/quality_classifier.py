"""Quality classifier: kernel ridge regression by random Fourier features.

Each document is described by some twenty statistics of its characters, words
and lines.  Random cosines of these approximate a Gaussian kernel, so a linear
fit on them bends like a kernel method.  Tasks sum up the normal equations of
their rows, ridge scores come from solving the total, and isotonic regression
on other labelled rows turns scores into probabilities.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.texts import WORD, repeated_run_words, text_fields
from clicklens.session import checkpointed

_KINDS = ("Lu", "Ll", "L", "N", "P", "S", "Z", "M", "C")
_MARKS = "!?.,;:|#*$%&<>\"'()-/\n"


@cache
def _kinds() -> np.ndarray:
    """Kind of every character: its two-letter Unicode category if listed, else the first letter's."""
    place = {kind: i for i, kind in enumerate(_KINDS)}
    names = [unicodedata.category(chr(code)) for code in range(0x110000)]
    return np.array([place.get(name, place[name[0]]) for name in names], np.uint8)


def statistics(text: str) -> list[float]:
    """Statistics of a text that tell prose from junk; all zero for no words."""
    words = WORD.findall(text)
    if not words:
        return [0.0] * STATISTICS
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.bincount(_kinds()[codes], minlength=len(_KINDS)) / len(text)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    data = text.encode("utf-8", "surrogatepass")
    return [
        np.log(len(words)), float(np.log(lengths.mean())), float(np.log1p(lengths.std())),
        *np.sqrt(kinds).tolist(),
        *[(text.count(mark) / len(words)) ** 0.5 for mark in _MARKS],
        len(counts) / len(words) ** 0.9, max(counts.values()) / len(words),
        repeated_run_words(words) / len(words),
        sum(word.isupper() for word in words) / len(words), sum(word[-1].isalnum() for word in words) / len(words),
        sum(word.isalpha() for word in words) / len(words),
        len(set(lines)) / max(1, len(lines)), float(np.log(len(words) / max(1, len(lines)))),
        float(np.log(len(data) / len(zstandard.compress(data, 1)))),
    ]


STATISTICS = 3 + len(_KINDS) + len(_MARKS) + 9


class QualityModel(NamedTuple):
    """Scaling, random features, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def expand(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        scaled = np.clip((rows - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * (2 / len(self.phases)) ** 0.5
        return np.column_stack((waves, np.ones(len(rows))))

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.expand(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality.

        A hundredth of the result is the raw score itself, which keeps an order
        among documents on one calibration step.
        """
        raw = self.raw(rows)
        return 0.99 * np.interp(raw, *self.steps) + 0.01 * np.clip(raw, 0, 1)


def describe(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Save the ``statistics`` of every whole text; null counts as empty."""
    return checkpointed(text_fields(docs, "text", keep, {"statistics": "array<double>"},
                                    lambda: lambda text: (statistics(text),)), "text_statistics")


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _normal_equations(rows: DataFrame, model: QualityModel, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the features' products with each other and with the label, over ``parts`` tasks."""
    size = len(model.phases) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if batch.num_rows:
                found = model.expand(_matrix(batch, "statistics"))
                total += found.T @ np.column_stack((found, batch.column("quality").to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    sums = rows.select("statistics", F.col("quality").cast("double")).repartition(parts).mapInArrow(run, "total binary")
    total = sum((np.frombuffer(row.total).reshape(size, size + 1) for row in sums.toLocalIterator()),
                np.zeros((size, size + 1)))
    return total[:, :size], total[:, size]


def fit_quality(labelled: DataFrame, calibration: Column, max_rows: int = 40_000, waves: int = 384,
                width: float = 12.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on rows of ``statistics`` and ``quality`` (0 or 1).

    Rows for which ``calibration`` holds are left out of the ridge fit and
    calibrate its scores.  About ``max_rows`` rows, chosen by a hash of the
    statistics, bound the fit.  ``width`` is the width of the Gaussian kernel
    over standardised statistics.  Without labelled rows every text scores one
    half.
    """
    labelled = labelled.where("quality is not null")
    share = min(1.0, max_rows / max(1, labelled.count()))
    sample = checkpointed(labelled.where(F.pmod(F.xxhash64("statistics"), F.lit(1_000_000)) < share * 1_000_000)
                          .withColumn("calibration", calibration), "labelled_statistics")
    spread = sample.agg(F.array(*[F.avg(F.col("statistics")[i]) for i in range(STATISTICS)]),
                        F.array(*[F.stddev_pop(F.col("statistics")[i]) for i in range(STATISTICS)])).first()
    if spread[0][0] is None:
        half = np.array([0.5, 0.5])
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros((STATISTICS, waves)), np.zeros(waves),
                            np.append(np.zeros(waves), 0.5), (np.array([0.0, 1.0]), half))
    draw = np.random.default_rng(seed)
    model = QualityModel(np.array(spread[0]), np.maximum(spread[1], 1e-3),
                         draw.normal(size=(STATISTICS, waves)) / width, draw.uniform(0, 2 * np.pi, waves),
                         np.zeros(waves + 1), (np.array([0.0, 1.0]), np.array([0.0, 1.0])))
    products, answers = _normal_equations(sample.where("not calibration"), model, parts=8)
    weight = np.full(waves + 1, ridge * max(1.0, products[-1, -1]) / waves)
    weight[-1] = 0
    model = model._replace(weights=np.linalg.lstsq(products + np.diag(weight), answers, rcond=None)[0])

    held = score_rows(sample.where("calibration").select("quality", "statistics"), model, ("quality",))
    if held.isEmpty():
        return model
    fitted = IsotonicRegression(featuresCol="raw", labelCol="quality").fit(held.withColumn("quality", F.col("quality").cast("double")))
    return model._replace(steps=(np.array(fitted.boundaries.toArray()), np.array(fitted.predictions.toArray())))


def score_rows(described: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score rows of ``statistics``: the ``keep`` columns, ``raw`` and ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch, "statistics")
                yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in keep],
                                                  pa.array(model.raw(rows)), pa.array(model.score(rows))],
                                                 [*keep, "raw", "score"])

    described = described.select(*keep, "statistics")
    return described.mapInArrow(run, described.drop("statistics").schema.add("raw", "double").add("score", "double"))
