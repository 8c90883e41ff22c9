"""Names of the runnable jobs, for the command line.

Each job takes ``(spark, folder)`` where ``folder`` holds the raw tables as
``<name>.parquet``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicklens.plans import (attribution, checks, encode, estimates,
                             evaluation, featurize, history, late_labels,
                             lookalikes, modeling, pairwise, refit, reports,
                             samples, submission, tuning, upsert)
from clicklens.streaming import arriving
from clicklens.streaming import clicks as stream_clicks
from clicklens.streaming import labels as stream_labels
from clicklens.streaming import scoring as stream_scoring
from clicklens.streaming import sessions

Job = Callable[[SparkSession, str], DataFrame]


def registry() -> dict[str, Job]:
    """Every job function of the package, by name."""
    modules = [featurize, reports, checks, estimates, encode, modeling, evaluation,
               submission, samples, upsert, history, late_labels, tuning,
               attribution, pairwise, lookalikes, refit, sessions, stream_clicks, stream_scoring, stream_labels, arriving]
    jobs: dict[str, Job] = {}
    for module in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            required = [p.name for p in sig.parameters.values()
                        if p.default is inspect.Parameter.empty
                        and p.kind is not inspect.Parameter.VAR_KEYWORD]
            if required == ["spark", "folder"] and sig.return_annotation == "DataFrame":
                jobs[name] = fn
    return jobs
