"""Shared helpers for operators that read whole texts inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII white space separates words; every other character belongs to one.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
          "string": pa.string(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string()),
          "array<int>": pa.list_(pa.int32())}


def text_fields(table: DataFrame, text: str, keep: Sequence[str], fields: dict[str, str],
                make: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """Compute columns from each row's whole text, in Arrow batches.

    ``make`` is called once per task and returns a function from a text to a
    tuple with one value per entry of ``fields`` (name to Spark type).  A null
    text counts as empty.  The columns named in ``keep`` pass through, all
    other columns are dropped before the rows leave the JVM.
    """
    kinds = [_ARROW[kind] for kind in fields.values()]
    names = [*keep, *fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = make()
        for batch in batches:
            found = [measure(value.as_py() or "") for value in batch.column(len(keep))]
            columns = zip(*found) if found else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(keep))]
                + [pa.array(values, kind) for values, kind in zip(columns, kinds)], names)

    schema = T.StructType([table.schema[name] for name in keep]
                          + [T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in fields.items()])
    return table.select(*keep, text).mapInArrow(run, schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``labels`` with the ``text`` of their documents, for about ``max_rows`` ids chosen by a hash.

    ``max_rows`` also bounds what is sent to every task, so no text is shuffled.
    """
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def repeated_run_words(words: Sequence[str], size: int = 5) -> int:
    """Count the words inside runs of ``size`` words that occur at least twice.

    Runs may overlap, the first occurrence counts too, and each word counts
    once.  Runs are compared exactly: each is a number whose digits are word
    codes, renumbered whenever the next digit would overflow 64 bits.
    """
    count = len(words) - size + 1
    if count < 2:
        return 0
    known: dict[str, int] = {}
    codes = np.array([known.setdefault(word, len(known)) for word in words], dtype=np.int64)
    runs, bound = codes[:count], len(known)
    for shift in range(1, size):
        if bound * len(known) >= 2 ** 63:
            distinct, runs = np.unique(runs, return_inverse=True)
            bound = len(distinct)
        runs, bound = runs * len(known) + codes[shift:shift + count], bound * len(known)
    _, inverse, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[inverse] > 1)
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    steps[starts] += 1
    steps[starts + size] -= 1
    return int(np.count_nonzero(np.cumsum(steps)))
