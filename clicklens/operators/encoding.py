"""Shared category vocabularies, index columns, one-hot vectors, assembly.

A vocabulary ranks the non-null values of a column by row count, descending,
ties broken by the value's decimal text ascending (so ``'10'`` precedes
``'9'``, as ``StringIndexer`` orders them).  Counting is one distributed
aggregate over all category columns at once (unpivot, then partial + final
aggregate).  The vocabulary stays a table and only its sizes reach the driver.
Indexing joins the rows with it, so a vocabulary may have any size: Spark
broadcasts a small one and shuffles a large one.

One-hot vectors use ``OneHotEncoder`` with ``dropLast``: with ``k`` values a
vector has width ``k - 1`` and the last-ranked value is all zeros.  The width
travels as ML attribute metadata on the index column, so fitting the encoder
reads no data, and it stays with the vectors when they are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.metrics import cumulative


def category_counts(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Rows per ``(column_name, value)`` over all ``frames`` together; nulls skipped."""
    parts = []
    for df in frames:
        long = df.select(*[F.col(c).cast("int").alias(c) for c in columns]).unpivot(
            ids=[], values=columns, variableColumnName="column_name",
            valueColumnName="value")
        parts.append(long.where(F.col("value").isNotNull())
                     .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("column_name", "value").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Add ``vocab_index``: rank within the column, most frequent first.

    The values are sorted in ranges, so several tasks rank a large vocabulary.
    """
    order = [F.col("n_rows").desc(), F.col("value").cast("string").asc()]
    ranked = cumulative(counts.withColumn("one", F.lit(1)), ["column_name"], order, ["one"])
    return ranked.select(*counts.columns, (F.col("cum_one") - 1).cast("int").alias("vocab_index"))


def build_vocabularies(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """``column_name, value, n_rows, vocab_index`` for every non-null value."""
    return rank_vocabulary(category_counts(frames, columns)).select(
        "column_name", F.col("value").cast("int"), "n_rows", "vocab_index")


@dataclass
class CategoryEncoder:
    """Fitted vocabularies for several category columns.

    ``vocabulary`` has one row per ``column_name`` and ``value`` with its
    ``vocab_index``; ``sizes`` counts the values of each column.
    ``keep_unseen`` selects the layout of the vectors:

    * ``False`` (shared vocabulary): width ``k - 1``, last index all zeros;
      null values get a null index and an all-zero vector;
    * ``True`` (vocabulary from another table): width ``k``, every known
      value sets its index; null and unseen values get a null index and an
      all-zero vector.
    """

    columns: list[str]
    vocabulary: DataFrame
    sizes: dict[str, int]
    keep_unseen: bool = False

    def size(self, column: str) -> int:
        return self.sizes.get(column, 0)

    def vector_width(self, column: str) -> int:
        k = self.size(column)
        return k if self.keep_unseen else k - 1

    def check_widths(self) -> None:
        """Raise when a column cannot be one-hot encoded (a single value)."""
        for c in self.columns:
            if self.size(c) < (1 if self.keep_unseen else 2):
                raise ValueError(
                    f"column {c!r} has {self.size(c)} distinct value(s); one-hot "
                    "encoding with the last value dropped needs at least two")

    def index(self, df: DataFrame, suffix: str = "_index") -> DataFrame:
        """Add ``<col><suffix>`` integer indices (null for null or unseen values)."""
        for c in self.columns:
            ranks = (self.vocabulary.where(F.col("column_name") == c)
                     .select(F.col("value").alias("__value"), F.col("vocab_index").alias(f"{c}{suffix}")))
            df = df.join(ranks, F.col(c) == F.col("__value"), "left").drop("__value")
        return df

    def one_hot(self, df: DataFrame, suffix: str = "_index",
                vector_suffix: str = "_vector", drop_index: bool = False) -> DataFrame:
        """Add ``<col><vector_suffix>`` one-hot vectors from the index columns."""
        self.check_widths()
        slots, outs = [], []
        for c in self.columns:
            k = self.size(c)
            # The encoder's categories: every index plus, when unseen values are
            # kept, one extra all-zero slot that null and unseen values map to.
            n_categories = k + 1 if self.keep_unseen else k
            slot = f"__slot_{c}"
            df = (df.withColumn(slot, F.coalesce(F.col(f"{c}{suffix}"),
                                                 F.lit(n_categories - 1)).cast("double"))
                  .withMetadata(slot, {"ml_attr": {"type": "nominal", "name": slot,
                                                   "num_vals": n_categories}}))
            slots.append(slot)
            outs.append(f"{c}{vector_suffix}")
        encoder = OneHotEncoder(inputCols=slots, outputCols=outs, dropLast=True,
                                handleInvalid="error").fit(df.limit(0))
        out = encoder.transform(df).drop(*slots)
        if drop_index:
            out = out.drop(*[f"{c}{suffix}" for c in self.columns])
        return out


def fit_encoder(vocabulary: DataFrame, columns: list[str], *,
                keep_unseen: bool = False) -> CategoryEncoder:
    """Encoder for a ranked vocabulary, best given as a stored table: every use reads it."""
    sizes = {r["column_name"]: r["count"] for r in vocabulary.groupBy("column_name").count().collect()}
    return CategoryEncoder(columns, vocabulary, sizes, keep_unseen)


def assemble(df: DataFrame, numeric: list[str], vectors: list[str],
             out_col: str = "features", fill_null: list[str] | None = None) -> DataFrame:
    """Concatenate numeric columns and vectors into one feature vector.

    Columns in ``fill_null`` read null as 0; any other null raises, as
    ``VectorAssembler`` does by default.
    """
    fill = set(fill_null or [])
    prepared = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                               for c in numeric if c in fill})
    return VectorAssembler(inputCols=[*numeric, *vectors], outputCol=out_col,
                           handleInvalid="error").transform(prepared)
