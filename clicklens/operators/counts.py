"""Group counts attached back to every row, safe against hot keys.

A count feature gives each row the number of rows sharing its key.  The
count table is a map-side-combined aggregate, so a hot key costs one partial
row per task before the shuffle.  Joining it back is where skew hurts: a
plain hash join sends every row of the hot key to one task.  The lookup join
(``salted_lookup``) therefore salts the heavy keys:

1. aggregate rows per key (partial + final aggregate);
2. take every key with more rows than an average join task (and at least
   ``min_heavy_rows``); there can be no more of them than there are tasks, or
   a thousand, so broadcasting them is bounded whatever the data size;
3. give each heavy key ``ceil(rows / rows_per_salt)`` salt buckets; each of
   its rows takes a bucket from a hash of the whole row, every other row
   bucket 0;
4. replicate the lookup row of each heavy key once per bucket, and join on
   ``keys + bucket``.

So no join task holds much more than an average task's rows.  When the lookup
table turns out small at run time, adaptive execution turns the join into a
broadcast join and the rows are not shuffled at all.  Counts for several keys
(``attach_counts``) come from one stored table, whose size is known when the
joins are planned.

Keys compare null-safe in the lookup; the count helpers leave null keys out
of their tables, so a row with a null key gets a null count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.session import checkpointed

MIN_HEAVY_ROWS = 100_000
ROWS_PER_SALT = 1_000_000

_N = "__n"
_BUCKETS = "__buckets"
_SALT = "__salt"


def count_by(df: DataFrame, keys: list[str], count_col: str = "n_clicks") -> DataFrame:
    """Rows per distinct ``keys`` tuple (null is its own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def _not_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _any_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def _buckets(table: DataFrame, size_col: str, min_share: float | None, min_heavy_rows: int,
             rows_per_salt: int) -> Column:
    """Salt buckets of a key of ``table``, or null unless it is heavy."""
    if min_share is None:
        min_share = min(0.001, 1 / int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    size, total = F.col(size_col), table.select(F.sum(size_col)).scalar()
    return F.when((size >= min_heavy_rows) & (size >= total * min_share),
                  F.greatest(F.lit(2), F.ceil(size / rows_per_salt)).cast("int"))


def heavy_key_set(table: DataFrame, keys: list[str], size_col: str, *,
                  min_share: float | None = None, min_heavy_rows: int = MIN_HEAVY_ROWS,
                  rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Every key with at least ``min_share`` of the rows, and its salt-bucket count.

    The default share is that of an average join task, and at most a thousandth.
    """
    buckets = _buckets(table, size_col, min_share, min_heavy_rows, rows_per_salt)
    return (table.select(*[F.col(k).alias(f"__h_{k}") for k in keys], buckets.alias(_BUCKETS))
            .where(F.col(_BUCKETS).isNotNull()))


def salted_lookup(df: DataFrame, table: DataFrame, keys: list[str], values: list[str],
                  size_col: str, *, min_share: float | None = None,
                  min_heavy_rows: int = MIN_HEAVY_ROWS,
                  rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Left-join ``values`` of a per-key ``table`` onto ``df``, null-safe on ``keys``.

    ``size_col`` of ``table`` holds the number of rows of ``df`` per key and
    decides which keys are salted and over how many buckets.
    """
    salting = dict(min_share=min_share, min_heavy_rows=min_heavy_rows, rows_per_salt=rows_per_salt)
    heavy = F.broadcast(heavy_key_set(table, keys, size_col, **salting))
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    salt = F.when(F.col(_BUCKETS).isNotNull(), F.pmod(row_hash, F.col(_BUCKETS))).otherwise(F.lit(0)).cast("int")
    rows = df.join(heavy, [F.col(k).eqNullSafe(F.col(f"__h_{k}")) for k in keys], "left").select(*df.columns, salt.alias(_SALT))
    buckets = F.coalesce(_buckets(table, size_col, **salting), F.lit(1))
    lookup = table.select(*[F.col(k).alias(f"__l_{k}") for k in keys],
                          F.explode(F.sequence(F.lit(0), buckets - 1)).alias("__l_salt"), *values)
    cond = [F.col(k).eqNullSafe(F.col(f"__l_{k}")) for k in keys] + \
        [F.col(_SALT) == F.col("__l_salt")]
    return rows.join(lookup, cond, "left").select(*df.columns, *values)


def attach_group_values(df: DataFrame, keys: list[str], values: dict[str, Column], *,
                        source: DataFrame | None = None, **salting) -> DataFrame:
    """Add per-group aggregates ``values`` (name -> aggregate) to every row.

    Groups are formed in ``source`` (default ``df`` itself) over non-null
    ``keys``; rows with a null key get null values.  The row count of ``df``
    does not change.
    """
    source = df if source is None else source
    table = source.where(_not_null(keys)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(_N), *[e.alias(n) for n, e in values.items()])
    return salted_lookup(df, table, keys, list(values), _N, **salting)


def attach_count(df: DataFrame, keys: list[str], out_col: str, *,
                 log: bool = False, source: DataFrame | None = None,
                 **salting) -> DataFrame:
    """Add ``out_col``: rows sharing this row's ``keys`` (or its natural log).

    Rows are counted in ``source`` (default ``df`` itself), and the count
    includes the row itself.  A null in any key gives a null count.
    """
    n = F.count(F.lit(1))
    return attach_group_values(df, keys, {out_col: F.ln(n) if log else n},
                               source=source, **salting)


def attach_counts(df: DataFrame, specs: list[tuple[list[str], str, bool]], *,
                  min_heavy_rows: int = MIN_HEAVY_ROWS, **salting) -> DataFrame:
    """Attach several counts, each over the rows of the input ``df`` itself.

    ``specs`` holds ``(keys, out_col, log)`` triples, attached in order.  All
    counts are taken in one pass and saved, so each join is planned for the
    size of its table, and only tables with a heavy key are salted.
    """
    columns = list(dict.fromkeys(key for keys, _, _ in specs for key in keys))
    sets = [[key for key in columns if key in keys] for keys, _, _ in specs]
    # grouping_id has a bit for every column that is not in the set, the first column highest.
    marks = [sum(1 << i for i, key in enumerate(reversed(columns)) if key not in keys) for keys in sets]
    counts = checkpointed(df.groupingSets([[F.col(key) for key in keys] for keys in sets], *columns)
                          .agg(F.grouping_id().alias("__set"), F.count(F.lit(1)).alias(_N)), "key_counts")
    largest = dict(counts.groupBy("__set").agg(F.max(_N)).collect())
    out = df
    for (keys, out_col, log), mark in zip(specs, marks):
        value = F.ln(F.col(_N)) if log else F.col(_N)
        table = counts.where((F.col("__set") == mark) & _not_null(keys)).select(*keys, _N, value.alias(out_col))
        if largest.get(mark, 0) >= min_heavy_rows:
            out = salted_lookup(out, table, keys, [out_col], _N, min_heavy_rows=min_heavy_rows, **salting)
        else:
            out = out.join(table.drop(_N), keys, "left").select(*out.columns, out_col)
    return out


def attach_nested_counts(df: DataFrame, fine_keys: list[str], coarse_keys: list[str],
                         fine_col: str, coarse_col: str, *, log_fine: bool = False,
                         log_coarse: bool = False, **salting) -> DataFrame:
    """Attach counts for a key and a coarser key with one join of ``df``.

    ``coarse_keys`` must be a subset of ``fine_keys``.  Rows are counted per
    fine key (null groups included).  The coarse count is a window sum over
    that aggregated table, where a coarse key holds one row per distinct fine
    key however many rows it has in ``df``.  Both counts are then joined to
    the rows once, null-safe on the fine keys, with the heaviest fine keys
    salted.  A null in a key set gives a null count for that key set.
    """
    if not set(coarse_keys) <= set(fine_keys):
        raise ValueError("coarse keys must be a subset of fine keys")
    fine = df.groupBy(*fine_keys).agg(F.count(F.lit(1)).alias(_N))
    table = fine.withColumn("__m", F.sum(_N).over(Window.partitionBy(*coarse_keys)))
    fine_value = F.ln(F.col(_N)) if log_fine else F.col(_N)
    coarse_value = F.ln(F.col("__m")) if log_coarse else F.col("__m")
    table = table.select(
        *fine_keys, F.col(_N),
        F.when(_any_null(fine_keys), F.lit(None)).otherwise(fine_value).alias(fine_col),
        F.when(_any_null(coarse_keys), F.lit(None)).otherwise(coarse_value).alias(coarse_col))
    return salted_lookup(df, table, fine_keys, [fine_col, coarse_col], _N, **salting)
