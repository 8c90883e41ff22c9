"""Hard negatives for contrastive training, from exact scores of all rows.

Vectors become whole numbers, and a row's numbers are stored as bit planes: one
bit of eight dimensions makes a byte.  For each anchor and each eight
dimensions, a table holds the sum of the anchor's numbers over every subset of
the eight.  A score is then a sum of table entries, shifted by the plane's
place, without any multiplication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.session import checkpointed

ANCHORS_PER_BLOCK = 2_048
ROWS_PER_SLICE = 8_192


class Band(NamedTuple):
    """How close to the positive's score, in percent, a negative's score may lie, and how many are taken."""

    lowest: int = 50
    highest: int = 95
    count: int = 3


def to_whole(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Usable rows as ``vec_id``, ``label`` and whole ``parts``: each component times ``scale``, rounded down.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part.  A repeated id counts once, with its smallest label and
    vector.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.struct("label", F.transform(value, lambda x: F.floor(x * scale)).alias("parts")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def pack_planes(parts: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes of whole numbers in two's complement: row, plane, byte of eight dimensions."""
    planes = parts[:, None, :] >> np.arange(bits)[None, :, None] & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers of packed planes; the last plane is the sign."""
    values = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(planes.shape[1])
    weights[-1] *= -1
    return np.einsum("rpd,p->rd", values, weights)


def subset_sums(parts: np.ndarray, kind: type) -> np.ndarray:
    """For each eight dimensions and each byte, the sum of every anchor's numbers at the byte's set bits."""
    groups = parts.reshape(len(parts), -1, 8).transpose(1, 2, 0).astype(kind)
    sums = np.zeros((groups.shape[0], 256, len(parts)), kind)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner product of every row (packed planes) with every anchor (subset sums)."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    sign = planes.shape[1] - 1
    for plane in range(sign, -1, -1):
        total <<= 1
        for group in range(len(sums)):
            total += sums[group][planes[:, plane, group]]
        if plane == sign:
            np.negative(total, out=total)
    return total


def _scored(anchors: np.ndarray, rows: np.ndarray, kind: type, table_bytes: int = 1 << 25,
            step: int = 512) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Scores of all rows for all anchors, in pieces that fit in the processor's caches."""
    wide = max(1, table_bytes // (256 * np.dtype(kind).itemsize * max(1, anchors.shape[2])))
    for at in range(0, len(anchors), wide):
        sums = subset_sums(unpack_planes(anchors[at:at + wide]), kind)
        for start in range(0, len(rows), step):
            yield slice(at, at + wide), slice(start, start + step), scores(sums, rows[start:start + step])


def _highest(values: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per column the ``count`` highest allowed values, earlier rows first among equals: rows, columns, values."""
    size = len(values)
    # A row's place is added below the value, so that no two compare equal.
    ranked = np.where(allowed, values.astype(np.int64) * size + np.arange(size)[::-1, None], np.iinfo(np.int64).min)
    if count < size:
        ranked = np.partition(ranked, size - count, axis=0)[size - count:]
    _, columns = found = np.nonzero(ranked > np.iinfo(np.int64).min)
    value, place = np.divmod(ranked[found], size)
    return size - 1 - place, columns, value


def _gathered(parts: list[tuple[np.ndarray, ...]], names: list[str], count: int) -> pa.Table:
    """The ``count`` best rows for each key; the columns are keys, then id and score."""
    if not parts:
        return pa.table([pa.array([], pa.int64())] * len(names), names)
    *keys, ids, score = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((ids, -score, *keys))
    sorted_keys = np.stack(keys)[:, order]
    first = np.concatenate(([True], (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)))[:len(order)]
    places = np.arange(len(order))
    order = order[places - np.maximum.accumulate(np.where(first, places, 0)) < count]
    return pa.table([pa.array(column[order], pa.int64()) for column in (*keys, ids, score)], names)


def _meet(anchors: DataFrame, rows: DataFrame, group: str, answer: Callable[[pa.Table, pa.Table], pa.Table],
          schema: str) -> DataFrame:
    """Bring every anchor together with every row of the same ``group``.

    A group's anchors are dealt into blocks and its rows into slices, and each
    pair of a block and a slice is one piece of work.  So no task holds a whole
    group, however large it is.
    """
    def share(table: DataFrame, limit: int, name: str) -> DataFrame:
        return table.groupBy(group).agg(F.ceil(F.count("*") / limit).alias(name))

    sizes = checkpointed(share(anchors, ANCHORS_PER_BLOCK, "blocks").join(share(rows, ROWS_PER_SLICE, "slices"), group), "sizes")
    pieces = sizes.agg(F.sum(F.col("blocks") * F.col("slices"))).first()[0] or 1
    keys = [group, "block", "slice"]

    def dealt(table: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        return (table.join(sizes, group)
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), own_count))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_count) - 1)))
                .drop("blocks", "slices").repartition(min(4 * pieces, 20_000), *keys))

    return (dealt(anchors, "block", "blocks", "slice", "slices").groupBy(*keys)
            .cogroup(dealt(rows, "slice", "slices", "block", "blocks").groupBy(*keys)).applyInArrow(answer, schema))


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` highest scores for each key, with their ``rank``; the smaller id wins a tie."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchor_every: int = 50, positives: int = 5, band: Band = Band(),
                        scale: int = 256) -> DataFrame:
    """Negatives that score almost as high as an anchor's positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored, and ``to_whole`` says which rows take part.  Anchors are the rows
    whose id is divisible by ``anchor_every``.  Scores are inner products of
    the whole numbers; the higher comes first, then the smaller id.  An
    anchor's positives are its first ``positives`` other rows of the same
    label.  For each of them the first rows of other labels within the
    ``band`` are returned: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    A shorter vector counts as filled up with zeros.  An anchor without
    positives, or a positive without negatives in the band, gives no rows, and
    so does an empty table.  Every row is scored against every anchor; vectors
    whose scores could exceed 62 bits raise an error.
    """
    whole = checkpointed(to_whole(vectors, scale), "whole_vectors")
    longest, largest = whole.agg(F.max(F.size("parts")), F.max(F.array_max(F.transform("parts", F.abs)))).first()
    groups, bits = -(-(longest or 0) // 8), int(largest or 0).bit_length() + 1
    # Room for the score itself, and for a row's place below it.
    if (highest := 8 * groups << 2 * bits) * ROWS_PER_SLICE * 8 >= 1 << 62:
        raise ValueError(f"the components are too large to score exactly: {largest} after scaling by {scale}")
    kind = np.int32 if highest < 1 << 30 else np.int64

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.zeros((batch.num_rows, 8 * groups), np.int64)
            for row, values in enumerate(batch.column(2)):
                parts[row, :len(values)] = values.values.to_numpy()
            packed = [row.tobytes() for row in pack_planes(parts, bits)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                             ["vec_id", "label", "planes"])

    rows = checkpointed(whole.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "parts")
                        .mapInArrow(pack, "vec_id bigint, label bigint, planes binary"), "bit_planes")
    anchors = checkpointed(rows.where(F.col("vec_id") % anchor_every == 0), "anchors")

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and planes in the order of the ids."""
        table = table.sort_by("vec_id")
        planes = np.frombuffer(b"".join(table["planes"].to_pylist()), np.uint8).reshape(len(table), bits, groups)
        return table["vec_id"].to_numpy(), table["label"].to_numpy(), planes

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        (anchor_ids, _, own), (ids, _, planes), found = read(left), read(right), []
        for some, part, values in _scored(own, planes, kind):
            others = ids[part, None] != anchor_ids[None, some]
            row, column, score = _highest(values, others, positives)
            found.append((anchor_ids[some][column], ids[part][row], score))
        return _gathered(found, ["anchor_id", "vec_id", "score"], positives)

    near = checkpointed(_first(_meet(anchors, rows, "label", same_label, "anchor_id bigint, vec_id bigint, score bigint"),
                               ["anchor_id"], positives), "positives")
    wanted = near.groupBy("anchor_id").agg(F.sort_array(F.collect_set("score")).alias("limits"))
    asking = anchors.join(wanted, anchors["vec_id"] == wanted["anchor_id"]).drop("anchor_id").withColumn("all", F.lit(0))

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        (anchor_ids, labels, own), (ids, row_labels, planes), found = read(left), read(right), []
        limits = left.sort_by("vec_id")["limits"].to_pylist()
        for some, part, values in _scored(own, planes, kind):
            other = row_labels[part, None] != labels[None, some]
            for place in range(positives):
                has = np.array([len(each) > place for each in limits[some]])
                limit = np.array([each[place] if len(each) > place else 0 for each in limits[some]])
                scaled = 100 * values.astype(np.int64)
                allowed = other & has & (scaled >= band.lowest * limit) & (scaled <= band.highest * limit)
                row, column, score = _highest(values, allowed, band.count)
                found.append((anchor_ids[some][column], limit[column], ids[part][row], score))
        return _gathered(found, ["anchor_id", "positive_score", "vec_id", "score"], band.count)

    hard = _first(_meet(asking, rows.withColumn("all", F.lit(0)), "all", other_labels,
                        "anchor_id bigint, positive_score bigint, vec_id bigint, score bigint"),
                  ["anchor_id", "positive_score"], band.count)
    pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
