"""Near-duplicate detection: SimHash fingerprints in a Gray-order index.

Fingerprints that differ in at most ``max_bits`` bits are linked, and linked
fingerprints form components.  The 64 bits are cut into ``max_bits + 1``
parts, so two linked fingerprints agree on at least one part; Spark groups
them by part and value.  Groups that are still large are cut again.  Within a
group the fingerprints stand in Gray order, runs of neighbours share a node
that holds their common bits, and a pair of nodes is dropped with everything
below it as soon as the common bits alone differ too often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.components import component_labels
from clicklens.llm.texts import WORD, text_fields
from clicklens.session import checkpointed

_WORD = re.compile(WORD.pattern.encode())
_ALL = 2 ** 64 - 1


def fingerprint(text: str, size: int = 3, seed: int = 42) -> int:
    """SimHash of a text's ``size``-word shingles, as a signed 64-bit number.

    A-Z is lower-cased.  A bit is set when over half of the shingle hashes
    have it; repeated shingles count each time.  A shorter text is one
    shingle, a text without words has fingerprint zero.
    """
    words = _WORD.findall(text.encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(words) - size + 1)
    lasts = (ends[min(size, len(words)) - 1:] - 1).tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, count, 65_536):  # bounds the unpacked bits of a very long text
        hashes = [xxhash.xxh64_intdigest(joined[start:end], seed)
                  for start, end in zip(starts[at:min(at + 65_536, count)].tolist(), lasts[at:at + 65_536])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<i8")[0])


def gray_rank(print_: Column) -> Column:
    """Position of a 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        print_ = print_.bitwiseXOR(F.shiftrightunsigned(print_, shift))
    return print_


def _cut(mask: int, parts: int) -> list[int]:
    """Extend ``mask`` by each of ``parts`` equal parts of its free bits."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    edges = [round(i * len(free) / parts) for i in range(parts + 1)]
    return [mask | sum(1 << bit for bit in free[start:end]) for start, end in zip(edges, edges[1:])]


def _signed(number: int) -> int:
    return number - 2 ** 64 if number >> 63 else number


def search_groups(prints: DataFrame, max_bits: int, max_group: int = 10_000) -> DataFrame:
    """Put distinct fingerprints into groups such that every linked pair shares one.

    A group holds fingerprints that agree on the bits of ``mask``.  A pair in a
    group differs only in free bits, so it agrees on one of ``max_bits + 1``
    parts of them: groups of more than ``max_group`` are cut that way, until
    fewer than 16 bits are free and a group cannot be large.
    """
    groups, rows = None, prints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    masks = [0]
    while True:
        finer = {mask: _cut(mask, max_bits + 1) for mask in masks}
        cuts = F.create_map(*[item for mask, cut in finer.items() for item in (
            F.lit(_signed(mask)), F.array(*[F.lit(_signed(part)) for part in cut]))])
        rows = rows.select("fingerprint", F.explode(cuts[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        masks = sorted({part for cut in finer.values() for part in cut})
        if 64 - min(mask.bit_count() for mask in masks) < 16:
            return groups.unionByName(rows) if groups else rows
        large = checkpointed(rows.groupBy("mask", "value").count().where(F.col("count") > max_group)
                             .select("mask", "value"), "large_groups")
        if large.isEmpty():
            return groups.unionByName(rows) if groups else rows
        small = rows.join(large, ["mask", "value"], "left_anti")
        groups = groups.unionByName(small) if groups else small
        rows = checkpointed(rows.join(large, ["mask", "value"], "left_semi").select("fingerprint", "mask"), "regrouped")


class GrayIndex:
    """Hierarchical index over fingerprints sorted by group and Gray rank.

    Each level joins runs of up to ``fan`` nodes of one group.  A node keeps
    the bits on which all its members agree.
    """

    def __init__(self, prints: np.ndarray, groups: np.ndarray, fan: int = 8):
        size = len(prints)
        self.prints, self.labels = prints, np.arange(size)
        shared, starts, owner = np.full(size, _ALL, np.uint64), np.arange(size), groups
        self.levels = [(prints, shared, starts, starts + 1, starts)]
        ones = zeros = prints
        while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
            first = np.concatenate(([True], owner[1:] != owner[:-1]))
            place = np.arange(len(owner)) - np.flatnonzero(first)[np.cumsum(first) - 1]
            begins = np.flatnonzero(place % fan == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, begins), np.bitwise_or.reduceat(zeros, begins)
            self.levels.append((ones, ~(ones ^ zeros), begins, np.append(begins[1:], len(owner)), starts[begins]))
            owner, starts = owner[begins], starts[begins]

    def join(self, first: np.ndarray, second: np.ndarray) -> None:
        """Give linked members the smallest label of their components."""
        while len(first):
            one, two = self.labels[first], self.labels[second]
            apart = one != two
            first, second = first[apart], second[apart]
            low = np.minimum(one, two)[apart]
            np.minimum.at(self.labels, np.maximum(one, two)[apart], low)
            while (jumped := self.labels[self.labels]).tobytes() != self.labels.tobytes():
                self.labels = jumped

    def united(self, level: int) -> np.ndarray:
        """The label that all members of a node share, or -1."""
        starts = self.levels[level][4]
        low, high = np.minimum.reduceat(self.labels, starts), np.maximum.reduceat(self.labels, starts)
        return np.where(low == high, low, -1)

    def link(self, max_bits: int, step: int = 200_000) -> np.ndarray:
        """Label of every member after all links of up to ``max_bits`` bits.

        Neighbours in Gray order are tried first.  Then pairs of nodes are
        opened from the top; a pair that is already one component, or whose
        common bits differ too often, is not.  Waiting pairs are opened
        depth-first in steps, which bounds memory.
        """
        top = len(self.levels) - 1
        for shift in (1, 2, 3):
            left = np.arange(max(0, len(self.prints) - shift))
            near = np.bitwise_count(self.prints[left] ^ self.prints[left + shift]) <= max_bits
            self.join(left[near], left[near] + shift)
        roots = np.arange(len(self.levels[top][0]))
        waiting = [(top, roots[at:at + step], roots[at:at + step]) for at in range(0, len(roots), step)]
        while waiting:
            level, first, second = waiting.pop()
            patterns, shared, begins, ends, _ = self.levels[level]
            common = shared[first] & shared[second]
            close = np.bitwise_count((patterns[first] ^ patterns[second]) & common) <= max_bits
            if level == 0:
                self.join(first[close], second[close])
                continue
            label = self.united(level)
            close &= (label[first] != label[second]) | (label[first] < 0)
            first, second = first[close], second[close]
            wide = ends[second] - begins[second]
            counts = (ends[first] - begins[first]) * wide
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            wide = np.repeat(wide, counts)
            left, right = np.repeat(begins[first], counts) + place // wide, np.repeat(begins[second], counts) + place % wide
            once = (left < right) | ((left == right) & (level > 1))
            left, right = left[once], right[once]
            waiting += [(level - 1, left[at:at + step], right[at:at + step]) for at in range(0, len(left), step)]
        return self.labels


def fingerprint_links(prints: DataFrame, max_bits: int, batch_rows: int = 100_000) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` bits: ``one``, ``two``.

    ``prints`` has distinct ``fingerprint`` values.  Each group yields at most
    one link per member, to a member of the same component, never all pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def search(rows: np.ndarray) -> pa.RecordBatch:
            prints, masks, values = np.ascontiguousarray(rows)
            groups = np.cumsum(np.concatenate(([0], (masks[1:] != masks[:-1]) | (values[1:] != values[:-1]))))
            labels = GrayIndex(prints.view(np.uint64), groups).link(max_bits)
            linked = labels != np.arange(len(labels))
            return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[labels[linked]])], ["one", "two"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(part.shape[1] for part in held) >= batch_rows:
                rows = np.concatenate(held, axis=1)
                # The last group may go on in the next batch.
                borders = np.flatnonzero((rows[1:, 1:] != rows[1:, :-1]).any(axis=0)) + 1
                if len(borders):
                    yield search(rows[:, :borders[-1]])
                    rows = rows[:, borders[-1]:]
                held = [rows]
        if held:
            yield search(np.concatenate(held, axis=1))

    groups = search_groups(prints, max_bits).select("fingerprint", "mask", "value")
    return (groups.repartition("mask", "value")
            .sortWithinPartitions("mask", "value", gray_rank(F.col("fingerprint")))
            .mapInArrow(run, "one bigint, two bigint"))


def near_duplicate_groups(docs: DataFrame, size: int = 3, max_bits: int = 3) -> DataFrame:
    """Component of every document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hexadecimal digits, ``component_id`` the
    smallest ``doc_id`` reachable over links of at most ``max_bits`` differing
    bits.  A null or empty text has fingerprint zero and is linked like any
    other.  Exact copies share one fingerprint, which is searched once.  One
    row comes back per input row; other columns are ignored.
    """
    marked = checkpointed(text_fields(docs, "text", ("doc_id",), {"fingerprint": "bigint"},
                                      lambda: lambda text: (fingerprint(text, size),)), "fingerprints")
    prints = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_prints")
    labels = component_labels(fingerprint_links(prints.select("fingerprint"), max_bits))
    members = prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    smallest = members.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = members.join(smallest, "label").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
