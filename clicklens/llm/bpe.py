"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct words of a block of rows are laid out as one chain of symbols.
An index maps every mergeable pair to all its positions in the block.  Merges
are applied rank by rank in ascending order, each to all its positions at
once, and only the pairs beside a merged position are looked up again.  The
work is spread by Spark; a task holds one block.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

# How the vocabulary's authors cut text into words before merging.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PIECE = re.compile(r"(?= \S)")
# From Armenian on, which characters count as letters depends on the Unicode
# version, so the tokenizers library's own splitter decides there.
_RARER = re.compile("[\u0530-\U0010ffff]")
_SPLITTER = pre_tokenizers.ByteLevel(add_prefix_space=False)

_NONE = np.iinfo(np.int32).max


def _words(piece: str) -> list[str]:
    """Words of a piece of text, each merged on its own."""
    if not _RARER.search(piece):
        return _SPLIT.findall(piece)
    return [piece[start:end] for _, (start, end) in _SPLITTER.pre_tokenize_str(piece)]


def _byte_characters() -> dict[str, int]:
    """Character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return ({chr(byte): byte for byte in printable}
            | {chr(0x100 + i): byte for i, byte in enumerate(others)})


class ByteBpe:
    """A byte-level BPE vocabulary, read from a ``tokenizer.json`` text."""

    def __init__(self, text: str):
        stored = json.loads(text)
        bytes_of = _byte_characters()
        vocabulary = stored["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.pieces = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            if token not in self.special:
                self.pieces[number] = bytes(bytes_of[character] for character in token)
        for token, number in self.special.items():
            self.pieces[number] = token.encode()
        self.byte_ids = np.zeros(256, np.int32)
        for character, byte in bytes_of.items():
            self.byte_ids[byte] = vocabulary[character]
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in stored["model"]["merges"]]
        left, right, merged = (np.array([vocabulary[token] for token in tokens], np.int64) for tokens in
                               (*zip(*pairs), [a + b for a, b in pairs]))
        self.left, self.right, self.merged = left, right, merged.astype(np.int32)
        made = np.full(len(self.pieces), -1)
        made[merged] = np.arange(len(pairs))
        if (np.maximum(made[left], made[right]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge uses a token that only a later merge makes")
        keys = left << 32 | right
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; the largest integer if none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words: all ids in a row, and where each word's ids begin."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.concatenate(([0], np.cumsum(sizes)))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        count = len(symbols)
        # The chain has one extra cell, which stands for "no neighbour".
        after = np.arange(1, count + 1, dtype=np.int32)
        before = np.arange(-1, count, dtype=np.int32)
        after[begins[1:][sizes > 0] - 1] = count
        before[begins[:-1][sizes > 0]] = count
        before[count] = count
        alive = np.ones(count, bool)
        ranks = np.full(count + 1, _NONE, np.int32)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def look_up(places: np.ndarray) -> None:
            """Set the ranks of the pairs that begin at these places, and index them."""
            places = places[places < count]
            ranks[places] = _NONE
            places = places[after[places] < count]
            found = self.pair_ranks(symbols[places], symbols[after[places]])
            ranks[places] = found
            places, found = places[found < _NONE], found[found < _NONE]
            order = np.argsort(found, kind="stable")
            places, found = places[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            starts = [0, *cuts.tolist()] if len(found) else []
            for start, end, rank in zip(starts, [*starts[1:], len(found)], found[starts].tolist() if starts else []):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[start:end])

        look_up(np.arange(count, dtype=np.int32))
        while active:
            rank = heapq.heappop(active)
            places = np.sort(np.concatenate(index.pop(rank)))
            places = places[(np.diff(places, prepend=-1) > 0) & (ranks[places] == rank)]
            if self.left[rank] == self.right[rank] and len(places) > 1:
                # In a chain of equal symbols every second pair merges, from the left.
                order = np.arange(len(places))
                chained = np.concatenate(([False], after[places[:-1]] == places[1:]))
                places = places[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]
            taken = after[places]
            symbols[places] = self.merged[rank]
            alive[taken] = False
            ranks[taken] = _NONE
            after[places] = after[taken]
            before[after[places]] = places
            before[count] = count
            look_up(np.concatenate((before[places], places)))
        return symbols[alive], np.concatenate(([0], np.cumsum(alive)))[begins]

    def decode(self, ids: list[int]) -> str:
        """Text of a sequence of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")

    def encode_block(self, texts: list[str]) -> list[np.ndarray]:
        """Encode texts together, splitting and merging each distinct piece once.

        A piece reaches up to the next single space before a word, where the
        split pattern always starts a new word too.  A special token's text
        becomes its id, as the vocabulary file asks.
        """
        numbers: dict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        coded = []
        for text in texts:
            if special and special.search(text):
                pieces = [piece for part in special.split(text)
                          for piece in ([part] if part in self.special else _PIECE.split(part))]
            else:
                pieces = _PIECE.split(text)
            coded.append(np.fromiter(map(numbers.__getitem__, pieces), np.int32, len(pieces)))
        words = [[] if piece in self.special else _words(piece) for piece in numbers]
        ids, begins = self.merge_words([word.encode() for piece in words for word in piece])
        begins = begins[np.concatenate(([0], np.cumsum([len(piece) for piece in words], dtype=np.int64)))]
        for token in self.special.keys() & numbers.keys():
            ids = np.insert(ids, begins[numbers[token]], self.special[token])
            begins[numbers[token] + 1:] += 1
        sizes = np.diff(begins)
        found = []
        for pieces in coded:
            lengths = sizes[pieces]
            ends = np.cumsum(lengths)
            found.append(ids[np.arange(lengths.sum()) + np.repeat(begins[pieces] - ends + lengths, lengths)])
        return found


def encode_and_decode(docs: DataFrame, tokenizer: str, keep: tuple[str, ...] = ("doc_id",),
                      block_characters: int = 8_000_000) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``tokenizer`` is the path of a byte-level ``tokenizer.json`` file, read
    once on the driver.  Returns the ``keep`` columns with ``token_ids`` and
    ``decoded``.  A null or empty text has no ids and decodes to an empty
    text.  Every row is encoded, repeated ones too; other columns are ignored.
    ``block_characters`` bounds the rows that a task encodes together, not the
    length of a text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        bpe = ByteBpe(file.read())

    def blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
        start, block, size = 0, [], 0
        for row, value in enumerate(batch.column(len(keep))):
            text = value.as_py() or ""
            if block and size + len(text) > block_characters:
                yield start, block
                start, block, size = row, [], 0
            block.append(text)
            size += len(text)
        yield start, block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch):
                encoded = bpe.encode_block(texts)
                offsets = np.concatenate(([0], np.cumsum([len(ids) for ids in encoded], dtype=np.int64)))
                values = np.concatenate([np.empty(0, np.int32), *encoded])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(start, len(texts)) for i in range(len(keep))]
                    + [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32())),
                       pa.array([bpe.decode(ids.tolist()) for ids in encoded], pa.string())],
                    [*keep, "token_ids", "decoded"])

    schema = T.StructType([*[docs.schema[name] for name in keep], *T.StructType.fromDDL("token_ids array<int>, decoded string")])
    return docs.select(*keep, "text").mapInArrow(run, schema)
