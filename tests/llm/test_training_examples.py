"""Fill-in-the-middle cuts, hard negatives and benchmark leaks against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import decontamination, fill_in_middle, hard_negatives, jobs

# Made up for the tests: null, empty, marks of examples, letters beyond ASCII and long texts.
ODD_TEXTS = [None, "", " ", "a", "ab cd", "\n\n", "x <S> y", "é" * 9 + "abc 春天 Z", "word " * 3000, "y" * 60_000 + " z"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_rank_index_is_exact():
    draw = random.Random(1)
    pool = ["ab", "c", " ", "é", "\n", "word" * 40, "1", "[", "`", "@", "春"]
    texts = [text or "" for text in ODD_TEXTS] + ["".join(draw.choices(pool, k=draw.randint(0, 2000))) for _ in range(50)]
    offsets, starts, firsts = fill_in_middle.token_boundaries([text.encode() for text in texts])
    index = fill_in_middle.RankIndex(offsets, starts)
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(index.firsts) < len(offsets) / 5
    for text, start, end, first in zip(texts, starts, [*starts[1:], len(offsets)], firsts):
        lengths = [len(token.encode()) for token in re.findall("[A-Za-z]+|[^A-Za-z]", text)]
        assert (offsets[start:end] - first).tolist() == np.cumsum([0, *lengths]).tolist()


@pytest.mark.parametrize("block_bytes", [8_000_000, 1000])
def test_middles_match_brute_force_and_can_be_rebuilt(spark, block_bytes):
    rows = [(i, text, "clash") for i, text in enumerate(ODD_TEXTS * 12)] + [(3, "a", "clash"), (None, "ab cd", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = fill_in_middle.fill_in_middle(docs, block_bytes=block_bytes)
    made = made.withColumn("again", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    texts = {number: text or "" for number, text, _ in rows}
    for row in made:
        text = texts[row.doc_id]
        tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = sha("1:" + ("" if row.doc_id is None else str(row.doc_id)))
        draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
        prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
        if not text or "<S>" in text or draws[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif draws[3] % 100 < 20:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.n, row.again) == (len(tokens), text)
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == expected
    assert {row.form for row in made} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_middles_of_a_folder(spark, odd_folder):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{odd_folder}/documents.parquet").collect()}
    rows = jobs.cut_middles(spark, odd_folder).collect()
    assert rows and all(row.restored_sha256 == sha(texts[row.doc_id]) for row in rows)


def test_subset_sums_give_inner_products():
    draw = np.random.default_rng(0)
    anchors, rows = draw.integers(-300, 300, (70, 16)), draw.integers(-300, 300, (50, 16))
    planes = hard_negatives.pack_planes(rows, 10)
    assert (hard_negatives.unpack_planes(planes) == rows).all()
    assert (hard_negatives.scores(hard_negatives.subset_sums(anchors, np.int32), planes) == rows @ anchors.T).all()


@pytest.mark.parametrize("blocks", [(2048, 8192), (3, 40)])  # small blocks cut a label into many pieces
def test_hard_negatives_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ROWS_PER_SLICE", blocks[1])
    draw = random.Random(2)
    # Few distinct vectors, so that many scores tie; label 0 holds half of the rows.
    pool = [[draw.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(10)] for _ in range(40)]
    rows = [(i, draw.choice([0, 0, 0, 1, 2, 3]), draw.choice(pool)) for i in range(300)]
    odd = [(300, None, pool[0]), (301, 1, None), (302, 1, [float("nan")] * 10), (303, 1, [None] * 10), (304, 1, [float("inf")] * 10),
           (None, 1, pool[1]), rows[0], rows[10]]
    table = spark.createDataFrame([(*row, 0) for row in rows + odd], "vec_id long, label int, embedding array<double>, rank int")
    found = {tuple(row) for row in hard_negatives.mine_hard_negatives(table, anchor_every=10).collect()}
    whole = {number: [int(np.floor(256 * x)) for x in vector] for number, _, vector in rows}
    labels = {number: label for number, label, _ in rows}
    expected = set()
    for anchor in range(0, 300, 10):
        score = {number: int(np.dot(whole[anchor], vector)) for number, vector in whole.items()}
        order = sorted(score, key=lambda number: (-score[number], number))
        for positive in [number for number in order if labels[number] == labels[anchor] and number != anchor][:5]:
            fitting = [number for number in order if labels[number] != labels[anchor]
                       and 50 * score[positive] <= 100 * score[number] <= 95 * score[positive]]
            expected |= {(anchor, positive, rank, number, score[positive], score[number])
                         for rank, number in enumerate(fitting[:3], 1)}
    assert expected and found == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0


def _brute_leaks(text, items, window):
    def words(value):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    own, hit, names = words(text), set(), set()
    for name, item in items:
        parts = words(item)
        width = min(window, len(parts))
        wanted = {tuple(parts[i:i + width]) for i in range(len(parts) - width + 1)} if parts else set()
        for at in range(len(own) - width + 1):
            if tuple(own[at:at + width]) in wanted:
                hit |= set(range(at, at + width))
                names.add(str(name))
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("part_words", [250_000, 30])  # the small limit needs several automata
def test_leaks_match_brute_force(spark, part_words):
    draw = random.Random(3)

    def text(size):
        return "".join(draw.choice(["a", "B", "b", "é", "c1", "A"]) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(size))

    items = [(i, text(draw.choice([0, 1, 3, 4, 5, 9, 30]) if i else 12)) for i in range(12)] + [(12, None), (13, "a " * 50), (0, "a b c1 a b")]
    items = [(number, value) for number, value in items if len((value or "").split()) != 1]
    docs = [(i, text(draw.randint(0, 60)), 1) for i in range(150)] + [(150, None, 1), (151, "", 1), (152, "b " * 5000, 1), (3, "a", 1)]
    docs += [(160 + i, f"x y {value} z", 1) for i, (_, value) in enumerate(items)]
    table = spark.createDataFrame(docs, "doc_id long, text string, n_words int").repartition(2)
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(table, tests, window=5, part_words=part_words).collect()
    assert sorted((row.doc_id, row.n_words, row.n_hit, row["items"]) for row in found) == sorted(
        (number, *_brute_leaks(value, items, 5)) for number, value, _ in docs)
    none = decontamination.find_leaks(table, tests.limit(0)).collect()
    assert len(none) == len(docs) and not any(row.n_hit or row["items"] for row in none)
    assert decontamination.find_leaks(table.limit(0), tests).count() == 0


def test_single_word_items_and_removal(spark):
    docs = spark.createDataFrame([(1, "Keep this, drop THE secret answer here. End"), (2, "the secret answer here"), (3, None), (4, "Fine.")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "The secret: answer here!")], "item_id long, text string")
    clean = decontamination.remove_leaks(docs, items, window=4)
    assert clean.columns == docs.columns
    assert sorted(tuple(row) for row in clean.collect()) == [(1, "Keep this, drop . End"), (3, None), (4, "Fine.")]
    found = decontamination.find_leaks(docs, spark.createDataFrame([("x", "END"), ("y", "fine"), (None, "keep")], "item_id string, text string"))
    assert {row.doc_id: (row.n_hit, row["items"]) for row in found.collect()} == {1: (2, ["x"]), 2: (0, []), 3: (0, []), 4: (1, ["y"])}


def test_leaks_of_a_folder(spark, odd_folder):
    items = [tuple(row) for row in spark.read.parquet(f"{odd_folder}/benchmark.parquet").select("item_id", "text").collect()]
    texts = spark.read.parquet(f"{odd_folder}/documents.parquet").select("doc_id", "text").where("doc_id % 10 = 0").collect()
    rows = {row.doc_id: row for row in jobs.find_benchmark_leaks(spark, odd_folder).collect()}
    for number, text in texts:
        words, hits, names = _brute_leaks(text, items, 10)
        row = rows[number]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (words, hits, len(names), sha(",".join(names)))
    assert any(row.contaminated for row in rows.values())
