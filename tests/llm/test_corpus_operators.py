"""Operators over whole tables: brute force, held-out accuracy and odd rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

import corpus_pipeline
from clicklens.llm import chat, exact_dedup, jobs, mixing, quality_classifier, simhash, toxicity, url_filters
from clicklens.session import SPLIT_BYTES
from clicklens.llm.components import component_labels

DOCS = "doc_id bigint, text string, kept boolean"


def test_url_rules_and_spread_distrust(spark):
    link = '<a href="http://{}/x">x</a>'
    pages = spark.createDataFrame([
        (1, "http://WWW.Example.com/en/1?q", ""), (2, "https://a.example.com/en/", ""), (3, "http://x.net/fr/", None),
        (4, "http://friend.org/a", link.format("x.net")), (5, "http://calm.org/a", link.format("friend.info")),
        (6, None, None), (7, "no address", ""), (8, "http://notexample.com", ""), (8, "http://notexample.com", ""),
        (9, "http://liked.org/", ""), (10, "http://shop.com/", link.format("liked.org") + link.format("x.net"))],
        "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    rows = url_filters.filter_urls(pages, jobs.ALLOWED_URLS, jobs.BLOCKED_URLS).collect()
    found = {row.page_id: (row.host, row.rule, row.verdict) for row in rows}
    assert len(rows) == 11
    assert found[1] == ("www.example.com", "www.example.com/en/", "allow")
    assert found[2] == ("a.example.com", "example.com/en/", "block")
    assert found[3] == ("x.net", "net/fr/", "block")
    assert found[4] == ("friend.org", None, "block")  # links to a blocked host
    assert found[5][2] == found[9][2] == "allow"
    assert found[6] == found[7] == ("", None, "allow")
    assert found[8] == ("notexample.com", None, "allow")  # an empty path does not start with "/"
    assert {row.page_id: row.trust for row in rows}[9] > 0.4
    assert url_filters.filter_urls(pages.limit(0), ["com/"], ["net/"]).count() == 0


def test_distrust_does_not_shrink_with_the_link_graph(spark):
    # Thirty hosts link to a host with one blocked page and two without a rule.
    pages = spark.createDataFrame(
        [(i, f"http://h{i}.org/", '<a href="http://x.net/de/">x</a>') for i in range(30)]
        + [(100 + i, f"http://x.net/{path}/", "") for i, path in enumerate(["fr", "de", "en"])], "page_id long, url string, html string")
    rows = url_filters.filter_urls(pages, jobs.ALLOWED_URLS, jobs.BLOCKED_URLS).collect()
    assert len(rows) == 33 and {row.verdict for row in rows} == {"block"}


def test_ranks_match_brute_force_and_do_not_depend_on_copies_of_the_graph(spark):
    draw = random.Random(11)
    links = {(f"h{draw.randrange(20)}", f"h{draw.randrange(20)}") for _ in range(60)}
    links = {(one, two) for one, two in links if one != two}
    seeds = [("trust", "h1", 1.0), ("trust", "h2", 0.5), ("distrust", "h3", 1.0), ("distrust", "lone", 0.25)]
    names = sorted({host for link in links for host in link})

    def found(copies):
        rows = [(f"{one}-{i}", f"{two}-{i}") for one, two in links for i in range(copies)]
        starts = [(kind, f"{host}-{i}", score) for kind, host, score in seeds for i in range(copies)]
        return (spark.createDataFrame(rows, "source string, target string"),
                spark.createDataFrame(starts, "kind string, host string, score double"))

    ranks = {(row.kind, row.host): row for row in url_filters.page_ranks(*found(1), damping=0.5, tolerance=1e-6).collect()}
    for kind in ("trust", "distrust"):
        step = np.zeros((len(names), len(names)))
        for link in links:
            one, two = link if kind == "trust" else link[::-1]
            step[names.index(two), names.index(one)] = 1
        step /= np.maximum(step.sum(axis=0), 1)
        restart = np.array([sum(score for of, host, score in seeds if (of, host) == (kind, name)) for name in names])
        for column, begin in (("seeded", restart), ("plain", np.ones(len(names)))):
            expected = np.linalg.solve(np.eye(len(names)) - 0.5 * step, 0.5 * begin)
            assert np.allclose([ranks[kind, f"{name}-0"][column] for name in names], expected, atol=1e-4)
    once, often = ({row.host: (round(row.trust, 6), round(row.distrust, 6)) for row in url_filters.propagate(*found(copies), damping=0.5).collect()}
                   for copies in (1, 10))
    assert once["lone-0"] == (0, 0.25) and all(often[host.replace("-0", f"-{i}")] == once[host] for host in once for i in range(10))


@pytest.mark.parametrize("digits", [64, 1])  # one digit makes different texts collide
def test_exact_duplicates_match_brute_force(spark, digits):
    draw = random.Random(3)
    rows = [(i, draw.choice([None, "", " ", "a b", "ab", "a  b", "Ab", "c", "d e f", "g" * 5000])) for i in range(200)]
    rows += rows[:20]
    found = exact_dedup.find_duplicates(spark.createDataFrame([(*row, True) for row in rows], DOCS).repartition(3), digits)
    groups: dict[str, list] = {}
    for number, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), number))
    seen = found.collect()
    assert len(seen) == len(rows) and sum(row.kept for row in seen) == len(groups)
    for row in seen:
        group = groups[re.sub(r"[\x20\x09-\x0D]", "", row.text or "")]
        assert (row.keep_id, row.group_size) == (min(group)[1], len(group))


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, 300), (300, 250), (7, 7), (-5, 900)]
    found = {row.node: row.label for row in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(101)} | {200: 200, 250: 200, 300: 200, -5: -5, 900: -5}


@pytest.mark.parametrize("max_group", [10_000, 20])  # the small limit cuts groups again
def test_near_links_match_brute_force(spark, max_group, monkeypatch):
    draw = random.Random(4)
    prints = set()
    for _ in range(12):
        base = draw.getrandbits(64)
        prints |= {base ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(0, 4))) for _ in range(40)}
    signed = {value - 2 ** 64 if value >> 63 else value for value in prints}
    groups = simhash.search_groups
    monkeypatch.setattr(simhash, "search_groups", lambda rows, bits: groups(rows, bits, max_group))
    table = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    labels = {row.node: row.label for row in component_labels(simhash.fingerprint_links(table, 3, batch_rows=100)).collect()}
    expected = {value: value for value in signed}
    changed = True
    while changed:
        changed = False
        for one in signed:
            low = min(expected[two] for two in signed if ((one ^ two) % 2 ** 64).bit_count() <= 3)
            changed |= low < expected[one]
            expected[one] = min(low, expected[one])
    assert {value: labels.get(value, value) for value in signed} == expected


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(5, None, True), (4, "", True), (9, "a b c d", False), (2, "A  b c\nd", None), (7, "zz", True)], DOCS)
    found = {row.doc_id: row.component_id for row in simhash.near_duplicate_groups(docs).collect()}
    assert found == {5: 4, 4: 4, 9: 2, 2: 2, 7: 7}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_mix_reaches_targets(spark):
    # Made-up two-language texts of different lengths.
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices(("the of and to" if i % 4 else "der die und zu").split(), k=draw.randint(5, 60))),
             "en" if i % 4 else "de") for i in range(400)] + [(400, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed = mixing.mix(docs, docs, {"en": 0.5, "de": 0.5}).cache()
    shares = mixed.groupBy("row.domain").agg(F.sum(F.col("tokens") * F.col("rate")).alias("t")).where("domain is not null")
    totals = [row.t for row in shares.collect()]
    assert abs(totals[0] / sum(totals) - 0.5) < 0.03
    assert mixed.count() == 401 and mixed.where("rate < 0").isEmpty()
    assert mixing.repeat_rows(mixed).columns == docs.columns
    assert mixing.mix(docs.limit(0), docs.limit(0), {"en": 1.0}).count() == 0


@pytest.mark.parametrize("targets, german", [({"en": 1.0}, 80), ({"xx": 1.0}, 80), ({"en": 1.0, "de": 0.0}, 0)])
def test_mix_keeps_domains_without_a_target(spark, targets, german):
    # Made-up texts; German has 80 words.
    docs = spark.createDataFrame([(i, "the of and to " * (i % 5 + 1) if i % 3 else "der die und zu", "en" if i % 3 else "de")
                                  for i in range(60)], "doc_id long, text string, domain string")
    tokens = mixing.mix(docs, docs, targets).where("row.domain = 'de'").agg(F.sum(F.col("tokens") * F.col("rate"))).first()[0]
    assert abs(tokens - german) < 1


@pytest.mark.parametrize("targets", [[0.5, 0.5], [0.8, 0.2], [0.101, 0.899], [0.02, 0.98]])  # the last is out of reach
def test_mix_with_soft_memberships_keeps_every_document(spark, targets):
    members = spark.createDataFrame([(10.0, [0.95, 0.05])] * 80 + [(10.0, [0.1, 0.9])] * 20, "tokens double, member array<double>")
    rated = members.withColumn("rate", mixing.fit_rates(members, targets))
    lowest, first, total = rated.agg(F.min("rate"), F.sum(F.col("tokens") * F.col("rate") * F.col("member")[0]),
                                     F.sum(F.col("tokens") * F.col("rate"))).first()
    assert lowest == 1.0
    assert targets[0] < 0.1 or abs(first / total - targets[0]) < 1e-4


@pytest.mark.parametrize("targets", [[0.4, 0.35, 0.25], [0.6, 0.3, 0.1]])  # the latter asks for rates of zero
def test_rates_match_brute_force(spark, targets):
    """The rates are the nonnegative ones closest to one, among all with the wanted totals."""
    draw = random.Random(9)
    rows = []
    for i in range(200):
        parts = [draw.random() ** 3 for _ in range(3)]
        rows.append((float(draw.randint(1, 50)), [part / sum(parts) for part in parts]))
    members = spark.createDataFrame(rows, "tokens double, member array<double>")
    found = [row.rate for row in members.select(mixing.fit_rates(members, targets).alias("rate")).collect()]
    tokens, member = np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
    # Newton steps on the optimality conditions give the same rates up to a common factor.
    wanted = np.array(targets) * max((tokens @ member) / targets)
    moves = np.zeros(3)
    for _ in range(100):
        rates = np.maximum(0, 1 + member @ moves)
        active = (rates > 0) * tokens
        moves += np.linalg.solve((member * active[:, None]).T @ member, wanted - (tokens * rates) @ member)
    assert np.allclose((tokens * rates) @ member, wanted)
    assert np.allclose(np.maximum(1, rates * 10 if rates.min() == 0 else rates / rates.min()), found, rtol=1e-3)



def test_domains_are_learned_from_every_labelled_text(spark):
    # made-up texts: twenty domains with one text each beside a very common one
    rare = spark.range(20).select(F.concat(F.lit("rare "), "id").alias("text"), F.concat(F.lit("domain "), "id").alias("domain"))
    common = spark.range(40_000).select(F.concat(F.lit("text "), "id").alias("text"), F.lit("common").alias("domain"))
    assert len(mixing.fit_domains(rare.union(common), features=16).stages[0].labels) == 21


def test_domains_are_learned_in_few_large_tasks(spark, monkeypatch):
    seen, fit = [], mixing.Pipeline.fit
    monkeypatch.setattr(mixing.Pipeline, "fit", lambda self, rows: seen.append(
        int(spark.conf.get("spark.sql.files.maxPartitionBytes"))) or fit(self, rows))
    mixing.fit_domains(spark.createDataFrame([("a b", "en"), ("c d", "de")], "text string, domain string"), features=16)
    assert seen == [mixing.FIT_SPLIT_BYTES] and seen[0] >= 4 * SPLIT_BYTES


def test_near_copies_go_and_documents_without_id_stay(spark):
    docs = spark.createDataFrame([(3, "a b c d", None), (2, "A b c d", None), (None, "a b c d", None), (None, None, None)], DOCS)
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text or "") for row in left.collect()) == [(0, ""), (0, "a b c d"), (2, "A b c d")]


def test_toxicity_grades(spark):
    # Made-up mild insults mark the toxic texts.
    draw = random.Random(8)
    plain = "stone river light walking quiet garden table window seven paper".split()
    rows = []
    for i in range(300):
        insults = ["fool", "dimwit", "twerp"][:i % 4] * (i % 4)
        words = draw.choices(plain, k=20) + insults
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(i % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert model.thresholds == sorted(model.thresholds, reverse=True)
    scored = {row.doc_id: row for row in toxicity.score_severity(table, model).collect()}
    assert all(scored[i].toxic == bool(i % 4) for i in range(300))
    assert scored[3].severity > scored[1].severity > scored[0].severity


def test_ordinal_likelihood_matches_plain_probabilities():
    draw = np.random.default_rng(4)
    rows, grades = [draw.choice(6, draw.integers(0, 5), replace=False) for _ in range(30)], draw.integers(0, 4, 30)

    def loss(values):
        total = 0.0
        for row, grade in zip(rows, grades):
            above = [1.0, *(1 / (1 + np.exp(-values[row].sum() - threshold)) for threshold in values[6:]), 0.0]
            total -= np.log(above[grade] - above[grade + 1])
        return total

    values = np.append(draw.normal(size=6), [1.0, -0.5, -2.0])
    found, gradient = toxicity.likelihood(rows, grades, values[:6], values[6:])
    steps = np.eye(9) * 1e-6
    assert found == pytest.approx(loss(values))
    assert np.allclose(gradient, [(loss(values + step) - loss(values - step)) / 2e-6 for step in steps], atol=1e-4)


def test_toxic_label_of_an_empty_text(spark):
    # Made-up texts; one that is labelled as toxic has no words.
    rows = [(i, "you are a rotten fool" if i % 2 else "the garden is green", i % 2) for i in range(60)]
    rows += [(i, None, 1) for i in range(60, 70)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_severity(table, toxicity.fit_severity(table.select("doc_id", "text"), table.select("doc_id", "toxic")))
    found = {row.doc_id: row.toxic_probability for row in scored.collect()}
    assert len(found) == 70 and found[1] > found[0]


def test_weights_of_past_steps_leave_no_files(spark, monkeypatch):
    sent, broadcast = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(broadcast(self, value)) or sent[-1])
    rows = spark.createDataFrame([(0, [0, 1]), (0, [1]), (1, [2]), (1, [2, 3])] * 5, "grade int, places array<int>")
    weights, _ = toxicity.fit_weights(rows, 200_000, 1, 1.0)
    assert weights[2] > 0 and len(sent) > 2
    assert not any(os.path.exists(value._path) for value in sent)


def test_toxicity_of_held_out_documents(spark, small_folder):
    folder = small_folder.replace("sf0.001", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = toxicity.fit_severity(docs, labels.where(~held))
    unseen = labels.where(held & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    counts = toxicity.score_severity(docs, model).join(unseen, "doc_id").groupBy("label").agg(F.avg(F.col("toxic").cast("int"))).collect()
    rates = dict(map(tuple, counts))
    assert rates[1] >= 0.85 and rates[0] <= 0.02


@pytest.mark.parametrize("label", [None, 0, 1])
def test_classifiers_without_both_kinds_of_labels(spark, label):
    docs = spark.createDataFrame([(1, "Some text", "x"), (2, None, "x"), (2, None, "x")], "doc_id long, text string, severity string")
    labels = spark.createDataFrame([(1, label, label), (2, None, None)], "doc_id long, toxic int, quality int")
    scored = toxicity.score_severity(docs, toxicity.fit_severity(docs, labels)).collect()
    assert len(scored) == 3 and {row.toxic for row in scored} == {label == 1}
    described = quality_classifier.describe(docs)
    model = quality_classifier.fit_quality(described.join(labels, "doc_id"), F.col("doc_id") == 2)
    assert all(0 <= row.score <= 1 for row in quality_classifier.score_rows(described, model).collect())
    assert toxicity.fit_severity(docs.limit(0), labels.limit(0)).weights == {}


def test_quality_scores_separate_held_out_rows(spark, small_folder):
    scored = jobs.score_quality(spark, small_folder)
    labels = spark.read.parquet(f"{small_folder}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id").where("quality is not null")
    row = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] >= 0.8 and 0 <= row[1] <= row[2] <= 1


def test_every_participant_gets_a_perspective(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "cy", "Hello all"), (1, 3, "cy", "Hello all"),
             (1, 4, "ann", "Bye"), (1, 5, None, "?"), (2, 0, "system", "Alone"), (3, None, "ann", "late"), (3, 300, "ann", "x")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.speaker, r.part) for r in rows) == [(1, "ann", 0), (1, "bob", 0), (1, "cy", 0), (3, "ann", 0)]
    assert [m.content for r in rows if r.conv_id == 3 for m in r.messages] == ["x", "late"]
    ann = next(r for r in rows if (r.conv_id, r.speaker) == (1, "ann"))
    assert [ann.text[span.start:span.end] for span in ann.mask] == ["Hi<|im_end|>", "Bye<|im_end|>"]
    assert [(m.role, m.name) for m in ann.messages] == [
        ("system", None), ("assistant", None), ("user", "bob"), ("user", "cy"), ("assistant", None), ("user", "unknown")]


def test_long_conversations_stay_whole(spark):
    # Made-up chat turns, with a system message in the middle; each speaker's example equals a plain rendering.
    turns = [(7, i, "system" if i % 400 == 0 else draw, f"t{i}", 1) for i in range(1000) for draw in [["ann", "bob", "cy"][i * i % 3]]]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part int").repartition(5)
    rows = chat.rotate_perspectives(table).collect()
    assert {r.speaker for r in rows} == {turn[2] for turn in turns} - {"system"} and len(rows) == 2
    for row in rows:
        text, mask = "", []
        for _, _, role, content, _ in turns:
            own = role == row.speaker
            text += "<|im_start|>" + ("assistant\n" if own else "system\n" if role == "system" else f"user name={role}\n")
            if own:
                mask.append((len(text), len(text) + len(content) + len("<|im_end|>")))
            text += content + "<|im_end|>\n"
        assert row.text == text and [tuple(span) for span in row.mask] == mask
    assert chat.rotate_perspectives(table.limit(0)).count() == 0


def test_parts_of_long_conversations_keep_their_scene(spark):
    # Made-up chat turns; bob speaks only at the start, and a second system message comes in the middle.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "bob", "Hi")] + [(1, i, "ann", f"t{i}") for i in range(2, 35) if i != 15]
    table = spark.createDataFrame([*turns, (1, 15, "system", "Be brief.")], "conv_id long, turn long, role string, text string")
    rows = chat.rotate_perspectives(table, part_turns=10, context_turns=2).collect()
    assert sorted((r.speaker, r.part) for r in rows) == [("ann", 0), ("ann", 1), ("ann", 2), ("ann", 3), ("bob", 0)]
    last = next(r for r in rows if r.part == 3)
    assert [m.content for m in last.messages] == ["Be kind.", "Be brief.", "t28", "t29", "t30", "t31", "t32", "t33", "t34"]
    assert [last.text[span.start:span.end] for span in last.mask] == [f"t{i}<|im_end|>" for i in range(30, 35)]
