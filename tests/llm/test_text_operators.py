"""Operators that read one text at a time: brute force, round trips and odd rows."""

from __future__ import annotations

import base64
import os
import random
import re
import time
from collections import Counter

import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklens.llm import bpe, html_text, jobs, quality_rules, simhash, texts

# Made up for the tests: null, empty, white space, repeats, symbols and a long text.
ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "a b c " * 400, "x" * 50_000, "é ß ÉCLAIR   z\n\nz\nz",
             "<|endoftext|> a<|endoftext|>", "It's  we'll \n x ²½ ٣ \x1c", "Word word WORD word. " * 7]


def odd_rows(spark, name="text"):
    rows = [(i, text, "clash", 1.0) for i, text in enumerate(ODD_TEXTS)] + [(3, "one", "clash", 1.0)]
    return spark.createDataFrame(rows, f"doc_id bigint, {name} string, kept string, score double").repartition(3)


def test_repeated_runs_match_brute_force():
    draw = random.Random(5)
    for _ in range(300):
        words = [draw.choice("abc") for _ in range(draw.randrange(40))]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(runs)
        covered = {i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(5)}
        assert texts.repeated_run_words(words) == len(covered)


def test_quality_rules_on_odd_rows(spark):
    found = {row.doc_id: row for row in quality_rules.judge_quality(odd_rows(spark)).collect()}
    assert quality_rules.judge_quality(odd_rows(spark)).count() == len(ODD_TEXTS) + 1
    assert all(found[i].base_failed and not found[i].kept for i in range(5))
    assert (found[5].n_words, found[5].n_repeat_words, found[5].base_failed) == (1200, 1200, True)
    assert found[7].n_dup_lines == 1


def test_compression_bands():
    draw = random.Random(1)
    compressor = zstandard.ZstdCompressor(level=3)

    def judge(text):
        return quality_rules.compression_verdict(text, quality_rules.Limits(), compressor)[2]

    syllables = ["ta", "ren", "mi", "sol", "ke", "vor", "an", "tion", "the", "est"]
    prose = " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(3000))
    noise = "".join(chr(draw.randrange(0x21, 0x7F)) for _ in range(5000))
    assert judge("") and judge(prose) and judge(prose[:300])
    assert not judge("spam and eggs " * 500)
    assert not judge(noise)
    assert not judge(prose + "spam and eggs " * 1000)  # a repetitive part of a long text
    for size in (150, 199, 250, 400, 600, 900, 1500, 3000, 6000, 12_000, 50_000):
        # Made-up encoded data in lines.
        assert not judge(base64.encodebytes(draw.randbytes(size)).decode()[:size])
    assert judge("春天来了，院子里的桃树开了花，邻居家的孩子们放学以后常常跑到河边去看小船。老人坐在门口晒太阳，手里拿着一本旧书，偶尔抬头望一望远处的山。")


def test_bands_of_clean_texts_reject_other_bad_ones(spark, small_folder):
    folder = small_folder.replace("sf0.001", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id").cache()
    limits = quality_rules.fit_limits(docs.where("quality = 1 and crc32(cast(doc_id as string)) % 2 = 0"))
    other = docs.where("crc32(cast(doc_id as string)) % 2 = 1 and octet_length(text) >= 1500")
    judged = quality_rules.judge_quality(other, limits, ("quality",)).where("not base_failed")
    kept = {row.quality: row.share for row in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    docs.unpersist()
    assert kept[1] >= 0.99 and kept[0] <= 0.25
    assert quality_rules.fit_limits(docs.limit(0)).bands == quality_rules.BANDS


def test_limits_come_from_every_document_labelled_as_good(spark, tmp_path):
    # Made up for the test: of 30,000 texts 50 are long, just enough for a band of their own.
    ids = spark.range(30_000).withColumnRenamed("id", "doc_id")
    ids.withColumn("quality", F.lit(1)).write.parquet(str(tmp_path / "labels.parquet"))
    long = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.sha1((F.col("doc_id") * 40 + i).cast("string"))))
    docs = ids.withColumn("text", F.when(F.col("doc_id") < 50, long).otherwise("a short text"))
    limits = jobs.quality_limits(spark, str(tmp_path), docs)
    assert 1449 in {band[0] for band in limits.bands}


def test_bpe_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    draw = random.Random(2)
    noise = ["".join(draw.choice("ab's \n\t\x1c.1é-  <|endoftext|>") for _ in range(60)) for _ in range(500)]
    with open(path, encoding="utf-8") as file:
        own = bpe.ByteBpe(file.read())
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    alphabets = ["".join(f"a{c} {c}1{c}{c}  " for c in characters[at:at + 500]) for at in range(0, len(characters), 500)]
    cases = [text or "" for text in ODD_TEXTS] + noise + ["a" * n for n in range(40)] + alphabets
    for text, ids in zip(cases, own.encode_block(cases), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert own.decode(expected) == text == tokenizer.decode(expected, skip_special_tokens=False)
    # Small blocks cut a batch, and every row still comes back once.
    rows = bpe.encode_and_decode(odd_rows(spark), path, block_characters=10).collect()
    assert sorted((row.doc_id, row.decoded) for row in rows) == sorted(
        [(i, text or "") for i, text in enumerate(ODD_TEXTS)] + [(3, "one")])


def test_fingerprint_matches_bit_counts():
    for text in [text or "" for text in ODD_TEXTS if len(text or "") < 3000]:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
                  for i in range(max(1, len(words) - 2))] if words else []
        bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2 ** 64 == bits


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("plain", "plain"),
    ("<nav><a href=/>Menu</a></nav><article><h1>T &amp; U</h1><p>One\n  two<p>Three.</article><footer>End</footer>",
     "T & U\nOne two\nThree."),
    ("<div class='ad'>Buy<article><p>Body<script>var a='</p>'</script></p></article><p>Comments</p>", "Body"),
    ("<header>Top</header><h2>Title</h2><p>" + "long text " * 20 + "</p><div id=comments><p>" + "nice " * 90 + "</div>",
     "Title\n" + " ".join(["long text"] * 20)),
    # A story before teaser cards, and a list of links after the text of an article.
    ("<div><p>" + "long text " * 50 + "</p></div><article><p>Teaser</p></article><article><p>More</p></article>",
     " ".join(["long text"] * 50) + "\nTeaser\nMore"),
    ("<article><h1><a href=/>Title</a></h1><p>" + "long text " * 20 + "</p>" + "<p><a href=/>Other</a></p>" * 9 + "</article>",
     "Title\n" + " ".join(["long text"] * 20) + "\nOther" * 9),
    # Menus before and after a story without an article, and links between its lines.
    ("<p><a>Home</a><p><a>Jobs</a><p>" + "long text " * 20 + "<p><a>See also</a><p>End.<ul>" + "<li><a>Home</a>" * 4 + "</ul>",
     " ".join(["long text"] * 20) + "\nSee also\nEnd."),
    # Comments longer than the article that they follow, each an article itself.
    ("<article><p>Short story.</article><div class='comment-list'>" + ("<article><p>" + "nice " * 90 + "</article>") * 3 + "</div>", "Short story."),
    ("<main><table><tr><th>a<th>b<tr><td>c</td><td>d</td></table></main>", "a b\nc d"),
    # Words inside a class do not mark a part, and a marked element with most of the text is none.
    ("<div class='content has-sidebar'><p>Story</div><div class='social-box'>Follow</div>", "Story"),
    ("<article class='post category-social'><p>Story</article>", "Story"),
    ("<p>Top</p><div class=widget><p>" + "long text " * 50 + "<p class=ad>Buy</div>", "Top\n" + " ".join(["long text"] * 50)),
    ("<form id=page><p>" + "long text " * 50 + "</form>", " ".join(["long text"] * 50)),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_long_and_deeply_nested_pages():
    for html in ("<b>" * 100_000, "<b><i>" * 50_000 + "</u>" * 50_000, "<div>" * 100_000 + "</div>" * 100_000):
        start = time.perf_counter()
        assert html_text.main_text("<p>Text" + html) == "Text"
        assert time.perf_counter() - start < 3  # a quadratic search would take minutes
    assert html_text.main_text("<article>" + "<p>line" * 50_000) == "\n".join(["line"] * 50_000)


def test_extraction_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>a"), (2, "u", "<p>a")], "page_id long, url string, html string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract_main_text(pages).collect()) == [
        (1, "", 0), (2, "a", 1), (2, "a", 1)]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0
