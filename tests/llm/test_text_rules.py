"""Quality rules, URL filters, sharding, licence scans: small made-up rows against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ratinglens.llm.license_scan import scan_licenses
from ratinglens.llm.quality_rules import keep_good_documents, quality_rules
from ratinglens.llm.sharding import fill_table, place_on_shards
from ratinglens.llm.url_filter import SOFT_TERMS, STRICT_TERMS, filter_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = "the quick brown fox number{0} jumps over one lazy dog while river{0} flows to the quiet sea"
JUNK = "buy### now$$$ cheap### deal{0} win$$$ free### cash$$$ click### here$$$ fast### offer{0} best$$$"


def expected_statistics(text):
    ws = WORD.findall(text or "")
    windows, covered = defaultdict(list), set()
    for i in range(len(ws) - 4):
        windows[tuple(ws[i:i + 5])].append(i)
    for starts in windows.values():
        if len(starts) > 1:
            covered.update(i + k for i in starts for k in range(5))
    lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
    return (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(n - 1 for n in lines.values()), len(covered))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [GOOD.format(i) for i in range(60)] + [JUNK.format(i) for i in range(20)]
    texts += [None, "", " \t\n\x0b", "one", "a b c d e " * 4, "é ü\u00a0x ñ " * 3, "same line\n" * 5, "a a a a a a a", "x y " * 9000]
    return spark.createDataFrame([(i, t, "extra", 1.5) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, bucket string, score double").cache()


def test_quality_statistics_match_brute_force(spark, docs):
    trusted = spark.range(60).toDF("doc_id")
    got = {r["doc_id"]: r for r in quality_rules(docs, trusted).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        row = got[doc_id]
        assert tuple(row)[1:6] == expected_statistics(text)
        assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])
    assert sum(got[i]["kept"] for i in range(60)) >= 57
    assert not any(got[i]["kept"] for i in range(60, 80))
    assert got[80]["score"] is None and not got[80]["kept"]


def test_quality_without_trusted_or_rows(spark, docs):
    none = spark.range(0).toDF("doc_id")
    assert quality_rules(docs, none).where("kept <> (NOT base_failed)").count() == 0
    assert quality_rules(docs.limit(0), none).count() == 0
    kept = keep_good_documents(docs.unionByName(docs), spark.range(60).toDF("doc_id"))
    assert kept.columns == docs.columns and kept.where("doc_id >= 60 AND doc_id < 80").count() == 0


def test_every_trusted_document_counts(spark, docs):
    few = spark.range(60).toDF("doc_id")
    many = few.unionByName(spark.range(1_000, 401_000).toDF("doc_id"))
    scores = [{r["doc_id"]: (r["score"], r["kept"]) for r in quality_rules(docs, trusted).collect()} for trusted in (few, many)]
    assert scores[0] == scores[1]


def test_url_verdicts(spark):
    rules = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("block", "net", "/es/")]
    urls = ["http://A.Shop.com/en/1", "http://shop.com/de/casino", "http://xcom/en/", "https://b.net/es/?q=1", "http://net#x",
            "http://casino.org/", "http://essex.org/free", "http://free-bets.org", None, "", "no scheme casino", "a://b://c/d?e"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, None, "x")],
                                  "page_id bigint, url string, host string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, rules).collect()}
    assert got[0] == ("a.shop.com", "/en/1", "shop.com/en/", "block")
    assert got[1] == ("shop.com", "/de/casino", "com/", "allow")
    assert got[2] == ("xcom", "/en/", None, "allow")
    assert got[3] == ("b.net", "/es/", "net/es/", "block")
    assert got[4] == ("net", "", None, "allow")
    assert [got[i][3] for i in (5, 6, 7, 8, 9, 10)] == ["block", "allow", "block", "allow", "allow", "block"]
    assert got[10][:3] == ("", "", None) and got[11][:2] == ("b:", "//c/d")
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_url_vocabulary_equals_a_word_search(spark):
    """Every verdict equals a search of the URL's words for the terms, one after the other."""
    rng = random.Random(3)
    pieces = [*STRICT_TERMS[:9], *SOFT_TERMS, *["news", "essex", "x", "walk", "2024", "freedom", "Ads"] * 12]
    urls = ["http://h.org/" + "".join(rng.choice(pieces) + rng.choice(["/", "-", "?a=", "", "."]) for _ in range(4)) for _ in range(400)]

    def weight(url):
        def alone(term):
            return re.search(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", url.lower()) is not None
        return 2 * sum(map(alone, STRICT_TERMS)) + sum(map(alone, SOFT_TERMS))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r["page_id"]: (r["weight"], r["verdict"]) for r in filter_urls(pages).collect()}
    assert got == {i: (weight(url), "block" if weight(url) > 1 else "allow") for i, url in enumerate(urls)}
    clean = spark.createDataFrame([(1, "https://h.org/free/walks?ref=x")], "page_id bigint, url string")
    assert filter_urls(clean).first()["verdict"] == "allow"


def test_shard_table_is_even_and_stable():
    before, after = fill_table(["a", "b", "c", "d", "e"], 1009), fill_table(["a", "b", "c", "d"], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(x != y for x, y in zip(before, after, strict=True) if x != 4)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        fill_table(["a", "a"])


def test_rows_are_placed_whole(spark, docs):
    rows = docs.unionByName(docs.select(F.lit(None).cast("bigint").alias("doc_id"), "text", "bucket", "score"))
    placed = place_on_shards(rows.withColumn("shard", F.lit("old")), ["a", "b", "c"])
    assert placed.count() == rows.count() and {r[0] for r in placed.select("shard").distinct().collect()} == {"a", "b", "c"}
    assert placed.where("doc_id IS NULL").select("slot").distinct().count() > 50


def test_licenses_are_stated_or_inherited(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License.", 1), ("a/LICENSE.txt", "intro\nLicensed under CC BY-NC 4.0.\nend", 2),
        ("a/b/c.txt", "plain", 3), ("a/b/d.txt", "text\n// Licensed under the Apache License, Version 2.0.", 4),
        ("ab/x", None, 5), ("y", "mit der License", 6), (None, "Released under the MIT License.", 7)],
        "path string, text string, license int")
    got = {r["path"]: (r["license"], r["license_from"]) for r in scan_licenses(files).collect()}
    assert got == {"LICENSE": ("MIT", "LICENSE"), "a/LICENSE.txt": ("CC-BY-NC-4.0", "a/LICENSE.txt"),
                   "a/b/c.txt": ("CC-BY-NC-4.0", "a/LICENSE.txt"), "a/b/d.txt": ("Apache-2.0", "a/b/d.txt"),
                   "ab/x": ("MIT", "LICENSE"), "y": ("MIT", "LICENSE"), None: (None, None)}
    assert scan_licenses(files.limit(0)).count() == 0


def test_notices_inside_long_lines_are_found(spark):
    filler = "all rights of this software are reserved to its authors " * 30
    files = spark.createDataFrame([
        ("a", f"{filler} Licensed under the MIT License. {filler}", "x", 1), ("b", filler, None, 2), ("c", "MIT", "x", 3),
        ("d", "Copyright 2024 Example Authors. Licensed under CC BY 4.0. See the LICENSE file for all details.", "x", 4)],
        "path string, text string, own_path string, rule int")  # columns named like the scan's own
    got = {r["path"]: (r["license"], r["rule"]) for r in scan_licenses(files).collect()}
    assert got == {"a": ("MIT", 1), "b": (None, 2), "c": (None, 3), "d": ("CC-BY-4.0", 4)}
