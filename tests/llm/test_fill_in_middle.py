"""Fill-in-the-middle examples against a plain Python version, on made-up texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from ratinglens.llm.fill_in_middle import fill_in_middle, restore_text

WORDS = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
LINES = r"[^\n]*\n|[^\n]+"
TEXTS = [None, "", " ", " \n\t", "one", " one", "one ", "héé x  \U0001F600 b\n", "a <P> b", "<S>", "x<M", "<" * 9,
         "tab\x0bfeed\x0cend", "\n\n\nä\n\n", "word " * 3000, "w" * 5000]


def expected(doc_id, text, pattern, share=50, suffix_first=80, seed=42):
    text = text or ""
    units = re.findall(pattern, text)
    assert "".join(units) == text
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return n, "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_order_match_plain_python(spark):
    rng = random.Random(1)
    texts = TEXTS * 8 + ["".join(rng.choices("ab é\n\t <", k=rng.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, form string, n int")
    for unit, pattern in (("word", WORDS), ("line", LINES)):
        out = fill_in_middle(docs, unit=unit).withColumn("restored", restore_text(F.col("text"), F.col("form")))
        got = {r["doc_id"]: r for r in out.collect()}
        assert {i: tuple(r[1:6]) for i, r in got.items()} == {
            i: expected(i, t, pattern) for i, t in enumerate(texts)}
        assert all(got[i]["restored"] == (t or "") for i, t in enumerate(texts))
    assert {r["form"] for r in got.values()} == {"plain", "spm", "psm"}


def test_shares_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a b c d")] * 3 + [(None, "a b")], "doc_id bigint, text string")
    rows = fill_in_middle(docs, share=100, suffix_first=0).collect()
    assert len(rows) == 4 and len(set(rows)) == 2 and {r["form"] for r in rows} == {"psm"}
    assert {r["form"] for r in fill_in_middle(docs, share=0).collect()} == {"plain"}
    assert fill_in_middle(docs.limit(0)).count() == 0
