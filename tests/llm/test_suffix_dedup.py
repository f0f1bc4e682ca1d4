"""Suffix sort and byte-level repeats against brute force, on small texts made up for the tests."""

import random

import numpy as np
import pytest

from ratinglens.llm import suffix_dedup
from ratinglens.llm.suffix_dedup import PieceCutter, drop_repeated_bytes
from ratinglens.llm.suffix_sort import BASES, sort_suffixes


@pytest.mark.parametrize("alphabet", [1, 2, 60])
def test_sorted_suffixes_match_python(alphabet):
    rng = np.random.default_rng(alphabet)
    data = rng.integers(65, 65 + alphabet, 3000).astype(np.uint8)
    data[1000:1200] = data[:200]
    starts = rng.permutation(2950)
    # The first base sends every stretch with the same letters to one hash, so its result must be refused.
    for bases in (BASES, (np.uint64(1), *BASES)):
        ordered, same = sort_suffixes(data, starts, 50, bases)
        texts = [data[i:i + 50].tobytes() for i in ordered]
        assert texts == sorted(texts) and sorted(ordered) == list(range(2950))
        assert same.tolist() == [False] + [a == b for a, b in zip(texts, texts[1:])]
    assert len(sort_suffixes(data, starts[:0], 50)[0]) == 0


def without_repeats(texts, window):
    seen, out = {}, {}
    for i, text in enumerate(texts):
        for at in range(len(text) - window + 1):
            seen.setdefault(text[at:at + window], i)
    for i, text in enumerate(texts):
        gone = [False] * len(text)
        for at in range(len(text) - window + 1):
            if seen[text[at:at + window]] < i:
                gone[at:at + window] = [True] * window
        spans = sum(a and not b for a, b in zip(gone, [False] + gone))
        out[i] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh é", k=150))
    out = [None, "", "x", "a" * 49, "a" * 50, "a" * 700, "ab" * 300, passage[:60], "é" * 200]
    for i in range(60):
        text = "".join(rng.choices("abcdefgh é\n", k=rng.randint(0, 400)))
        at = rng.randint(0, len(text))
        text = text[:at] + passage[rng.randint(0, 20):rng.randint(40, 150)] + text[at:] if i % 2 else text
        out += [text, text] if i % 7 == 0 else [text]
        if i % 5 == 0:
            out.append(text[:len(text) // 2] + "changed" + text[len(text) // 2:])
    return out


@pytest.mark.parametrize("max_per_anchor", [2, 30_000])
def test_removed_bytes_match_brute_force(spark, texts, max_per_anchor):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, n int, anchor string").repartition(6)
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in drop_repeated_bytes(docs, max_per_anchor=max_per_anchor).collect()}
    assert got == without_repeats([(t or "").encode() for t in texts], 50)


def test_long_texts_are_cut_at_every_window_once(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BYTES_PER_STEP", 256)
    rng = np.random.default_rng(2)
    data = rng.integers(97, 122, 5000).astype(np.uint8)
    places = np.array([0, 0, 30, 2000, 2049, 2099, 5000])
    cutter, covered = PieceCutter(50), []
    for at in range(0, len(data) - 49, 256):
        for row, start, _, content in zip(*cutter.pieces(data, places, at)):
            covered += range(places[row] + start, places[row] + start + content % 64 + 1)
    assert covered == [i for i in range(4951) if not ((places > i) & (places < i + 50)).any()]


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = "".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, text)], "doc_id bigint, text string")
    rows = [(r["doc_id"], r["n_removed"]) for r in drop_repeated_bytes(docs).collect()]
    assert sorted(rows, key=str) == [(1, 0), (1, 0), (2, len(text)), (None, 0), (None, 0)]
    assert drop_repeated_bytes(docs.limit(0)).count() == 0
