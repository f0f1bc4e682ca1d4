"""Near duplicates, repeated passages and benchmark leaks against brute force on small made-up rows."""

import random

import numpy as np
import pytest
import xxhash

from ratinglens.llm.components import connected_components
from ratinglens.llm.decontamination import contained_items, drop_contaminated
from ratinglens.llm.fm_index import FMIndex
from ratinglens.llm.simhash import build_tree, keep_one_per_group, linked_codes, simhash_groups
from ratinglens.llm.simhash import _route as route
from ratinglens.llm.substring_dedup import drop_repeated_passages, repeated_passages, segments


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=45)
    out = [None, "", " \t ", "one two", "One TWO", "É é", "a " * 60]
    for i in range(40):
        ws = rng.choices(vocabulary, k=rng.randint(5, 200))
        if i % 3 == 0:
            at = rng.randint(0, len(ws))
            ws[at:at] = passage[rng.randint(0, 10):]
        out.append("\n".join([" ".join(ws[:30]), " ".join(ws[30:])]))
        if i % 5 == 0:
            changed = list(ws)
            changed[len(ws) // 2] = "changed"
            out += [" ".join(ws), " ".join(changed)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, code string").cache()


def fingerprint(text):
    ws = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(ws[i:i + 3]) for i in range(max(1, len(ws) - 2))] if ws else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark, docs, texts):
    codes = [fingerprint(t) for t in texts]
    groups = roots(range(len(codes)), [(a, b) for a in range(len(codes)) for b in range(a)
                                       if (codes[a] ^ codes[b]).bit_count() <= 2])
    got = {r[0]: (r[1], r[2]) for r in simhash_groups(docs).collect()}
    assert got == {i: (f"{codes[i]:016x}", groups[i]) for i in groups}
    kept = keep_one_per_group(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(groups.values()) and kept.columns == docs.columns
    assert simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["scattered", "crowded"])
def test_vantage_point_search_finds_every_link(kind):
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 1 << 63, 2000, np.uint64)
    if kind == "crowded":
        codes[300:] = codes[0]
        for _ in range(4):
            codes[300:] ^= np.uint64(1) << rng.integers(0, 64, 1700).astype(np.uint64)
    codes = np.unique(codes)
    every = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    want = roots(range(len(codes)), zip(*np.nonzero(np.triu(every, 1)), strict=True))
    found = []
    for _, at, home in route(build_tree(codes[::3], 8, 2), codes, 2):
        a, b = linked_codes(codes[at], home, 2)
        found += zip(at[a], at[b], strict=True)
    assert roots(range(len(codes)), found) == want


def test_components_of_chains_hubs_and_odd_links(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(60)] + [(300, 300), (7, 6), (None, 5)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 51)} | {100 + i: 100 for i in range(1, 60)}


def test_repeated_passages_match_brute_force(spark, docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        ws = (text or "").encode().split()
        keep = [True] * len(ws)
        for k in range(len(ws) - 19):
            window = tuple(ws[k:k + 20])
            if window in seen:
                keep[k:k + 20] = [False] * 20
            seen.add(window)
        want[i] = (len(ws), keep.count(False), b" ".join(w for w, k in zip(ws, keep, strict=True) if k).decode())
    assert any(0 < n < total for total, n, _ in want.values())
    assert {r[0]: tuple(r)[1:] for r in drop_repeated_passages(docs).collect()} == want
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_crowded_anchors_give_the_same_passages(docs):
    def covered(found):
        return {(r["doc_id"], i) for r in found.collect() for i in range(r["start"], r["end"])}

    assert covered(repeated_passages(docs)) == covered(repeated_passages(docs, max_per_anchor=1))


def test_repeats_meet_in_a_document_of_over_2_to_the_24_words():
    n, passage = (1 << 24) + 5000, 40
    hashes = np.random.default_rng(3).integers(0, 1 << 63, n, np.uint64)
    hashes[n - 2000:n - 2000 + passage] = hashes[100:100 + passage]
    anchor, content, _, start, _ = segments(hashes, np.array([n]), 20)
    def inner(begin):  # segments wholly inside the passage
        at = np.flatnonzero((start > begin) & (start < begin + 15))
        return list(zip(anchor[at], content[at], start[at] - begin, strict=True))
    assert inner(100) and inner(100)[:-1] == inner(n - 2000)[:-1]


def test_fm_index_finds_earlier_windows():
    rng = np.random.default_rng(0)
    for size, symbols, length in ((3000, 3, 6), (3000, 40, 2), (5, 2, 3)):
        text = np.append(rng.integers(1, symbols + 1, size), 0)
        starts, seen, want = np.arange(size - length + 1), set(), []
        for i in starts:
            want.append(tuple(text[i:i + length]) in seen)
            seen.add(tuple(text[i:i + length]))
        assert FMIndex(text, length).repeated(text, starts, length).tolist() == want


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(9)
    items = [" ".join(f"q{rng.randint(0, 50)}" for _ in range(n)) for n in (8, 12, 30, 60, 60, 4)]
    noise = " ".join(f"n{i % 900}" for i in range(3000))
    near = items[3].split()
    near[5] = "other"
    texts = [f"{noise} {items[0].upper()} {noise}", f"{items[1]}\n{items[2]}", " ".join(near), " ".join(items[4].split()[:40]),
             items[5], noise, None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, items[2], 0)],
                                 "doc_id bigint, text string, item_id int")
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(90, None), (91, ""), (None, noise)], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in contained_items(docs, benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1), (1, 2), (2, 3), (None, 2)} and got[2, 3] < 1
    left = drop_contaminated(docs, benchmark)
    assert {r["doc_id"] for r in left.collect()} == {3, 4, 5, 6, 7} and left.columns == docs.columns
    assert contained_items(docs, benchmark.limit(0)).count() == 0 == contained_items(docs.limit(0), benchmark).count()


def test_containment_matches_brute_force(spark):
    rng = random.Random(9)
    phrase, vocabulary = "choose the one right answer to this", [f"w{i}" for i in range(400)]
    items = [phrase + " " + " ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(60)]
    texts = []
    for item in items * 2:  # whole items, and items with a word changed here and there
        ws = item.split()
        for at in rng.sample(range(len(ws)), rng.choice([0, 1, 1, 2])):
            ws[at] = "Other"
        texts.append(" ".join(rng.choices(vocabulary, k=50) + ws + rng.choices(vocabulary, k=50)))

    def shingles(text):
        ws = text.lower().split()
        return {tuple(ws[i:i + 5]) for i in range(len(ws) - 4)}

    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
                if len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))}
    got = contained_items(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                          spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == expected and len(expected) > 60


def test_texts_that_share_an_item_id_are_each_found(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(30)]
    benchmark = spark.createDataFrame([(i % 2, text) for i, text in enumerate(texts)], "item_id bigint, text string")
    docs = spark.createDataFrame([(i, f"before {text} after") for i, text in enumerate(texts)], "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in contained_items(docs, benchmark).collect()}
    assert found == {(i, i % 2): 1.0 for i in range(30)}
