"""Vector codes against plain k-means over small random vectors made up for the tests."""

import math

import numpy as np
import pytest

from ratinglens.llm.vector_codes import (
    codebooks_digest, compress_vectors, nearest_entries, restore_vectors, with_label_errors)

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    x = {i: [math.floor(256 * v) for v in vector] for i, vector in vectors.items()}
    width = len(next(iter(x.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in x.items()}
    books = [[list(cut[i][p]) for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(v[p], e)), k) for k, e in enumerate(books[p]))
                    for p in range(parts)] for i, v in cut.items()}

    for _ in range(rounds):
        near = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if near[i][p][1] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    near = assign()
    return {i: (bytes(k for _, k in near[i]), sum(d for d, _ in near[i])) for i in cut}, np.array(books)


@pytest.mark.parametrize("spread", [0.2, 0.01])
def test_codes_match_plain_k_means(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.2, (5, 12))
    vectors = {int(i): (centres[i % 5] + rng.normal(0, spread, 12)).astype("float32").tolist()
               for i in rng.permutation(400)}
    vectors[401] = vectors[3]
    odd = [(500, None, 1, ""), (501, [float("nan")] * 12, 1, ""), (502, [float("inf")] * 12, None, ""),
           (503, [None] * 12, 1, "")]
    df = spark.createDataFrame([(i, v, None if i % 4 == 0 else i % 4, "") for i, v in vectors.items()] + odd, SCHEMA)
    codes, books = compress_vectors(df.repartition(5), parts=4, entries=16)
    want, want_books = plain_codes(vectors, 4, 16, 2)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == want
    assert (books == want_books).all() and codebooks_digest(books) == codebooks_digest(want_books)
    totals = {}
    for i, (_, error) in want.items():
        totals[i % 4] = totals.get(i % 4, 0) + error
    assert {r["vec_id"]: r["label_error"] for r in with_label_errors(codes).collect()} == {
        i: totals[i % 4] for i in want}
    for r in restore_vectors(codes, books).collect():
        apart = sum((256 * (a - b)) ** 2 for a, b in zip(r["embedding"], vectors[r["vec_id"]]))
        assert math.sqrt(apart) <= math.sqrt(want[r["vec_id"]][1]) + 2 * math.sqrt(12)


def test_any_start_finds_the_nearest_entry():
    rng = np.random.default_rng(6)
    parts, entries = rng.integers(-6, 6, (3000, 2)), rng.integers(-6, 6, (40, 2))  # many ties and equal entries
    every = ((parts[:, None] - entries[None]) ** 2).sum(2)
    for own in (np.zeros(3000, np.int64), rng.integers(0, 40, 3000), every.argmax(1)):
        found, distance = nearest_entries(parts, own, entries)
        assert (found == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_few_long_and_unequal_vectors(spark):
    df = spark.createDataFrame([(1, [1e30, -1e30], 1, ""), (2, [0.5], 1, ""), (3, [], None, "")], SCHEMA)
    codes, books = compress_vectors(df, parts=2)
    assert books.shape == (2, 3, 1)
    assert {r["vec_id"]: r["error"] for r in codes.collect()} == {1: 0, 2: 0, 3: 0}
    codes, books = compress_vectors(df.limit(0))
    assert codes.count() == 0 and with_label_errors(codes).count() == 0 and books.size == 0
