"""Compress vectors to short codes: product quantisation with ball k-means.

Every vector is cut into parts, and a codebook per part position maps a part to its
nearest entry.  Codebooks are fitted on all vectors by k-means in whole
numbers, so the result does not depend on the order of additions.

An entry and its parts form a ball.  In a new round, only entries nearer than
twice the ball's radius are its neighbours.  A part nearer to its entry than half way to
the first neighbour lies in the stable core and keeps its entry.  Other parts lie in a ring that tells
how many of the neighbours, nearest first, can be closer; these alone are compared.

Spark keeps the vectors with their present codes as a table; only entries
and their sums, as many as the codebooks hold, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.text import MAX_BROADCAST_IDS, broadcast_below
from ratinglens.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
# Larger components are cut to this, so that squared distances fit 64 bits.
LARGEST = 1 << 24
CODED_SCHEMA = "vec_id bigint, label string, x array<int>, code binary, error bigint"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows of two arrays, without an array of all differences."""
    return sum((a[..., i] - b[..., i]) ** 2 for i in range(a.shape[-1]))


def nearest_entries(parts: np.ndarray, own: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, ties to the lower index, and its squared distance.

    ``own`` is any entry per part to start from; the nearer it is, the less work is left.
    """
    own, distance = own.copy(), _distances(parts, entries[own])
    between = _distances(entries[:, None], entries[None])
    np.fill_diagonal(between, -1)
    order = between.argsort(1, kind="stable")[:, 1:]
    between = np.take_along_axis(between, order, 1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, own, distance)
    # By the triangle inequality an entry as near as the own one lies within twice the distance.
    n_neighbours = (between <= 4 * radius[:, None]).sum(1)
    outside = np.arange(len(parts)) if not order.size else np.flatnonzero(4 * distance >= between[own, 0])
    start, reach = own[outside], 4 * distance[outside]
    for ring in range(int(n_neighbours.max(initial=0))):
        inside = between[start, ring] <= reach
        outside, start, reach = outside[inside], start[inside], reach[inside]
        if not len(outside):
            break
        entry = order[start, ring]
        new = _distances(parts[outside], entries[entry])
        best = distance[outside]
        closer = (new < best) | (new == best) & (entry < own[outside])
        own[outside[closer]], distance[outside[closer]] = entry[closer], new[closer]
    return own, distance


def whole_numbers(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """(vec_id, label, x): usable vectors as whole numbers, filled up with zeros to one length."""
    value = F.col("embedding")
    usable = vectors.where(value.isNotNull() & F.forall(
        value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))).select(
            F.col("vec_id").cast("bigint"), F.col("label").cast("string"),
            F.transform(value, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(
                v.cast("double") * scale))).cast("int")).alias("x"))
    usable = materialize(usable, "whole_vectors")
    longest = usable.agg(F.max(F.size("x"))).first()[0] or 1
    length = -(-longest // parts) * parts
    return usable.withColumn("x", F.concat("x", F.array_repeat(F.lit(0), F.lit(length) - F.size("x"))))


def _matrix(lists: pa.Array, n: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(n, -1).astype(np.int64)


def assign_parts(coded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``coded`` with each code and error brought up to date with ``codebooks`` (parts x entries x width)."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["x"], batch.num_rows).reshape(batch.num_rows, len(codebooks), -1)
            old = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            codes, error = np.empty_like(old), np.zeros(batch.num_rows, np.int64)
            for part, entries in enumerate(codebooks):
                code, distance = nearest_entries(x[:, part], old[:, part].astype(np.int64), entries)
                codes[:, part] = code
                error += distance
            yield pa.record_batch([batch["vec_id"], batch["label"], batch["x"],
                                   pa.array(list(map(bytes, codes)), pa.binary()), pa.array(error)],
                                  names=["vec_id", "label", "x", "code", "error"])

    return coded.mapInArrow(assign, CODED_SCHEMA)


def mean_entries(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` with every used entry moved to the rounded-down mean of its parts."""
    n_parts, n_entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * n_entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                at = (codes + np.arange(n_parts) * n_entries).ravel()
                x = _matrix(batch["x"], batch.num_rows).reshape(-1, width)
                order = at.argsort(kind="stable")
                used, first = np.unique(at[order], return_index=True)
                total[used, 1:] += np.add.reduceat(x[order], first)
                total[used, 0] += np.diff(np.append(first, len(at)))
        used = np.flatnonzero(total[:, 0])
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                              names=["entry", "total"])

    partial = coded.select("x", "code").mapInArrow(sums, "entry int, total array<bigint>")
    moved = codebooks.copy().reshape(-1, width)
    # One row for each entry in use.
    for entry, *total in partial.groupBy("entry").agg(*(F.sum(F.col("total")[i]) for i in range(width + 1))).collect():
        moved[entry] = np.array(total[1:]) // total[0]
    return moved.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every usable vector, and the codebooks (parts x entries x width).

    ``vectors`` has vec_id, embedding and label.  Components become
    floor(scale * component).  Codebooks start from the vectors with the smallest
    vec_id; ``rounds`` times all parts are assigned and the entries moved, then parts are
    assigned for good.  ``code`` holds one byte per part, ``error`` the squared distance.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors are filled up with zeros to the longest one's length, rounded up to
    a multiple of ``parts``.  An empty table gives no rows and codebooks without entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte can name 1 to 256 entries")
    numbers = whole_numbers(vectors, parts, scale)
    seeds = [r["x"] for r in numbers.orderBy("vec_id", "x").limit(entries).collect()]
    if not seeds:
        return numbers.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")), \
            np.empty((parts, 0, 0), np.int64)
    codebooks = np.array(seeds, np.int64).reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    coded = numbers.select("vec_id", "label", "x", F.lit(bytes(parts)).alias("code"))
    for _ in range(rounds):
        coded = materialize(assign_parts(coded, codebooks), "coded_vectors")
        codebooks = mean_entries(coded, codebooks)
    return materialize(assign_parts(coded, codebooks).drop("x"), "vector_codes"), codebooks


def restore_vectors(codes: DataFrame, codebooks: np.ndarray, scale: int = SCALE) -> DataFrame:
    """(vec_id, embedding): the approximate vector behind every code."""
    middles = (codebooks + 0.5) / scale

    @F.pandas_udf("array<float>")
    def decoded(code):
        return code.map(lambda c: np.concatenate([middles[part, entry] for part, entry in enumerate(c)]))

    return codes.select("vec_id", decoded("code").alias("embedding"))


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error`` added: the error summed over all vectors of the same label, nulls together."""
    totals = materialize(codes.groupBy(F.col("label").alias("of_label"))
                         .agg(F.sum("error").alias("label_error")), "label_errors")
    return codes.join(broadcast_below(totals, totals.count(), MAX_BROADCAST_IDS),
                      F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
