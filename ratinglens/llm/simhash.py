"""Near-duplicate groups of documents by SimHash fingerprints.

Each text becomes 64 bits: bit b is set if more than half of its word
shingles have bit b set in their 64-bit hash.  Two fingerprints link when at
most ``max_distance`` bits differ, and linked documents form groups.

The search is a vantage-point tree over the distinct fingerprints.  Its upper
levels are chosen from a bounded sample and split the fingerprints into
shards: those within a radius of the vantage point and those beyond it.  By
the triangle inequality only fingerprints within ``max_distance`` of that
radius can have a partner on the other side, so only these also visit the
neighbouring shards.  Each shard continues the tree in memory down to small
blocks that are compared bit by bit, so every link is found.  A shard returns
a spanning forest of its links rather than all pairs of a crowded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.components import connected_components
from ratinglens.llm.text import bounded_sample, drop_documents, shingle, words
from ratinglens.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLE = 1 << 16
SHARD_CODES = 1 << 15
BLOCK = 512
LANES = 0x0000000100000001


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, code): the fingerprint of every document as a signed 64-bit number.

    Texts shorter than a shingle are one shingle; texts without words have code 0.
    """
    hashed = (
        docs.select("doc_id", words(lower_ascii(F.col("text"))).alias("ws"))
        .select("doc_id", "ws", F.posexplode_outer("ws").alias("i", "w"))
        .where((F.coalesce("i", F.lit(0)) == 0) | (F.col("i") <= F.size("ws") - shingle_words))
        .select("doc_id", F.when(F.col("w").isNotNull(), F.xxhash64(
            shingle(F.col("ws"), F.col("w"), F.col("i"), shingle_words))).alias("h")))
    # One sum counts two bits: bit i in the lower and bit i + 32 in the upper half.
    votes = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(LANES))).alias(f"v{i}") for i in range(32)]
    counted = hashed.groupBy("doc_id").agg(F.count("h").alias("n"), *votes)
    bits = [F.when(half * 2 > F.col("n"), F.lit(1 << b if b < 63 else -(1 << 63)).cast("bigint"))
            .otherwise(F.lit(0).cast("bigint"))
            for i in range(32)
            for b, half in ((i, F.col(f"v{i}").bitwiseAND(F.lit(0xFFFFFFFF))),
                            (i + 32, F.shiftrightunsigned(f"v{i}", 32)))]
    return counted.select("doc_id", reduce(Column.bitwiseOR, bits).alias("code"))


def _distance(codes: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(codes ^ point).astype(np.int16)


def _split(codes: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius, of a few tried, that leave the fewest comparisons on both sides."""
    best = None
    for point in codes[np.linspace(0, len(codes) - 1, 6).astype(int)]:
        inside = np.bincount(_distance(codes, point), minlength=65).cumsum().astype(float)
        near = inside - np.concatenate([np.zeros(reach), inside[:-reach]])
        work = np.where((inside > 0) & (inside < len(codes)), inside ** 2 + (len(codes) - inside + near) ** 2, np.inf)
        radius = int(work.argmin())
        if np.isfinite(work[radius]) and (best is None or work[radius] < best[0]):
            best = work[radius], point, radius
    return best and best[1:]


def _descend(codes: np.ndarray, home: np.ndarray, split: tuple, reach: int) -> tuple[tuple, tuple]:
    """For both sides of a split: which codes go there, and whether they live there or only visit."""
    d = _distance(codes, split[0])
    inner = d <= split[1]
    left = np.where(home, inner, d - reach <= split[1])
    right = np.where(home, ~inner | (d > split[1] - reach), d + reach > split[1])
    return (left, home), (right, home & ~inner)


def build_tree(sample: np.ndarray, n_shards: int, reach: int) -> list:
    """Upper levels of the tree as [split, left, right] lists; a leaf is its shard number."""
    shards = iter(range(1 << 30))
    smallest = max(2, len(sample) // max(1, n_shards))

    def grow(codes: np.ndarray):
        split = _split(codes, reach) if len(codes) > smallest * 1.4 else None
        if split is None:
            return next(shards)
        inner = _distance(codes, split[0]) <= split[1]
        return [split, grow(codes[inner]), grow(codes[~inner])]

    return grow(sample)


def _route(tree, codes: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, positions of the codes that go there, whether each lives there)."""
    todo = [(tree, np.arange(len(codes)), np.ones(len(codes), bool))]
    while todo:
        node, at, home = todo.pop()
        if isinstance(node, int):
            yield node, at, home
            continue
        for child, (goes, lives) in zip(node[1:], _descend(codes[at], home, node[0], reach), strict=True):
            if goes.any():
                todo.append((child, at[goes], lives[goes]))


def _block_links(codes: np.ndarray, at: np.ndarray, home: np.ndarray, reach: int) -> list[tuple]:
    """A forest that connects what the links of one block connect, as pairs of positions."""
    own, guests = at[home], at[~home]
    near = np.bitwise_count(codes[own][:, None] ^ codes[own][None, :]) <= reach
    root = np.arange(len(own))
    while near.sum() > len(own):
        least = np.where(near, root[None, :], len(own)).min(1)
        if (least == root).all():
            break
        root = least
    found = [(own[root != np.arange(len(own))], own[root[root != np.arange(len(own))]])]
    for i in range(0, len(guests), 4 * BLOCK):
        part = guests[i:i + 4 * BLOCK]
        guest, partner = np.nonzero(np.bitwise_count(codes[part][:, None] ^ codes[own][None, :]) <= reach)
        pairs = np.unique(guest * len(own) + root[partner])
        found.append((part[pairs // len(own)], own[pairs % len(own)]))
    return found


def linked_codes(codes: np.ndarray, home: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked codes of one shard; links between two visitors belong to other shards."""
    found, todo = [], [(np.arange(len(codes)), home)]
    while todo:
        at, lives = todo.pop()
        if not lives.any():
            continue
        split = _split(codes[at[lives]], reach) if lives.sum() > BLOCK else None
        if split is None:
            found += _block_links(codes, at, lives, reach)
            continue
        todo += [(at[goes], stays[goes]) for goes, stays in _descend(codes[at], lives, split, reach)]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.empty(0, int),) * 2


def near_links(coded: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) between the ``node`` ids of distinct ``code`` values at most ``reach`` bits apart."""
    n_codes = coded.count()
    sample = bounded_sample(coded, "code", SAMPLE).select("code").toPandas()["code"].to_numpy(np.int64)
    tree = build_tree(np.sort(sample).view(np.uint64), -(-n_codes // SHARD_CODES), reach)

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = batch["code"].to_numpy(np.int64).view(np.uint64)
            for shard, at, home in _route(tree, codes, reach):
                yield batch.iloc[at].assign(shard=shard, home=home)

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = linked_codes(shard["code"].to_numpy(np.int64).view(np.uint64), shard["home"].to_numpy(bool), reach)
        node = shard["node"].to_numpy()
        return pd.DataFrame({"a": node[a], "b": node[b]})

    return (coded.select("code", "node").mapInPandas(to_shards, "code bigint, node bigint, shard int, home boolean")
            .groupBy("shard").applyInPandas(search, "a bigint, b bigint"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``docs`` has integer doc_id and text.  ``fingerprint`` is 16 hexadecimal
    digits, ``component_id`` the smallest doc_id that a chain of links
    reaches.  Null and blank texts have fingerprint zero and link like any
    other.  Rows that share a doc_id count as one document whose shingles are
    pooled; documents without a doc_id share one row and no group.  Other columns
    are ignored.
    """
    coded = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(coded.where("doc_id IS NOT NULL").groupBy("code").agg(F.min("doc_id").alias("node")), "codes")
    groups = connected_components(near_links(distinct, max_distance))
    labelled = (distinct.join(groups, "node", "left")
                .select("code", F.coalesce("component", "node").alias("component_id")))
    return (coded.join(labelled, "code", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, with all its columns.

    Documents without a doc_id belong to no group and stay, as do repeated rows
    of a doc_id that stays.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return drop_documents(docs, dropped)
