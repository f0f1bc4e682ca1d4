"""Remove word passages that repeat across or within documents.

A window is ``window`` consecutive words of one document.  A window whose words
also start earlier (in a smaller doc_id, or earlier in the same document) is a
repeat, and every word that a repeat covers is removed.

Equal windows must meet without comparing everything with everything.  Each
window is therefore anchored at its word group of smallest hash, and neighbouring windows with one
anchor form a segment of at most twice the window's words.  Segments meet by anchor:

* an anchor seen once has no repeats, which settles most of a corpus;
* of equal segments all but the first are repeats as a whole;
* first segments that differ but share an anchor may overlap in part.  They are dealt
  to shards by anchor, every shard builds an FM-index of its segments, and
  backward search finds the windows that also occur earlier in the shard;
* an anchor with too many segments for one task has its windows hashed and grouped instead.

Words are compared by 64-bit hash throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ratinglens.llm.fm_index import FMIndex
from ratinglens.llm.text import MAX_BROADCAST_IDS, broadcast_below, let, words
from ratinglens.session import materialize

WINDOW = 20
ANCHOR_WORDS = 8
WORDS_PER_STEP = 1 << 20
SEGMENTS_PER_SHARD = 20_000
MAX_PER_ANCHOR = 50_000
SEGMENT_SCHEMA = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()),
                            ("start", pa.int32()), ("n", pa.int32()), ("copy", pa.bool_())])
FACTORS = np.random.default_rng(20).integers(1, 1 << 63, ANCHOR_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _least_of_next(values: np.ndarray, n: int) -> np.ndarray:
    """For each position the smallest of ``n`` values from there on."""
    span = 1
    while 2 * span <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return values if span == n else np.minimum(values[:len(values) - (n - span)], values[n - span:])


def segments(hashes: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Segments of documents laid end to end: anchor, content hash, document row, start in it, number of words."""
    ends = sizes.cumsum()
    if len(hashes) < window:
        return (np.empty(0, np.int64),) * 5
    groups = sum(factor * hashes[k:len(hashes) - ANCHOR_WORDS + 1 + k] for k, factor in enumerate(FACTORS))
    groups = _mix(groups)
    place = np.uint64((1 << 24) - 1)
    ranked = groups & ~place | np.arange(len(groups), dtype=np.uint64) & place
    least = _least_of_next(ranked, window - ANCHOR_WORDS + 1)
    # The low bits hold a place's last 24 bits; it lies at most a window further on, which gives the others.
    anchor_at = np.arange(len(least)) + ((least - np.arange(len(least), dtype=np.uint64)) & place).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)[:len(anchor_at)]
    valid = np.arange(len(anchor_at)) + window <= ends[row]
    new = np.ones(len(anchor_at), bool)
    new[1:] = (anchor_at[1:] != anchor_at[:-1]) | (row[1:] != row[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new & valid)
    n_windows = np.diff(np.append(np.flatnonzero(new | ~valid), len(anchor_at)))[
        np.searchsorted(np.flatnonzero(new | ~valid), first)]
    n = n_windows + window - 1
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(hashes) - 1, BASE)))
    inverse = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(hashes) - 1, BASE_INVERSE)))
    total = np.append(np.uint64(0), np.add.accumulate(hashes * powers))
    content = _mix((total[first + n] - total[first]) * inverse[first] + n.astype(np.uint64))
    return (groups[anchor_at[first]].view(np.int64), content.view(np.int64), row[first],
            first - (ends - sizes)[row[first]], n)


def _segment_batches(window: int):
    """Arrow function from (doc_id, hashes) to segments; repeats within a step are marked as copies at once."""
    def steps(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        lists = batch["hashes"]
        sizes = np.diff(lists.offsets.to_numpy())
        flat = lists.flatten().to_numpy().view(np.uint64)
        ids, ends, at = batch["doc_id"].to_numpy(), sizes.cumsum(), 0
        while at < len(ids):
            base = ends[at] - sizes[at]
            to = max(at + 1, int(np.searchsorted(ends, base + WORDS_PER_STEP, "right")))
            yield ids[at:to], flat[base:ends[to - 1]], sizes[at:to]
            at = to

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, hashes, sizes in steps(batch):
                anchor, content, row, start, n = segments(hashes, sizes, window)
                doc_id = ids[row]
                order = np.lexsort((start, doc_id, content, anchor))
                anchor, content, doc_id, start, n = (x[order] for x in (anchor, content, doc_id, start, n))
                copy = np.zeros(len(anchor), bool)
                copy[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
                # Copies are settled; a key of their own keeps them from meeting in one task.
                own_key = _mix((doc_id * 0x10001 + start).astype(np.uint64)).view(np.int64)
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(
                    (np.where(copy, own_key, anchor), content, doc_id, start.astype(np.int32), n.astype(np.int32), copy),
                    SEGMENT_SCHEMA.types, strict=True)], schema=SEGMENT_SCHEMA)

    return cut


def _search_shard(window: int):
    """pandas function from one shard's segments to the stretches that its repeated windows cover."""
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "start"], ignore_index=True)
        sizes = shard["hashes"].map(len).to_numpy()
        known, codes = np.unique(np.concatenate(shard["hashes"].to_numpy()), return_inverse=True)
        begins = np.append(0, (sizes + 1).cumsum())[:-1]
        text = np.zeros(int((sizes + 1).sum()), np.int64)
        text[np.repeat(begins - (sizes.cumsum() - sizes), sizes) + np.arange(len(codes))] = codes + 1
        n_windows = sizes - window + 1
        segment = np.repeat(np.arange(len(shard)), n_windows)
        within = np.arange(len(segment)) - np.repeat(n_windows.cumsum() - n_windows, n_windows)
        repeated = FMIndex(text, window).repeated(text, begins[segment] + within, window)
        segment, within = segment[repeated], within[repeated]
        breaks = np.flatnonzero((np.diff(segment) != 0) | (np.diff(within) != 1)) + 1
        first, last = (np.append(0, breaks), np.append(breaks, len(segment)) - 1) if len(segment) else (breaks, breaks)
        start = shard["start"].to_numpy()[segment[first]]
        return pd.DataFrame({"doc_id": shard["doc_id"].to_numpy()[segment[first]], "start": start + within[first],
                             "end": start + within[last] + window})

    return search


def _repeats_of_crowded(pieces: DataFrame, window: int) -> DataFrame:
    """The same stretches for anchors with very many segments, by the first place of each window hash."""
    hashes = F.transform(F.sequence(F.lit(0), F.size("hashes") - window),
                         lambda k: F.xxhash64(F.slice("hashes", k + 1, window)))
    windows = materialize(pieces.select("doc_id", "start", F.posexplode(hashes).alias("k", "h"))
                          .select("h", "doc_id", (F.col("start") + F.col("k")).alias("start")), "crowded_windows")
    first = windows.groupBy("h").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    return (windows.join(first, "h").where(F.struct("doc_id", "start") > F.col("first"))
            .select("doc_id", "start", (F.col("start") + window).alias("end")))


def repeated_passages(docs: DataFrame, window: int = WINDOW, max_per_anchor: int = MAX_PER_ANCHOR) -> DataFrame:
    """(doc_id, start, end): stretches of words covered by windows that also start earlier; they may overlap.

    Documents without a doc_id have no place in the order and are left out.
    """
    hashed = docs.where("doc_id IS NOT NULL").select("doc_id", word_hashes(F.col("text")).alias("hashes"))
    cut = hashed.mapInArrow(_segment_batches(window), "anchor bigint, content bigint, doc_id bigint, start int, n int, "
                                                      "copy boolean")
    by_anchor, by_content = W.partitionBy("anchor"), W.partitionBy("anchor", "content").orderBy("doc_id", "start")
    met = materialize(
        cut.withColumn("nth", F.row_number().over(by_content))
        .withColumn("mixed", F.min("content").over(by_anchor) != F.max("content").over(by_anchor))
        .withColumn("crowded", F.count(F.lit(1)).over(by_anchor) > max_per_anchor)
        .withColumn("copy", F.col("copy") | (F.col("nth") > 1))
        .where("copy OR mixed").select("anchor", "doc_id", "start", "n", "copy", "crowded"), "segments")
    copies = met.where("copy").select("doc_id", "start", (F.col("start") + F.col("n")).alias("end"))

    mixed = met.where("NOT copy")
    shards = -(-mixed.count() // SEGMENTS_PER_SHARD) or 1
    wanted = materialize(mixed.groupBy(F.col("doc_id").alias("wanted_id")).agg(
        F.collect_list(F.struct("anchor", "start", "n", "crowded")).alias("wanted")), "wanted_segments")
    # Only documents with such segments are shuffled, as long as their ids can be broadcast.
    ids = broadcast_below(wanted.select("wanted_id"), wanted.count(), MAX_BROADCAST_IDS)
    joined = (docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("wanted_id"), "left_semi")
              .join(wanted.hint("merge"), F.col("doc_id") == F.col("wanted_id")))
    sliced = let(word_hashes(F.col("text")), lambda hashes: F.transform("wanted", lambda s: F.struct(
        F.pmod(s["anchor"], F.lit(shards)).alias("shard"), s["start"].alias("start"), s["crowded"].alias("crowded"),
        F.slice(hashes, s["start"] + 1, s["n"]).alias("hashes"))))
    pieces = joined.select("doc_id", F.explode(sliced).alias("segment")).select("doc_id", "segment.*")
    found = copies.unionByName(pieces.where("NOT crowded").groupBy("shard").applyInPandas(
        _search_shard(window), "doc_id bigint, start int, end int"))
    if mixed.where("crowded").isEmpty():
        return found
    return found.unionByName(_repeats_of_crowded(pieces.where("crowded"), window))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs``; ``text`` joins the kept words by one space.

    Null and blank texts have no words and give an empty text; texts shorter
    than a window keep all words.  Documents without a doc_id stay as they
    are.  ``docs`` should hold each doc_id once: rows that share one count as the same place,
    so neither is a repeat of the other by itself.  Other columns are ignored.
    """
    removed = materialize(
        repeated_passages(docs, window).groupBy(F.col("doc_id").alias("cut_id"))
        .agg(F.collect_set(F.struct("start", "end")).alias("cuts")), "removed_passages")

    @F.pandas_udf("n_words bigint, n_removed bigint, text string")
    def without(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, cuts, strict=True):
            ws = (text or "").encode().split()
            kept = ws
            if spans is not None and len(spans):
                keep = np.ones(len(ws), bool)
                for span in spans:
                    keep[span["start"]:span["end"]] = False
                kept = [w for w, k in zip(ws, keep.tolist(), strict=True) if k]
            rows.append((len(ws), len(ws) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    return (docs.select("doc_id", "text")
            .join(removed, F.col("doc_id") == F.col("cut_id"), "left")
            .select("doc_id", without("text", "cuts").alias("left")).select("doc_id", "left.*"))
