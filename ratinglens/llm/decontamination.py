"""Benchmark decontamination: short test items found inside long documents.

Similarity of whole texts cannot see a short item in a long document, so the
search asks for containment: the share of an item's word shingles that a
document holds.  Items are partitioned by size, and each partition has its own
MinHash signature length: one shingle more than an item of that size may miss
at the wanted containment.  A document that contains an item therefore holds at
least one shingle of its signature, and the search loses nothing.  Every
candidate is then verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ratinglens.llm.text import MAX_BROADCAST_IDS, broadcast_below, drop_documents, let, shingle, words
from ratinglens.session import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 50_000_000


def text_shingles(text: Column, size: int) -> Column:
    """The distinct word shingles of a text in lower case; none if it is shorter than one."""
    return let(words(F.lower(text)), lambda ws: F.array_distinct(F.slice(
        F.transform(ws, lambda w, i: shingle(ws, w, i, size)), F.lit(1),
        F.greatest(F.size(ws) - (size - 1), F.lit(0)))))


def item_signatures(items: DataFrame, min_containment: float) -> DataFrame:
    """(signed_item, h): hashes of each item's signature shingles.

    ``items`` has item_key, one for each text, and its distinct ``shingles``.  The signature is a
    weighted MinHash: hashes become exponential draws whose rate is the shingle's weight, one over the number of
    items that hold it, and the smallest draws sign.  A phrase common to many items so rarely signs any.
    """
    hashed = items.select("item_key", F.size("shingles").alias("n"), F.explode("shingles").alias("s")).select(
        "item_key", "n", F.xxhash64("s").alias("h"))
    shared = hashed.groupBy("h").agg(F.count(F.lit(1)).alias("n_items"))
    largest = F.pow(F.lit(2.0), F.floor(F.log2("n")) + 1) - 1
    uniform = (F.pmod("h", F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    order = W.partitionBy("item_key").orderBy(-F.log(uniform) * F.col("n_items"), "h")
    return (hashed.join(shared, "h").withColumn("k", F.row_number().over(order))
            .where(F.col("k") <= F.floor(largest * F.lit(1 - min_containment) + 1e-9) + 1)
            .select(F.col("item_key").alias("signed_item"), "h").distinct())


def contained_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, n_shingles, containment) for every item that a document contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Words are
    compared in lower case.  Null texts and texts shorter than one shingle
    contain nothing and are contained nowhere; items without an item_id are left out.  Rows
    of one item_id or doc_id with different texts are compared each by itself, and
    the largest containment counts.  Other columns are ignored.
    """
    items = materialize(
        benchmark.where("item_id IS NOT NULL").select("item_id", text_shingles(F.col("text"), shingle_words).alias("shingles"))
        .where(F.size("shingles") > 0).distinct().withColumn("item_key", F.monotonically_increasing_id()), "benchmark_items")
    signatures = materialize(item_signatures(items, min_containment), "item_signatures")
    windows = (
        docs.select("doc_id", words(F.lower("text")).alias("ws"))
        .select("doc_id", "ws", F.posexplode_outer("ws").alias("i", "w"))
        .where(F.col("i") <= F.size("ws") - shingle_words)
        .select("doc_id", F.xxhash64(shingle(F.col("ws"), F.col("w"), F.col("i"), shingle_words)).alias("h")))
    candidates = materialize(
        windows.join(broadcast_below(signatures, signatures.count(), BROADCAST_ROWS), "h")
        .select(F.col("doc_id").alias("found_doc"), F.col("signed_item").alias("item_key")).distinct(), "candidates")
    pairs = candidates.join(items, "item_key")
    n_bytes = pairs.agg(F.sum(F.octet_length(F.concat_ws(" ", "shingles")))).first()[0] or 0
    # Only texts with a candidate go on, so few are shuffled where the pairs are too large to broadcast.
    ids = broadcast_below(candidates.select(F.col("found_doc").alias("id_")).distinct(), candidates.count(), MAX_BROADCAST_IDS)
    shared = F.array_intersect("shingles", text_shingles(F.col("text"), shingle_words))
    return (
        docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("id_")), "left_semi")
        .join(broadcast_below(pairs, n_bytes, BROADCAST_BYTES), F.col("doc_id").eqNullSafe(F.col("found_doc")))
        .select("doc_id", "item_id", F.size("shingles").alias("n"), F.size(shared).alias("n_shared"))
        .groupBy("doc_id", "item_id")
        .agg(F.max_by("n", F.col("n_shared") / F.col("n")).alias("n_shingles"),
             F.max(F.col("n_shared") / F.col("n")).alias("containment"))
        .where(F.col("containment") >= min_containment))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return drop_documents(docs, contained_items(docs, benchmark).select("doc_id"))
