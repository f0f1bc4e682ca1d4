"""Rule-based text quality with a hashed n-gram log-likelihood ratio.

Every document gets five plain text statistics and a score: the mean, over
its words and word pairs, of ``log p(gram | trusted) - log p(gram | corpus)``.
Both distributions are multinomials over hashed grams; the corpus one counts
every document, the trusted one counts documents named as good examples.  One
trusted document in five is held out of the fit, and the lowest share
``reject_share`` of the held-out scores sets the threshold, so the same input
always gives the same verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.text import MAX_BROADCAST_IDS, broadcast_below, drop_documents, let, words
from ratinglens.session import materialize

N_BUCKETS = 1 << 16
REJECT_SHARE = 0.005
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"


def _rest(values: Column, skip: int) -> Column:
    return F.slice(values, skip + 1, F.greatest(F.size(values) - skip, F.lit(0)))


def _paired(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))


def with_window_hashes(df: DataFrame) -> DataFrame:
    """Add ``windows``: a 64-bit hash of each run of five words in the array ``ws``.

    Hashes of one, two and four words are combined step by step, which costs
    less than hashing five words at every position.
    """
    return (
        df.withColumn("h1", F.transform("ws", lambda w: F.xxhash64(w)))
        .withColumn("h2", _paired(F.col("h1"), _rest(F.col("h1"), 1)))
        .withColumn("h4", _paired(F.col("h2"), _rest(F.col("h2"), 2)))
        .withColumn("h5", _paired(F.col("h4"), _rest(F.col("h1"), 4)))
        .withColumn("windows", F.slice("h5", 1, F.greatest(F.size("h5") - (WINDOW - 1), F.lit(0))))
        .drop("h1", "h2", "h4", "h5"))


def repeated_window_words(windows: Column) -> Column:
    """How many words lie in a window that the same text holds twice or more.

    Only texts with a repeated window pay for sorting their windows.
    """
    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ranked, lambda r: F.sort_array(F.filter(F.transform(r, lambda x, k: F.when(
            (x["h"] == F.get(r, k - 1)["h"]) | (x["h"] == F.get(r, k + 1)["h"]), x["i"])),
            lambda i: i.isNotNull())))
        gaps = let(starts, lambda s: F.transform(
            s, lambda i, k: F.least(F.lit(WINDOW), i - F.coalesce(F.get(s, k - 1), F.lit(-WINDOW)))))
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint")).otherwise(
        covered(windows))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics the base rules use."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    counted = docs.select("doc_id", words(F.col("text")).alias("ws"),
                          F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"), lines.alias("lines"))
    return (
        with_window_hashes(counted)
        .select(
            "doc_id",
            F.size("ws").cast("bigint").alias("n_words"),
            F.length(F.array_join("ws", "")).cast("bigint").alias("word_chars"),
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            repeated_window_words(F.col("windows")).alias("n_repeat_words"))
        .withColumn("base_failed", (F.col("n_words") < 10)
                    | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)))


def hashed_grams(docs: DataFrame) -> DataFrame:
    """One row per word: the columns beside ``text``, and the buckets of the word and of the pair it starts."""
    kept = [c for c in docs.columns if c != "text"]
    following = F.get("ws", F.col("i") + 1)

    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(N_BUCKETS)).cast("int")

    # The outer form keeps Catalyst from adding a filter that splits each text once more.
    return (
        docs.select(*kept, words(F.col("text")).alias("ws"))
        .select(*kept, "ws", F.posexplode_outer("ws").alias("i", "w"))
        .select(*kept, F.when(F.col("w").isNotNull(), bucket(F.col("w"))).alias("one"),
                F.when(following.isNotNull(), bucket(F.col("w"), following)).alias("two")))


def log_ratios(docs: DataFrame, fit_ids: DataFrame) -> DataFrame:
    """Per bucket, the smoothed log ratio of its share in the fit documents to its share in all."""
    counts = materialize(
        hashed_grams(docs.select("doc_id", "text").join(
            fit_ids.withColumn("fit", F.lit(1)), "doc_id", "left"))
        .select("fit", F.explode(F.array("one", "two")).alias("bucket")).where("bucket IS NOT NULL")
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("n_all"), F.count("fit").alias("n_fit")), "gram_counts")
    total = counts.agg(F.sum("n_all"), F.sum("n_fit")).first()
    n_all, n_fit = (total[0] or 0) + N_BUCKETS, (total[1] or 0) + N_BUCKETS
    return counts.select("bucket", (F.log((F.col("n_fit") + 1) / n_fit)
                                    - F.log((F.col("n_all") + 1) / n_all)).alias("ratio"))


def quality_rules(docs: DataFrame, trusted: DataFrame, reject_share: float = REJECT_SHARE) -> DataFrame:
    """Statistics, score and verdict of every document.

    ``docs`` has doc_id and text, ``trusted`` the doc_id of good examples, all
    of which are used.  Returns one row per input row:
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score, kept.

    A null text counts as empty.  A text without words has a null score and
    fails the base rules.  Rows that share a doc_id share one score.  With no
    trusted document to hold out, only the base rules reject.  Other columns
    of either table are ignored.
    """
    ids = materialize(trusted.select("doc_id").where("doc_id IS NOT NULL").distinct(), "trusted_ids")
    n_ids = ids.count()
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(5)) == 0
    ratios = log_ratios(docs, broadcast_below(ids.where(~held_out), n_ids, MAX_BROADCAST_IDS))
    # The ratio table has at most N_BUCKETS rows at any input size.
    scores = hashed_grams(docs.select("doc_id", "text"))
    for gram in ("one", "two"):
        scores = scores.join(F.broadcast(ratios.select(F.col("bucket").alias(gram), F.col("ratio").alias(f"{gram}_ratio"))),
                             gram, "left")
    total = F.sum(F.coalesce("one_ratio", F.lit(0.0)) + F.coalesce("two_ratio", F.lit(0.0)))
    scores = (scores.groupBy(F.col("doc_id").alias("scored_id"))
              .agg(F.round(F.try_divide(total, F.count("one") + F.count("two")), 9).alias("score")))
    scored = materialize(
        text_statistics(docs).join(scores, F.col("doc_id").eqNullSafe(F.col("scored_id")), "left")
        .drop("scored_id"), "quality_scores")
    judged = broadcast_below(ids.where(held_out), n_ids, MAX_BROADCAST_IDS)
    threshold = (scored.join(judged, "doc_id", "left_semi").where(~F.col("base_failed"))
                 .agg(F.percentile("score", F.lit(reject_share))).first()[0])
    passes = F.lit(True) if threshold is None else F.coalesce(F.col("score") >= threshold, F.lit(False))
    return scored.withColumn("kept", ~F.col("base_failed") & passes)


def keep_good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with all their columns.

    Rows that share a doc_id stay together if any of them passes.
    """
    verdicts = quality_rules(docs, trusted).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    return drop_documents(docs, verdicts.where("NOT kept").select("doc_id"))
