"""Document quality from a text classifier and the record of the site a document comes from.

A logistic regression over hashed words and word beginnings gives each document its
own evidence; the beginnings carry what is known of a stem over to forms of it not
seen before.
Sites, and sections within them, are then rated by the documents they hold: a
site's share of good documents is drawn towards the share of the whole corpus,
and a section's share towards that of its site.  How strongly is estimated from
the spread of the shares (empirical Bayes), so a site with few documents hardly
moves a verdict.

Labels may mark documents that must not pass.  Each section's threshold is then set
on labelled documents that the model was not fitted to, so that it stops nearly all of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.text import bounded_sample
from ratinglens.session import materialize

MAX_LABELLED = 20_000
FEATURE_BITS = 18
BEGINNINGS = 6
PENALTY = 0.001
THRESHOLD = 0.5
MIN_STOPPED = 0.95
MIN_HELD_OUT = 20
HELD_OUT = "pmod(xxhash64('held out', doc_id), 5) = 0"
STRENGTHS = (1.0, 1e4)
PRIME, MIX = np.uint64(1_099_511_628_211), np.uint64(0x9E3779B97F4A7C15)


def term_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of a text and log(1 + count) of each: lower-case words, and their first 2 to BEGINNINGS letters."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0)
    lengths = ends - starts
    powers = np.cumprod(np.full(lengths.max(), PRIME))
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = [np.add.reduceat(codes[~space] * powers[at], np.cumsum(lengths) - lengths)]
    beginning = codes[starts] * powers[0]
    for k in range(2, BEGINNINGS + 1):
        long = lengths >= k
        starts, lengths, beginning = starts[long], lengths[long], beginning[long]
        if not len(starts):
            break
        beginning = beginning + codes[starts + k - 1] * powers[k - 1]
        hashes.append(beginning + np.uint64(k))
    mixed = np.concatenate(hashes) * MIX
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
    terms, counts = np.unique((mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), return_counts=True)
    return terms, np.log1p(counts)


def fit_classifier(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[np.ndarray, float]:
    """Weights by hashed term, and the intercept, for the log-odds that a text is good.

    Fitted to about ``max_labelled`` labelled documents.  The L1 penalty leaves weight only on terms that
    tell the classes apart.  A term whose mean count is below the penalty has weight 0
    at the optimum, as its gradient never exceeds that mean, so the fit leaves it out.
    """
    @F.pandas_udf("struct<terms: array<int>, counts: array<double>>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([term_counts(text) for text in texts], columns=["terms", "counts"])

    sample = materialize(bounded_sample(labels, "doc_id", max_labelled), "labelled")
    # The sample is bounded, so the texts of the corpus need no shuffle to meet it.
    rows = materialize(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                       .join(F.broadcast(sample), "doc_id").select("good", counted("text").alias("x")), "labelled_terms")
    means = (rows.select(F.explode(F.arrays_zip("x.terms", "x.counts")).alias("t")).groupBy("t.terms")
             .agg(F.sum("t.counts").alias("total")).where(F.col("total") > PENALTY * rows.count()))
    used = np.array(sorted(r["terms"] for r in means.select("terms").collect()), np.int64)
    weights = np.zeros(1 << FEATURE_BITS)

    @F.udf(VectorUDT())
    def features(terms: list[int], counts: list[float]) -> SparseVector:
        held = np.isin(terms, used)
        return SparseVector(max(1, len(used)), np.searchsorted(used, np.array(terms, np.int64)[held]), np.array(counts)[held])

    model = LogisticRegression(
        featuresCol="features", labelCol="good", regParam=PENALTY, elasticNetParam=1.0, maxIter=60,
        standardization=False).fit(rows.select("good", features("x.terms", "x.counts").alias("features")))
    weights[used] = model.coefficients.toArray()[:len(used)]
    return weights, model.intercept


def text_probability(text: Column, weights: np.ndarray, intercept: float) -> Column:
    @F.pandas_udf("double")
    def rated(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            odds = [intercept + weights[terms] @ counts for terms, counts in map(term_counts, texts)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, float), -13.8, 13.8))))

    return rated(text)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrink(groups: DataFrame, prior: Column) -> DataFrame:
    """Add ``strength``: how many documents the ``prior`` of a group's share of good ones counts for.

    ``groups`` has n and good (a sum of probabilities).  The strength is what
    the spread of the shares beyond chance supports: method of moments for a beta-binomial.
    """
    share = F.col("good") / F.col("n")
    chance = F.sum(prior * (1 - prior))
    spread = F.sum(F.col("n") * F.pow(share - prior, 2))
    found = groups.agg(chance.alias("chance"), spread.alias("spread"),
                       F.sum(F.col("n") * prior * (1 - prior)).alias("most")).first()
    low, high = STRENGTHS
    between = ((found["spread"] or 0) - (found["chance"] or 0)) / ((found["most"] or 0) - (found["chance"] or 0) or 1)
    strength = min(high, max(low, 1 / between - 1)) if between > 0 else high
    return groups.withColumn("strength", F.lit(float(strength)))


def _rate(group: str, prior: Column, without: Column | None = None) -> Column:
    """The share of good documents in ``group``, drawn towards ``prior``; ``without`` leaves one document out."""
    n, good, strength = (F.col(f"{group}.{name}") for name in ("n", "good", "strength"))
    if without is not None:
        n, good = n - 1, F.greatest(good - without, F.lit(0.0))
    return (good + prior * strength) / (n + strength)


def classify_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                     max_labelled: int = MAX_LABELLED, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, p_text, p_site, p_section, p_good, kept) for every row of ``docs``.

    ``docs`` has doc_id, text and the columns named by ``site`` and ``section``;
    ``labels`` has doc_id and good (0 or 1), of which null values are ignored.  Null
    sites and sections form groups of their own; a null or blank text is judged by the
    model's base rate and its site.  Documents with a site but too few neighbours fall
    back on the corpus.  Without labels of both kinds every document has p_text 0.5.

    Where ``labels`` also has a column toxic, a fifth of them is held out of the fit, and
    documents are kept only above the p_good that stops MIN_STOPPED of the held-out toxic
    ones of their section (of the corpus, for sections with fewer than MIN_HELD_OUT), and
    never below ``threshold``.
    """
    toxic = "toxic" if "toxic" in labels.columns else F.lit(0)
    labels = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id").agg(
        F.min("good").alias("good"), F.max(toxic).alias("toxic"))
    held_out = labels.where(HELD_OUT).where("toxic = 1").select(F.col("doc_id").alias("held_id"))
    if isinstance(toxic, str):
        labels = labels.where(f"NOT {HELD_OUT}")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col(site).alias("site"),
                       F.col(section).alias("section"))
    if labels.select("good").distinct().count() < 2:
        scored = rows.withColumn("p_text", F.lit(0.5)).drop("text")
    else:
        scored = rows.withColumn("p_text", text_probability(F.col("text"), *fit_classifier(
            docs, labels.select("doc_id", "good"), max_labelled))).drop("text")
    scored = materialize(scored, "text_quality")
    overall = min(1 - 1e-6, max(1e-6, scored.agg(F.avg("p_text")).first()[0] or 0.5))

    totals = materialize(scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("p_text").alias("good")),
                         "sections")
    sites = _shrink(totals.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), F.lit(overall))
    sites = sites.select(F.col("site").alias("site_"), F.struct("n", "good", "strength").alias("of_site"))
    sections = _shrink(totals.join(sites, F.col("site").eqNullSafe(F.col("site_"))), _rate("of_site", F.lit(overall))).select(
        "site_", F.col("section").alias("section_"), "of_site", F.struct("n", "good", "strength").alias("of_part"))
    # The text's evidence and the section's record are independent views on top of the corpus rate.
    odds = _logit(F.col("p_text")) + _logit(F.col("p_section")) - _logit(F.lit(overall))
    # A document does not count towards the record that judges it.
    rated = (scored.join(sections, F.col("site").eqNullSafe(F.col("site_")) & F.col("section").eqNullSafe(F.col("section_")))
             .withColumn("p_site", _rate("of_site", F.lit(overall), F.col("p_text")))
             .withColumn("p_section", _rate("of_part", F.col("p_site"), F.col("p_text")))
             .withColumn("p_good", 1 / (1 + F.exp(-odds))))
    stops = (rated.join(held_out, F.col("doc_id") == F.col("held_id")).groupBy(F.col("section").alias("of_section"))
             .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("p_good", MIN_STOPPED).alias("stop")))
    overall_stop = rated.join(held_out, F.col("doc_id") == F.col("held_id")).agg(
        F.percentile_approx("p_good", MIN_STOPPED).alias("stop")).first()["stop"] or 0.0
    rated = rated.join(stops.where(F.col("n") >= MIN_HELD_OUT), F.col("section").eqNullSafe(F.col("of_section")), "left")
    kept = (F.col("p_good") >= threshold) & (F.col("p_good") > F.coalesce("stop", F.lit(overall_stop)))
    return rated.select("doc_id", "p_text", "p_site", "p_section", "p_good", kept.alias("kept"))
