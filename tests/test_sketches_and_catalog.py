"""Approximate statistics stay within their bounds; catalog edits merge idempotently."""

from pyspark.sql import functions as F
from ratinglens import jobs
from ratinglens.operators import sketches
from ratinglens.sources import tables


def test_distinct_raters_within_bounds(spark, medium):
    ratings = tables.read_ratings(spark, medium)
    exact = (ratings.where("movie_id IS NOT NULL").groupBy("movie_id")
             .agg(F.countDistinct("user_id").alias("exact")))
    j = exact.join(sketches.approx_distinct_raters(ratings), "movie_id")
    err = F.abs(F.col("est_raters") - F.col("exact"))
    tight = j.where(err <= F.greatest(F.lit(2.0), 0.05 * F.col("exact"))).count()
    assert tight >= 0.99 * j.count()
    assert j.where(err > 0.1 * F.col("exact") + 2).count() == 0


def test_quantiles_within_bounds(spark, medium):
    current = jobs.prepared(spark, medium).current
    q = sketches.approx_rating_quantiles(current)
    j = current.join(q, "movie_id")
    shares = j.groupBy("movie_id").agg(
        F.avg((F.col("rating") <= F.col("p50")).cast("double")).alias("le50"),
        F.avg((F.col("rating") < F.col("p50")).cast("double")).alias("lt50"),
        F.avg((F.col("rating") <= F.col("p90")).cast("double")).alias("le90"),
        F.avg((F.col("rating") < F.col("p90")).cast("double")).alias("lt90"))
    bad = shares.where((F.col("le50") < 0.49) | (F.col("lt50") > 0.51)
                       | (F.col("le90") < 0.89) | (F.col("lt90") > 0.91))
    assert bad.count() == 0
