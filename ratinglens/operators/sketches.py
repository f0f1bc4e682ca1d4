"""Approximate per-movie statistics with bounded error.

Both are ordinary Spark aggregates with map-side combining: HyperLogLog
sketches, which stay small for movies with few raters, for distinct counts and the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles, so a hot movie holding a large share
of the log is summarised partially in every task, never gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch keeps 2^12 registers: a relative standard deviation of about 1.6%.
DISTINCT_LG_REGISTERS = 12
# percentile_approx accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10000


def approx_distinct_raters(ratings: DataFrame, lg_registers: int = DISTINCT_LG_REGISTERS) -> DataFrame:
    """Approximate distinct users per movie over every raw row with a movie id."""
    return (ratings.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_registers))).alias("est_raters")))


def approx_rating_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of each movie's ratings."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (current.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q"))
            .select("movie_id", "n_ratings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


DISTINCT_RATERS_SQL = """
SELECT movie_id, count(DISTINCT user_id) AS est_raters FROM ratings
WHERE movie_id IS NOT NULL GROUP BY movie_id
"""
