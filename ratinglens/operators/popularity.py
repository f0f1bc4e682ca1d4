"""Popularity statistics and charts.

A title's score is its mean rating times its views relative to the most
viewed title of the same scope: ``avg_rating * views / M``.  For whole-star
or half-star ratings that equals ``sum(rating) / M``, and the sum is exact
in floating point, so charts rank by the sum (then title ascending) and
report the score.  The scope maximum is a one-row (or one-row-per-month)
aggregate joined back, never a window over a whole table, and per-group
top-n uses ``row_number`` windows that Spark limits before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def title_stats(fact: DataFrame, keys: tuple[str, ...] = ("title",)) -> DataFrame:
    """Mean rating and views (fact rows) per title; remakes merge by title."""
    return fact.groupBy(*keys).agg(F.avg("rating").alias("avg_rating"),
                                   F.count(F.lit(1)).alias("views"))


def month_title_stats(fact: DataFrame) -> DataFrame:
    """Mean rating and views per calendar month and title, years pooled."""
    return title_stats(fact, ("rating_month", "title"))


def year_title_stats(fact: DataFrame) -> DataFrame:
    """Mean rating, non-null rating count and row count per release year and title."""
    return (fact.where(F.col("release_year").isNotNull())
            .groupBy("release_year", "title")
            .agg(F.avg("rating").alias("avg_rating"),
                 F.count("rating").alias("n_rated"),
                 F.count(F.lit(1)).alias("views")))


def _scored(fact: DataFrame, keys: tuple[str, ...], scope: tuple[str, ...]) -> DataFrame:
    """Per-group sums and counts with the scope's largest view count joined in."""
    stats = (fact.groupBy(*keys)
             .agg(F.avg("rating").alias("avg_rating"),
                  F.count(F.lit(1)).alias("views"),
                  F.sum("rating").alias("rating_sum")))
    if scope:
        top = stats.groupBy(*scope).agg(F.max("views").alias("max_views"))
        joined = stats.join(F.broadcast(top), list(scope))
    else:
        top = stats.agg(F.max("views").alias("max_views")).withColumn("_scope", F.lit(0))
        joined = (stats.withColumn("_scope", F.lit(0))
                  .join(F.broadcast(top), "_scope").drop("_scope"))
    return joined.withColumn(
        "score", F.col("avg_rating") * F.col("views") / F.col("max_views"))


def popularity_chart(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n most popular titles overall, rank 1..n."""
    scored = _scored(fact, ("title",), ())
    top = scored.orderBy(F.col("rating_sum").desc(), F.col("title").asc()).limit(n)
    w = Window.orderBy(F.col("rating_sum").desc(), F.col("title").asc())
    return top.select(F.row_number().over(w).alias("rank"), "title", "avg_rating",
                      "views", "score")


def chart_history(fact: DataFrame, n: int = 10) -> DataFrame:
    """The chart as published at the end of every month, with each title's rank one month before.

    A title's running totals change only in months in which it was rated, so
    they are summed per month first and then carried forward to the month of its next rating.
    """
    monthly = (fact.groupBy("title", (F.col("rating_year") * 12 + F.col("rating_month") - 1).alias("month"))
               .agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("views")))
    last = monthly.agg(F.max("month")).first()[0] or 0
    by_title = Window.partitionBy("title").orderBy("month")
    so_far = by_title.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("month").over(by_title) - 1, F.lit(last))
    standing = (monthly.select("title", "month", until.alias("until"), F.sum("total").over(so_far).alias("total"),
                               F.sum("views").over(so_far).alias("views"))
                .select("title", "total", "views", F.explode(F.sequence("month", "until")).alias("month")))
    most = standing.groupBy("month").agg(F.max("views").alias("most"))
    place = Window.partitionBy("month").orderBy(F.desc("total"), "title")
    charts = standing.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= n)
    before = charts.select("title", (F.col("month") + 1).alias("month"), F.col("rank").alias("previous_rank"))
    return (charts.join(most, "month").join(before, ["title", "month"], "left")
            .select(F.floor(F.col("month") / 12).cast("int").alias("chart_year"),
                    (F.col("month") % 12 + 1).cast("int").alias("chart_month"), "rank", "title", "views",
                    (F.col("total") / F.col("most")).alias("score"), "previous_rank"))


def monthly_charts(fact: DataFrame, n: int = 5) -> DataFrame:
    """For each calendar month, its n most popular titles by in-month views."""
    scored = _scored(fact, ("rating_month", "title"), ("rating_month",))
    w = Window.partitionBy("rating_month").orderBy(F.col("rating_sum").desc(),
                                                   F.col("title").asc())
    return (scored.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("rating_month", "rank", "title", "avg_rating", "views", "score"))


def best_title_per_year(fact: DataFrame) -> DataFrame:
    """The best title of each release year, scored against the largest group of all years.

    The winner is a ``min`` over a struct (negated sum, title), a plain
    aggregate with map-side combining rather than a window.
    """
    scored = _scored(fact.where(F.col("release_year").isNotNull()),
                     ("release_year", "title"), ())
    best = (scored.groupBy("release_year")
            .agg(F.min(F.struct((-F.col("rating_sum")).alias("neg_sum"), "title",
                                "avg_rating", "views", "score")).alias("best")))
    return best.select("release_year", "best.title", "best.avg_rating",
                       "best.views", "best.score")


CHART_HISTORY_SQL = """
, m AS (SELECT title, rating, rating_year * 12 + rating_month - 1 AS month FROM fact),
editions AS (SELECT unnest(range(min(month), max(month) + 1)) AS edition FROM m),
standing AS (SELECT edition, title, count(*) AS views, sum(rating) AS total
             FROM editions JOIN m ON month <= edition GROUP BY edition, title),
placed AS (SELECT *, row_number() OVER (PARTITION BY edition ORDER BY total DESC, title) AS rank,
                  max(views) OVER (PARTITION BY edition) AS most FROM standing)
SELECT CAST(p.edition // 12 AS INTEGER) AS chart_year, CAST(p.edition % 12 + 1 AS INTEGER) AS chart_month,
       p.rank, p.title, p.views, p.total / p.most AS score, b.rank AS previous_rank
FROM placed p LEFT JOIN placed b ON b.title = p.title AND b.edition = p.edition - 1 AND b.rank <= 10
WHERE p.rank <= 10
"""
TITLE_STATS_SQL = """
SELECT title, avg(rating) AS avg_rating, count(*) AS views FROM fact GROUP BY title
"""
MONTH_TITLE_STATS_SQL = """
SELECT rating_month, title, avg(rating) AS avg_rating, count(*) AS views
FROM fact GROUP BY rating_month, title
"""
YEAR_TITLE_STATS_SQL = """
SELECT release_year, title, avg(rating) AS avg_rating, count(rating) AS n_rated,
       count(*) AS views
FROM fact WHERE release_year IS NOT NULL GROUP BY release_year, title
"""
POPULARITY_CHART_SQL = """
, s AS (SELECT title, avg(rating) AS avg_rating, count(*) AS views, sum(rating) AS sm
        FROM fact GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY sm DESC, title) AS INTEGER) AS rank, title,
       avg_rating, views, avg_rating * views / (SELECT max(views) FROM s) AS score
FROM s ORDER BY sm DESC, title LIMIT 10
"""
MONTHLY_CHARTS_SQL = """
, s AS (SELECT rating_month, title, avg(rating) AS avg_rating, count(*) AS views,
               sum(rating) AS sm FROM fact GROUP BY rating_month, title),
r AS (SELECT *, max(views) OVER (PARTITION BY rating_month) AS mv,
             row_number() OVER (PARTITION BY rating_month ORDER BY sm DESC, title) AS rn
      FROM s)
SELECT rating_month, CAST(rn AS INTEGER) AS rank, title, avg_rating, views,
       avg_rating * views / mv AS score
FROM r WHERE rn <= 5
"""
BEST_TITLE_PER_YEAR_SQL = """
, s AS (SELECT release_year, title, avg(rating) AS avg_rating, count(*) AS views,
               sum(rating) AS sm FROM fact WHERE release_year IS NOT NULL
        GROUP BY release_year, title),
r AS (SELECT *, row_number() OVER (PARTITION BY release_year ORDER BY sm DESC, title) AS rn
      FROM s)
SELECT release_year, title, avg_rating, views,
       avg_rating * views / (SELECT max(views) FROM s) AS score
FROM r WHERE rn = 1
"""
