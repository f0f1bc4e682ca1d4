"""Profiling of the rating log and catalog: counts, distributions, summaries.

Summaries that need order statistics (quartiles, histograms) work on a
frequency table of distinct values rather than on sorted raw values, so a
series of any length is reduced by map-side aggregation before anything is
ranked, and no task ever holds a whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.functions.columns import split_pipes


def monthly_activity(dated: DataFrame) -> DataFrame:
    """Ratings per calendar month, all years pooled."""
    return dated.groupBy("rating_month").agg(F.count(F.lit(1)).alias("n_ratings"))


def rating_distribution(current: DataFrame, kept: DataFrame) -> DataFrame:
    """Frequency of each rating value for all current ratings and for kept ratings."""
    def dist(df: DataFrame, stage: str) -> DataFrame:
        return (df.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(stage).alias("stage"), "rating", "n"))
    return dist(current, "all").unionByName(dist(kept, "kept"))


def genre_item_counts(movies: DataFrame) -> DataFrame:
    """Movies per whole genre string, every catalog row included."""
    return movies.groupBy("genres").agg(F.count(F.lit(1)).alias("n_movies"))


def genre_view_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per whole genre string."""
    return fact.groupBy("genres").agg(F.count(F.lit(1)).alias("n_ratings"))


def title_frequencies(catalog: DataFrame) -> DataFrame:
    """Catalog movies per exact parsed title."""
    return catalog.groupBy("title").agg(F.count(F.lit(1)).alias("n_movies"))


def distinct_tokens(genres: str = "genres") -> F.Column:
    """Distinct pieces of a genre string split at '|', untrimmed, in first-seen order."""
    return F.array_distinct(split_pipes(genres))


def genre_vocabulary(catalog: DataFrame) -> DataFrame:
    """Distinct genre tokens and the number of catalog movies carrying each."""
    return (catalog.select(F.explode(distinct_tokens()).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n_movies")))


def genre_views_by_month(fact: DataFrame) -> DataFrame:
    """Fact rows per calendar month and distinct genre token of the movie."""
    return (fact.select("rating_month", F.explode(distinct_tokens()).alias("token"))
            .groupBy("rating_month", "token")
            .agg(F.count(F.lit(1)).alias("n_ratings")))


def activity_series(user_counts: DataFrame, users: DataFrame,
                    item_counts: DataFrame, items: DataFrame) -> DataFrame:
    """The four activity series as (series, value) rows."""
    def s(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("series"),
                         F.col("n_ratings").cast("double").alias("value"))
    return (s(user_counts, "users_all").unionByName(s(users, "users_active"))
            .unionByName(s(item_counts, "movies_all")).unionByName(s(items, "movies_eligible")))


def describe_series(values: DataFrame, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quantiles and max per series.

    Quantile q is the value at position (n-1)q of the sorted series, linearly
    interpolated.  Positions are located on the cumulative frequency table of
    distinct values, so the sort runs over distinct values only.
    """
    moments = values.groupBy("series").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    freq = values.groupBy("series", "value").agg(F.count(F.lit(1)).alias("c"))
    w = (Window.partitionBy("series").orderBy("value")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (freq.withColumn("end", F.sum("c").over(w))
           .withColumn("start", F.col("end") - F.col("c"))
           .join(moments.select("series", "n"), "series"))
    aggs = []
    for q in quantiles:
        pos = (F.col("n") - 1) * F.lit(q)
        lo, hi = F.floor(pos), F.ceil(pos)
        tag = f"{int(round(q * 100)):02d}"
        aggs += [
            F.max(F.when((F.col("start") <= lo) & (lo < F.col("end")), F.col("value"))).alias(f"vlo{tag}"),
            F.max(F.when((F.col("start") <= hi) & (hi < F.col("end")), F.col("value"))).alias(f"vhi{tag}"),
            F.max(pos - lo).alias(f"frac{tag}"),
        ]
    picked = cum.groupBy("series").agg(*aggs)
    out = moments.join(picked, "series")
    cols = ["series", "n", "mean", "stddev", "min"]
    for q in quantiles:
        tag = f"{int(round(q * 100)):02d}"
        out = out.withColumn(f"p{int(round(q * 100))}", F.col(f"vlo{tag}") + F.col(f"frac{tag}")
                             * (F.col(f"vhi{tag}") - F.col(f"vlo{tag}")))
        cols.append(f"p{int(round(q * 100))}")
    return out.select(*cols, "max")


def histogram(values: DataFrame, bins: int = 70) -> DataFrame:
    """Equal-width bins per series, all bins present, the last one closed.

    For integer-valued series the bin number is computed in exact integer
    arithmetic, so a value on a boundary always lands in the upper bin.
    """
    bounds = values.groupBy("series").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    span = F.col("b") - F.col("a")
    exact = (values.join(F.broadcast(bounds), "series")
             .withColumn("bin", F.when(span == 0, F.lit(1)).otherwise(
                 F.least(F.floor((F.col("value") - F.col("a")) * F.lit(bins) / span) + 1,
                         F.lit(bins))).cast("int")))
    counts = exact.groupBy("series", "bin").agg(F.count(F.lit(1)).alias("n"))
    width = span / F.lit(float(bins))
    grid = (bounds.select("series", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .select("series", "bin",
                    (F.col("a") + (F.col("bin") - 1) * width).alias("lo"),
                    (F.col("a") + F.col("bin") * width).alias("hi")))
    return (grid.join(counts, ["series", "bin"], "left")
            .select("series", F.col("bin").cast("int").alias("bin"), "lo", "hi",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, type name and non-null count of every column of every table.

    Each table is scanned once, with one aggregate computing all its counts.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("_n_rows"),
                        *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
        stack = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"c{i}").alias("n_non_null"))
            for i, f in enumerate(fields)])).alias("c")
        parts.append(counts.select(F.lit(name).alias("table_name"), "_n_rows", stack)
                     .select("table_name", "c.column_name", "c.data_type",
                             F.col("_n_rows").alias("n_rows"), "c.n_non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_rows(df: DataFrame, key: list[str], n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement, repeatable by seed.

    Each row's draw is a seeded MD5 of its key, so the choice does not depend
    on partitioning and every row is equally likely; the top-n is taken per
    partition before one small merge.
    """
    draw = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in key]))
    return df.withColumn("_draw", draw).orderBy("_draw", *key).limit(n).drop("_draw")


def user_history(kept: DataFrame, catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Kept ratings, with catalog titles, of every user who made a request."""
    users = requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return (kept.join(users, "user_id", "left_semi")
            .join(catalog.select("movie_id", "title"), "movie_id", "left")
            .select("user_id", "movie_id", "rating", "title"))


MONTHLY_ACTIVITY_SQL = "SELECT rating_month, count(*) AS n_ratings FROM dated GROUP BY 1"
RATING_DISTRIBUTION_SQL = """
SELECT 'all' AS stage, rating, count(*) AS n FROM current GROUP BY rating
UNION ALL SELECT 'kept', rating, count(*) FROM kept GROUP BY rating
"""
GENRE_ITEM_COUNTS_SQL = "SELECT genres, count(*) AS n_movies FROM movies GROUP BY genres"
GENRE_VIEW_COUNTS_SQL = "SELECT genres, count(*) AS n_ratings FROM fact GROUP BY genres"
TITLE_FREQUENCIES_SQL = "SELECT title, count(*) AS n_movies FROM catalog GROUP BY title"
GENRE_VOCABULARY_SQL = """
SELECT token, count(*) AS n_movies FROM (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS token
  FROM catalog WHERE genres IS NOT NULL) GROUP BY token
"""
GENRE_VIEWS_BY_MONTH_SQL = """
SELECT rating_month, token, count(*) AS n_ratings FROM (
  SELECT DISTINCT user_id, movie_id, rating_month, unnest(string_split(genres, '|')) AS token
  FROM fact WHERE genres IS NOT NULL) GROUP BY rating_month, token
"""
ACTIVITY_SUMMARY_SQL = """
, series AS (
  SELECT 'users_all' AS series, n_ratings::DOUBLE AS value FROM user_counts
  UNION ALL SELECT 'users_active', n_ratings FROM active
  UNION ALL SELECT 'movies_all', n_ratings FROM item_counts
  UNION ALL SELECT 'movies_eligible', n_ratings FROM eligible)
SELECT series, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM series GROUP BY series
"""
ACTIVITY_HISTOGRAM_SQL = """
, series AS (
  SELECT 'users_all' AS series, n_ratings::DOUBLE AS value FROM user_counts
  UNION ALL SELECT 'users_active', n_ratings FROM active
  UNION ALL SELECT 'movies_all', n_ratings FROM item_counts
  UNION ALL SELECT 'movies_eligible', n_ratings FROM eligible),
b AS (SELECT series, min(value) AS a, max(value) AS b FROM series GROUP BY series),
binned AS (
  SELECT s.series, CASE WHEN b.b = b.a THEN 1
    ELSE least(CAST(floor((s.value - b.a) * 70 / (b.b - b.a)) AS INTEGER) + 1, 70) END AS bin
  FROM series s JOIN b USING (series)),
grid AS (SELECT series, a, b, CAST(unnest(range(1, 71)) AS INTEGER) AS bin FROM b)
SELECT g.series, g.bin, g.a + (g.bin - 1) * (g.b - g.a) / 70e0 AS lo,
       g.a + g.bin * (g.b - g.a) / 70e0 AS hi, count(x.bin) AS n
FROM grid g LEFT JOIN binned x ON g.series = x.series AND g.bin = x.bin
GROUP BY g.series, g.bin, g.a, g.b
"""
USER_HISTORY_SQL = """
SELECT k.user_id, k.movie_id, k.rating, c.title
FROM kept k LEFT JOIN catalog c ON k.movie_id = c.movie_id
WHERE k.user_id IN (SELECT user_id FROM rec_requests WHERE user_id IS NOT NULL)
"""
