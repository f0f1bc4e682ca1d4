"""Rating-log cleaning, activity filters, title parsing and the fact table.

The chain is one lazy plan:

    ratings -> valid rows -> current ratings -> dated
            -> (active users, eligible movies) -> kept ratings
    movies  -> catalog (parsed titles)
    kept + catalog -> fact table

Activity filters are semi-joins on keys that are unique on the right, so
each kept rating appears once and only the rating table is shuffled.  The
counts behind both filters are taken once on all current ratings; a kept
user may end with fewer ratings than the minimum (see
:func:`kept_below_minimum`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.functions.columns import (
    is_half_star, is_valid_epoch, parse_year, split_pipes, strip_year,
    utc_date_of_epoch, year_text)

USER_LO, USER_HI = 11, 999
ITEM_LO, ITEM_HI = 7, 150
RATING_COLUMNS = ["user_id", "movie_id", "rating", "epoch_s"]
ROWS_PER_PARTITION = 250_000


def rating_reject_reason(df: DataFrame) -> DataFrame:
    """Adds ``reason``: the first rule a rating row breaks, or null if valid."""
    return df.withColumn(
        "reason",
        F.when(F.col("movie_id").isNull() | F.col("rating").isNull()
               | F.col("epoch_s").isNull(), F.lit("missing_field"))
        .when(~is_half_star("rating"), F.lit("bad_rating"))
        .when(~is_valid_epoch("epoch_s"), F.lit("bad_time")))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that pass every rule, values unchanged; repeats are kept."""
    return (ratings.where(
        F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
        & F.col("epoch_s").isNotNull() & is_half_star("rating")
        & is_valid_epoch("epoch_s"))
        .select(*RATING_COLUMNS))


def rating_rejects(ratings: DataFrame) -> DataFrame:
    """One row per invalid rating row with the first reason that applies."""
    return (rating_reject_reason(ratings.select(*RATING_COLUMNS))
            .where(F.col("reason").isNotNull()))


def partitions_for(ratings: DataFrame) -> int:
    """Partitions that leave each task the same share of the log at any size."""
    return max(1, -(-ratings.count() // ROWS_PER_PARTITION))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest valid rating of each movie.

    The latest row is the one with the largest ``epoch_s``, ties by the larger
    rating.  Both fit one number, time first and half stars in the last four bits,
    so the ``max`` is a plain hash aggregate without a sort or any dependence on file order.
    Few rows share their keys, so rows are shuffled first and aggregated once,
    in partitions whose number grows with the log: no task's table of keys outgrows its memory.
    """
    packed = F.col("epoch_s") * 16 + (F.col("rating") * 2).cast("long")
    return (valid_ratings(ratings).select("user_id", "movie_id", packed.alias("packed"))
            .repartition(partitions_for(ratings), "user_id", "movie_id")
            .groupBy("user_id", "movie_id").agg(F.max("packed").alias("latest"))
            .select("user_id", "movie_id", (F.col("latest").bitwiseAND(F.lit(15)) / 2).alias("rating"),
                    F.shiftright("latest", 4).alias("epoch_s")))


def rating_dates(current: DataFrame) -> DataFrame:
    """Adds the UTC calendar month and year of each rating; drops the time."""
    day = utc_date_of_epoch("epoch_s")
    return current.select("user_id", "movie_id", "rating",
                          F.month(day).alias("rating_month"),
                          F.year(day).alias("rating_year"))


def user_activity(current: DataFrame) -> DataFrame:
    """Current ratings per user."""
    return current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def item_activity(current: DataFrame) -> DataFrame:
    """Current ratings per movie, catalog or not."""
    return current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def active_users(current: DataFrame, lo: int = USER_LO, hi: int = USER_HI) -> DataFrame:
    """Users with lo..hi current ratings, both inclusive."""
    return user_activity(current).where(F.col("n_ratings").between(lo, hi))


def eligible_items(current: DataFrame, lo: int = ITEM_LO, hi: int = ITEM_HI) -> DataFrame:
    """Movies with lo..hi current ratings, both inclusive, counted before any user filter."""
    return item_activity(current).where(F.col("n_ratings").between(lo, hi))


def filtered_ratings(dated: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Dated ratings of active users on eligible movies (kept ratings).

    Movies come first: there are fewer of them than users, and they leave fewer ratings to shuffle.
    """
    return (dated.join(items.select("movie_id"), "movie_id", "left_semi")
            .join(users.select("user_id"), "user_id", "left_semi")
            .select("user_id", "movie_id", "rating", "rating_month", "rating_year"))


def kept_below_minimum(users: DataFrame, items: DataFrame, kept: DataFrame,
                       user_lo: int = USER_LO, item_lo: int = ITEM_LO) -> DataFrame:
    """Active users and eligible movies left below their minimum after filtering."""
    user_kept = kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_kept"))
    item_kept = kept.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_kept"))
    u = (users.join(user_kept, "user_id", "left")
         .select(F.lit("user").alias("kind"), F.col("user_id").alias("id"),
                 F.col("n_ratings").alias("n_before"),
                 F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"))
         .where(F.col("n_kept") < user_lo))
    i = (items.join(item_kept, "movie_id", "left")
         .select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"),
                 F.col("n_ratings").alias("n_before"),
                 F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"))
         .where(F.col("n_kept") < item_lo))
    return u.unionByName(i)


def ingest_movies(movies: DataFrame) -> DataFrame:
    """Catalog rows with a title, genres split at every '|' into ``genre_tokens``."""
    return (movies.where(F.col("title").isNotNull())
            .select("movie_id", "title", "genres",
                    split_pipes("genres").alias("genre_tokens")))


def movie_rejects(movies: DataFrame) -> DataFrame:
    """Catalog rows set aside by ingestion: those without a title."""
    return (movies.where(F.col("title").isNull())
            .select("movie_id", "title", "genres", F.lit("null_title").alias("reason")))


def _title_parts(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", "title", "genres",
                         year_text("title").alias("year_text"))


def parse_titles(movies: DataFrame) -> DataFrame:
    """The catalog: parsed name and release year of movies whose year text passes.

    The year text must hold a digit and must not end with ')'.  The name keeps
    its trailing space; an unreadable year becomes null rather than failing.
    """
    parts = _title_parts(movies.where(F.col("title").isNotNull()))
    return (parts.where(F.col("year_text").rlike("[0-9]")
                        & ~F.col("year_text").endswith(")"))
            .select("movie_id", "genres",
                    parse_year("year_text").alias("release_year"),
                    strip_year("title").alias("title")))


def title_parse_rejects(movies: DataFrame) -> DataFrame:
    """Movies the catalog drops, with the first reason that applies."""
    parts = _title_parts(movies)
    reason = (F.when(F.col("title").isNull(), F.lit("null_title"))
              .when(~F.col("year_text").rlike("[0-9]"), F.lit("no_digit"))
              .when(F.col("year_text").endswith(")"), F.lit("ends_paren")))
    return (parts.select("movie_id", "title", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def rating_facts(kept: DataFrame, catalog: DataFrame) -> DataFrame:
    """Kept ratings of catalog movies with the catalog's genres, year and title."""
    return (kept.join(catalog.select("movie_id", "genres", "release_year", "title"),
                      "movie_id", "inner")
            .select("user_id", "movie_id", "rating", "rating_month", "rating_year",
                    "genres", "release_year", "title"))


@dataclass(frozen=True)
class Prepared:
    """Every prepared table of one run, as lazy DataFrames."""

    valid: DataFrame
    rejects: DataFrame
    current: DataFrame
    dated: DataFrame
    users: DataFrame
    items: DataFrame
    kept: DataFrame
    catalog: DataFrame
    fact: DataFrame


def prepare(ratings: DataFrame, movies: DataFrame, current: DataFrame | None = None,
            user_lo: int = USER_LO, user_hi: int = USER_HI,
            item_lo: int = ITEM_LO, item_hi: int = ITEM_HI, items: DataFrame | None = None,
            users: DataFrame | None = None) -> Prepared:
    """Build every prepared table from the raw rating log and catalog.

    ``current`` may pass the stored result of :func:`current_ratings`, ``items`` that of
    :func:`eligible_items`, ``users`` that of :func:`active_users`.
    """
    current = current_ratings(ratings) if current is None else current
    dated = rating_dates(current)
    users = active_users(current, user_lo, user_hi) if users is None else users
    items = eligible_items(current, item_lo, item_hi) if items is None else items
    kept = filtered_ratings(dated, users, items)
    catalog = parse_titles(movies)
    return Prepared(
        valid=valid_ratings(ratings), rejects=rating_rejects(ratings),
        current=current, dated=dated, users=users, items=items, kept=kept,
        catalog=catalog, fact=rating_facts(kept, catalog))


# Reference SQL (DuckDB dialect) over the raw tables registered as views
# under their own names.  Tests compare the operators above with these.
# PREPARED_CTES defines every prepared table as a common table expression.
PREPARED_CTES = """
WITH valid AS (
  SELECT user_id, movie_id, rating, epoch_s FROM ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND epoch_s IS NOT NULL
    AND rating * 2 = floor(rating * 2) AND rating BETWEEN 0.5 AND 5
    AND epoch_s >= 0 AND epoch_s < 4102444800
), current AS (
  SELECT user_id, movie_id, rating, epoch_s FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY epoch_s DESC, rating DESC) AS rn
    FROM valid) WHERE rn = 1
), dated AS (
  SELECT user_id, movie_id, rating,
         CAST(month(to_timestamp(epoch_s) AT TIME ZONE 'UTC') AS INTEGER) AS rating_month,
         CAST(year(to_timestamp(epoch_s) AT TIME ZONE 'UTC') AS INTEGER) AS rating_year
  FROM current
), user_counts AS (
  SELECT user_id, count(*) AS n_ratings FROM current GROUP BY user_id
), item_counts AS (
  SELECT movie_id, count(*) AS n_ratings FROM current GROUP BY movie_id
), active AS (
  SELECT * FROM user_counts WHERE n_ratings BETWEEN 11 AND 999
), eligible AS (
  SELECT * FROM item_counts WHERE n_ratings BETWEEN 7 AND 150
), kept AS (
  SELECT d.* FROM dated d
  WHERE d.user_id IN (SELECT user_id FROM active)
    AND d.movie_id IN (SELECT movie_id FROM eligible)
), parts AS (
  SELECT movie_id, title, genres,
         substring(title, greatest(length(title) - 4, 1),
                   least(4, length(title) - 1)) AS year_text
  FROM movies
), catalog AS (
  SELECT movie_id, genres,
         CASE WHEN regexp_full_match(trim(year_text, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(year_text, ' ') AS INTEGER) END AS release_year,
         substring(title, 1, greatest(length(title) - 6, 0)) AS title
  FROM parts
  WHERE title IS NOT NULL AND regexp_matches(year_text, '[0-9]')
    AND NOT ends_with(year_text, ')')
), fact AS (
  SELECT k.user_id, k.movie_id, k.rating, k.rating_month, k.rating_year,
         c.genres, c.release_year, c.title
  FROM kept k JOIN catalog c ON k.movie_id = c.movie_id
)
"""

CURRENT_RATINGS_SQL = PREPARED_CTES + "SELECT * FROM current"
RATING_REJECTS_SQL = """
SELECT user_id, movie_id, rating, epoch_s,
  CASE WHEN movie_id IS NULL OR rating IS NULL OR epoch_s IS NULL THEN 'missing_field'
       WHEN NOT (rating * 2 = floor(rating * 2) AND rating BETWEEN 0.5 AND 5) THEN 'bad_rating'
       WHEN NOT (epoch_s >= 0 AND epoch_s < 4102444800) THEN 'bad_time' END AS reason
FROM ratings
WHERE movie_id IS NULL OR rating IS NULL OR epoch_s IS NULL
   OR NOT (rating * 2 = floor(rating * 2) AND rating BETWEEN 0.5 AND 5)
   OR NOT (epoch_s >= 0 AND epoch_s < 4102444800)
"""
STORED_TABLES_SQL = PREPARED_CTES + "".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {source} UNION ALL "
    for name, source in (("active_users", "active"), ("catalog", "catalog"), ("dated", "dated"),
                         ("eligible_items", "eligible"), ("fact", "fact"), ("kept", "kept"))
) + f"SELECT 'rating_rejects', count(*) FROM ({RATING_REJECTS_SQL})"
VALID_RATINGS_SQL = PREPARED_CTES + "SELECT * FROM valid"
RATING_DATES_SQL = PREPARED_CTES + "SELECT * FROM dated"
USER_ACTIVITY_SQL = PREPARED_CTES + "SELECT * FROM user_counts"
ITEM_ACTIVITY_SQL = PREPARED_CTES + "SELECT * FROM item_counts"
ACTIVE_USERS_SQL = PREPARED_CTES + "SELECT * FROM active"
ELIGIBLE_ITEMS_SQL = PREPARED_CTES + "SELECT * FROM eligible"
FILTERED_RATINGS_SQL = PREPARED_CTES + "SELECT * FROM kept"
PARSED_TITLES_SQL = PREPARED_CTES + "SELECT * FROM catalog"
RATING_FACTS_SQL = PREPARED_CTES + "SELECT * FROM fact"
TITLE_PARSE_REJECTS_SQL = PREPARED_CTES + """
SELECT movie_id, title,
  CASE WHEN title IS NULL THEN 'null_title'
       WHEN NOT regexp_matches(year_text, '[0-9]') THEN 'no_digit'
       ELSE 'ends_paren' END AS reason
FROM parts
WHERE title IS NULL OR NOT regexp_matches(year_text, '[0-9]') OR ends_with(year_text, ')')
"""
INGESTED_MOVIES_SQL = """
SELECT movie_id, title, genres,
       CASE WHEN genres IS NULL THEN []::VARCHAR[] ELSE string_split(genres, '|') END
         AS genre_tokens
FROM movies WHERE title IS NOT NULL
"""
KEPT_BELOW_MINIMUM_SQL = PREPARED_CTES + """
SELECT 'user' AS kind, a.user_id AS id, a.n_ratings AS n_before,
       count(k.user_id) AS n_kept
FROM active a LEFT JOIN kept k ON a.user_id = k.user_id
GROUP BY a.user_id, a.n_ratings HAVING count(k.user_id) < 11
UNION ALL
SELECT 'movie', e.movie_id, e.n_ratings, count(k.movie_id)
FROM eligible e LEFT JOIN kept k ON e.movie_id = k.movie_id
GROUP BY e.movie_id, e.n_ratings HAVING count(k.movie_id) < 7
"""
