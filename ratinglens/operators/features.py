"""Movie feature vectors and title lookup.

A movie's vector is its release year scaled to [0, 1] over the catalog,
followed by one 0/1 flag per genre token of the sorted vocabulary.  The
vocabulary and year bounds are one-row aggregates joined back by a
broadcast on a constant key, so building features is a single lazy plan
with no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.functions.columns import split_pipes


def item_features(catalog: DataFrame) -> DataFrame:
    """``(movie_id, title, features)`` for catalog movies with a release year."""
    rows = (catalog.where(F.col("release_year").isNotNull())
            .select("movie_id", "title", "release_year",
                    split_pipes("genres").alias("tokens")))
    vocab = (rows.select(F.explode("tokens").alias("token")).distinct()
             .agg(F.sort_array(F.collect_list("token")).alias("vocab")))
    years = rows.agg(F.min("release_year").alias("y_lo"), F.max("release_year").alias("y_hi"))
    consts = vocab.withColumn("_c", F.lit(0)).join(years.withColumn("_c", F.lit(0)), "_c")
    span = F.col("y_hi") - F.col("y_lo")
    scaled = F.when(span == 0, F.lit(0.0)).otherwise(
        (F.col("release_year") - F.col("y_lo")) / span)
    flags = F.transform("vocab", lambda t: F.array_contains("tokens", t).cast("double"))
    return (rows.withColumn("_c", F.lit(0))
            .join(F.broadcast(consts), "_c")
            .select("movie_id", "title",
                    F.concat(F.array(scaled.cast("double")), flags).alias("features")))


def _without_trailing_space(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"(?U)\s+$", "")


def find_title(catalog: DataFrame, title: str) -> DataFrame:
    """The catalog movie with the smallest id whose title matches, trailing spaces ignored."""
    wanted = _without_trailing_space(F.lit(title))
    return (catalog.where(_without_trailing_space(F.col("title")) == wanted)
            .select("movie_id", "title").orderBy("movie_id").limit(1))


def match_title_queries(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's movie: smallest id whose title equals the query, trimmed and lower-cased."""
    def norm(c: F.Column) -> F.Column:
        return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    keyed = (catalog.select("movie_id", norm(F.col("title")).alias("_t"))
             .groupBy("_t").agg(F.min("movie_id").alias("movie_id")))
    return (requests.select("request_id", norm(F.col("title_query")).alias("_t"))
            .join(keyed, "_t").select("request_id", "movie_id"))


FEATURES_CTES = """
, feat_rows AS (
  SELECT movie_id, title, release_year,
         CASE WHEN genres IS NULL THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS toks
  FROM catalog WHERE release_year IS NOT NULL),
vocab AS (SELECT list(DISTINCT t ORDER BY t) AS v
          FROM (SELECT unnest(toks) AS t FROM feat_rows)),
yr AS (SELECT min(release_year) AS a, max(release_year) AS b FROM feat_rows),
features AS (
  SELECT movie_id, title,
         list_concat([CASE WHEN b = a THEN 0e0 ELSE (release_year - a) / (b - a) END],
                     list_transform(v, lambda x: CASE WHEN list_contains(toks, x) THEN 1e0 ELSE 0e0 END))
           AS features
  FROM feat_rows, vocab, yr)
"""
ITEM_FEATURES_SQL = FEATURES_CTES + "SELECT * FROM features"
