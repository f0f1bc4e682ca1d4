"""Runnable jobs: each reads the raw tables of a data folder and returns its result.

Every job has the signature ``job(spark, data_dir, ...)`` and returns a
DataFrame over the whole input.  Jobs whose purpose includes storing a table
write it under ``out_dir`` (default: a new folder under the session's
checkpoint root) and return the stored rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.operators import collaborative as cf
from ratinglens.operators import collaborative_ranking as ranking
from ratinglens.operators import (
    catalog_updates, collaborative_blocks, content, evaluation, explore, factorization, features, popularity,
    similar_refresh, sketches)
from ratinglens.plans import requests
from ratinglens.streaming import feed, live_tables
from ratinglens.operators import prepare as prep
from ratinglens.session import materialize, work_path
from ratinglens.sources import sinks, tables
from ratinglens.sources.versions import NewVersion, TableStore

MAX_BROADCAST_MOVIES = 2_000_000


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The caller's folder, else a fresh folder of this run under the checkpoint root.

    A fresh folder per run means a rerun never appends to, and never deletes,
    the tables of an earlier run.
    """
    return out_dir or work_path(spark, name)


def prepared(spark: SparkSession, data_dir: str) -> prep.Prepared:
    """All prepared tables of ``data_dir``; current ratings, active users and eligible movies are stored once.

    The rest is lazy.  Both activity filters and the kept ratings read the stored table, so the
    raw log is scanned and shuffled once.  Users are counted in as many partitions as
    the log needs, however few the session asks for.  Up to MAX_BROADCAST_MOVIES eligible movies are
    broadcast, so that only ratings of these movies are shuffled again.
    """
    ratings = tables.read_ratings(spark, data_dir)
    current = materialize(prep.current_ratings(ratings), "current_ratings")
    items = materialize(prep.eligible_items(current), "eligible_items")
    users = materialize(prep.active_users(current), "active_users", {
        "spark.sql.shuffle.partitions": str(prep.partitions_for(current)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"})
    if items.count() <= MAX_BROADCAST_MOVIES:
        items = F.broadcast(items)
    return prep.prepare(ratings, tables.read_movies(spark, data_dir), current, items=items, users=users)


def catalog_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with parsed titles; reads no ratings."""
    return prep.parse_titles(tables.read_movies(spark, data_dir))


# ---- ingestion and preparation -------------------------------------------

def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid rating rows written to a table; invalid rows to a quarantine table."""
    root = _out(spark, out_dir, "ingest_ratings")
    ratings = tables.read_ratings(spark, data_dir)
    sinks.save_table(prep.rating_rejects(ratings), f"{root}/rating_rejects")
    return sinks.replace_table(prep.valid_ratings(ratings), f"{root}/ratings_valid")


def rating_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantined rating rows with their reasons."""
    root = _out(spark, out_dir, "rating_rejects")
    return sinks.replace_table(prep.rating_rejects(tables.read_ratings(spark, data_dir)),
                               f"{root}/rating_rejects")


def ingest_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalog rows with split genres; rows without a title are quarantined."""
    root = _out(spark, out_dir, "ingest_movies")
    movies = tables.read_movies(spark, data_dir)
    sinks.save_table(prep.movie_rejects(movies), f"{root}/movie_rejects")
    return sinks.replace_table(prep.ingest_movies(movies), f"{root}/movies")


def dedupe_ratings_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current ratings: each user's latest valid rating of each movie, stored."""
    root = _out(spark, out_dir, "current_ratings")
    return sinks.replace_table(prep.current_ratings(tables.read_ratings(spark, data_dir)),
                               f"{root}/current_ratings")


def rating_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).dated


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.user_activity(prepared(spark, data_dir).current)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).users


def item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.item_activity(prepared(spark, data_dir).current)


def eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).items


def filtered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).kept


def parse_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_of(spark, data_dir)


def title_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.title_parse_rejects(tables.read_movies(spark, data_dir))


def rating_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).fact


def kept_below_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    return prep.kept_below_minimum(p.users, p.items, p.kept)


def prepare_rating_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and store every prepared table; return the stored fact table.

    Each table replaces its previous version, so a rerun leaves the same rows.
    The current ratings are stored first and the rest is derived from the
    stored copy, so the log is deduplicated only once.
    """
    root = _out(spark, out_dir, "prepared")
    ratings = tables.read_ratings(spark, data_dir)
    movies = tables.read_movies(spark, data_dir)
    sinks.save_table(prep.rating_rejects(ratings), f"{root}/rating_rejects")
    current = sinks.replace_table(prep.current_ratings(ratings), f"{root}/current_ratings")
    dated = sinks.replace_table(prep.rating_dates(current), f"{root}/dated")
    users = sinks.replace_table(prep.active_users(current), f"{root}/active_users")
    items = sinks.replace_table(prep.eligible_items(current), f"{root}/eligible_items")
    kept = sinks.replace_table(prep.filtered_ratings(dated, users, items), f"{root}/kept")
    catalog = sinks.replace_table(prep.parse_titles(movies), f"{root}/catalog")
    return sinks.replace_table(prep.rating_facts(kept, catalog), f"{root}/fact")


PREPARED_TABLES = ("active_users", "catalog", "dated", "eligible_items", "fact", "kept", "rating_rejects")


def list_stored_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The prepared tables of a rebuilt store with their numbers of rows, as the store holds them."""
    root = _out(spark, out_dir, "prepared")
    prepare_rating_tables(spark, data_dir, root)
    return sinks.list_tables(spark, root, PREPARED_TABLES)


# ---- exploration -----------------------------------------------------------

def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_activity(prepared(spark, data_dir).dated)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    return explore.rating_distribution(p.current, p.kept)


def genre_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.genre_item_counts(tables.read_movies(spark, data_dir))


def genre_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.genre_view_counts(prepared(spark, data_dir).fact)


def title_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.title_frequencies(catalog_of(spark, data_dir))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.genre_vocabulary(catalog_of(spark, data_dir))


def genre_views_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.genre_views_by_month(prepared(spark, data_dir).fact)


def _series(p: prep.Prepared) -> DataFrame:
    return explore.activity_series(prep.user_activity(p.current), p.users,
                                   prep.item_activity(p.current), p.items)


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.describe_series(_series(prepared(spark, data_dir)))


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.histogram(_series(prepared(spark, data_dir)), 70)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.table_profile({n: tables.read_table(spark, data_dir, n) for n in tables.RAW_TABLES})


def sample_ratings(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    return explore.sample_rows(prepared(spark, data_dir).kept, ["user_id", "movie_id"], n, seed)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    return explore.user_history(p.kept, p.catalog, tables.read_rec_requests(spark, data_dir))


# ---- popularity -------------------------------------------------------------

def title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.title_stats(prepared(spark, data_dir).fact)


def month_title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.month_title_stats(prepared(spark, data_dir).fact)


def year_title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.year_title_stats(prepared(spark, data_dir).fact)


def popularity_chart(spark: SparkSession, data_dir: str, n: int = 10,
                     out_dir: str | None = None) -> DataFrame:
    """The overall chart, stored in place of the previous one."""
    chart = popularity.popularity_chart(prepared(spark, data_dir).fact, n)
    return sinks.replace_table(chart, f"{_out(spark, out_dir, 'charts')}/popularity_chart")


def popularity_chart_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The chart of every month as its refresh would have published it."""
    return popularity.chart_history(prepared(spark, data_dir).fact, n)


def monthly_charts(spark: SparkSession, data_dir: str, n: int = 5,
                   out_dir: str | None = None) -> DataFrame:
    """Charts of every calendar month, stored in place of the previous ones."""
    charts = popularity.monthly_charts(prepared(spark, data_dir).fact, n)
    return sinks.replace_table(charts, f"{_out(spark, out_dir, 'charts')}/monthly_charts")


def best_title_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.best_title_per_year(prepared(spark, data_dir).fact)


# ---- content-based -----------------------------------------------------------

def features_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item features, stored as a keyed table for the other content jobs."""
    feats = features.item_features(catalog_of(spark, data_dir))
    return sinks.replace_table(feats, f"{_out(spark, out_dir, 'content')}/item_features")


def item_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return features_table(spark, data_dir, out_dir)


def find_title(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    """The first catalog movie carrying ``title`` (default: the title of the catalog's first movie)."""
    catalog = catalog_of(spark, data_dir)
    return features.find_title(catalog, _first_title(catalog) if title is None else title)


def _first_title(catalog: DataFrame) -> str:
    return catalog.agg(F.min_by("title", "movie_id")).first()[0] or ""


def item_neighbors(spark: SparkSession, data_dir: str, k: int = 7,
                   out_dir: str | None = None) -> DataFrame:
    """Seven nearest movies of every featured movie, stored for title lookups."""
    root = _out(spark, out_dir, "content")
    feats = features_table(spark, data_dir, root)
    return sinks.replace_table(content.item_neighbors(feats, k), f"{root}/item_neighbors")


def similar_titles(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    """Up to five titles similar to ``title`` (default: the title of the catalog's first movie)."""
    catalog = catalog_of(spark, data_dir)
    query = features.find_title(catalog, _first_title(catalog) if title is None else title)
    return content.similar_titles_for_movies(features.item_features(catalog), query).select("title", "rank", "distance")


def similar_titles_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Similar titles of every featured movie, stored as a keyed lookup table."""
    root = _out(spark, out_dir, "content")
    feats = features_table(spark, data_dir, root)
    return sinks.replace_table(content.similar_titles_all(feats), f"{root}/similar_titles")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    return content.user_profiles(p.kept, features.item_features(p.catalog))


def unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _kept(spark, data_dir)
    feats = features.item_features(catalog_of(spark, data_dir))
    return content.unseen_items(content.user_profiles(kept, feats), feats, kept)


def recommend_by_profile(spark: SparkSession, data_dir: str, n: int = 10,
                         out_dir: str | None = None) -> DataFrame:
    """Profile recommendations for every user, written to a table."""
    p = prepared(spark, data_dir)
    feats = features.item_features(p.catalog)
    recs = content.recommend_by_profile(content.user_profiles(p.kept, feats), feats, p.kept, n)
    return sinks.replace_table(recs, f"{_out(spark, out_dir, 'content')}/profile_recommendations")


def _write_similar_titles(version: NewVersion, catalog: DataFrame, old: TableStore | None = None) -> None:
    """Store features, neighbours and lists of ``catalog``, building on the tables of ``old`` if given."""
    feats = version.write("item_features", features.item_features(catalog), "movie_id")
    near = (content.item_neighbors(feats) if old is None else
            similar_refresh.refreshed_neighbors(old.read("item_features"), old.read("item_neighbors"), feats))
    near = version.write("item_neighbors", near, "movie_id")
    version.write("similar_titles", content.titles_from_neighbors(near, feats), "movie_id")


def refresh_similar_titles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply catalog edits to the stored features, neighbours and similar titles; return the lists that changed.

    The first version holds the catalog as it was, and the newest one serves title
    lookups (:func:`stored_similar_titles`).  Changes are counted from the first version, so
    running again on the same edits gives the same rows.
    """
    store = TableStore(spark, f"{_out(spark, out_dir, 'similar')}/similar_titles")
    if not store.versions():
        with store.new_version() as version:
            _write_similar_titles(version, catalog_of(spark, data_dir))
    updated = catalog_updates.apply_movie_updates(tables.read_movies(spark, data_dir),
                                                  tables.read_movie_updates(spark, data_dir))
    with store.new_version() as version:
        _write_similar_titles(version, prep.parse_titles(updated), store)
    return similar_refresh.changed_lists(store.read("similar_titles", 1), store.read("similar_titles"))


def stored_similar_titles(spark: SparkSession, out_dir: str, title: str) -> DataFrame:
    """Similar titles of ``title`` from the tables that :func:`refresh_similar_titles` keeps; nothing is searched."""
    store = TableStore(spark, f"{out_dir}/similar_titles")
    found = features.find_title(store.read("item_features"), title).first()
    return (store.read("similar_titles").where(F.col("movie_id") == F.lit(found and found["movie_id"]).cast("bigint"))
            .select("title", "rank", "distance"))


def daily_recommendation_refresh(spark: SparkSession, data_dir: str, n: int = 11,
                                 out_dir: str | None = None) -> DataFrame:
    """Merge new rating events and catalog edits, then replace all taste profiles and recommendations.

    ``is_new`` marks movies that were not on the user's list before any event or
    edit; these lists are the first stored version.  All tables of a night change
    together when the last of them is written, and running again on the same input leaves the same tables.
    """
    root = _collected(spark, data_dir, out_dir)
    store = TableStore(spark, f"{root}/daily")
    if not store.versions():
        with store.new_version() as version:
            current = version.write("current_ratings", prep.current_ratings(tables.read_ratings(spark, data_dir)))
            _write_recommendations(version, current, version.write("movies", tables.read_movies(spark, data_dir)), n)
    before = store.read("recommendations", 1).select("user_id", "movie_id", F.lit(False).alias("is_new"))
    merged = feed.merge_ratings(store.read("current_ratings", 1), feed.feed_state(feed.read_events(spark, root)))
    movies = catalog_updates.apply_movie_updates(store.read("movies", 1), tables.read_movie_updates(spark, data_dir))
    with store.new_version() as version:
        _write_recommendations(version, version.write("current_ratings", merged), version.write("movies", movies), n, before)
    return store.read("recommendations")


def _write_recommendations(version: NewVersion, current: DataFrame, movies: DataFrame, n: int,
                           before: DataFrame | None = None) -> None:
    """Store features, profiles and the n nearest unseen movies of every user; with ``before``, mark new ones."""
    p = prep.prepare(current, movies, current)
    feats = version.write("item_features", features.item_features(p.catalog))
    kept = version.write("kept", p.kept)
    profiles = version.write("user_profiles", content.user_profiles(kept, feats))
    recs = content.recommend_by_profile(profiles, feats, kept, n).withColumn("distance", F.round("distance", 9))
    if before is not None:
        recs = recs.join(before, ["user_id", "movie_id"], "left").withColumn("is_new", F.coalesce("is_new", F.lit(True)))
        recs = recs.select("user_id", "rank", "movie_id", "title", "distance", "is_new")
    version.write("recommendations", recs, "user_id")


# ---- collaborative filtering -------------------------------------------------

def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept ratings, stored once per job: model jobs read them many times."""
    return materialize(prepared(spark, data_dir).kept, "kept")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.assign_folds(_kept(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.user_rating_stats(_kept(spark, data_dir))


def _similarity(spark: SparkSession, data_dir: str, kind: str, min_support: int) -> DataFrame:
    return (cf.user_similarity(cf.full_training(_kept(spark, data_dir)), kind, min_support)
            .select("user_id", "other_id", "n_common", "sim"))


def user_similarity_msd(spark: SparkSession, data_dir: str, min_support: int = 1) -> DataFrame:
    return _similarity(spark, data_dir, "msd", min_support)


def user_similarity_cosine(spark: SparkSession, data_dir: str, min_support: int = 1) -> DataFrame:
    return _similarity(spark, data_dir, "cosine", min_support)


def baseline_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    biases = cf.baseline_biases(cf.full_training(_kept(spark, data_dir)))
    return biases.table().select("kind", "id", "bias")


def rating_neighbors(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Neighbours of the held-out pairs of fold 0, from training folds 1-4."""
    train, test = cf.holdout_split(_kept(spark, data_dir))
    return cf.rating_neighbors(test, train, k=k).drop("split")


def _holdout_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    train, test = cf.holdout_split(_kept(spark, data_dir))
    return (cf.knn_predictions(train, test, models=(model,))
            .select("user_id", "movie_id", "rating", "estimate", "actual_k", "was_impossible"))


def knn_basic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout_model(spark, data_dir, "knn_basic")


def knn_means_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout_model(spark, data_dir, "knn_with_means")


def knn_zscore_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout_model(spark, data_dir, "knn_with_zscore")


def knn_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout_model(spark, data_dir, "knn_baseline")


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cross_validate(_kept(spark, data_dir), "knn_baseline")


def compare_collaborative_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compare_models(_kept(spark, data_dir))


def tune_knn_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Random search of ten settings; the refitted best model's biases and
    similarities are stored beside the scores."""
    root = _out(spark, out_dir, "tuning")
    result = evaluation.random_search(_kept(spark, data_dir))
    sinks.save_table(result.biases.table(), f"{root}/best_biases")
    sinks.save_table(result.similarities, f"{root}/best_similarities")
    return sinks.replace_table(result.scores, f"{root}/search_scores")


def unrated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.unrated_pairs(_kept(spark, data_dir))


def _titled(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    return recs.join(catalog.select("movie_id", "title"), "movie_id", "left")


def collaborative_top_n(spark: SparkSession, data_dir: str, n: int = 10,
                        out_dir: str | None = None) -> DataFrame:
    """Ten best unrated kept movies per kept user, stored as the recommendations table."""
    recs = _titled(ranking.collaborative_ranking(_kept(spark, data_dir), n), catalog_of(spark, data_dir)).select(
        "user_id", "rank", "movie_id", "estimate", "title")
    return sinks.replace_table(recs, f"{_out(spark, out_dir, 'collaborative')}/recommendations")


def approx_collaborative_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A faster collaborative top ten for every kept user; see :mod:`collaborative_blocks` for what may differ."""
    recs = collaborative_blocks.approximate_ranking(_kept(spark, data_dir), n)
    return _titled(recs, catalog_of(spark, data_dir)).select("user_id", "rank", "movie_id", "estimate", "title")


def compare_recommendation_lists(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Held-out ratings found by the popularity, taste-profile and collaborative lists of each user."""
    catalog = catalog_of(spark, data_dir)
    train, held_out = (materialize(df.drop("split"), "split") for df in cf.holdout_split(_kept(spark, data_dir)))
    users = materialize(train.select("user_id").distinct().join(held_out, "user_id", "left_semi"), "evaluated_users")
    feats = materialize(features.item_features(catalog), "features")
    profiles = content.user_profiles(train, feats)
    return evaluation.compare_lists({
        "popular": evaluation.popular_unrated(train, users, catalog, n),
        "profile": content.recommend_by_profile(profiles, feats, train, n, users),
        "collaborative": ranking.collaborative_ranking(train, n, users=users),
    }, users, held_out)


# ---- matrix factorisation ----------------------------------------------------

def matrix_factorization(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on folds 1-4, predict fold 0; the factors and biases are stored."""
    root = _out(spark, out_dir, "factorization")
    model, preds = factorization.holdout_predictions(_kept(spark, data_dir))
    sinks.save_table(model.user_factors(), f"{root}/user_factors")
    sinks.save_table(model.item_factors(), f"{root}/item_factors")
    sinks.save_table(model.biases.table(), f"{root}/biases")
    return preds


def factorization_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return factorization.cross_validate(_kept(spark, data_dir))


def mf_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten best unrated kept movies per user by the latent-factor model, with titles."""
    return _titled(factorization.top_n(_kept(spark, data_dir), n), catalog_of(spark, data_dir)).select(
        "user_id", "rank", "movie_id", "estimate", "title")


# ---- sketches and catalog edits ----------------------------------------------

def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_raters(tables.read_ratings(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_rating_quantiles(prepared(spark, data_dir).current)


def approx_item_neighbors(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    return content.approx_item_neighbors(features.item_features(catalog_of(spark, data_dir)), k)


def apply_movie_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog with edits applied, stored as the new catalog table."""
    merged = catalog_updates.apply_movie_updates(tables.read_movies(spark, data_dir),
                                                 tables.read_movie_updates(spark, data_dir))
    return sinks.replace_table(merged, f"{_out(spark, out_dir, 'catalog')}/movies")


# ---- request serving -----------------------------------------------------------

def popular_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.popular_requests(prepared(spark, data_dir).fact,
                                     tables.read_rec_requests(spark, data_dir))


def monthly_chart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.monthly_chart_requests(prepared(spark, data_dir).fact,
                                           tables.read_rec_requests(spark, data_dir))


def similar_titles_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    return requests.similar_titles_for_requests(p.catalog, features.item_features(p.catalog),
                                                tables.read_rec_requests(spark, data_dir))


def collaborative_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.collaborative_requests(_kept(spark, data_dir), catalog_of(spark, data_dir),
                                           tables.read_rec_requests(spark, data_dir))


PROFILE_BATCH_SCHEMA = "position int, title string, movie_id long, user_id long"


def profile_recommendation_batch(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Profile recommendations of the requesting users, exported as CSV and read back."""
    p = prepared(spark, data_dir)
    batch = requests.profile_batch(p.kept, features.item_features(p.catalog),
                                   tables.read_rec_requests(spark, data_dir))
    path = f"{_out(spark, out_dir, 'export')}/profile_recommendations_csv"
    sinks.export_csv(batch, path)
    return sinks.read_csv_export(spark, path, PROFILE_BATCH_SCHEMA)


def serve_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request routed to its kind's answer, over ratings refreshed by the feed.

    The rating feed is applied to the current ratings first, so profile and
    collaborative answers reflect the latest ratings and withdrawals.  The merged and the
    kept ratings are stored once, as every kind of request reads them.
    """
    ratings = tables.read_ratings(spark, data_dir)
    movies = tables.read_movies(spark, data_dir)
    current = materialize(feed.apply_feed_batch(prep.current_ratings(ratings), tables.read_rating_feed(spark, data_dir)),
                          "current_ratings")
    dated = prep.rating_dates(current)
    kept = materialize(prep.filtered_ratings(dated, prep.active_users(current), prep.eligible_items(current)), "kept")
    catalog = prep.parse_titles(movies)
    fact = prep.rating_facts(kept, catalog)
    return requests.serve_requests(fact, kept, catalog, materialize(features.item_features(catalog), "features"),
                                   tables.read_rec_requests(spark, data_dir))


# ---- the rating feed as a stream -------------------------------------------------

def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _collected(spark: SparkSession, data_dir: str, out_dir: str | None,
               refresh: Callable[[SparkSession, str], None] | None = None) -> str:
    """The folder whose event log now holds everything that has arrived in the feed.

    ``refresh`` updates a live table after each batch, and once more for batches that another job collected.
    """
    root = _out(spark, out_dir, "feed")
    _run(feed.collect_events(tables.stream_table(spark, data_dir, "rating_feed"), root, refresh))
    if refresh is not None:
        refresh(spark, root)
    return root


def apply_rating_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the current ratings table: upserts, withdrawals, quarantine.

    Rerunning with the same ``out_dir`` reads only events that arrived since.
    """
    root = _collected(spark, data_dir, out_dir)
    current = prep.current_ratings(tables.read_ratings(spark, data_dir))
    return sinks.replace_table(feed.merge_ratings(current, feed.feed_state(feed.read_events(spark, root))),
                               f"{root}/current_ratings")


def feed_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalid feed events, set aside by the stream that collects the feed."""
    root = _collected(spark, data_dir, out_dir)
    return feed.read_log(spark, f"{root}/feed_quarantine", "event_id long, arrival_time timestamp, reason string")


def live_movie_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per movie and day, the count and mean of new ratings; each batch of events updates the days it touches."""
    root = _collected(spark, data_dir, out_dir, live_tables.refresh_movie_days)
    return live_tables.read_live(spark, root, live_tables.MOVIE_DAYS, ["movie_id", "event_date"],
                                 live_tables.MOVIE_DAYS_SCHEMA)


def recommend_after_rating(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Eleven recommendations for every user who rates through the feed, renewed with each batch of events.

    Rerunning with the same ``out_dir`` reads only new events and replaces only the lists of their users.
    """
    current = materialize(prep.current_ratings(tables.read_ratings(spark, data_dir)), "current_ratings")
    feats = materialize(features.item_features(catalog_of(spark, data_dir)), "features")
    root = _collected(spark, data_dir, out_dir,
                      lambda session, folder: live_tables.refresh_user_lists(session, folder, current, feats))
    return live_tables.read_live(spark, root, live_tables.USER_LISTS, ["user_id"], live_tables.USER_LISTS_SCHEMA)


def feed_arrival_lag(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per event day, late and early arrivals and the largest delay, from first arrivals."""
    return feed.arrival_lag(feed.read_events(spark, _collected(spark, data_dir, out_dir)))


def live_user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """User profiles from the ratings as the feed has left them and the catalog's present features."""
    current = apply_rating_feed(spark, data_dir, out_dir)
    feats = features.item_features(catalog_of(spark, data_dir))
    return content.user_profiles(current, feats)
