"""Cleaning, activity filters, dates and title parsing on small hand-made inputs."""

import re

import pytest
from pyspark.sql import functions as F

from frame_rows import rows
from ratinglens import jobs
from ratinglens.operators import prepare as P


def ratings_df(spark, data):
    return spark.createDataFrame(data, "user_id long, movie_id long, rating double, epoch_s long")


def test_thresholds_keep_eleven_and_999_users(spark):
    data = []
    for user, n in [(1, 10), (2, 11), (3, 999), (4, 1000)]:
        data += [(user, m, 3.0, 1000 + m) for m in range(n)]
    current = P.current_ratings(ratings_df(spark, data))
    assert sorted(r.user_id for r in P.active_users(current).collect()) == [2, 3]


def test_thresholds_keep_seven_and_150_movies(spark):
    data = []
    for movie, n in [(1, 6), (2, 7), (3, 150), (4, 151)]:
        data += [(u, movie, 3.0, 1000) for u in range(n)]
    current = P.current_ratings(ratings_df(spark, data))
    assert sorted(r.movie_id for r in P.eligible_items(current).collect()) == [2, 3]


def test_filters_are_not_repeated(spark):
    # User 1 rates 11 movies; movies 100 and 101 have too few raters and drop.
    data = [(1, 100 + m, 4.0, 1000) for m in range(11)]
    data += [(10 + u, 100 + m, 3.0, 1000) for m in range(2, 11) for u in range(6)]
    p = P.prepare(ratings_df(spark, data), spark.createDataFrame([], "movie_id long, title string, genres string"))
    kept = p.kept.where("user_id = 1").count()
    assert kept == 9
    below = P.kept_below_minimum(p.users, p.items, p.kept).where("kind = 'user' AND id = 1").first()
    assert (below.n_before, below.n_kept) == (11, 9)


@pytest.mark.parametrize("zone", ["UTC", "America/Bogota"])
def test_dates_do_not_depend_on_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        data = [(1, i, 3.0, e) for i, e in enumerate([0, 946684799, 946684800, 951782400, 4102444799])]
        got = {r.movie_id: (r.rating_month, r.rating_year)
               for r in P.rating_dates(ratings_df(spark, data)).collect()}
        assert got == {0: (1, 1970), 1: (12, 1999), 2: (1, 2000), 3: (2, 2000), 4: (12, 2099)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_negative_epoch_falls_in_1969(spark):
    df = ratings_df(spark, [(1, 1, 3.0, -1)])
    r = P.rating_dates(df).first()
    assert (r.rating_month, r.rating_year) == (12, 1969)


def test_validity_rules_and_reasons(spark):
    data = [(1, 1, 3.5, 10), (1, None, 3.0, 10), (1, 2, None, 10), (1, 3, 3.0, None),
            (1, 4, 3.3, 10), (1, 5, 0.0, 10), (1, 6, 6.0, 10), (1, 7, 5.0, 4102444800),
            (1, 8, 4.0, -5), (1, 9, 0.5, 1735689600123)]
    df = ratings_df(spark, data)
    reasons = {r.movie_id: r.reason for r in P.rating_rejects(df).collect()}
    assert reasons == {None: "missing_field", 2: "missing_field", 3: "missing_field",
                       4: "bad_rating", 5: "bad_rating", 6: "bad_rating", 7: "bad_time",
                       8: "bad_time", 9: "bad_time"}
    assert P.valid_ratings(df).count() + P.rating_rejects(df).count() == df.count()


def test_latest_rating_wins_regardless_of_order(spark):
    data = [(1, 1, 2.0, 100), (1, 1, 4.0, 300), (1, 1, 4.0, 300), (1, 1, 1.0, 200),
            (1, 2, 3.0, 50), (1, 2, 3.5, 50)]
    a = rows(P.current_ratings(ratings_df(spark, data)))
    b = rows(P.current_ratings(ratings_df(spark, list(reversed(data))).repartition(3)))
    assert a == b == [(1, 1, 4.0, 300), (1, 2, 3.5, 50)]


TITLES = [
    ("Alpha (1995)", True, "Alpha ", 1995),
    ("Beta, The (Bêta) (2001)", True, "Beta, The (Bêta) ", 2001),
    ("Gamma (1999) ", False, None, None),
    ("Delta Force", False, None, None),
    ("Saga (2006–2007)", True, "Saga (2006", 2007),
    ("Runner 2049", True, "Runne", 204),
    ("Orbit 13", True, "Or", None),
]


def test_title_parsing_rules(spark):
    movies = spark.createDataFrame([(i, t, "X") for i, (t, *_r) in enumerate(TITLES)] + [(99, None, "X")],
                                   "movie_id long, title string, genres string")
    got = {r.movie_id: (r.title, r.release_year) for r in P.parse_titles(movies).collect()}
    want = {i: (t, y) for i, (_, keep, t, y) in enumerate(TITLES) if keep}
    assert got == want
    rejects = {r.movie_id: r.reason for r in P.title_parse_rejects(movies).collect()}
    assert rejects == {2: "ends_paren", 3: "no_digit", 99: "null_title"}


def test_genre_tokens_round_trip(spark):
    movies = spark.createDataFrame(
        [(1, "A (2000)", "Drama| Comedy ||Drama|"), (2, "B (2001)", None), (3, "C (2002)", "(no genres listed)")],
        "movie_id long, title string, genres string")
    got = {r.movie_id: r.genre_tokens for r in P.ingest_movies(movies).collect()}
    assert got == {1: ["Drama", " Comedy ", "", "Drama", ""], 2: [], 3: ["(no genres listed)"]}
    assert all("|".join(t) == g for t, g in [(got[1], "Drama| Comedy ||Drama|")])


def test_prepare_is_rerunnable(spark, small, tmp_path):
    from ratinglens import jobs
    out = str(tmp_path / "prep")
    a = rows(jobs.prepare_rating_tables(spark, small, out))
    b = rows(jobs.prepare_rating_tables(spark, small, out))
    assert a == b and len(a) > 0


def test_only_ratings_of_eligible_movies_are_shuffled_for_the_user_filter(spark, small):
    plan = jobs.prepared(spark, small).kept._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin \[movie_id#\d+L\].*LeftSemi", plan)


def test_partitions_of_current_ratings_grow_with_the_log(spark, monkeypatch):
    monkeypatch.setattr(P, "ROWS_PER_PARTITION", 10)
    log = spark.createDataFrame([(u, m, r, 1_000_000 + t) for u in range(8) for m in range(9) for t, r in enumerate((2.0, 4.5))],
                                "user_id long, movie_id long, rating double, epoch_s long")
    current = P.current_ratings(log)
    assert current.rdd.getNumPartitions() == 15
    assert rows(current) == rows(log.where("rating = 4.5"))
    assert P.current_ratings(log.limit(0)).count() == 0
