"""Popularity scores and charts on the hand-computed example."""

from frame_rows import rows
from ratinglens.operators import popularity as Pop

FACT = [
    # title, release_year, rating_month, rating
    ("A", 1990, 1, 4.0), ("A", 1990, 1, 4.0), ("A", 2000, 2, 3.0), ("A", 2000, 2, 3.0),
    ("B", 2000, 1, 5.0), ("B", 2000, 1, 4.0), ("B", 2000, 1, 3.0), ("C", 1990, 2, 5.0),
]


def fact_df(spark):
    return spark.createDataFrame(
        [(i, 1, r, m, 2020, "X", y, t) for i, (t, y, m, r) in enumerate(FACT)],
        "user_id long, movie_id long, rating double, rating_month int, rating_year int, "
        "genres string, release_year int, title string")


def test_overall_chart_merges_remakes(spark):
    chart = [(r.rank, r.title, round(r.score, 6)) for r in Pop.popularity_chart(fact_df(spark)).collect()]
    assert chart == [(1, "A", 3.5), (2, "B", 3.0), (3, "C", 1.25)]


def test_monthly_chart_uses_month_maximum(spark):
    got = rows(Pop.monthly_charts(fact_df(spark)).where("rating_month = 2").select("rank", "title", "score"))
    assert got == [(1, "A", 3.0), (2, "C", 2.5)]


def test_best_title_per_year_uses_global_maximum(spark):
    got = rows(Pop.best_title_per_year(fact_df(spark)).select("release_year", "title", "score"))
    assert got == [(1990, "A", 2.666667), (2000, "B", 4.0)]


def test_ties_break_by_title(spark):
    df = spark.createDataFrame(
        [(1, 1, 4.0, 1, 2020, "X", 2000, "b"), (2, 2, 4.0, 1, 2020, "X", 2000, "a")],
        "user_id long, movie_id long, rating double, rating_month int, rating_year int, "
        "genres string, release_year int, title string")
    assert [r.title for r in Pop.popularity_chart(df).collect()] == ["a", "b"]
