"""Request serving: lengths, defaults and consistency with the rankings."""

from pyspark.sql import functions as F

from ratinglens import jobs
from ratinglens.functions.columns import wanted_count
from ratinglens.sources import tables


def test_wanted_count_defaults(spark):
    df = spark.createDataFrame([(None,), (0,), (-1,), (1,), (100,), (1000,)], "n int")
    assert [r.w for r in df.select(wanted_count("n", 10).alias("w")).collect()] == [10, 10, 10, 1, 100, 10]


def test_popular_requests_are_chart_heads(spark, small):
    answers = jobs.popular_requests(spark, small)
    chart = {r.rank: r.title for r in jobs.popularity_chart(spark, small, 100).collect()}
    for r in answers.collect():
        assert chart[r.rank] == r.title


def test_collaborative_requests_match_top_n(spark, small):
    answers = jobs.collaborative_requests(spark, small).where("rank <= 10")
    reqs = tables.read_rec_requests(spark, small).select("request_id", "user_id")
    top = jobs.collaborative_top_n(spark, small)
    a = answers.join(reqs, "request_id").select("user_id", "rank", "movie_id").distinct()
    assert a.join(top.select("user_id", "rank", "movie_id"), ["user_id", "rank", "movie_id"],
                  "left_anti").count() == 0


def test_profile_batch_positions(spark, small, tmp_path):
    batch = jobs.profile_recommendation_batch(spark, small, str(tmp_path / "b"))
    assert batch.columns == ["position", "title", "movie_id", "user_id"]
    assert batch.where((F.col("position") < 0) | (F.col("position") > 10)).count() == 0


def test_every_request_gets_one_row(spark, small):
    served = jobs.serve_recommendation_requests(spark, small)
    assert served.count() == tables.read_rec_requests(spark, small).count()


def test_all_kinds_of_requests_read_stored_ratings(spark, small):
    plan = jobs.serve_recommendation_requests(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "kept-" in plan and "/ratings.parquet" not in plan and "/rating_feed.parquet" not in plan
