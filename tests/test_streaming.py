"""The feed jobs: streaming results equal the batch rules, and resume is exact."""

import os

import pyarrow.parquet as pq

from frame_rows import rows
from ratinglens import jobs
from ratinglens.sources import tables


def test_arrival_lag_counts_first_arrivals(spark, small, tmp_path):
    got = rows(jobs.feed_arrival_lag(spark, small, str(tmp_path / "lag")))
    events = tables.read_rating_feed(spark, small)
    assert sum(r[1] for r in got) == events.select("event_id").distinct().count()


def test_feed_jobs_can_share_a_folder_in_any_order(spark, small, tmp_path):
    """Files arrive between runs of two jobs that keep one event log."""
    table = pq.read_table(os.path.join(small, "rating_feed.parquet"))
    third = table.num_rows // 3
    orders = [(jobs.apply_rating_feed, jobs.feed_arrival_lag), (jobs.feed_arrival_lag, jobs.apply_rating_feed)]
    want = {job: rows(job(spark, small, str(tmp_path / job.__name__))) for job in orders[0]}
    for n, order in enumerate(orders):
        src, out = tmp_path / f"data{n}", str(tmp_path / f"shared{n}")
        (src / "rating_feed.parquet").mkdir(parents=True)
        os.symlink(os.path.join(small, "ratings.parquet"), src / "ratings.parquet")
        for part, job in enumerate([order[0], order[0], order[1]]):
            pq.write_table(table.slice(part * third, third if part < 2 else None), src / f"rating_feed.parquet/part-{part}.parquet")
            got = rows(job(spark, str(src), out))
        assert got == want[order[1]]
        assert rows(order[0](spark, str(src), out)) == want[order[0]]


def test_user_lists_follow_the_feed_across_a_stop(spark, small, tmp_path):
    # The feed arrives in three files, the first of them twice; the job stops after the first one.
    src = tmp_path / "data"
    feed_dir = src / "rating_feed.parquet"
    feed_dir.mkdir(parents=True)
    for name in ("ratings", "movies"):
        os.symlink(os.path.join(small, f"{name}.parquet"), src / f"{name}.parquet")
    table = pq.read_table(os.path.join(small, "rating_feed.parquet"))
    third = table.num_rows // 3
    pq.write_table(table.slice(2 * third), feed_dir / "part-0.parquet")
    out = str(tmp_path / "out")
    first = rows(jobs.recommend_after_rating(spark, str(src), out))
    # Another job of the same folder reads the next file first; the lists still take it in.
    pq.write_table(table.slice(0, third), feed_dir / "part-1.parquet")
    jobs.apply_rating_feed(spark, str(src), out)
    pq.write_table(table.slice(third, third), feed_dir / "part-2.parquet")
    pq.write_table(table.slice(2 * third), feed_dir / "part-3.parquet")
    # A folder left by a stopped run has no success mark and counts for nothing.
    (tmp_path / "out" / "user_recommendations" / "batch=99").mkdir()
    resumed = rows(jobs.recommend_after_rating(spark, str(src), out))
    assert first != resumed
    assert resumed == rows(jobs.recommend_after_rating(spark, small, str(tmp_path / "whole")))
