"""Title lookups, table profile, samples, parameter search and the latent-factor model: hand-made answers."""

import pytest

from frame_rows import rows
from ratinglens import jobs
from ratinglens.operators import  explore, features

KEPT = "user_id bigint, movie_id bigint, rating double, rating_month int, rating_year int"


@pytest.fixture(scope="module")
def kept(spark):
    """40 users who like even or odd movies, each with a few movies unrated."""
    rated = [(u, m, 4.5 if (u + m) % 2 == 0 else 1.5 + (u % 3) / 2, 1, 2020)
             for u in range(40) for m in range(20) if (u * 7 + m * 3) % 5]
    return spark.createDataFrame(rated, KEPT).cache()


def test_find_title_ignores_only_trailing_space(spark):
    catalog = spark.createDataFrame([(3, "Solaris \t"), (5, "Solaris"), (1, "solaris"), (2, "Sol aris")], "movie_id bigint, title string")
    assert rows(features.find_title(catalog, "Solaris ")) == [(3, "Solaris \t")]
    assert rows(features.find_title(catalog, "solaris")) == [(1, "solaris")]
    assert rows(features.find_title(catalog, "SOLARIS")) == []


def test_default_lookup_reads_the_catalog_alone(spark, small, tmp_path):
    (tmp_path / "movies.parquet").symlink_to(f"{small}/movies.parquet")
    first = jobs.catalog_of(spark, str(tmp_path)).orderBy("movie_id").first()
    assert rows(jobs.find_title(spark, str(tmp_path)))[0][1].rstrip() == first["title"].rstrip()
    assert 0 < jobs.similar_titles(spark, str(tmp_path)).count() <= 5


def test_table_profile_counts_values(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "a bigint, b string")
    got = [r.asDict() for r in explore.table_profile({"t": df}).collect()]
    assert len(got) == 2 and all(3 in r.values() for r in got)
    assert sorted(v for r in got for k, v in r.items() if "non_null" in k) == [1, 2]


def test_sample_does_not_depend_on_partitions(spark, kept):
    one = rows(explore.sample_rows(kept.repartition(1), ["user_id", "movie_id"], 25, 42))
    assert one == rows(explore.sample_rows(kept.repartition(7), ["user_id", "movie_id"], 25, 42))
    assert len(set(one)) == 25 and set(one) <= set(rows(kept))
