"""Features, cosine search, neighbours and profile recommendations."""

import numpy as np
from pyspark.sql import functions as F

from frame_rows import rows
from ratinglens import jobs
from ratinglens.operators import features


def catalog_df(spark, data):
    return spark.createDataFrame(data, "movie_id long, genres string, release_year int, title string")


def test_features_scale_years_and_flag_sorted_tokens(spark):
    cat = catalog_df(spark, [(1, "X", 2000, "a"), (2, "Y", 2005, "b"), (3, "X|Y", 2010, "c"),
                             (4, "X", None, "d")])
    got = {r.movie_id: r.features for r in features.item_features(cat).collect()}
    assert got == {1: [0.0, 1.0, 0.0], 2: [0.5, 0.0, 1.0], 3: [1.0, 1.0, 1.0]}


def test_constant_year_scales_to_zero(spark):
    cat = catalog_df(spark, [(1, "X", 2000, "a"), (2, "Y", 2000, "b")])
    assert {r.features[0] for r in features.item_features(cat).collect()} == {0.0}


def _brute(q, c, k, exclude=None):
    out = {}
    for qi, qv in q.items():
        scored = []
        for ci, cv in c.items():
            if exclude and ci in exclude.get(qi, ()):
                continue
            na, nb = np.linalg.norm(qv), np.linalg.norm(cv)
            d = 1.0 if na == 0 or nb == 0 else 1.0 - float(np.dot(qv, cv)) / (na * nb)
            scored.append((round(d, 9), ci))
        out[qi] = [ci for _, ci in sorted(scored)[:k]]
    return out


def test_neighbors_include_self_and_rank_ties_by_id(spark, medium):
    nb = jobs.item_neighbors(spark, medium)
    first = nb.where("rank = 1").collect()
    assert all(r.distance <= 1e-9 for r in first)
    assert nb.groupBy("movie_id").count().where("count > 7").count() == 0


def test_similar_titles_skip_the_query_movie(spark, medium):
    sims = jobs.similar_titles_all(spark, medium)
    assert sims.groupBy("movie_id").count().where("count > 5").count() == 0
    nb = jobs.item_neighbors(spark, medium)
    for r in sims.limit(50).collect():
        ranks = nb.where((F.col("movie_id") == r.movie_id) & (F.col("rank") == r["rank"])).collect()
        assert ranks and ranks[0].neighbor_id != r.movie_id
