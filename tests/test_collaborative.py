"""Neighbourhood models on the hand-computed example, and ranking properties."""

import re

import pytest
from pyspark.sql import functions as F

from frame_rows import rows
from ratinglens import jobs
from ratinglens.operators import collaborative as cf

TOY = [(1, 1, 5.0), (1, 2, 3.0), (1, 3, 4.0), (2, 1, 4.0), (2, 2, 2.0), (2, 3, 3.0), (2, 4, 5.0),
       (3, 1, 1.0), (3, 2, 5.0), (3, 4, 2.0), (4, 3, 3.0), (4, 4, 3.0)]


@pytest.fixture(scope="module")
def toy(spark):
    train = spark.createDataFrame([(0, u, i, r) for u, i, r in TOY],
                                  "split int, user_id long, movie_id long, rating double")
    test = spark.createDataFrame([(0, 1, 4, 4.0)], "split int, user_id long, movie_id long, rating double")
    return train, test


def test_similarities(spark, toy):
    train, _ = toy
    msd = {r.other_id: round(r.sim, 6) for r in cf.user_similarity(train, "msd").where("user_id = 1").collect()}
    cos = {r.other_id: round(r.sim, 6) for r in cf.user_similarity(train, "cosine").where("user_id = 1").collect()}
    assert msd == {2: 0.5, 3: 0.090909, 4: 0.5}
    assert cos == {2: 0.997929, 3: 0.672673, 4: 1.0}


def test_similarity_is_symmetric(spark, small):
    sims = jobs.user_similarity_msd(spark, small)
    a = sims.alias("a").join(sims.alias("b"), (F.col("a.user_id") == F.col("b.other_id"))
                             & (F.col("a.other_id") == F.col("b.user_id")))
    assert a.where(F.abs(F.col("a.sim") - F.col("b.sim")) > 1e-12).count() == 0
    assert a.count() == sims.count()


@pytest.mark.parametrize("min_k,want", [
    (1, {"knn_basic": 3.833333, "knn_with_means": 4.631944, "knn_with_zscore": 4.475391,
         "knn_baseline": 3.956275}),
    (4, {"knn_basic": 3.333333, "knn_with_means": 4.0, "knn_with_zscore": 4.0,
         "knn_baseline": 3.454074}),
])
def test_four_models(spark, toy, min_k, want):
    train, test = toy
    got = {r.model: round(r.estimate, 6) for r in cf.knn_predictions(train, test, min_k=min_k).collect()}
    assert got == want


def test_tables_of_users_and_movies_are_not_gathered_for_a_broadcast(spark, toy):
    predictions = cf.knn_predictions(*toy)
    predictions.collect()
    plan = predictions._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan
    assert not [keys for keys in re.findall(r"BroadcastHashJoin (\[.*?\])", plan) if re.search("_id|u#|v#", keys)]


def test_pairs_of_users_are_not_shuffled(spark, toy):
    train, _ = toy
    for sims in (cf.user_similarity(train), cf.user_similarity(cf.full_training(train), "cosine")):
        keys = re.findall(r"hashpartitioning\((.*?)\)", sims._jdf.queryExecution().executedPlan().toString())
        assert keys and not [k for k in keys if len(re.findall(r"\b(?:user_id|neighbor_id|other_id|u|v)#", k)) > 1]


@pytest.mark.parametrize("kind,support,k", [("msd", 1, 2), ("cosine", 2, 1), ("cosine", 1, 40)])
def test_neighbors_are_chosen_in_blocks_of_users(spark, toy, kind, support, k):
    train, _ = toy
    pairs = train.select("split", "user_id").distinct().crossJoin(train.select("movie_id").distinct())
    found = cf.rating_neighbors(pairs, train, kind, support, k)
    every = cf.with_similarity(cf.neighbor_candidates(pairs, cf.as_raters(train), train), kind, support)
    assert rows(found) == rows(cf.top_neighbors(every, k).select(found.columns))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "Window" not in plan and "Generate" not in plan


def test_biases(spark, toy):
    b = cf.baseline_biases(toy[0])
    bu = b.users.where("user_id = 1").first().bu
    bi = b.items.where("movie_id = 4").first().bi
    assert (round(bu, 6), round(bi, 6)) == (0.11188, 0.008861)


def test_folds_depend_on_key_only(spark, small):
    kept = jobs.prepared(spark, small).kept
    a = rows(cf.assign_folds(kept))
    b = rows(cf.assign_folds(kept.withColumn("rating", F.lit(1.0)).repartition(5)))
    assert a == b
    assert {r[2] for r in a} <= {0, 1, 2, 3, 4}


def test_held_out_fold_does_not_leak(spark, small):
    kept = jobs.prepared(spark, small).kept
    train, test = cf.cv_splits(kept)
    leak = train.join(test, ["split", "user_id", "movie_id"])
    assert leak.count() == 0
    assert train.count() == 4 * kept.count()
