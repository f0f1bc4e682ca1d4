"""Neighbourhood collaborative filtering over users.

Every table carries a ``split`` column.  A single train/test split uses
split 0; k-fold cross-validation replicates each rating into the training
set of every other fold, so all folds train together in one plan (joins and
groupings simply include ``split``) instead of one plan per fold.

Building blocks:

* user similarity from co-rated movies (MSD or cosine): the raters of a movie
  travel to each of them as one array, so a shuffle moves one row per rating
  instead of one per pair of users; the activity filter caps raters per movie,
  so the work is linear in the ratings;
* baseline biases by alternating regularised least squares, one checkpoint
  per half-step so the loop's plan stays short;
* neighbour rows: for each (user, movie) to score, the k most similar users
  who rated that movie in training, chosen for a block of users at a time
  (:mod:`nearest_raters`);
* the four estimators (basic, with means, with z-scores, baseline), all
  computed from one aggregate over the neighbour rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.operators.nearest_raters import nearest_raters
from ratinglens.session import cut_lineage, materialize

FOLDS = 5
SEED = 42
K = 40
MIN_K = 1
MIN_SUPPORT = 1
RATING_LOW, RATING_HIGH = 0.0, 5.0
RATINGS_PER_PARTITION = 25_000
MODELS = ("knn_basic", "knn_with_means", "knn_with_zscore", "knn_baseline")


def fold_of(user_id: Column, movie_id: Column, seed: int = SEED, folds: int = FOLDS) -> Column:
    """Fold of a rating key: first 8 hex digits of MD5('seed:user:movie') modulo folds."""
    h = F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), user_id.cast("string"),
                                      movie_id.cast("string"))), 1, 8)
    return (F.conv(h, 16, 10).cast("long") % F.lit(folds)).cast("int")


def assign_folds(kept: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """(user_id, movie_id, fold) for every kept rating; the fold depends on the key alone."""
    return kept.select("user_id", "movie_id",
                       fold_of(F.col("user_id"), F.col("movie_id"), seed, folds).alias("fold"))


def cv_splits(kept: DataFrame, folds: int = FOLDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of every fold, keyed by ``split`` = held-out fold."""
    rows = kept.select("user_id", "movie_id", "rating",
                       fold_of(F.col("user_id"), F.col("movie_id"), seed, folds).alias("fold"))
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    train = rows.select(F.explode(others).alias("split"), "user_id", "movie_id", "rating")
    test = rows.select(F.col("fold").alias("split"), "user_id", "movie_id", "rating")
    return train, test


def holdout_split(kept: DataFrame, held_out: int = 0, folds: int = FOLDS,
                  seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """One split: training rows outside fold ``held_out``, test rows inside it (split 0)."""
    rows = kept.select("user_id", "movie_id", "rating",
                       fold_of(F.col("user_id"), F.col("movie_id"), seed, folds).alias("fold"))
    train = rows.where(F.col("fold") != held_out).select(
        F.lit(0).alias("split"), "user_id", "movie_id", "rating")
    test = rows.where(F.col("fold") == held_out).select(
        F.lit(0).alias("split"), "user_id", "movie_id", "rating")
    return train, test


def full_training(kept: DataFrame) -> DataFrame:
    """All kept ratings as the training rows of split 0."""
    return kept.select(F.lit(0).alias("split"), "user_id", "movie_id", "rating")


def user_stats(train: DataFrame) -> DataFrame:
    """(split, user_id, n_ratings, mean_rating, std_rating): population deviation."""
    return train.groupBy("split", "user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        F.coalesce(F.stddev_pop("rating"), F.lit(0.0)).alias("std_rating"))


def global_stats(train: DataFrame) -> DataFrame:
    """(split, mu, sigma): mean and population deviation of all training ratings."""
    return train.groupBy("split").agg(F.avg("rating").alias("mu"),
                                      F.coalesce(F.stddev_pop("rating"), F.lit(0.0)).alias("sigma"))


def user_rating_stats(kept: DataFrame) -> DataFrame:
    """Per-user count, mean and population deviation of kept ratings, with the global mean."""
    train = full_training(kept)
    stats = user_stats(train)
    g = global_stats(train).select("split", F.col("mu").alias("global_mean"))
    return (stats.join(F.broadcast(g), "split")
            .select("user_id", "n_ratings", "mean_rating", "std_rating", "global_mean"))


def partitions_for(train: DataFrame) -> int:
    """Partitions for rows that unfold to one per rater: their few shuffled bytes say little about the work."""
    return max(int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               -(-train.count() // RATINGS_PER_PARTITION))


def as_raters(train: DataFrame) -> DataFrame:
    """Training rows as a neighbour's: split, movie_id, neighbor_id, neighbor_rating."""
    return train.select("split", "movie_id", F.col("user_id").alias("neighbor_id"),
                        F.col("rating").alias("neighbor_rating"))


def meet_raters(pairs: DataFrame, raters: DataFrame, partitions: int, later_only: bool = False) -> DataFrame:
    """Every row of ``pairs`` with each other rater of its movie, partitioned by user.

    With ``later_only``, only raters with a larger id than the user.  The
    raters' columns follow those of ``pairs``.
    """
    terms = [c for c in raters.columns if c not in ("split", "movie_id")]
    lists = (raters.groupBy("split", "movie_id").agg(F.sort_array(F.collect_list(F.struct("neighbor_id", *[
        t for t in terms if t != "neighbor_id"]))).alias("r"))
             .select("split", "movie_id", *[F.col("r")[t].alias(t) for t in terms]))
    met = pairs.join(keyed(lists), ["split", "movie_id"])
    if later_only:
        after = F.array_position("neighbor_id", F.col("user_id")).cast("int") + 1
        met = met.select(*pairs.columns, *[F.slice(t, after, F.size(t)).alias(t) for t in terms])
    other = F.col("neighbor_id") > F.col("user_id") if later_only else F.col("neighbor_id") != F.col("user_id")
    return (met.repartition(partitions, "user_id")
            .select(*pairs.columns, F.explode(F.arrays_zip(*terms)).alias("r"))
            .select(*pairs.columns, *[F.col("r")[t].alias(t) for t in terms]).where(other))


def co_rating_sums(train: DataFrame, partitions: int, later_only: bool = False) -> DataFrame:
    """Per split, user_id and neighbor_id: the sums over their shared movies that similarities need."""
    ru, rv = F.col("rating"), F.col("neighbor_rating")
    return (meet_raters(train.select("split", "user_id", "movie_id", "rating"), as_raters(train), partitions, later_only)
            .groupBy("split", "user_id", "neighbor_id")
            .agg(F.count(F.lit(1)).alias("n_common"), F.sum((ru - rv) * (ru - rv)).alias("sq"), F.sum(ru * rv).alias("uv"),
                 F.sum(ru * ru).alias("uu"), F.sum(rv * rv).alias("vv")))


def msd_sim() -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.col("sq") / F.col("n_common"))


def cosine_sim() -> Column:
    den = F.sqrt(F.col("uu") * F.col("vv"))
    return F.when(den > 0, F.col("uv") / den).otherwise(F.lit(0.0))


SIMILARITIES = {"msd": msd_sim, "cosine": cosine_sim}


def with_similarity(sums: DataFrame, kind: str = "msd", min_support: int = MIN_SUPPORT) -> DataFrame:
    """Rows of ``sums`` with enough shared movies and a positive similarity ``sim``, which replaces the sums."""
    return (sums.where(F.col("n_common") >= min_support).withColumn("sim", SIMILARITIES[kind]())
            .where(F.col("sim") > 0).drop("sq", "uv", "uu", "vv"))


def user_similarity(train: DataFrame, kind: str = "msd", min_support: int = MIN_SUPPORT) -> DataFrame:
    """(split, user_id, other_id, n_common, sim) for ordered pairs with sim > 0, both orders."""
    u, v = F.col("user_id"), F.col("neighbor_id")
    both = F.explode(F.array(F.struct(u.alias("a"), v.alias("b")), F.struct(v.alias("a"), u.alias("b"))))
    sums = co_rating_sums(train, partitions_for(train), later_only=True)
    return (with_similarity(sums, kind, min_support).select("split", "n_common", "sim", both.alias("p"))
            .select("split", F.col("p.a").alias("user_id"), F.col("p.b").alias("other_id"),
                    "n_common", "sim"))


def keyed(table: DataFrame) -> DataFrame:
    """Hint for joining a table with one row per user, movie or pair.

    Such tables grow with the ratings, so they meet the other side by a
    shuffle and are never gathered in the driver for a broadcast.
    """
    return table.hint("shuffle_hash")


@dataclass(frozen=True)
class Biases:
    """Baseline model: global mean, user biases and movie biases per split."""

    mu: DataFrame
    users: DataFrame
    items: DataFrame

    def table(self) -> DataFrame:
        """(split, kind, id, bias) with kind 'global' (id 0), 'user' or 'movie'."""
        return (self.mu.select("split", F.lit("global").alias("kind"), F.lit(0).cast("long").alias("id"),
                               F.col("mu").alias("bias"))
                .unionByName(self.users.select("split", F.lit("user").alias("kind"),
                                               F.col("user_id").alias("id"), F.col("bu").alias("bias")))
                .unionByName(self.items.select("split", F.lit("movie").alias("kind"),
                                               F.col("movie_id").alias("id"), F.col("bi").alias("bias"))))


def baseline_biases(train: DataFrame, epochs: int = 10, reg_i: float = 10.0,
                    reg_u: float = 15.0) -> Biases:
    """Alternating least squares for mu + b_u + b_i, from zero biases.

    Each epoch sets every b_i from the current b_u, then every b_u from the
    new b_i.  Each epoch's result is checkpointed, so a lost executor costs
    one epoch, not the whole loop, and the plan of an epoch never grows.  The
    ratings are kept once by user and once by movie, so an epoch moves only
    biases and partial sums.
    """
    mu = global_stats(train).select("split", "mu")
    rows = (train.select("split", "user_id", "movie_id", "rating").join(F.broadcast(mu), "split")
            .select("split", "user_id", "movie_id", (F.col("rating") - F.col("mu")).alias("res")))
    by_user = rows.repartition("split", "user_id").persist()
    by_movie = by_user.repartition("split", "movie_id").persist()
    # Spark reuses the partitioning of a kept table only once the table is filled.
    by_user.count()
    by_movie.count()
    bu = None
    bi = None
    for e in range(epochs):
        with_bu = by_movie if bu is None else by_user.join(keyed(bu), ["split", "user_id"])
        item_res = F.col("res") if bu is None else F.col("res") - F.col("bu")
        bi = (with_bu.groupBy("split", "movie_id")
              .agg((F.sum(item_res) / (F.lit(reg_i) + F.count(F.lit(1)))).alias("bi")))
        if e == epochs - 1:
            bi = cut_lineage(bi)
        bu = cut_lineage(by_movie.join(keyed(bi), ["split", "movie_id"]).groupBy("split", "user_id")
                         .agg((F.sum(F.col("res") - F.col("bi"))
                               / (F.lit(reg_u) + F.count(F.lit(1)))).alias("bu")))
    if bi is None:
        bi = rows.select("split", "movie_id").distinct().withColumn("bi", F.lit(0.0))
        bu = rows.select("split", "user_id").distinct().withColumn("bu", F.lit(0.0))
    by_user.unpersist()
    by_movie.unpersist()
    return Biases(mu=mu, users=bu, items=bi)


def rater_terms(train: DataFrame, stats: DataFrame, gstats: DataFrame,
                biases: Biases | None = None, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Training rows as a neighbour's: split, movie_id, neighbor_id and the rating as each
    of ``models`` weighs it (as it is, centred, standardised, above the baseline).

    Computed once per rating, so that the many neighbour rows need no join for them.
    """
    rows = (train.join(keyed(stats), ["split", "user_id"]).join(F.broadcast(gstats), "split"))
    s_v = F.when(F.col("std_rating") == 0, F.col("sigma")).otherwise(F.col("std_rating"))
    centred = F.col("rating") - F.col("mean_rating")
    terms = {"knn_basic": F.col("rating").alias("neighbor_rating"), "knn_with_means": centred.alias("centred"),
             "knn_with_zscore": F.when(s_v > 0, centred / s_v).otherwise(F.lit(0.0)).alias("standardised")}
    if biases is not None:
        rows = (rows.join(keyed(biases.users), ["split", "user_id"], "left")
                .join(keyed(biases.items), ["split", "movie_id"], "left"))
        b_vi = F.col("mu") + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0))
        terms["knn_baseline"] = (F.col("rating") - b_vi).alias("above_baseline")
    return rows.select("split", "movie_id", F.col("user_id").alias("neighbor_id"),
                       *[term for model, term in terms.items() if model in models])


def neighbor_candidates(pairs: DataFrame, raters: DataFrame, train: DataFrame) -> DataFrame:
    """Every training rater v of movie i who shares a training movie with u, for each pair (u, i).

    Columns: split, user_id, movie_id, those of ``raters`` and the sums of :func:`co_rating_sums`.
    One row per candidate: for few pairs.  :func:`nearest_raters.nearest_raters` serves many.
    """
    partitions = partitions_for(train)
    return (meet_raters(pairs.select("split", "user_id", "movie_id"), raters, partitions)
            .join(co_rating_sums(train, partitions).hint("merge"), ["split", "user_id", "neighbor_id"]))


def top_neighbors(candidates: DataFrame, k: int = K, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """The k candidates with the highest sim per pair, ties by smaller neighbor_id, rank 1..k."""
    w = (Window.partitionBy(*extra_keys, "split", "user_id", "movie_id")
         .orderBy(F.col("sim").desc(), F.col("neighbor_id").asc()))
    return (candidates.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def rating_neighbors(pairs: DataFrame, train: DataFrame, kind: str = "msd", min_support: int = MIN_SUPPORT,
                     k: int = K) -> DataFrame:
    """(split, user_id, movie_id, rank, neighbor_id, sim, neighbor_rating)."""
    return nearest_raters(pairs, as_raters(train), train, [(kind, min_support)], k, partitions_for(train)).drop("measure")


def neighbor_sums(neighbors: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per pair: actual_k, the weight sum and the numerators of all estimators.

    ``neighbors`` are the chosen neighbours with the columns of :func:`rater_terms`.
    """
    w = F.col("sim")
    terms = {"num_basic": "neighbor_rating", "num_means": "centred", "num_z": "standardised",
             "num_base": "above_baseline"}
    return neighbors.groupBy(*extra_keys, "split", "user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("actual_k"), F.sum(w).alias("sw"),
        *[F.sum(w * F.col(term)).alias(name) for name, term in terms.items() if term in neighbors.columns])


def _clip(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(RATING_LOW)), F.lit(RATING_HIGH))


def estimates(pairs: DataFrame, sums: DataFrame, train: DataFrame, stats: DataFrame,
              gstats: DataFrame, biases: Biases | None, min_k: Column | int = MIN_K,
              models: tuple[str, ...] = MODELS, extra_keys: tuple[str, ...] = (),
              clip: bool = True) -> DataFrame:
    """Estimates of every pair for each model, one row per (model, pair).

    Columns: model, split, user_id, movie_id[, rating], estimate, actual_k,
    was_impossible.  A missing user or movie makes the neighbourhood models
    impossible (training mean); the baseline model just drops its terms.
    """
    users = stats.select("split", "user_id", F.col("mean_rating").alias("mu_u"),
                         F.col("std_rating").alias("s_u"), F.lit(True).alias("u_known"))
    items = train.select("split", "movie_id").distinct().withColumn("i_known", F.lit(True))
    keys = [*extra_keys, "split", "user_id", "movie_id"]
    base = (pairs.join(keyed(sums), keys, "left")
            .join(keyed(users), ["split", "user_id"], "left")
            .join(keyed(items), ["split", "movie_id"], "left")
            .join(F.broadcast(gstats), "split"))
    if biases is not None:
        base = (base.join(keyed(biases.users), ["split", "user_id"], "left")
                .join(keyed(biases.items), ["split", "movie_id"], "left"))
    known = F.coalesce("u_known", F.lit(False)) & F.coalesce("i_known", F.lit(False))
    k_ok = F.coalesce("actual_k", F.lit(0)) >= (min_k if isinstance(min_k, Column) else F.lit(min_k))
    sw = F.col("sw")
    s_u = F.when(F.col("s_u") == 0, F.col("sigma")).otherwise(F.col("s_u"))
    mu = F.col("mu")
    exprs = {}
    if "knn_basic" in models:
        exprs["knn_basic"] = (F.when(known & k_ok, F.col("num_basic") / sw).otherwise(mu),
                              ~(known & k_ok))
    if "knn_with_means" in models:
        exprs["knn_with_means"] = (F.when(~known, mu).when(k_ok, F.col("mu_u") + F.col("num_means") / sw)
                                   .otherwise(F.col("mu_u")), ~known)
    if "knn_with_zscore" in models:
        exprs["knn_with_zscore"] = (F.when(~known, mu)
                                    .when(k_ok, F.col("mu_u") + s_u * F.col("num_z") / sw)
                                    .otherwise(F.col("mu_u")), ~known)
    if "knn_baseline" in models and biases is not None:
        b_ui = mu + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0))
        exprs["knn_baseline"] = (F.when(known & k_ok, b_ui + F.col("num_base") / sw).otherwise(b_ui),
                                 F.lit(False))
    rating = ["rating"] if "rating" in pairs.columns else []
    parts = F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), (_clip(e) if clip else e).alias("estimate"),
                 imp.alias("was_impossible"))
        for m, (e, imp) in exprs.items()])).alias("e")
    return base.select(*keys, *rating,
                       F.coalesce("actual_k", F.lit(0)).cast("int").alias("actual_k"),
                       parts).select(
        F.col("e.model").alias("model"), *keys, *rating, "e.estimate", "actual_k",
        "e.was_impossible")


def knn_predictions(train: DataFrame, test: DataFrame, models: tuple[str, ...] = MODELS,
                    k: int = K, min_k: int = MIN_K, sim: str = "msd",
                    min_support: int = MIN_SUPPORT) -> DataFrame:
    """Held-out estimates of the given models; one row per (model, split, test pair)."""
    stats = user_stats(train)
    gstats = global_stats(train)
    biases = baseline_biases(train) if "knn_baseline" in models else None
    neighbors = nearest_raters(test, rater_terms(train, stats, gstats, biases, models), train, [(sim, min_support)], k,
                               partitions_for(train))
    sums = materialize(neighbor_sums(neighbors), "neighbor_sums")
    return estimates(test, sums, train, stats, gstats, biases, min_k, models)


def error_metrics(predictions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """n_test, MAE and RMSE per key group."""
    e = F.col("estimate") - F.col("rating")
    return predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"))


# Reference SQL (DuckDB dialect), appended to the prepared-table CTEs.
FOLDS_CTE = """
, folded AS (
  SELECT user_id, movie_id, rating,
         CAST(('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':'
                                  || CAST(movie_id AS VARCHAR)), 1, 8))::BIGINT % 5 AS INTEGER) AS fold
  FROM kept)
"""
HOLDOUT_CTE = FOLDS_CTE + """
, train AS (SELECT 0 AS split, user_id, movie_id, rating FROM folded WHERE fold <> 0),
test AS (SELECT 0 AS split, user_id, movie_id, rating FROM folded WHERE fold = 0)
"""
CV_CTE = FOLDS_CTE + """
, train AS (SELECT s.split, user_id, movie_id, rating
            FROM folded, (SELECT CAST(range AS INTEGER) AS split FROM range(5)) s
            WHERE fold <> s.split),
test AS (SELECT fold AS split, user_id, movie_id, rating FROM folded)
"""
FULL_CTE = """
, train AS (SELECT 0 AS split, user_id, movie_id, rating FROM kept)
"""


def _bias_sql(epochs: int = 10, reg_i: int = 10, reg_u: int = 15) -> str:
    """The alternating bias passes unrolled into CTEs bi1, bu1, ..., biN, buN."""
    parts = ["""
, g AS (SELECT split, avg(rating) AS mu, coalesce(stddev_pop(rating), 0) AS sigma
        FROM train GROUP BY split),
r0 AS (SELECT t.split, t.user_id, t.movie_id, t.rating - g.mu AS res
       FROM train t JOIN g USING (split)),
bi1 AS (SELECT split, movie_id, sum(res) / (%d + count(*)) AS bi FROM r0 GROUP BY split, movie_id)""" % reg_i]
    for e in range(1, epochs + 1):
        if e > 1:
            parts.append(f""",
bi{e} AS (SELECT r.split, r.movie_id, sum(r.res - u.bu) / ({reg_i} + count(*)) AS bi
         FROM r0 r JOIN bu{e - 1} u USING (split, user_id) GROUP BY r.split, r.movie_id)""")
        parts.append(f""",
bu{e} AS (SELECT r.split, r.user_id, sum(r.res - b.bi) / ({reg_u} + count(*)) AS bu
         FROM r0 r JOIN bi{e} b USING (split, movie_id) GROUP BY r.split, r.user_id)""")
    parts.append(f""",
bu AS (SELECT * FROM bu{epochs}), bi AS (SELECT * FROM bi{epochs})
""")
    return "".join(parts)


BIASES_CTE = _bias_sql()
SIMS_CTE = """
, ustats AS (SELECT split, user_id, count(*) AS n, avg(rating) AS mu_u,
                    coalesce(stddev_pop(rating), 0) AS s_u FROM train GROUP BY split, user_id),
pairsums AS (
  SELECT a.split, a.user_id, b.user_id AS other_id, count(*) AS n_common,
         sum((a.rating - b.rating) * (a.rating - b.rating)) AS sq,
         sum(a.rating * b.rating) AS uv, sum(a.rating * a.rating) AS uu, sum(b.rating * b.rating) AS vv
  FROM train a JOIN train b ON a.split = b.split AND a.movie_id = b.movie_id
                            AND a.user_id <> b.user_id
  GROUP BY a.split, a.user_id, b.user_id),
msd AS (SELECT split, user_id, other_id, n_common, 1e0 / (1e0 + sq / n_common) AS sim FROM pairsums),
cos AS (SELECT split, user_id, other_id, n_common,
               CASE WHEN uu * vv > 0 THEN uv / sqrt(uu * vv) ELSE 0e0 END AS sim FROM pairsums)
"""


def _neighbors_sql(sims: str = "msd", k: int = 40) -> str:
    return f"""
, cand AS (
  SELECT t.split, t.user_id, t.movie_id, r.user_id AS neighbor_id, s.sim, r.rating AS neighbor_rating
  FROM test t JOIN train r ON r.split = t.split AND r.movie_id = t.movie_id AND r.user_id <> t.user_id
  JOIN {sims} s ON s.split = t.split AND s.user_id = t.user_id AND s.other_id = r.user_id
  WHERE s.sim > 0),
nb AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY split, user_id, movie_id
                               ORDER BY sim DESC, neighbor_id) AS rank FROM cand)
  WHERE rank <= {k})
"""


PREDICTIONS_CTE = BIASES_CTE + SIMS_CTE + _neighbors_sql() + """
, agg AS (
  SELECT nb.split, nb.user_id, nb.movie_id, count(*) AS actual_k, sum(nb.sim) AS sw,
         sum(nb.sim * nb.neighbor_rating) AS n_basic,
         sum(nb.sim * (nb.neighbor_rating - v.mu_u)) AS n_means,
         sum(nb.sim * (nb.neighbor_rating - v.mu_u)
             / CASE WHEN v.s_u = 0 THEN g.sigma ELSE v.s_u END) AS n_z,
         sum(nb.sim * (nb.neighbor_rating - g.mu - coalesce(vb.bu, 0) - coalesce(ib.bi, 0))) AS n_base
  FROM nb JOIN ustats v ON v.split = nb.split AND v.user_id = nb.neighbor_id
  JOIN g ON g.split = nb.split
  LEFT JOIN bu vb ON vb.split = nb.split AND vb.user_id = nb.neighbor_id
  LEFT JOIN bi ib ON ib.split = nb.split AND ib.movie_id = nb.movie_id
  GROUP BY nb.split, nb.user_id, nb.movie_id),
base AS (
  SELECT t.split, t.user_id, t.movie_id, t.rating, coalesce(a.actual_k, 0) AS actual_k,
         a.sw, a.n_basic, a.n_means, a.n_z, a.n_base, g.mu, g.sigma, us.mu_u,
         CASE WHEN us.s_u = 0 THEN g.sigma ELSE us.s_u END AS s_u,
         us.user_id IS NOT NULL AND EXISTS (SELECT 1 FROM train x WHERE x.split = t.split
                                            AND x.movie_id = t.movie_id) AS known,
         g.mu + coalesce(ub.bu, 0) + coalesce(ib.bi, 0) AS b_ui
  FROM test t JOIN g ON g.split = t.split
  LEFT JOIN agg a ON a.split = t.split AND a.user_id = t.user_id AND a.movie_id = t.movie_id
  LEFT JOIN ustats us ON us.split = t.split AND us.user_id = t.user_id
  LEFT JOIN bu ub ON ub.split = t.split AND ub.user_id = t.user_id
  LEFT JOIN bi ib ON ib.split = t.split AND ib.movie_id = t.movie_id),
preds AS (
  SELECT 'knn_basic' AS model, split, user_id, movie_id, rating, actual_k,
         CASE WHEN known AND actual_k >= 1 THEN n_basic / sw ELSE mu END AS raw,
         NOT (known AND actual_k >= 1) AS was_impossible FROM base
  UNION ALL
  SELECT 'knn_with_means', split, user_id, movie_id, rating, actual_k,
         CASE WHEN NOT known THEN mu WHEN actual_k >= 1 THEN mu_u + n_means / sw ELSE mu_u END,
         NOT known FROM base
  UNION ALL
  SELECT 'knn_with_zscore', split, user_id, movie_id, rating, actual_k,
         CASE WHEN NOT known THEN mu WHEN actual_k >= 1 THEN mu_u + s_u * n_z / sw ELSE mu_u END,
         NOT known FROM base
  UNION ALL
  SELECT 'knn_baseline', split, user_id, movie_id, rating, actual_k,
         CASE WHEN known AND actual_k >= 1 THEN b_ui + n_base / sw ELSE b_ui END, false FROM base),
clipped AS (SELECT *, least(greatest(raw, 0e0), 5e0) AS estimate FROM preds)
"""

ASSIGN_FOLDS_SQL = FOLDS_CTE + "SELECT user_id, movie_id, fold FROM folded"
USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       coalesce(stddev_pop(rating), 0) AS std_rating,
       (SELECT avg(rating) FROM kept) AS global_mean
FROM kept GROUP BY user_id
"""
USER_SIMILARITY_MSD_SQL = FULL_CTE + SIMS_CTE + "SELECT user_id, other_id, n_common, sim FROM msd WHERE sim > 0"
USER_SIMILARITY_COSINE_SQL = FULL_CTE + SIMS_CTE + "SELECT user_id, other_id, n_common, sim FROM cos WHERE sim > 0"
BASELINE_BIASES_SQL = FULL_CTE + BIASES_CTE + """
SELECT 'global' AS kind, 0::BIGINT AS id, mu AS bias FROM g
UNION ALL SELECT 'user', user_id, bu FROM bu
UNION ALL SELECT 'movie', movie_id, bi FROM bi
"""
RATING_NEIGHBORS_SQL = HOLDOUT_CTE + SIMS_CTE + _neighbors_sql() + """
SELECT user_id, movie_id, CAST(rank AS INTEGER) AS rank, neighbor_id, sim, neighbor_rating FROM nb
"""


def _model_sql(model: str) -> str:
    return HOLDOUT_CTE + PREDICTIONS_CTE + f"""
SELECT user_id, movie_id, rating, estimate, CAST(actual_k AS INTEGER) AS actual_k, was_impossible
FROM clipped WHERE model = '{model}'
"""


KNN_BASIC_PREDICTIONS_SQL = _model_sql("knn_basic")
KNN_MEANS_PREDICTIONS_SQL = _model_sql("knn_with_means")
KNN_ZSCORE_PREDICTIONS_SQL = _model_sql("knn_with_zscore")
KNN_BASELINE_PREDICTIONS_SQL = _model_sql("knn_baseline")
CROSS_VALIDATE_MODEL_SQL = CV_CTE + PREDICTIONS_CTE + """
SELECT CAST(split AS INTEGER) AS fold, count(*) AS n_test, avg(abs(estimate - rating)) AS mae,
       sqrt(avg((estimate - rating) * (estimate - rating))) AS rmse
FROM clipped WHERE model = 'knn_baseline' GROUP BY split
"""
COMPARE_COLLABORATIVE_MODELS_SQL = CV_CTE + PREDICTIONS_CTE + """
, per_fold AS (
  SELECT model, split, avg(abs(estimate - rating)) AS mae,
         sqrt(avg((estimate - rating) * (estimate - rating))) AS rmse
  FROM clipped GROUP BY model, split)
SELECT p.model, avg(p.mae) AS mae, avg(p.rmse) AS rmse,
       (SELECT avg(CASE WHEN c.was_impossible OR c.actual_k < 1 THEN 1e0 ELSE 0e0 END)
        FROM clipped c WHERE c.model = p.model) AS fallback_share
FROM per_fold p GROUP BY p.model
"""
