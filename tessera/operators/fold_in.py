"""New factors for users or movies without training the model again.

With the movies' factors left as they are, a user's best factor vector follows
from a small linear system: sums over the user's own ratings of products of
the movies' factors.  Spark adds these sums up per user, so a user with very
many ratings is spread over tasks, and one row per user is left to solve.  The
same holds for movies, with the users' factors left as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.recommend import FactorSettings, recommended_ids, training_rows
from tessera.operators.top_scores import top_scores


def solve_factors(rows: DataFrame, fixed: DataFrame, own: str, other: str,
                  settings: FactorSettings = FactorSettings()) -> DataFrame:
    """Least-squares factors of every ``own`` id in ``rows``.

    ``rows`` has the id columns ``own`` and ``other`` and a ``rating``, repeats
    counting again; ``fixed`` has ``id, features`` of the ``other`` side.  Rows
    without fixed factors are left out.  The penalty is the squared length of
    the new vector times the regularization and the number of rows.  Returns
    ``own, n_ratings, mse, features``.
    """
    rank = settings.rank
    known = rows.join(fixed.select(F.col("id").alias(other), "features"), other).select(
        own, F.col("rating").cast("double").alias("rating"),
        *[F.col("features")[i].cast("double").alias(f"x{i}") for i in range(rank)])
    x = [F.col(f"x{i}") for i in range(rank)]
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = known.groupBy(own).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating") * F.col("rating")).alias("squares"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"),
        F.array(*[F.sum(x[i] * F.col("rating")) for i in range(rank)]).alias("targets"))
    upper = tuple(np.array(pairs).T)

    @F.pandas_udf("features array<float>, mse double")
    def solve(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for n, squares, products, targets in batches:
            matrix = np.zeros((len(n), rank, rank))
            matrix[:, *upper] = matrix[:, upper[1], upper[0]] = np.stack(products)
            target, n = np.stack(targets)[:, :, None], n.to_numpy()
            found = np.linalg.solve(matrix + settings.reg_param * n[:, None, None] * np.eye(rank), target)
            error = squares.to_numpy() + (found * (matrix @ found - 2 * target)).sum((1, 2))
            yield pd.DataFrame({"features": list(found[:, :, 0]), "mse": np.maximum(error, 0) / n})

    solved = sums.withColumn("_solved", solve("n_ratings", "squares", "products", "targets"))
    return solved.select(own, "n_ratings", F.col("_solved.mse").alias("mse"),
                         F.col("_solved.features").alias("features"))


def changed_users(model: ALSModel, ratings: DataFrame, since: int,
                  settings: FactorSettings = FactorSettings()) -> DataFrame:
    """New factors of all users with a rating of a trained movie at or after
    ``since`` (epoch seconds), from all their ratings of trained movies."""
    late = training_rows(ratings.where(F.col("rated_at") >= since))
    users = late.join(model.itemFactors.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    rows = training_rows(ratings).join(users.select("user_id").distinct(), "user_id", "left_semi")
    return solve_factors(rows, model.itemFactors, "user_id", "movie_id", settings)


def new_movies(model: ALSModel, ratings: DataFrame, settings: FactorSettings = FactorSettings()) -> DataFrame:
    """Factors of the movies that the model does not know, from the ratings
    that its users gave them."""
    rows = training_rows(ratings).join(model.itemFactors.select(F.col("id").alias("movie_id")), "movie_id", "left_anti")
    return solve_factors(rows, model.userFactors, "movie_id", "user_id", settings)


def save_updated(model_path: str, new_path: str, users: DataFrame | None = None,
                 movies: DataFrame | None = None) -> ALSModel:
    """Save the model at ``model_path`` as a new one with the factors of
    ``users`` (``user_id, features``) and ``movies`` (``movie_id, features``)
    replaced or added and all others unchanged, and return it."""
    model = ALSModel.load(model_path)
    model.save(new_path)
    for side, key, new, old in (("userFactors", "user_id", users, model.userFactors),
                                ("itemFactors", "movie_id", movies, model.itemFactors)):
        if new is not None:
            new = new.select(F.col(key).cast("int").alias("id"), "features")
            old.join(new, "id", "left_anti").union(new).write.mode("overwrite").parquet(f"{new_path}/{side}")
    return ALSModel.load(new_path)


def refreshed_lists(model: ALSModel, users: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` movie ids, joined by ``::``, of the users in ``users``."""
    chosen = model.userFactors.join(users.select(F.col("user_id").cast("int").alias("id")), "id", "left_semi")
    return recommended_ids(top_scores(chosen, model.itemFactors, n))
