"""The movies that score highest for each user, without scoring every pair.

A score is the dot product of two factor vectors, so it is never above the
product of their lengths.  The longest movie vectors, a fixed number of them,
give each user a score that the whole list will reach at least.  Only movies
long enough to reach it are scored, block by block, and each user's best rows
of all blocks make up the exact list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2048  # vectors of a side that are multiplied at once
PART = 32_768  # vectors of a side in one partition
LONGEST = 2048  # movies that pass through the driver for the first bound
SLACK = 1e-9  # share by which rounding may move a score in doubles
ROUNDING = 1e-5  # the same in single precision, as a share of the vectors' lengths


def _length(features: str) -> F.Column:
    squares = F.transform(features, lambda x: x.cast("double") * x)
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _blocks(vectors: DataFrame, order: str) -> DataFrame:
    """``id, features, least`` packed into rows of up to ``BLOCK`` vectors that
    are neighbours by ``order``; ``first`` is the block's smallest ``order``."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                some = batch.iloc[start:start + BLOCK]
                yield pd.DataFrame({"first": [some[order].iloc[0]], "ids": [some["id"].to_numpy()],
                                    "features": [np.concatenate(some["features"].to_numpy())],
                                    "least": [some["least"].to_numpy()]})

    parts = max(1, -(-vectors.count() // PART))
    return (vectors.repartitionByRange(parts, order, "id").sortWithinPartitions(order, "id")
            .mapInPandas(pack, "first double, ids array<int>, features array<float>, least array<double>")
            .repartition(parts))  # packed once, not again for every partition of the other side


def top_scores(users: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """``user_id`` and ``recommendations``, the ``n`` movies of highest score
    with ``movie_id`` and ``rating``, highest first, ties to the smaller id.

    ``users`` and ``movies`` have the columns ``id, features``.
    """
    movies = movies.select("id", "features", _length("features").alias("length"))
    longest = movies.orderBy(F.desc("length"), "id").limit(LONGEST).select("features").collect()
    known = np.array([row["features"] for row in longest], float).T

    @F.pandas_udf("double")
    def reached(features: pd.Series) -> pd.Series:
        if known.shape[-1] < n:
            return pd.Series(-np.inf, features.index)
        found = [np.partition(np.stack(features.iloc[i:i + 256]).astype(float) @ known, -n, axis=1)[:, -n]
                 for i in range(0, len(features), 256)]
        return pd.Series(np.concatenate(found) if found else [], features.index, float)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                u = row.features.reshape(len(row.ids), -1)
                m = row.movie_features.reshape(len(row.movie_ids), -1)
                # Single precision finds the candidates, which are then scored in doubles.
                rounding = ROUNDING * np.linalg.norm(u, axis=1) * np.linalg.norm(m, axis=1).max()
                enough = u @ m.T >= (row.least - rounding).astype("f4")[:, None]
                user, movie = np.divmod(np.flatnonzero(enough), len(m))
                found = pd.DataFrame({"user_id": row.ids[user], "movie_id": row.movie_ids[movie],
                                      "rating": np.einsum("ij,ij->i", u[user].astype(float), m[movie].astype(float))})
                yield (found.sort_values(["rating", "movie_id"], ascending=[False, True])
                       .groupby("user_id", sort=False).head(n))

    least = F.col("reached") - F.abs("reached") * SLACK
    # The length that a movie needs to reach a user's list.
    needed = F.when(F.col("length") > 0, F.col("least") / F.col("length") * (1 - SLACK)).otherwise(F.lit(0.0))
    wanted = (users.select("id", "features", _length("features").alias("length"), reached("features").alias("reached"))
              .select("id", "features", "length", least.alias("least")).withColumn("needed", needed))
    offered = movies.select("id", "features", (-F.col("length")).alias("shortness"), F.lit(0.0).alias("least"))
    pairs = _blocks(wanted, "needed").join(
        _blocks(offered, "shortness").select(F.col("first").alias("shortness"), F.col("ids").alias("movie_ids"),
                                             F.col("features").alias("movie_features")),
        F.col("first") <= -F.col("shortness"))
    scored = pairs.select("ids", "features", "least", "movie_ids", "movie_features").mapInPandas(
        score, "user_id int, movie_id int, rating double")
    rows = F.sort_array(F.collect_list(F.struct((-F.col("rating")).alias("below"), "movie_id", "rating")))
    return scored.groupBy("user_id").agg(F.transform(
        F.slice(rows, 1, n), lambda r: F.struct(r["movie_id"], r["rating"])).alias("recommendations"))
