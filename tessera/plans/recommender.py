"""The whole recommender job: parse ``::``-separated rating lines, fit the
factor model once, report its training size and error, list one user's
rated titles and top titles, and give every user a ``::``-joined list.

:class:`RecommenderJob` fits lazily and keeps the model, so every output of
one job comes from the same fit.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import fold_in
from tessera.operators import recommend as rec
from tessera.operators.ratings import user_history_titles
from tessera.sources.delimited import read_colon_ratings
from tessera.session import checkpoint_root, scratch_path
from tessera.tables import read_table

log = logging.getLogger(__name__)


@dataclass
class RecommenderJob:
    """One factor model over ``ratings`` and everything derived from it.

    The training rows are persisted on first use, since the count, the fit
    and the error all read them; a lost executor's share is recomputed from
    lineage.  Call :meth:`release` when the job's outputs are written.
    """

    ratings: DataFrame
    movies: DataFrame
    settings: rec.FactorSettings = rec.FactorSettings()
    _model: ALSModel | None = field(default=None, init=False, repr=False)
    _training: DataFrame | None = field(default=None, init=False, repr=False)

    @property
    def training(self) -> DataFrame:
        if self._training is None:
            self._training = rec.training_rows(self.ratings).persist(StorageLevel.MEMORY_AND_DISK)
        return self._training

    @property
    def model(self) -> ALSModel:
        if self._model is None:
            self._model = rec.fit_factors(self.training, self.settings)
        return self._model

    def fit(self) -> ALSModel:
        """Fit the model now, if that has not happened yet."""
        return self.model

    def factors(self) -> DataFrame:
        return rec.model_factors(self.model)

    def predictions(self) -> DataFrame:
        return rec.predict_pairs(self.model, self.training)

    def training_mse(self) -> DataFrame:
        return rec.training_mse(self.model, self.training)

    def recommend_user(self, user: int = 384, n: int = 20) -> DataFrame:
        return rec.recommend_for_user(self.model, self.movies, user, n)

    def recommend_all(self, n: int = 10) -> DataFrame:
        return rec.recommend_for_all(self.model, n)

    def user_history(self, user: int = 384) -> DataFrame:
        return user_history_titles(self.ratings, self.movies, user)

    def release(self) -> None:
        """Drop the persisted training rows (the model's factors stay)."""
        if self._training is not None:
            self._training.unpersist()


def run_recommender(spark: SparkSession, colon_ratings_path: str, movies: DataFrame,
                    out_dir: str, user: int = 384, seed: int = 42) -> tuple[RecommenderJob, DataFrame]:
    """Run the whole job and return the all-user lists.

    The training row count and error are logged; the user's rated titles and
    top titles are written as JSON Lines under ``out_dir/user_history`` and
    ``out_dir/user_top_titles`` (one user's history can be large, so it is
    not pulled to the driver).  The parsed rating lines are persisted while
    these outputs are produced and released afterwards; the returned lists
    depend only on the model.
    """
    base = out_dir.rstrip("/")
    ratings = read_colon_ratings(spark, colon_ratings_path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        job = RecommenderJob(ratings, movies, rec.FactorSettings(seed=seed))
        log.info("training rows: %d", job.training.count())
        mse = job.training_mse().first()
        log.info("training mean squared error: %s", mse["mse"] if mse else None)
        job.user_history(user).write.mode("overwrite").json(f"{base}/user_history")
        job.recommend_user(user, 20).write.mode("overwrite").json(f"{base}/user_top_titles")
        log.info("titles of user %d written under %s", user, base)
        recommendations = job.recommend_all(10)
    finally:
        ratings.unpersist()
    job.release()
    return job, recommendations


def update_users(spark: SparkSession, model_path: str, ratings: DataFrame, since: int, new_path: str,
                 settings: rec.FactorSettings = rec.FactorSettings(), n: int = 10) -> DataFrame:
    """Refresh the lists of all users who rated at or after ``since`` without
    training again, new users included.

    The model saved at ``model_path`` is left as it is; one with the new user
    factors is saved at ``new_path``, a new folder.  Returns ``user_id,
    n_ratings, mse, recommendations`` for each refreshed user.
    """
    checkpoint_root(spark)
    users = fold_in.changed_users(ALSModel.load(model_path), ratings, since, settings).checkpoint()
    model = fold_in.save_updated(model_path, new_path, users)
    return (users.select(F.col("user_id").cast("long"), "n_ratings", "mse")
            .join(fold_in.refreshed_lists(model, users, n), "user_id"))


# --- jobs over a table folder ---------------------------------------------
# Each call fits its own model, so it always reflects the tables as they are.
# To take several outputs from one fit, hold a RecommenderJob.


def _fitted_job(spark: SparkSession, folder: str, seed: int = 42) -> RecommenderJob:
    """A job whose model is fitted and whose training rows are released."""
    job = RecommenderJob(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"),
                         rec.FactorSettings(seed=seed))
    try:
        job.fit()
    finally:
        job.release()
    return job


def als_train_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted_job(spark, folder).factors()


def als_predict_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted_job(spark, folder).predictions()


def als_training_mse_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted_job(spark, folder).training_mse()


def als_recommend_user_from_tables(spark: SparkSession, folder: str, user: int = 384,
                                   n: int = 20) -> DataFrame:
    return _fitted_job(spark, folder).recommend_user(user, n)


def als_holdout_mse_from_tables(spark: SparkSession, folder: str,
                                cutoff: int = 1782864000, seed: int = 42) -> DataFrame:
    return rec.holdout_mse(read_table(spark, folder, "ratings"), cutoff,
                           rec.FactorSettings(seed=seed))


def als_update_users_from_tables(spark: SparkSession, folder: str,
                                 cutoff: int = 1782864000, seed: int = 42) -> DataFrame:
    """Train on ratings before ``cutoff``, then refresh users who rated later."""
    ratings, settings = read_table(spark, folder, "ratings"), rec.FactorSettings(seed=seed)
    trained = scratch_path(spark, "trained-model")
    rec.fit_factors(rec.training_rows(ratings.where(F.col("rated_at") < cutoff)), settings).save(trained)
    return update_users(spark, trained, ratings, cutoff, scratch_path(spark, "updated-model"), settings)
