"""Scoring, recommendation and evaluation jobs for the stored model."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.operators import evaluation, recommending
from playmill.operators.factors import FactorModel, Factors, fill_cold_start_predictions
from playmill.operators.history import HISTORY, PLAY_FIELDS, STREAM
from playmill.operators.least_squares import fold_in
from playmill.operators.recommending import (
    DEFAULT_NUM_CANDIDATES,
    DEFAULT_TOP_K,
    recommend_songs_for_users,
    recommend_users_for_songs,
)
from playmill.operators.training import DEFAULT_TRAINING_SETTINGS
from playmill.runtime import new_run_dir, run_concurrently
from playmill.schemas import PREDICTION, ENTITY_TYPE_NAMES, SONG, USER
from playmill.sources.inputs import InputTables
from playmill.sources.models import ModelStore
from playmill.sources.tables import save


def run_serving_lists(
    model: FactorModel,
    log: DataFrame,
    output: str,
    candidates: int = DEFAULT_NUM_CANDIDATES,
) -> DataFrame:
    """Overwrite ``output/lists`` with one recommendation array per known user in the log."""
    recommendations = recommending.serving_lists(
        model.users.only(log), model.songs, candidates
    )
    return save(recommendations, f"{output}/lists")


def run_churn(
    model: FactorModel,
    new_model: FactorModel,
    output: str,
    candidates: int = DEFAULT_NUM_CANDIDATES,
) -> DataFrame:
    """Write per-user recommendation churn between the two models to ``output/churn``."""
    return save(
        evaluation.compute_recommendation_churn(model, new_model, candidates),
        f"{output}/churn",
    )


def run_fold_in_users(
    model: FactorModel,
    log: DataFrame,
    output: str,
    regularisation: float = DEFAULT_TRAINING_SETTINGS.regularisation,
    list_length: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Fold the log's new users into the model without retraining and return their top songs.

    The extended model is published to ``output/models``; existing vectors are unchanged.
    """
    new_factors = fold_in(model, log, USER, regularisation)
    return _extend_and_publish_model(
        model,
        new_factors,
        output,
        lambda: recommend_songs_for_users(new_factors, model.songs, list_length),
    )


def run_fold_in_songs(
    model: FactorModel,
    log: DataFrame,
    output: str,
    regularisation: float = DEFAULT_TRAINING_SETTINGS.regularisation,
    list_length: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Fold the log's new songs into the model without retraining and return their top users.

    The extended model is published to ``output/models``; existing vectors are unchanged.
    """
    new_factors = fold_in(model, log, SONG, regularisation)
    return _extend_and_publish_model(
        model,
        new_factors,
        output,
        lambda: recommend_users_for_songs(new_factors, model.users, list_length),
    )


def _extend_and_publish_model(
    model: FactorModel,
    new_factors: Factors,
    output: str,
    recommend: Callable[[], DataFrame],
) -> DataFrame:
    """Publish ``model`` extended with ``new_factors`` and return their recommendations."""
    spark = new_factors.rows.sparkSession
    extended_model = model.with_side(model.side(new_factors.key).plus(new_factors))
    store = ModelStore(spark, f"{output}/models")
    fold_in_counts = {ENTITY_TYPE_NAMES[new_factors.key]: new_factors.max_rows}
    recommendations, _ = run_concurrently(
        spark,
        recommend,
        lambda: store.publish(extended_model, folded_in=fold_in_counts),
    )
    return recommendations.withColumn("used_rows", F.col("fitted_rows")).drop(
        "fitted_rows"
    )


def score_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored play; cold-start rows get 0 and a label for which vector is missing."""
    inputs = InputTables(spark, data_dir)
    scored = fill_cold_start_predictions(inputs.model().score(inputs.plays()))
    return scored.select(*PLAY_FIELDS, PREDICTION, "missing")


def stored_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report RMSE on the history and log, with missing predictions before and after filling."""
    inputs = InputTables(spark, data_dir)
    model = inputs.model()

    def evaluate(plays: DataFrame, origin: str) -> DataFrame:
        return evaluation.compute_error_metrics(
            fill_cold_start_predictions(model.score(plays))
        ).select(
            F.lit(origin).alias("origin"),
            "scored_rows",
            F.col("cold_rows").alias("bad_before"),
            F.col("unfilled_rows").alias("bad_after"),
            "rmse_filled",
            "rmse_known",
        )

    return evaluate(inputs.plays(), HISTORY).unionByName(evaluate(inputs.log(), STREAM))


def top_songs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 songs for every user in the model."""
    model = InputTables(spark, data_dir).model()
    return recommend_songs_for_users(model.users, model.songs)


def top_users_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users for every song in the model."""
    model = InputTables(spark, data_dir).model()
    return recommend_users_for_songs(model.songs, model.users)


def approx_top_songs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 20 songs, probing only the nearest index cells."""
    model = InputTables(spark, data_dir).model()
    return recommend_songs_for_users(
        model.users, model.songs, reach=recommending.APPROX_SEARCH_REACH
    )


def active_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a serving table with one recommendation array per user active in the log."""
    inputs = InputTables(spark, data_dir)
    return run_serving_lists(
        inputs.model(), inputs.log(), new_run_dir(spark, "serving-lists")
    )


def unheard_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 songs for every known user, excluding songs they have already played."""
    inputs = InputTables(spark, data_dir)
    model = inputs.model()
    return recommend_songs_for_users(
        model.users, model.songs, DEFAULT_TOP_K, heard=inputs.all_plays()
    )


def fallback_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend songs for every user, falling back to the most popular for cold-start users."""
    inputs = InputTables(spark, data_dir)
    return recommending.recommend_with_fallback(inputs.model(), inputs.all_plays())


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend songs for users first seen in the stream, fitting only their vectors."""
    inputs = InputTables(spark, data_dir)
    return run_fold_in_users(
        inputs.model(), inputs.log(), new_run_dir(spark, "new-users")
    )


def fold_in_new_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend users for songs first seen in the stream, without retraining."""
    inputs = InputTables(spark, data_dir)
    return run_fold_in_songs(
        inputs.model(), inputs.log(), new_run_dir(spark, "new-songs")
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's top 20 recommendations against their subsequent plays."""
    inputs = InputTables(spark, data_dir)
    return evaluation.compute_ranking_metrics(
        inputs.model(), inputs.log(), DEFAULT_NUM_CANDIDATES
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure catalog coverage and compare each song's exposure with its listener count."""
    inputs = InputTables(spark, data_dir)
    return evaluation.compute_song_exposure(
        inputs.model(), inputs.plays(), DEFAULT_NUM_CANDIDATES
    )
