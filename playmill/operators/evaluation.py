"""Evaluate predictions and recommendations against observed plays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.columns import explode_rows
from playmill.functions.measures import is_missing, rmse, squared_error
from playmill.operators.baselines import Baselines
from playmill.operators.blending import (
    blended_score_columns,
    join_predictions_and_baselines,
)
from playmill.operators.factors import FactorModel
from playmill.operators.history import has_ids
from playmill.operators.lookup import Dimension, attach
from playmill.operators.recommending import recommend_songs_for_users
from playmill.operators.search import MATCHES, VectorIndex
from playmill.schemas import COUNT, PREDICTION, SONG, SONG_RANK, USER


def error_aggregates() -> dict[str, Column]:
    """Return error aggregates, additive across batches. Requires ``cold`` and a filled ``prediction``."""
    error = squared_error(F.col(PREDICTION))
    return {
        "scored_rows": F.count(COUNT),
        "cold_rows": F.count(F.when(F.col("cold"), F.col(COUNT))),
        "unfilled_rows": F.count(F.when(is_missing(F.col(PREDICTION)), F.col(COUNT))),
        "all_errors": F.sum(error),
        "known_errors": F.sum(F.when(~F.col("cold"), error)),
    }


def sum_errors(predictions: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute :func:`error_aggregates` for each group."""
    return predictions.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in error_aggregates().items())
    )


def add_rmse_columns(error_sums: DataFrame) -> DataFrame:
    """Replace error sums with ``rmse_filled`` (all rows) and ``rmse_known`` (no cold-start rows)."""
    known_rows = F.col("scored_rows") - F.col("cold_rows")
    rmse_columns = {
        "rmse_filled": F.sqrt(F.try_divide("all_errors", "scored_rows")),
        "rmse_known": F.sqrt(F.try_divide("known_errors", known_rows)),
    }
    return error_sums.withColumns(rmse_columns).drop("all_errors", "known_errors")


def compute_error_metrics(predictions: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute row counts and both RMSE metrics per group, ignoring plays with a null count."""
    return add_rmse_columns(sum_errors(predictions, *keys))


def evaluate_baseline(baselines: Baselines, test_plays: DataFrame) -> DataFrame:
    """Compute test RMSE for the baseline and the global mean. Unknown ids fall back to the mean."""
    mean = baselines.mean
    estimate = baselines.estimate(
        F.coalesce("songavg", mean), F.coalesce("useravg", mean)
    )
    return attach(test_plays, *baselines.dimensions()).agg(
        F.count("*").alias("test_rows"),
        F.count_if(F.isnull("songavg") | F.isnull("useravg")).alias("cold_rows"),
        rmse(estimate).alias("rmse"),
        rmse(mean).alias("mean_rmse"),
    )


def compare_predictors(
    plays: DataFrame, model: FactorModel, baselines: Baselines
) -> DataFrame:
    """Compute each predictor's RMSE on the plays that all predictors can score."""
    baseline, first_blend, second_blend = blended_score_columns(baselines).values()
    predictors = {
        "mean": baselines.mean,
        "baseline": baseline,
        "model": F.col(PREDICTION),
        "blend1": first_blend,
        "blend2": second_blend,
    }
    metrics = join_predictions_and_baselines(plays, model, baselines).agg(
        F.count("*").alias("scored_rows"),
        *(rmse(estimate).alias(name) for name, estimate in predictors.items()),
    )
    rows = (
        {
            "predictor": F.lit(name),
            "scored_rows": F.col("scored_rows"),
            "rmse": F.col(name),
        }
        for name in predictors
    )
    return metrics.select(explode_rows(*rows))


def compute_rmse_by_history_size(
    plays: DataFrame, model: FactorModel, baselines: Baselines
) -> DataFrame:
    """Compute baseline, model and blend RMSE, bucketed by the user's number of historical plays.

    ``history_rows`` is a bucket's inclusive lower bound: 0 or a power of two. Every play with a
    non-null count falls in one bucket. ``cold_rows`` counts plays missing a vector or an average.
    The first three metrics fill missing predictions with 0 and missing averages with the global
    mean; the three ``_known`` metrics exclude cold-start rows.
    """
    bucket = F.expr("if(songcount > 0, shiftleft(1L, length(bin(songcount)) - 1), 0)")
    user_buckets = baselines.table(USER).select(USER, bucket.alias("history_rows"))
    bucket_lookup = Dimension.counted(user_buckets, USER, baselines.entity_counts[USER])
    scored = model.score(
        plays.filter(F.isnotnull(COUNT)), *baselines.dimensions(), bucket_lookup
    )
    defaults = {
        PREDICTION: F.lit(0.0),
        "songavg": baselines.mean,
        "useravg": baselines.mean,
    }
    filled_columns = {
        name: F.coalesce(name, default) for name, default in defaults.items()
    }
    scored = scored.withColumns(
        {"cold": F.greatest(*map(F.isnull, defaults)), **filled_columns}
    )

    baseline, _, blended = blended_score_columns(baselines).values()
    estimates = {
        "baseline": baseline,
        "model": F.col(PREDICTION),
        "blend": blended,
    }.items()
    is_known = ~F.col("cold")
    return scored.groupBy(
        F.coalesce("history_rows", F.lit(0)).alias("history_rows")
    ).agg(
        F.count("*").alias("scored_rows"),
        F.count_if("cold").alias("cold_rows"),
        *(rmse(estimate).alias(f"{name}_rmse") for name, estimate in estimates),
        *(
            rmse(F.when(is_known, estimate)).alias(f"{name}_rmse_known")
            for name, estimate in estimates
        ),
    )


def compute_recommendation_churn(
    old_model: FactorModel, new_model: FactorModel, k: int
) -> DataFrame:
    """Count the retained, added and dropped top-``k`` songs for each user in either model.

    The ``status`` is ``gained`` or ``lost`` if the user is in only one model, else ``compared``.
    """

    def get_top_songs(model: FactorModel, column_name: str) -> DataFrame:
        recommendations = VectorIndex(model.songs).search(model.users, k)
        return recommendations.select(USER, F.col(MATCHES)[SONG].alias(column_name))

    joined = get_top_songs(old_model, "before").join(
        get_top_songs(new_model, "after"), USER, "full"
    )
    status = F.when(F.isnull("before"), "gained").when(F.isnull("after"), "lost")
    old_songs, new_songs = (F.coalesce(name, F.array()) for name in ("before", "after"))
    retained_count = F.array_size(F.array_intersect(old_songs, new_songs))
    return joined.select(
        USER,
        status.otherwise("compared").alias("status"),
        retained_count.alias("kept_songs"),
        (F.array_size(new_songs) - retained_count).alias("new_songs"),
        (F.array_size(old_songs) - retained_count).alias("dropped_songs"),
        F.get(old_songs, 0).eqNullSafe(F.get(new_songs, 0)).alias("same_first"),
    )


def compute_ranking_metrics(
    model: FactorModel, test_plays: DataFrame, k: int
) -> DataFrame:
    """Compute precision, recall and reciprocal rank at ``k`` for each user.

    A song is relevant to a user who played it with a count above 0 in ``test_plays``.
    """
    relevant_plays = test_plays.filter(has_ids() & (F.col(COUNT) > 0))
    pairs = _combine_recommendations_and_plays(
        recommend_songs_for_users(model.users.only(relevant_plays), model.songs, k),
        relevant_plays,
    )
    hit_rank = F.when(F.col("played"), F.col(SONG_RANK))
    relevant_count = F.count("played")
    hit_count = F.count(hit_rank)
    user_metrics = pairs.groupBy(USER).agg(
        relevant_count.alias("relevant"),
        hit_count.alias("hits"),
        (hit_count / k).alias(f"precision_at_{k}"),
        (hit_count / relevant_count).alias(f"recall_at_{k}"),
        F.coalesce(1 / F.min(hit_rank), F.lit(0.0)).alias("reciprocal_rank"),
    )
    return user_metrics.join(model.users.rows.select(USER), USER)


def compute_song_exposure(model: FactorModel, plays: DataFrame, k: int) -> DataFrame:
    """Compute recommendation counts, best rank and listener counts for every song in the model."""
    pairs = _combine_recommendations_and_plays(
        recommend_songs_for_users(model.users, model.songs, k), plays.filter(has_ids())
    )
    song_metrics = pairs.groupBy(SONG).agg(
        F.count(SONG_RANK).alias("users"),
        F.min(SONG_RANK).alias("best_rank"),
        F.count("played").alias("listeners"),
        F.count(F.when(F.col("played"), F.col(SONG_RANK))).alias("already_heard"),
    )
    exposure = model.songs.rows.select(SONG).join(song_metrics, SONG, "left")
    return exposure.fillna(0, ["users", "listeners", "already_heard"])


def _combine_recommendations_and_plays(
    recommendations: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return one row per user-song pair in either input; ``song_rank`` or ``played`` is null if absent."""
    played_pairs = plays.select(USER, SONG, F.lit(True).alias("played"))
    combined = recommendations.select(USER, SONG, SONG_RANK).unionByName(
        played_pairs, allowMissingColumns=True
    )
    return combined.groupBy(USER, SONG).agg(
        F.min(SONG_RANK).alias(SONG_RANK), F.bool_or("played").alias("played")
    )
