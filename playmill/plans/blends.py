"""Recommendations and reports that blend the stored model with baselines from the play history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.functions.measures import is_held_out
from playmill.operators import catalog
from playmill.operators.baselines import Baselines
from playmill.operators.blending import BLENDED_SCORE, ScoreBlender, fit_weights
from playmill.operators.evaluation import (
    compare_predictors,
    compute_rmse_by_history_size,
)
from playmill.operators.factors import FactorModel, Factors, fill_cold_start_predictions
from playmill.operators.history import has_ids
from playmill.operators.lookup import Dimension, attach, attach_without_recompute
from playmill.operators.ordering import first_per_key, add_row_numbers
from playmill.operators.recommending import DEFAULT_NUM_CANDIDATES, DEFAULT_TOP_K
from playmill.runtime import new_run_dir, checkpoint_to_parquet, run_concurrently
from playmill.schemas import PREDICTION, SONG, SONG_RANK, USER
from playmill.sources.inputs import InputTables
from playmill.sources.tables import save

PODIUM = 3
EXAMPLE_USER = 299
# Scores are rounded to this many decimals when sorting the export, so near-equal scores tie.
ORDER_DECIMALS = 6


def select_top_three(blend: ScoreBlender) -> DataFrame:
    """Return each user's top three songs by blended score, including ties."""
    return blend.best(PODIUM, keep_ties=True).select(
        USER, SONG, BLENDED_SCORE, SONG_RANK
    )


def run_song_report(
    model: FactorModel,
    plays: DataFrame,
    songs: DataFrame,
    output: str,
    candidates: int = DEFAULT_NUM_CANDIDATES,
) -> DataFrame:
    """Write each user's top songs to ``output/top_three`` and a summary to ``output/report``."""
    blend = ScoreBlender(model, Baselines.of(plays), candidates)
    top_three = save(select_top_three(blend), f"{output}/top_three")
    user_counts = Dimension.pinned(
        top_three.groupBy(SONG).agg(F.count("*").alias("users")), SONG
    )
    entries = attach(songs, user_counts, how="inner").distinct()
    report = entries.select("mid", SONG, "song_id", *catalog.DETAIL_COLUMNS, "users")
    return save(report, f"{output}/report")


def run_final_lists(
    model: FactorModel,
    plays: DataFrame,
    songs: DataFrame,
    output: str,
    candidates: int = DEFAULT_NUM_CANDIDATES,
    list_length: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Overwrite ``output/lists`` with each user's top blended songs, including title and artist."""
    blend, song_lookup = run_concurrently(
        plays.sparkSession,
        lambda: ScoreBlender(model, Baselines.of(plays), candidates),
        lambda: catalog.build_song_lookup(songs, SONG, *catalog.CAPTION_COLUMNS),
    )
    columns = [USER, SONG_RANK, SONG, BLENDED_SCORE]
    top_songs = attach_without_recompute(
        blend.best(list_length).select(*columns), song_lookup
    )
    return save(top_songs.select(*columns, *catalog.CAPTION_COLUMNS), f"{output}/lists")


def run_user_lookup(
    model: FactorModel,
    plays: DataFrame,
    user: int,
    candidates: int = DEFAULT_NUM_CANDIDATES,
    list_length: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return one user's top songs by blended score, skipping other users' scores and averages."""
    vector = Factors(
        model.users.rows.filter(F.col(USER) == user), USER, 1, model.songs.length
    )
    blend = ScoreBlender(
        model.with_side(vector), Baselines.of(plays, only_user=user), candidates
    )
    return blend.best(list_length).select(
        SONG_RANK, USER, SONG, PREDICTION, BLENDED_SCORE
    )


def blend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 model recommendations with the baseline and both blended scores."""
    return (
        ScoreBlender(*_load_model_and_baselines(spark, data_dir))
        .scores()
        .drop(SONG_RANK)
    )


def top_three_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three songs by blended score, including ties."""
    return select_top_three(ScoreBlender(*_load_model_and_baselines(spark, data_dir)))


def top_ten_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's final top ten songs by blended score, with title and artist."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "final-lists")
    return run_final_lists(inputs.model(), inputs.plays(), inputs.songs(), output)


def recommended_songs_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue entries and user counts for the songs in any user's top three."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "song-report")
    return run_song_report(inputs.model(), inputs.plays(), inputs.songs(), output)


def one_user_recommendations(
    spark: SparkSession, data_dir: str, user: int = EXAMPLE_USER
) -> DataFrame:
    """Look up one user's top ten songs by blended score."""
    inputs = InputTables(spark, data_dir)
    return run_user_lookup(inputs.model(), inputs.plays(), user)


def blend_global_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all users' recommendations, globally sorted by descending blended score."""
    scores = blend_recommendations(spark, data_dir).select(USER, SONG, BLENDED_SCORE)
    # Checkpoint first: a global sort samples its input, which would run the search twice.
    scores = checkpoint_to_parquet(
        scores.withColumn("strength", F.round(BLENDED_SCORE, ORDER_DECIMALS))
    )
    numbered = add_row_numbers(
        scores, [F.desc_nulls_last("strength"), USER, SONG], "row_no", start=1
    )
    return save(numbered.drop("strength"), new_run_dir(spark, "blend-export"))


def recs_outer_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of the recommendations and the song catalogue."""
    scores = blend_recommendations(spark, data_dir).select(SONG, USER, BLENDED_SCORE)
    entries = (
        InputTables(spark, data_dir)
        .songs()
        .select(SONG, "mid", *catalog.CAPTION_COLUMNS)
        .distinct()
    )
    return catalog.full_outer_join_entries(scores, entries)


def play_blend_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline, the test prediction and their sum for each play id.

    Equivalent to a full outer join on ``tid``, but both sides derive from the same rows, so one
    pass replaces the join: plays with both ids get a baseline, and held-out plays get a prediction.
    """
    model, baselines = _load_model_and_baselines(spark, data_dir)
    ids = InputTables(spark, data_dir).plays().select("tid", USER, SONG)
    plays = first_per_key(ids, "tid", [F.asc_nulls_last(USER), F.asc_nulls_last(SONG)])
    plays = plays.withColumn("held_out", is_held_out()).filter(
        has_ids() | F.col("held_out")
    )
    baseline = baselines.estimate(F.col("songavg"), F.col("useravg"))
    prediction = F.when(F.col("held_out"), F.col(PREDICTION))
    return fill_cold_start_predictions(
        model.score(plays, *baselines.dimensions(), source=ids)
    ).select(
        "tid",
        baseline.alias("globalbaseline"),
        prediction.alias(PREDICTION),
        (baseline + prediction).alias("finalpredictions"),
    )


def predictor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of the global mean, baseline, model and blends on logged plays."""
    return compare_predictors(
        InputTables(spark, data_dir).log(), *_load_model_and_baselines(spark, data_dir)
    )


def error_by_history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline, model and blend RMSE on logged plays, bucketed by user history size."""
    return compute_rmse_by_history_size(
        InputTables(spark, data_dir).log(), *_load_model_and_baselines(spark, data_dir)
    )


def learn_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blend weights for the prediction and the song and user deviations on logged plays."""
    return fit_weights(
        InputTables(spark, data_dir).log(), *_load_model_and_baselines(spark, data_dir)
    )


def _load_model_and_baselines(
    spark: SparkSession, data_dir: str
) -> tuple[FactorModel, Baselines]:
    inputs = InputTables(spark, data_dir)
    model, baselines = run_concurrently(
        spark, inputs.model, lambda: Baselines.of(inputs.plays())
    )
    return model, baselines
