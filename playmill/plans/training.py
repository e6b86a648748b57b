"""Jobs for factor model training, evaluation and recommendation."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from math import inf

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

from playmill.functions.measures import TEST_TENTHS, is_held_out, rmse
from playmill.operators import catalog, least_squares
from playmill.operators.baselines import Baselines
from playmill.operators.blending import ScoreBlender
from playmill.operators.evaluation import (
    compute_error_metrics,
    compute_recommendation_churn,
)
from playmill.operators.factors import (
    FactorModel,
    Factors,
    fill_cold_start_predictions,
    score_with_models,
)
from playmill.operators.history import (
    PLAY_FIELDS,
    union_entities,
    is_valid_play,
    split,
    union_history_and_log,
)
from playmill.operators.lookup import Dimension, attach_without_recompute
from playmill.operators.matrix import TrainingSet
from playmill.operators.messages import decode, select_valid_plays
from playmill.operators.numbering import build_id_mapping, apply_id_mappings
from playmill.operators.recommending import (
    DEFAULT_NUM_CANDIDATES,
    DEFAULT_TOP_K,
    recommend_songs_for_users,
)
from playmill.operators.training import (
    DEFAULT_TRAINING_SETTINGS,
    TrainingSettings,
    fit,
    fit_models,
)
from playmill.plans.loading import parse_deliveries, quarantine, save_catalog
from playmill.runtime import (
    new_run_dir,
    checkpoint_to_parquet,
    create_summary_df,
    run_concurrently,
)
from playmill.schemas import COUNT, PREDICTION, SONG, SONG_RANK, USER, build_schema
from playmill.sources.inputs import InputTables
from playmill.sources.models import ModelStore
from playmill.sources.tables import save

FACTOR_CHOICES = (5, 10)
REGULARISATION_CHOICES = (0.01, 0.1, 1.0)

TRIALS = build_schema(
    factors=IntegerType(),
    regularisation=DoubleType(),
    scored_rows=LongType(),
    rmse=DoubleType(),
    chosen=BooleanType(),
)
CONTEST = build_schema(
    model=StringType(),
    scored_rows=LongType(),
    cold_rows=LongType(),
    rmse=DoubleType(),
    is_current=BooleanType(),
)
_NOTHING_SCORED = Row(scored_rows=0, cold_rows=0, rmse_filled=None)

logger = logging.getLogger(__name__)


def train_and_publish(
    plays: TrainingSet, output: str, settings: TrainingSettings
) -> FactorModel:
    """Fit a model, publish it as the current version in ``output/models`` and reload it."""
    store = ModelStore(plays.spark, f"{output}/models")
    return store.publish(
        fit(plays, settings), trained_rows=plays.row_count, **asdict(settings)
    )


def run_history(
    plays: DataFrame,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    candidates: int = DEFAULT_NUM_CANDIDATES,
    test_tenths: int = TEST_TENTHS,
) -> DataFrame:
    """Split the history, train and evaluate a model, and blend its recommendations with baselines.

    Writes ``models``, ``evaluation``, ``song_baseline``, ``user_baseline`` and the returned
    ``recommendations`` under ``output``.
    """
    spark = plays.sparkSession
    train_df, test_df = split(plays.select(*PLAY_FIELDS), test_tenths)

    def write_baselines() -> Baselines:
        baselines = Baselines.of(plays)
        save(baselines.table(SONG), f"{output}/song_baseline")
        save(baselines.table(USER), f"{output}/user_baseline")
        return baselines

    def train() -> FactorModel:
        return train_and_publish(
            TrainingSet(train_df, settings.implicit), output, settings
        )

    model, baselines = run_concurrently(spark, train, write_baselines)
    metrics_df = compute_error_metrics(
        fill_cold_start_predictions(model.score(test_df))
    ).withColumnsRenamed(
        {
            "scored_rows": "test_rows",
            "cold_rows": "bad_before",
            "unfilled_rows": "bad_after",
        }
    )
    metrics, blended_df = run_concurrently(
        spark,
        lambda: save(metrics_df, f"{output}/evaluation").first(),
        lambda: ScoreBlender(model, baselines, candidates).scores(),
    )
    logger.info("evaluated on held-out plays: %s", metrics.asDict())
    test_rmse = F.lit(metrics.rmse_filled).cast("double")
    return save(
        blended_df.withColumn("test_rmse", test_rmse), f"{output}/recommendations"
    )


def run_delivery_to_lists(
    play_lines: DataFrame,
    song_lines: DataFrame,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    candidates: int = DEFAULT_NUM_CANDIDATES,
) -> DataFrame:
    """Ingest the play and song CSVs, train on all plays and recommend songs by their string IDs.

    Writes ``rejects``, ``plays``, ``songs``, ``models`` and the returned ``recommendations``
    under ``output``.
    """
    spark = play_lines.sparkSession
    plays, songs = parse_deliveries(play_lines, song_lines)
    user_mapping, song_mapping, _ = run_concurrently(
        spark,
        lambda: build_id_mapping(plays.records(), USER),
        lambda: build_id_mapping(plays.records(), SONG),
        lambda: quarantine(output, plays, songs),
    )

    def save_plays_and_train() -> FactorModel:
        plays_df = save(
            apply_id_mappings(plays.records(), user_mapping, song_mapping),
            f"{output}/plays",
        )
        return train_and_publish(
            TrainingSet(plays_df, settings.implicit), output, settings
        )

    catalog_df = catalog.get_latest_entries(songs.records()).select(
        "song_id", *catalog.CAPTION_COLUMNS
    )
    model, song_metadata, _ = run_concurrently(
        spark,
        save_plays_and_train,
        lambda: Dimension.pinned(
            song_mapping.rows.join(catalog_df, "song_id", "left"), SONG
        ),
        lambda: save_catalog(songs, song_mapping, output),
    )
    user_factors = model.users.with_rows(model.users.rows.join(user_mapping.rows, USER))
    recs_df = attach_without_recompute(
        recommend_songs_for_users(user_factors, model.songs, candidates), song_metadata
    )
    columns = ["user_id", SONG_RANK, "song_id", PREDICTION, *catalog.CAPTION_COLUMNS]
    return save(recs_df.select(*columns), f"{output}/recommendations")


def run_split(
    plays: DataFrame, output: str, test_tenths: int = TEST_TENTHS
) -> DataFrame:
    """Write ``output/split`` partitioned by ``side``, so train and test can be read separately."""
    split_label = (
        F.when(is_held_out(test_tenths), "test").otherwise("train").alias("side")
    )
    return save(
        plays.select(*PLAY_FIELDS, split_label),
        f"{output}/split",
        partition_by=["side"],
    )


def run_train(
    plays: DataFrame,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train on all plays, publish the model to ``output/models`` and return its factors."""
    training_set = TrainingSet(plays, settings.implicit)
    model = train_and_publish(training_set, output, settings)
    users_df, songs_df = (
        training_set.entities(key).join(model.side(key).rows, key)
        for key in (USER, SONG)
    )
    return union_entities(users_df, songs_df)


def run_retrain(
    plays: DataFrame,
    log: DataFrame,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train on the history plus the stream log and publish a new version to ``output/models``."""
    return run_train(union_history_and_log(plays, log), output, settings)


def run_refresh(
    song_vectors: Factors,
    plays: DataFrame,
    log: DataFrame,
    output: str,
    iterations: int = DEFAULT_TRAINING_SETTINGS.iterations,
    regularisation: float = DEFAULT_TRAINING_SETTINGS.regularisation,
) -> DataFrame:
    """Warm-start from stored song factors, publish the model and return per-iteration metrics."""
    training_set = TrainingSet(union_history_and_log(plays, log))
    model, metrics_df = least_squares.refresh(
        song_vectors, training_set, iterations, regularisation
    )
    store = ModelStore(plays.sparkSession, f"{output}/models")
    store.publish(
        model, warm_start=True, iterations=iterations, regularisation=regularisation
    )
    return metrics_df.withColumnRenamed("iteration", "round_no")


def run_tune(
    plays: DataFrame,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    factor_choices: Sequence[int] = FACTOR_CHOICES,
    regularisation_choices: Sequence[float] = REGULARISATION_CHOICES,
    test_tenths: int = TEST_TENTHS,
) -> DataFrame:
    """Run a hyperparameter grid search and publish the model with the lowest holdout RMSE.

    Ties go to the simplest model: fewer factors first, then stronger regularisation.
    """
    spark = plays.sparkSession
    train_df, test_df = split(plays.filter(is_valid_play()), test_tenths)
    param_grid = [
        replace(settings, factors=factors, regularisation=regularisation)
        for factors in factor_choices
        for regularisation in regularisation_choices
    ]
    models = fit_models(TrainingSet(train_df, settings.implicit), param_grid)
    test_df = checkpoint_to_parquet(test_df.select(USER, SONG, COUNT))
    trial_metrics = run_concurrently(
        spark, *(partial(_evaluate_model, model, test_df) for model in models)
    )
    rows = [
        {
            **asdict(params),
            "scored_rows": metrics.scored_rows - metrics.cold_rows,
            "rmse": metrics.rmse_known,
        }
        for params, metrics in zip(param_grid, trial_metrics)
    ]
    best_trial = min(rows, key=_trial_sort_key)
    ModelStore(spark, f"{output}/models").publish(
        models[rows.index(best_trial)], **best_trial
    )
    return create_summary_df(
        spark, ({**row, "chosen": row is best_trial} for row in rows), TRIALS
    )


def _trial_sort_key(trial: dict) -> tuple:
    error = inf if trial["rmse"] is None else trial["rmse"]
    return error, trial["factors"], -trial["regularisation"]


def run_model_comparison(
    model: FactorModel,
    plays: DataFrame,
    log: DataFrame,
    messages: DataFrame,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Compare a retrained model with ``model`` on new messages and promote the one with lower RMSE.

    Both are saved as versions in ``output/models``. Ties go to the stored model.
    """
    spark = plays.sparkSession
    store = ModelStore(spark, f"{output}/models")
    stored_version, retrained_model, test_df = run_concurrently(
        spark,
        lambda: store.save(model),
        lambda: fit(
            TrainingSet(union_history_and_log(plays, log), settings.implicit), settings
        ),
        lambda: checkpoint_to_parquet(
            select_valid_plays(decode(messages)).select(USER, SONG, COUNT)
        ),
    )
    versions = {
        "stored": stored_version,
        "retrained": store.save(retrained_model, **asdict(settings)),
    }
    scored_df = score_with_models(
        {name: store.load(version) for name, version in versions.items()}, test_df
    )
    metrics_by_model = {
        row.model: row
        for row in compute_error_metrics(
            fill_cold_start_predictions(scored_df), "model"
        ).collect()
    }
    old_metrics, new_metrics = (
        metrics_by_model.get(name, _NOTHING_SCORED) for name in versions
    )
    best_name = (
        "retrained"
        if new_metrics.scored_rows and new_metrics.rmse_filled < old_metrics.rmse_filled
        else "stored"
    )
    store.make_current(versions[best_name])
    rows = (
        {
            **metrics.asDict(),
            "model": name,
            "rmse": metrics.rmse_filled,
            "is_current": name == best_name,
        }
        for name, metrics in zip(versions, (old_metrics, new_metrics))
    )
    return create_summary_df(spark, rows, CONTEST)


def _evaluate_model(model: FactorModel, plays: DataFrame) -> Row:
    return compute_error_metrics(
        fill_cold_start_predictions(model.score(plays))
    ).first()


def historical_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch job: split, train, evaluate, recommend 20 songs per user and blend."""
    return run_history(
        InputTables(spark, data_dir).plays(), new_run_dir(spark, "history")
    )


def csv_to_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw CSV lines to 20 recommendations per user, with song metadata."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "delivery-to-lists")
    return run_delivery_to_lists(inputs.play_lines(), inputs.song_lines(), output)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history 80/20, deterministically across runs and clusters."""
    return run_split(InputTables(spark, data_dir).plays(), new_run_dir(spark, "split"))


def train_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history and the stream log by column name into one training set."""
    return InputTables(spark, data_dir).all_plays()


def train_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full history, save the model and return the reloaded factors."""
    return run_train(InputTables(spark, data_dir).plays(), new_run_dir(spark, "train"))


def retrain_on_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the history plus the stream log to cover users and songs new to the model."""
    inputs = InputTables(spark, data_dir)
    return run_retrain(inputs.plays(), inputs.log(), new_run_dir(spark, "retrain"))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the history and score every play in the 20% holdout set."""
    train_df, test_df = split(InputTables(spark, data_dir).plays())
    scored_df = fit(TrainingSet(train_df)).score(test_df)
    return fill_cold_start_predictions(scored_df).select(
        *PLAY_FIELDS, "cold", PREDICTION
    )


def evaluate_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and report its training RMSE and its test RMSE with and without cold-start rows."""
    plays = InputTables(spark, data_dir).plays().filter(is_valid_play())
    plays = plays.select(USER, SONG, COUNT, is_held_out().alias("held_out"))
    is_test = F.col("held_out")
    is_cold_start = F.col("cold")
    prediction = F.col(PREDICTION)
    model = fit(TrainingSet(plays.filter(~is_test)))
    return fill_cold_start_predictions(model.score(plays)).agg(
        F.count_if(~is_test).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(is_cold_start).alias("cold_rows"),
        rmse(F.when(~is_test, prediction)).alias("train_rmse"),
        rmse(F.when(is_test & ~is_cold_start, prediction)).alias("rmse_known"),
        rmse(F.when(is_test, prediction)).alias("rmse_filled"),
    )


def tune_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number of factors and the regularisation by holdout RMSE."""
    return run_tune(InputTables(spark, data_dir).plays(), new_run_dir(spark, "tune"))


def implicit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an implicit-feedback model (counts as confidence) and recommend 10 unplayed songs per user."""
    train_df, _ = split(InputTables(spark, data_dir).plays())
    training_set = TrainingSet(train_df, implicit=True)
    model = fit(training_set, TrainingSettings(implicit=True))
    recs_df = recommend_songs_for_users(
        model.users, model.songs, DEFAULT_TOP_K, heard=training_set.cells
    )
    return recs_df.withColumnRenamed(PREDICTION, "score")


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a retrained model with the stored model on new messages and promote the better one."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "contest")
    return run_model_comparison(
        inputs.model(), inputs.plays(), inputs.log(), inputs.messages(), output
    )


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each user's top 20 would change if the model were retrained now.

    Not all churn is due to new plays: results also vary widely with model initialization.
    """
    inputs = InputTables(spark, data_dir)
    stored_model, retrained_model = run_concurrently(
        spark, inputs.model, lambda: fit(TrainingSet(inputs.all_plays()))
    )
    return compute_recommendation_churn(
        stored_model, retrained_model, DEFAULT_NUM_CANDIDATES
    )


def warm_start_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start training from the stored model and return per-iteration metrics."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "refresh")
    return run_refresh(inputs.factors(SONG), inputs.plays(), inputs.log(), output)
