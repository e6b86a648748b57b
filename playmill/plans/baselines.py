"""Reports on baseline predictors, which estimate listen counts from song and user averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.operators.baselines import Baselines, compute_baseline, fit_biases
from playmill.operators.evaluation import evaluate_baseline
from playmill.operators.history import has_ids, is_valid_play, split
from playmill.operators.lookup import attach
from playmill.operators.matrix import TrainingSet
from playmill.operators.ordering import rank_first_k_rows
from playmill.schemas import COUNT, SONG, USER
from playmill.sources.inputs import InputTables

PREVIEW_ROWS = 20
BIAS_ITERATIONS = 10


def song_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation of each song's mean listen count from the global mean."""
    return compute_baseline(InputTables(spark, data_dir).plays(), SONG)


def user_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation of each user's mean listen count from the global mean."""
    return compute_baseline(InputTables(spark, data_dir).plays(), USER)


def preview_user_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the user baseline, ordered by user id."""
    return rank_first_k_rows(
        user_baseline(spark, data_dir), [USER], PREVIEW_ROWS, "row_no"
    )


def global_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored play's count as the global mean plus its song and user deviations."""
    plays = InputTables(spark, data_dir).plays()
    baselines = Baselines.of(plays)
    song_deviation = F.col("songavg") - baselines.mean
    user_deviation = F.col("useravg") - baselines.mean
    return attach(plays.filter(has_ids()), *baselines.dimensions()).select(
        "tid",
        USER,
        SONG,
        COUNT,
        song_deviation.alias("avgsongdiff"),
        user_deviation.alias("avguserdiff"),
        (song_deviation + user_deviation + baselines.mean).alias("globalbaseline"),
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's RMSE on held-out plays, as a benchmark for models."""
    train_df, test_df = split(
        InputTables(spark, data_dir).plays().filter(is_valid_play())
    )
    baselines = Baselines.of(train_df)
    train_rows = F.lit(baselines.play_rows).cast("bigint").alias("train_rows")
    return evaluate_baseline(baselines, test_df).select(train_rows, "*")


def fit_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit song and user biases alternately, so heavy listeners do not inflate song biases."""
    return fit_biases(
        TrainingSet(InputTables(spark, data_dir).plays()), BIAS_ITERATIONS
    )
