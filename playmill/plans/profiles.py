"""Profiling reports on plays: data quality, volume and popularity."""

from pyspark.sql import DataFrame, SparkSession

from playmill.operators import catalog, history, statistics
from playmill.operators.lookup import attach
from playmill.schemas import SONG, USER
from playmill.sources.inputs import InputTables

PERCENTILES = (25, 50, 75, 90, 99)


def play_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the play store that would break or bias training."""
    return history.count_quality_issues(InputTables(spark, data_dir).plays())


def song_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each song has the same numeric ID in the plays and the catalog."""
    inputs = InputTables(spark, data_dir)
    return catalog.audit_song_indices(inputs.plays(), inputs.songs())


def play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the history's row count, total listens and global mean."""
    return statistics.compute_global_totals(InputTables(spark, data_dir).plays())


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and density of the user-song matrix for the history, the log and both."""
    return statistics.compute_matrix_sizes(InputTables(spark, data_dir).all_plays())


def approx_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of listen counts and rows per user and song to show outliers and skew."""
    return statistics.compute_quantiles(
        InputTables(spark, data_dir).plays(), PERCENTILES
    )


def popular_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and listens per song in the consumer log."""
    return statistics.compute_entity_totals(InputTables(spark, data_dir).log(), SONG)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and listens per user in the consumer log."""
    return statistics.compute_entity_totals(InputTables(spark, data_dir).log(), USER)


def listen_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of listen counts in the consumer log."""
    return statistics.compute_listen_histogram(InputTables(spark, data_dir).log())


def song_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean listen count per song in the consumer log."""
    return statistics.compute_song_means(InputTables(spark, data_dir).log())


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens, songs and listeners per artist, grouping unknown artists together."""
    inputs = InputTables(spark, data_dir)
    artist_lookup = catalog.build_song_lookup(inputs.songs(), "song_id", "artist_name")
    return statistics.aggregate_by_artist(attach(inputs.plays(), artist_lookup))


def popularity_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each song's popularity rank in the history with its rank in the log."""
    return statistics.compute_rank_shift(InputTables(spark, data_dir).all_plays())


def approx_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each song's distinct listeners over the history and log in fixed memory per song."""
    return statistics.estimate_distinct_listeners(
        InputTables(spark, data_dir).all_plays()
    )
