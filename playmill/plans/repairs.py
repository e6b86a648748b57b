"""Jobs that repair the missing or incorrect numeric user and song IDs found by the audits."""

from pyspark.sql import DataFrame, SparkSession

from playmill.operators import catalog, numbering
from playmill.runtime import new_run_dir
from playmill.sources.inputs import InputTables
from playmill.sources.tables import save


def run_repair_plays(play_store: DataFrame, log: DataFrame, output: str) -> DataFrame:
    """Write ``output/plays`` with a numeric ID for every string ID, preserving existing IDs."""
    return save(numbering.backfill_numeric_ids(play_store, log), f"{output}/plays")


def run_repair_songs(songs: DataFrame, play_store: DataFrame, output: str) -> DataFrame:
    """Write ``output/songs`` with numeric song IDs that match the play store."""
    return save(catalog.repair_song_indices(play_store, songs), f"{output}/songs")


def repair_play_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing numeric IDs in the play store so those plays can be used for training."""
    inputs = InputTables(spark, data_dir)
    return run_repair_plays(
        inputs.plays(), inputs.log(), new_run_dir(spark, "repair-plays")
    )


def repair_song_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the catalog's numeric IDs with the plays so recommendations get the correct titles."""
    inputs = InputTables(spark, data_dir)
    return run_repair_songs(
        inputs.songs(), inputs.plays(), new_run_dir(spark, "repair-songs")
    )
