"""Item-item song similarity based on shared listeners; no trained model is required."""

from pyspark.sql import DataFrame, SparkSession

from playmill.operators.audiences import find_similar_songs
from playmill.operators.history import union_history_and_log
from playmill.operators.recommending import DEFAULT_TOP_K
from playmill.sources.inputs import InputTables
from playmill.sources.tables import save


def run_similar_songs(
    plays: DataFrame, log: DataFrame, output: str, list_length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Write each song's most similar songs by listener overlap to ``output/similar_songs``."""
    return save(
        find_similar_songs(union_history_and_log(plays, log), list_length),
        f"{output}/similar_songs",
    )


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's 10 most similar songs by listener overlap in the history and stream log."""
    return find_similar_songs(InputTables(spark, data_dir).all_plays(), DEFAULT_TOP_K)
