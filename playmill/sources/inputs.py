"""Readers that load the input tables and enforce their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmill import schemas
from playmill.operators.factors import FactorModel, Factors
from playmill.operators.history import union_history_and_log
from playmill.runtime import run_concurrently
from playmill.schemas import ENTITY_TYPE_NAMES, SONG, USER, conform_to_schema
from playmill.sources.files import Folder
from playmill.sources.tables import Table
from playmill.sources.topics import FolderTopic


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet path or a job's output table as ``schema``, failing on missing columns."""
    table = Table(spark, path)
    is_table = not Folder(spark, path).is_file() and table.exists()
    return conform_to_schema(
        table.read() if is_table else spark.read.parquet(path), schema
    )


class InputTables:
    """Reads input tables stored in a directory as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def plays(self) -> DataFrame:
        """Read the listening history."""
        return self._read("plays", schemas.PLAYS)

    def songs(self) -> DataFrame:
        """Read the song catalog."""
        return self._read("songs", schemas.SONGS)

    def log(self) -> DataFrame:
        """Read the plays logged by the streaming consumer."""
        return self._read("stream_plays", schemas.LOGGED_PLAYS)

    def all_plays(self) -> DataFrame:
        """Union the history and the stream log, tagging each row with its ``origin``."""
        return union_history_and_log(self.plays(), self.log())

    def play_lines(self) -> DataFrame:
        """Read the raw lines of the play CSV files."""
        return self._read("play_lines", schemas.LINES)

    def song_lines(self) -> DataFrame:
        """Read the raw lines of the song CSV files."""
        return self._read("song_lines", schemas.LINES)

    def messages(self) -> DataFrame:
        """Read the recorded messages as a batch DataFrame."""
        return self._read("play_messages", schemas.MESSAGES)

    def topic(self, **settings) -> FolderTopic:
        """Return a topic that reads the recorded messages in place."""
        return FolderTopic(self._spark, self.path("play_messages"), **settings)

    def factors(self, key: str) -> Factors:
        """Load the stored user or song factors."""
        return Factors.measured(
            self._read(f"{ENTITY_TYPE_NAMES[key]}_factors", schemas.FACTORS[key]), key
        )

    def model(self) -> FactorModel:
        """Load the stored model."""
        factor_tables = run_concurrently(
            self._spark, lambda: self.factors(USER), lambda: self.factors(SONG)
        )
        return FactorModel(*factor_tables)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self._spark, self.path(name), schema)
