"""Load inputs from a user-specified location in any supported format."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmill.operators.factors import FactorModel
from playmill.runtime import create_summary_df
from playmill.schemas import LINES
from playmill.sources.commits import CommitLog
from playmill.sources.csv_files import read_lines
from playmill.sources.documents import Collection
from playmill.sources.inputs import InputTables, read_table
from playmill.sources.models import ModelStore, is_spark_ml_model, read_spark_ml_model
from playmill.sources.services import Services

COLLECTION_PREFIX = "collection:"

TABLE_FORMATS = f"a Parquet path, a table that a job wrote, or {COLLECTION_PREFIX}NAME"
LINES_FORMATS = "a folder of CSV files, or a .parquet table of their lines"
MODEL_FORMATS = (
    "a model store, an export, a Spark ML model, or a folder with both factor tables"
)


def open_table(spark: SparkSession, place: str | None, schema: StructType) -> DataFrame:
    """Read a table in one of the ``TABLE_FORMATS``; the result is empty if ``place`` is None."""
    if place is None:
        return create_summary_df(spark, [], schema)
    if place.startswith(COLLECTION_PREFIX):
        return (
            Services(spark)
            .collection(place.removeprefix(COLLECTION_PREFIX))
            .read(schema)
        )
    return read_table(spark, place, schema)


def open_lines(spark: SparkSession, place: str) -> DataFrame:
    """Read raw input lines in one of the ``LINES_FORMATS``."""
    is_table = place.rstrip("/").endswith(".parquet")
    return read_table(spark, place, LINES) if is_table else read_lines(spark, place)


def open_collection(spark: SparkSession, name: str | None) -> Collection | None:
    """Return a collection from the session's document database, or None if no name is given."""
    return Services(spark).collection(name) if name else None


def open_model(spark: SparkSession, place: str) -> FactorModel:
    """Load a model in one of the ``MODEL_FORMATS``, using the current version of a model store."""
    return make_model_loader(spark, place)()


def make_model_loader(spark: SparkSession, place: str) -> Callable[[], FactorModel]:
    """Return a loader for the model at ``place``.

    For a model store, the loader resolves the current version on each call.
    """
    store = ModelStore(spark, place)
    if store.versions():
        return store.load
    if exports := CommitLog(spark, place).finished():
        place = exports[-1].folder
    if is_spark_ml_model(spark, place):
        model = read_spark_ml_model(spark, place)
    else:
        model = InputTables(spark, place).model()
    return lambda: model
