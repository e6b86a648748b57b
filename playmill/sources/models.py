"""Model persistence: a versioned model store, and import and export in Spark ML's format."""

import logging
import time
from functools import lru_cache, partial
from typing import Any

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.operators.factors import FactorModel, Factors, extract_spark_ml_factors
from playmill.operators.history import union_entities
from playmill.runtime import run_concurrently
from playmill.schemas import (
    FACTORS,
    FEATURES,
    ENTITY_TYPE_NAMES,
    SONG,
    USER,
    conform_to_schema,
)
from playmill.sources.commits import CommitLog
from playmill.sources.files import Folder

_METADATA_FILE = "model.json"
_VERSION_FILE = "version.json"
_SPARK_ML_FACTOR_DIRS = {USER: "userFactors", SONG: "itemFactors"}

logger = logging.getLogger(__name__)


class ModelStore:
    """An append-only store of immutable model versions, each committed atomically.

    Each version directory contains ``user_factors.parquet`` and ``song_factors.parquet``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._versions = CommitLog(spark, f"{path}/versions")
        self._choices = CommitLog(spark, f"{path}/current")
        self._read = lru_cache(maxsize=1)(self._read_folder)

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return [commit.last for commit in self._versions.finished()]

    def current_version(self) -> int | None:
        """Return the current version number, or ``None`` if no version has been promoted."""
        commits = self._choices.finished()
        return (
            Folder(self._spark, commits[-1].folder).read_json(_VERSION_FILE)
            if commits
            else None
        )

    def save(self, model: FactorModel, version: int | None = None, **notes: Any) -> int:
        """Save a new version without making it current. Defaults to the next version number."""
        existing_versions = self.versions()
        version = max(existing_versions, default=-1) + 1 if version is None else version
        if version in existing_versions:
            raise ValueError(f"{self._path} already has a version {version}")
        factor_tables = (model.users, model.songs)
        shapes = {
            factors.key: [factors.max_rows, factors.length] for factors in factor_tables
        }

        def write_factors(factors: Factors, version_dir: str) -> None:
            conform_to_schema(factors.rows, FACTORS[factors.key]).write.parquet(
                _factors_path(version_dir, factors.key)
            )

        def write_version(version_dir: str) -> None:
            run_concurrently(
                self._spark,
                *(
                    partial(write_factors, factors, version_dir)
                    for factors in factor_tables
                ),
            )
            Folder(self._spark, version_dir).write_json(
                _METADATA_FILE, {"shapes": shapes, "notes": notes}
            )

        self._versions.publish(version, version, write_version)
        return version

    def make_current(self, version: int) -> None:
        """Promote ``version`` to current. Pass an earlier version to roll back."""
        self._folder(version)
        if version != self.current_version():
            commit_id = len(self._choices.finished())
            self._choices.publish(
                commit_id,
                commit_id,
                lambda path: Folder(self._spark, path).write_json(
                    _VERSION_FILE, version
                ),
            )
            logger.info("version %d of %s is current", version, self._path)

    def publish(self, model: FactorModel, **notes: Any) -> FactorModel:
        """Save a new version, make it current and return the reloaded model."""
        version = self.save(model, **notes)
        self.make_current(version)
        return self.load(version)

    def load(self, version: int | None = None) -> FactorModel:
        """Load a version, by default the current one. No Spark job runs until the model is used.

        Consecutive loads of a version return the same object, so scorers can compare by identity.
        """
        return self._read(self._folder(version))

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the metadata saved with a version, such as its training settings."""
        return Folder(self._spark, self._folder(version)).read_json(_METADATA_FILE)[
            "notes"
        ]

    def _read_folder(self, version_dir: str) -> FactorModel:
        shapes = Folder(self._spark, version_dir).read_json(_METADATA_FILE)["shapes"]

        def read_factors(key: str) -> Factors:
            factors_df = self._spark.read.schema(FACTORS[key]).parquet(
                _factors_path(version_dir, key)
            )
            return Factors(factors_df, key, *shapes[key])

        return FactorModel(read_factors(USER), read_factors(SONG))

    def _folder(self, version: int | None) -> str:
        target_version = self.current_version() if version is None else version
        for commit in self._versions.finished():
            if commit.last == target_version:
                return commit.folder
        version_label = "current version" if version is None else f"version {version}"
        raise FileNotFoundError(f"{self._path} has no {version_label}")


def _factors_path(version_dir: str, key: str) -> str:
    return f"{version_dir}/{ENTITY_TYPE_NAMES[key]}_factors.parquet"


def is_spark_ml_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the layout written by Spark ML's ``ALSModel.save``."""
    return {"metadata", *_SPARK_ML_FACTOR_DIRS.values()} <= set(
        Folder(spark, path).names()
    )


def read_spark_ml_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a saved Spark ML ALS model for use in any job without retraining."""
    factor_dfs = extract_spark_ml_factors(ALSModel.read().session(spark).load(path))
    return FactorModel.measured(factor_dfs[USER], factor_dfs[SONG])


def find_out_of_range_ids(model: FactorModel) -> DataFrame:
    """Return ``side`` and ``entity_id`` for IDs outside Spark ML's 32-bit integer range."""
    ids_df = union_entities(model.users.ids().rows, model.songs.ids().rows)
    return ids_df.filter(~F.col("entity_id").between(-(2**31), 2**31 - 1))


def write_spark_ml_model(model: FactorModel, path: str) -> None:
    """Export to a new directory for ``ALSModel.load``, raising ``ValueError`` if IDs exceed 32 bits."""
    if invalid_ids := find_out_of_range_ids(model).take(3):
        raise ValueError(
            f"Spark ML takes only 32-bit ids, unlike {list(map(tuple, invalid_ids))}"
        )
    spark = model.users.rows.sparkSession
    for key, dir_name in _SPARK_ML_FACTOR_DIRS.items():
        factors_df = conform_to_schema(model.side(key).rows, FACTORS[key])
        factors_df.select(F.col(key).cast("int").alias("id"), FEATURES).write.parquet(
            f"{path}/{dir_name}"
        )
    metadata = {
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": time.time_ns() // 1_000_000,
        "sparkVersion": spark.version,
        "uid": "als_playmill",
        "paramMap": {"userCol": USER, "itemCol": SONG, "coldStartStrategy": "nan"},
        "defaultParamMap": {},
        "rank": model.users.length or model.songs.length,
    }
    Folder(spark, f"{path}/metadata").write_json("part-00000", metadata)
