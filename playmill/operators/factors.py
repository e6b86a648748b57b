"""Latent factor model that predicts listen counts as the dot product of user and song vectors."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.columns import explode_rows
from playmill.functions.measures import dot, is_missing
from playmill.operators.lookup import WORD_BYTES, Dimension, attach
from playmill.runtime import run_concurrently
from playmill.schemas import (
    FACTORS,
    FEATURES,
    PREDICTION,
    ENTITY_TYPE_NAMES,
    SONG,
    USER,
    conform_to_schema,
)

# Per-row overhead in a broadcast table, excluding the vector elements.
_ROW_OVERHEAD_WORDS = 6


@dataclass(frozen=True)
class Factors:
    """User or song factors: at most ``max_rows`` rows, each with a unique ``key`` and ``features``."""

    rows: DataFrame
    key: str
    max_rows: int
    length: int

    @classmethod
    def measured(cls, df: DataFrame, key: str) -> "Factors":
        """Build factors from ``df``, counting the vectors and validating that their lengths match."""
        size = F.coalesce(F.array_size(FEATURES), F.lit(0))
        num_rows, min_length, max_length = df.agg(
            F.count("*"), F.min(size), F.max(size)
        ).first()
        if min_length != max_length:
            raise ValueError(
                f"{ENTITY_TYPE_NAMES[key]} vectors have {min_length} to {max_length} elements"
            )
        return cls(df, key, num_rows, max_length or 0)

    def with_rows(self, df: DataFrame) -> "Factors":
        """Return a copy backed by ``df``: some or all of these vectors, plus any extra columns."""
        return replace(self, rows=df)

    def only(self, ids: DataFrame) -> "Factors":
        """Filter to the vectors whose key appears in ``ids``."""
        distinct_keys = ids.select(self.key).distinct()
        return self.with_rows(self.rows.join(distinct_keys, self.key, "left_semi"))

    def plus(self, other: "Factors") -> "Factors":
        """Union these vectors with ``other``. The keys must be disjoint."""
        combined = self.rows.unionByName(other.rows.select(self.key, FEATURES))
        return Factors(
            combined,
            self.key,
            self.max_rows + other.max_rows,
            self.length or other.length,
        )

    def ids(self) -> Dimension:
        """Return a key-only lookup for semi or anti joins."""
        return Dimension.counted(self.rows.select(self.key), self.key, self.max_rows)

    @property
    def column(self) -> str:
        """The name of the vector column in :meth:`dimension`."""
        return f"{ENTITY_TYPE_NAMES[self.key]}_{FEATURES}"

    def dimension(self, suffix: str = "") -> Dimension:
        """Return a vector lookup. Use ``suffix`` to avoid column name collisions between models."""
        df = self.rows.select(self.key, F.col(FEATURES).alias(self.column + suffix))
        row_bytes = (self.length + _ROW_OVERHEAD_WORDS) * WORD_BYTES
        return Dimension(df, self.key, self.max_rows * row_bytes)


@dataclass(frozen=True)
class FactorModel:
    """User and song factors with the same vector length."""

    users: Factors
    songs: Factors

    def __post_init__(self):
        if (
            self.users.max_rows
            and self.songs.max_rows
            and self.users.length != self.songs.length
        ):
            raise ValueError("user and song vectors differ in length")

    @classmethod
    def measured(
        cls, user_vectors: DataFrame, song_vectors: DataFrame
    ) -> "FactorModel":
        """Build a model, counting and validating the user and song vectors."""
        factors = run_concurrently(
            user_vectors.sparkSession,
            lambda: Factors.measured(user_vectors, USER),
            lambda: Factors.measured(song_vectors, SONG),
        )
        return cls(*factors)

    @property
    def fits_broadcast(self) -> bool:
        """Whether both tables can be broadcast, so :meth:`score` needs one pass and no shuffle."""
        return (
            self.users.dimension().fits_broadcast
            and self.songs.dimension().fits_broadcast
        )

    def side(self, key: str) -> Factors:
        """Return the user or song factors for the given key column."""
        return self.users if key == USER else self.songs

    def with_side(self, factors: Factors) -> "FactorModel":
        """Return a copy of this model with the user or song factors replaced."""
        return replace(self, **{"users" if factors.key == USER else "songs": factors})

    def score(
        self,
        plays: DataFrame,
        *extra_dimensions: Dimension,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``prediction`` (null if a vector is missing) and ``missing`` (which vector, if any).

        Any ``extra_dimensions`` are joined in the same pass; see :func:`attach` for
        ``source``.
        """
        factor_lookups = self.users.dimension(), self.songs.dimension()
        return self.score_joined(
            attach(plays, *factor_lookups, *extra_dimensions, source=source)
        )

    def score_joined(self, joined: DataFrame) -> DataFrame:
        """Like :meth:`score`, for plays that already have both :attr:`Factors.column` columns."""
        return joined.withColumns(self.scores()).drop(
            self.users.column, self.songs.column
        )

    def scores(self, suffix: str = "") -> dict[str, Column]:
        """Return ``prediction`` and ``missing`` expressions for the vector columns with ``suffix``."""
        user_column = self.users.column + suffix
        song_column = self.songs.column + suffix
        return {
            PREDICTION: dot(user_column, song_column, self.users.length),
            "missing": _missing_factor_label(
                F.isnull(user_column), F.isnull(song_column)
            ),
        }


def score_with_models(models: Mapping[str, FactorModel], plays: DataFrame) -> DataFrame:
    """Return :meth:`FactorModel.score` output for each model, identified by a ``model`` column.

    The plays are read and shuffled once for all models.
    """
    lookups, results = [], []
    for i, (name, model) in enumerate(models.items()):
        suffix = f"_{i}"
        lookups += [model.users.dimension(suffix), model.songs.dimension(suffix)]
        results.append({"model": F.lit(name), **model.scores(suffix)})
    return attach(plays, *lookups).select(*plays.columns, explode_rows(*results))


def _missing_factor_label(is_user_missing: Column, is_song_missing: Column) -> Column:
    label = F.when(is_user_missing & is_song_missing, "both")
    return (
        label.when(is_user_missing, "user")
        .when(is_song_missing, "song")
        .otherwise("none")
    )


def extract_spark_ml_factors(model: ALSModel) -> dict[str, DataFrame]:
    """Extract user and song factors from a Spark ML model, conformed to the ``FACTORS`` schemas."""
    factors_by_key = {USER: model.userFactors, SONG: model.itemFactors}
    return {
        key: conform_to_schema(df.withColumnRenamed("id", key), FACTORS[key])
        for key, df in factors_by_key.items()
    }


def fill_cold_start_predictions(scored: DataFrame) -> DataFrame:
    """Fill missing predictions with 0 and flag those rows as ``cold``; other nulls are unchanged."""
    is_cold_start = is_missing(F.col(PREDICTION))
    filled_prediction = F.when(is_cold_start, 0.0).otherwise(F.col(PREDICTION))
    return scored.withColumns({"cold": is_cold_start, PREDICTION: filled_prediction})
