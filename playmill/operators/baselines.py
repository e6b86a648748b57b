"""Baseline predictors: the global mean and per-song and per-user deviations from it.

Averages skip null counts in the numerator but include those rows in the denominator, so counts
of null, 4 and 2 average to 2. The denominator is the number of rows with a non-null user id for
a song, and with a non-null song id for a user.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.measures import sum_or_zero
from playmill.operators.history import (
    union_entities,
    is_entity_type,
    select_entity_type,
    aggregate_by_entity,
)
from playmill.operators.lookup import Dimension
from playmill.operators.matrix import CellMatrix, TrainingSet
from playmill.runtime import pin
from playmill.schemas import COUNT, OPPOSITE_KEY, SONG, USER

# Number of bias-fitting steps between checkpoints that truncate the lineage.
CHECKPOINT_INTERVAL = 4


class BaselineColumns(NamedTuple):
    """Column names for the user or song baseline."""

    rows: str
    total: str
    average: str
    deviation: str


BASELINE_COLUMNS = {
    SONG: BaselineColumns("usercount", "songlistensum", "songavg", "avgsongdiff"),
    USER: BaselineColumns("songcount", "userlistensum", "useravg", "avguserdiff"),
}


def global_mean() -> Column:
    """Return an aggregate for the mean count over all rows, including those with a null count."""
    return F.try_divide(F.sum(COUNT), F.count("*"))


def aggregate_plays(plays: DataFrame, key: str) -> DataFrame:
    """Aggregate row counts and listen totals per user or song. Results are additive across batches."""
    columns = BASELINE_COLUMNS[key]
    return plays.groupBy(key).agg(
        F.count("*").alias("play_rows"),
        F.count(OPPOSITE_KEY[key]).alias(columns.rows),
        F.sum(COUNT).alias(columns.total),
    )


def compute_deviations(aggregates: DataFrame, key: str, mean: Column) -> DataFrame:
    """Compute averages and their deviations from ``mean``, given :func:`aggregate_plays` output."""
    columns = BASELINE_COLUMNS[key]
    average = F.try_divide(columns.total, columns.rows)
    return aggregates.select(
        key,
        columns.rows,
        columns.total,
        average.alias(columns.average),
        (average - mean).alias(columns.deviation),
    )


def compute_baseline(plays: DataFrame, key: str) -> DataFrame:
    """Build the user or song baseline as a single lazy plan. Null keys form their own group."""
    return compute_deviations(
        aggregate_plays(plays, key), key, plays.agg(global_mean()).scalar()
    )


@dataclass(frozen=True)
class Baselines:
    """User and song baselines and the global mean, computed in one pass over the plays."""

    sums: DataFrame
    entity_counts: dict[str, int]
    play_rows: int
    mean: Column

    @classmethod
    def of(cls, plays: DataFrame, only_user: int | None = None) -> "Baselines":
        """Compute baselines. ``only_user`` filters the user rows; songs still aggregate all users."""
        aggregates = aggregate_by_entity(
            plays,
            F.count("*").alias("play_rows"),
            F.count(USER).alias(BASELINE_COLUMNS[SONG].rows),
            F.count(SONG).alias(BASELINE_COLUMNS[USER].rows),
            F.sum(COUNT).alias("listen_sum"),
        )
        is_song = is_entity_type(SONG)
        if only_user is not None:
            aggregates = aggregates.filter(is_song | (F.col("entity_id") == only_user))
        aggregates = pin(aggregates)
        num_songs, num_users, num_rows, total_listens = aggregates.agg(
            F.count_if(is_song),
            F.count_if(~is_song),
            sum_or_zero(F.when(is_song, F.col("play_rows"))),
            F.sum(F.when(is_song, F.col("listen_sum"))),
        ).first()
        mean = None if total_listens is None else total_listens / num_rows
        return cls(
            aggregates,
            {SONG: num_songs, USER: num_users},
            num_rows,
            F.lit(mean).cast("double"),
        )

    def table(self, key: str) -> DataFrame:
        """Return the same rows as :func:`compute_baseline`."""
        aggregates = select_entity_type(self.sums, key).withColumnRenamed(
            "listen_sum", BASELINE_COLUMNS[key].total
        )
        return compute_deviations(aggregates, key, self.mean)

    def averages(self, key: str) -> DataFrame:
        """Return ``useravg`` per user or ``songavg`` per song."""
        return self.table(key).select(key, BASELINE_COLUMNS[key].average)

    def dimensions(self) -> list[Dimension]:
        """Return lookup tables for joining ``songavg`` and ``useravg`` to plays."""
        return [
            Dimension.counted(self.averages(key), key, count)
            for key, count in self.entity_counts.items()
        ]

    def estimate(self, song_average: Column, user_average: Column) -> Column:
        """Return the global mean plus the song and user deviations."""
        return song_average + user_average - self.mean


def fit_biases(training_set: TrainingSet, iterations: int) -> DataFrame:
    """Fit song and user biases by alternating updates, holding the other side fixed.

    Unlike plain averages, this does not inflate the bias of songs played by heavy listeners.
    Returns every user's and song's ``play_rows`` and ``fitted_level``, the mean plus its bias.
    """
    mean = F.lit(training_set.mean).cast("double")
    residual = F.col("listen_sum") - F.col("play_rows") * (mean + F.col("bias"))
    play_rows = F.sum("play_rows")
    initial_columns = [
        F.col("fitted_rows").alias("play_rows"),
        F.lit(0.0).alias("bias"),
    ]
    biases = {
        key: training_set.entities(key).select(key, *initial_columns)
        for key in (USER, SONG)
    }
    steps = [SONG, USER] * iterations
    with CellMatrix(training_set, len(steps)) as matrix:
        for step, key in enumerate(steps, start=1):
            other_key = OPPOSITE_KEY[key]
            fixed_biases = Dimension.counted(
                biases[other_key].drop("play_rows"),
                other_key,
                training_set.sizes[other_key],
            )
            biases[key] = (
                matrix.joined(fixed_biases)
                .groupBy(key)
                .agg(
                    play_rows.alias("play_rows"),
                    (F.sum(residual) / play_rows).alias("bias"),
                )
            )
            is_last_iteration = step >= len(steps) - 1
            if is_last_iteration or step % CHECKPOINT_INTERVAL == 0:
                biases[key] = pin(biases[key])
    fitted_biases = union_entities(biases[USER], biases[SONG])
    return fitted_biases.withColumn("fitted_level", mean + F.col("bias")).drop("bias")
