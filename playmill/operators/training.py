"""Factor model training with alternating least squares (ALS).

All training uses one solver, :mod:`playmill.operators.least_squares`, and each user's factors are
initialised deterministically from their id. Results therefore do not depend on the cluster or its
size limits, and disconnected components of the user-song graph do not affect each other.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import functions as F

from playmill.operators.factors import FactorModel, Factors
from playmill.operators.least_squares import solve_factors
from playmill.operators.matrix import BlockMatrix, TrainingSet
from playmill.runtime import MAX_CONCURRENT_ACTIONS, run_concurrently
from playmill.schemas import FACTORS, FEATURES, SONG, USER, conform_to_schema

INIT_SCALE = 0.3


@dataclass(frozen=True)
class TrainingSettings:
    """ALS hyperparameters. ``implicit`` treats counts as confidence weights instead of ratings."""

    factors: int = 10
    iterations: int = 5
    regularisation: float = 0.1
    implicit: bool = False
    seed: int = 1

    def __post_init__(self):
        if self.factors < 1 or self.iterations < 1 or self.regularisation <= 0:
            raise ValueError(
                f"factors, iterations and regularisation must be above 0: {self}"
            )


DEFAULT_TRAINING_SETTINGS = TrainingSettings()


def fit(
    plays: TrainingSet, settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS
) -> FactorModel:
    """Train a model with deterministic initialisation, solving for user factors last."""
    return fit_models(plays, [settings])[0]


def fit_models(
    plays: TrainingSet, trials: Sequence[TrainingSettings]
) -> list[FactorModel]:
    """Train one model per entry in ``trials``, concurrently."""
    if any(trial.implicit != plays.implicit for trial in trials):
        raise ValueError("training set and settings must both be implicit, or neither")
    if not plays.row_count:
        return [
            FactorModel(_init_factors(plays, USER, t), _init_factors(plays, SONG, t))
            for t in trials
        ]
    num_steps = sum(2 * trial.iterations for trial in trials)
    with BlockMatrix(
        plays, num_steps, fits=min(len(trials), MAX_CONCURRENT_ACTIONS)
    ) as matrix:
        return run_concurrently(
            plays.spark, *(partial(_fit, matrix, trial) for trial in trials)
        )


def _fit(matrix: BlockMatrix, settings: TrainingSettings) -> FactorModel:
    def solve(fixed: Factors, is_final: bool) -> Factors:
        return solve_factors(
            matrix,
            fixed,
            settings.regularisation,
            settings.implicit,
            is_final,
            vectors_only=True,
        ).factors

    user_factors = _init_factors(matrix.plays, USER, settings)
    for remaining in reversed(range(settings.iterations)):
        song_factors = solve(user_factors, is_final=not remaining)
        user_factors = solve(song_factors, is_final=not remaining)
    return FactorModel(user_factors, song_factors)


def _to_single_precision(factors: Factors) -> Factors:
    """Cast vectors to the model's storage precision, halving the data sent to the next step."""
    return factors.with_rows(conform_to_schema(factors.rows, FACTORS[factors.key]))


def _init_factors(plays: TrainingSet, key: str, settings: TrainingSettings) -> Factors:
    """Initialise vectors with a leading 1 to absorb the mean count, then small hashed values."""
    hashes = (
        F.xxhash64(key, F.lit(settings.seed), F.lit(i))
        for i in range(1, settings.factors)
    )
    features = F.array(F.lit(1.0), *(value * (INIT_SCALE / 2**63) for value in hashes))
    vectors_df = plays.entities(key).select(key, features.alias(FEATURES))
    return _to_single_precision(
        Factors(vectors_df, key, plays.sizes[key], settings.factors)
    )
