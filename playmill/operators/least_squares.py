"""Alternating least squares (ALS): solve user or song factors with the other side held fixed.

Repeating this step trains a model or warm-starts from a stored one; a single step folds in new
users and songs. The normal equations are additive, so a hot user or song is aggregated per slice
and no single task has to hold all its plays. Spark ML's ``ALS`` cannot split hot keys this way,
and supports only 32-bit IDs.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.functions.kernels.ridge import (
    SOLUTION_SCHEMA,
    SOLUTION_OR_SUMS_SCHEMA,
    RidgeSolver,
)
from playmill.functions.lists import collect_ranked_list
from playmill.operators.factors import FactorModel, Factors
from playmill.operators.lookup import attach
from playmill.operators.matrix import BlockMatrix, TrainingSet
from playmill.runtime import pin
from playmill.schemas import FEATURES, OPPOSITE_KEY, SONG


@dataclass(frozen=True)
class FactorSolution:
    """The user or song factors produced by one ALS step.

    Unless solved with ``vectors_only``, ``rows`` also holds each vector's ``fitted_rows``,
    ``penalty`` and ``gain``. The gain is the reduction in loss (squared error plus penalty)
    relative to a zero vector.
    """

    rows: DataFrame
    factors: Factors


def solve_factors(
    matrix: BlockMatrix,
    fixed: Factors,
    regularisation: float,
    implicit: bool = False,
    materialise: bool = True,
    vectors_only: bool = False,
) -> FactorSolution:
    """Solve for the factor vector of each user or song, given the other side's ``fixed`` factors.

    Each vector minimises its squared error plus an L2 penalty: ``regularisation`` times its number
    of plays times its squared norm. With ``implicit``, an observed cell has preference 1 and
    confidence 1 + its summed count, and every other pair has preference 0 and confidence 1
    (Hu, Koren and Volinsky, ICDM 2008).

    The result is materialised by default. Disable ``materialise`` when it feeds only the next
    step; the write can then be skipped if that step will broadcast it anyway or has fewer vectors
    to write. With ``vectors_only``, rows hold only the columns a model stores, in single
    precision, which halves the data written and transferred.
    """
    if regularisation <= 0:
        raise ValueError(
            "regularisation must be above 0, or some vectors are undetermined"
        )

    def select_output(df: DataFrame, *extra_cols: str) -> DataFrame:
        float_features = F.col(FEATURES).cast("array<float>")
        return df.select("id", float_features, *extra_cols) if vectors_only else df

    key, rank = OPPOSITE_KEY[fixed.key], fixed.length
    shared_gram = _gram(fixed) if implicit else np.zeros((rank, rank))
    solver = RidgeSolver(regularisation, implicit, shared_gram)
    slices = select_output(
        matrix.map_blocks(solver.solve_slices, fixed, SOLUTION_OR_SUMS_SCHEMA), "sums"
    )
    factors = Factors(
        slices.withColumnRenamed("id", key), key, matrix.plays.sizes[key], rank
    )
    has_hot_keys = matrix.plays.has_hot[key]
    can_skip_write = (
        matrix.broadcasts(factors.dimension()) or factors.max_rows > fixed.max_rows
    )
    if materialise or implicit or has_hot_keys or not can_skip_write:
        slices = pin(slices)
    solved = slices.filter(F.isnull("sums")).drop("sums")
    if has_hot_keys:
        solved = solved.unionByName(
            select_output(
                _merge_partial_sums(slices).mapInArrow(
                    solver.solve_sums, SOLUTION_SCHEMA
                )
            )
        )
    rows = solved.withColumnRenamed("id", key)
    return FactorSolution(rows, factors.with_rows(rows.select(key, FEATURES)))


def _merge_partial_sums(slices: DataFrame) -> DataFrame:
    """Add the partial ``sums`` element-wise across the slices of each hot key."""
    terms = slices.select("id", F.posexplode("sums").alias("place", "term"))
    sums = terms.groupBy("id", "place").agg(F.sum("term").alias("sum"))
    return sums.groupBy("id").agg(
        collect_ranked_list("place", F.col("sum")).alias("sums")
    )


def _gram(factors: Factors) -> np.ndarray:
    """Compute the Gram matrix: the sum of each vector's outer product with itself."""
    elements = factors.rows.select(
        FEATURES, F.posexplode(FEATURES).alias("row", "element")
    )
    element = F.col("element").cast("double")
    products = [
        F.sum(element * F.col(FEATURES)[col_idx]) for col_idx in range(factors.length)
    ]
    gram = np.zeros((factors.length, factors.length))
    for row_idx, *sums in elements.groupBy("row").agg(*products).collect():
        gram[row_idx] = sums
    return gram


def run_als_steps(
    matrix: BlockMatrix,
    initial_factors: Factors,
    num_steps: int,
    regularisation: float,
    implicit: bool = False,
) -> list[FactorSolution]:
    """Run ``num_steps`` alternating steps, holding ``initial_factors`` fixed in the first."""
    solutions, fixed = [], initial_factors
    for _ in range(num_steps):
        solutions.append(solve_factors(matrix, fixed, regularisation, implicit))
        fixed = solutions[-1].factors
    return solutions


def fold_in(
    model: FactorModel, plays: DataFrame, key: str, regularisation: float
) -> Factors:
    """Compute factors and ``fitted_rows`` for users or songs in ``plays`` but not in ``model``.

    A play is used only if its other entity (song or user) is already in the model.
    """
    fixed = model.side(OPPOSITE_KEY[key])
    cold_start_plays = attach(plays, model.side(key).ids(), how="left_anti")
    usable_plays = attach(cold_start_plays, fixed.ids(), how="left_semi", source=plays)
    with BlockMatrix(TrainingSet(usable_plays)) as matrix:
        solution = solve_factors(matrix, fixed, regularisation)
    return solution.factors.with_rows(
        solution.rows.select(key, FEATURES, "fitted_rows")
    )


def refresh(
    songs: Factors, plays: TrainingSet, iterations: int, regularisation: float
) -> tuple[FactorModel, DataFrame]:
    """Warm-start training from stored song factors, initialising missing songs to zero.

    Returns the model and the ``fitted_rows``, ``rmse`` and ``loss`` of each ``iteration``.
    """
    zeros = F.array_repeat(F.lit(0.0), songs.length)
    stored_factors = plays.entities(SONG).join(songs.rows, SONG, "left")
    initial_rows = stored_factors.select(
        SONG, F.coalesce(FEATURES, zeros).alias(FEATURES)
    )
    initial_factors = Factors(initial_rows, SONG, plays.sizes[SONG], songs.length)
    with BlockMatrix(plays, 2 * iterations) as matrix:
        solutions = run_als_steps(
            matrix, initial_factors, 2 * iterations, regularisation
        )
    metrics = (
        _compute_fit_metrics(*solution_pair, plays).select(
            F.lit(iteration).alias("iteration"), "*"
        )
        for iteration, solution_pair in enumerate(
            zip(solutions[::2], solutions[1::2]), start=1
        )
    )
    return FactorModel(solutions[-2].factors, solutions[-1].factors), reduce(
        DataFrame.unionByName, metrics
    )


def _compute_fit_metrics(
    users: FactorSolution, songs: FactorSolution, plays: TrainingSet
) -> DataFrame:
    """Compute the training RMSE and loss for one iteration.

    Songs are solved last, so the error can be derived from their gains without scanning the plays.
    """
    loss_terms = songs.rows.select("gain", "penalty").unionByName(
        users.rows.select(F.col("penalty").alias("user_penalty")),
        allowMissingColumns=True,
    )
    song_loss = plays.square_sum - F.sum("gain")
    squared_errors = F.abs(song_loss - F.sum("penalty"))
    row_count = F.lit(plays.row_count).cast("bigint")
    return loss_terms.agg(
        row_count.alias("fitted_rows"),
        F.sqrt(F.try_divide(squared_errors, row_count)).alias("rmse"),
        (song_loss + F.sum("user_penalty")).alias("loss"),
    )
