"""Tests for play matrix partitioning and the least-squares solver."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmill.functions.kernels.ridge import CELLS_PER_CHUNK, RidgeSolver
from playmill.operators.factors import Factors
from playmill.operators.least_squares import solve_factors
from playmill.operators.matrix import BlockMatrix, TrainingSet
from playmill.operators.training import TrainingSettings, fit_models
from playmill.schemas import COUNT, FEATURES, SONG, USER
from playmill.settings import BROADCAST_BYTES, SLICE_ROWS
from tests.support import solve_ridge_vectors, session_settings, vectors_of

NUM_PLAYS = 9_000
HOT_SONG = -1


@pytest.fixture(params=["broadcast", "shuffle"])
def plays(spark, request):
    """Yield a skewed training set: every user plays the hot song, which has a third of all plays."""
    limits = {SLICE_ROWS.name: "200"}
    if request.param == "shuffle":
        limits[BROADCAST_BYTES.name] = "100"
    row_id = F.col("id")
    with session_settings(spark, limits):
        yield TrainingSet(
            spark.range(NUM_PLAYS).select(
                F.floor(row_id / 3).alias(USER),
                F.when(row_id % 3 == 0, HOT_SONG).otherwise(row_id % 101).alias(SONG),
                (row_id % 7 + 0.5).alias(COUNT),
            )
        )


@pytest.fixture
def users(plays):
    features = F.array(F.lit(1.0), F.sin(USER), F.cos(F.col(USER) / 5)).alias(FEATURES)
    return Factors(
        plays.entities(USER).select(USER, features), USER, plays.sizes[USER], 3
    )


def test_only_hot_song_is_split_across_partitions(plays, users):
    def count_cells(batches, _):
        for slices in batches:
            cell_counts = slices["partner"].value_lengths()
            yield slices.select(["id", "is_whole"]).append_column("cells", cell_counts)

    assert plays.has_hot == {USER: False, SONG: True}
    with BlockMatrix(plays) as matrix:
        counts_df = matrix.map_blocks(
            count_cells, users, "id bigint, is_whole boolean, cells int"
        )
        slices = counts_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert set(slices[~slices.is_whole].id) == {HOT_SONG}
    assert slices[slices.is_whole].id.is_unique
    assert slices.cells.sum() == NUM_PLAYS
    assert slices.groupby(["id", "task"]).cells.sum().max() < NUM_PLAYS / 3 / 2


def test_split_and_unsplit_songs_are_solved_exactly_even_after_cache_eviction(
    spark, plays, users
):
    expected = solve_ridge_vectors(plays.rows.toPandas(), SONG, vectors_of(users.rows))
    with BlockMatrix(plays) as matrix:
        before_eviction = solve_factors(matrix, users, 0.1)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        after_eviction = solve_factors(matrix, users, 0.1)
    for solution in (before_eviction, after_eviction):
        assert solution.rows.count() == len(expected)
        actual = vectors_of(solution.rows)
        assert all(
            np.allclose(actual[song], expected[song], atol=1e-10) for song in expected
        )


def test_models_sharing_a_matrix_use_their_own_hyperparameters(plays):
    trials = [TrainingSettings(2, 1, 0.5), TrainingSettings(3, 1, 0.01)]
    plays_subset = plays.rows.toPandas().query(f"{USER} < 100")
    for trial, model in zip(trials, fit_models(plays, trials)):
        users, songs = vectors_of(model.users.rows), vectors_of(model.songs.rows)
        assert {len(vector) for vector in users.values()} == {trial.factors}
        expected = solve_ridge_vectors(plays_subset, USER, songs, trial.regularisation)
        assert all(
            np.allclose(users[user], expected[user], atol=1e-4) for user in expected
        )


@pytest.mark.parametrize("batch_rows", [1, 2, 1_000])
@pytest.mark.parametrize("length", [1, 40])
def test_ridge_solver_handles_any_slice_and_batch_size(batch_rows, length):
    rng = np.random.default_rng(batch_rows)
    ids = [5, -2, 2**40, 0, 9]
    sizes = [1, 2 * CELLS_PER_CHUNK, 7, CELLS_PER_CHUNK, 20]
    song_vectors = dict(
        zip(rng.permutation(100).tolist(), rng.normal(size=(100, length)).tolist())
    )
    plays = pd.DataFrame(
        {USER: np.repeat(ids, sizes), SONG: rng.integers(100, size=sum(sizes))}
    )
    plays[COUNT] = rng.normal(size=len(plays))
    plays_by_user = plays.groupby(USER, sort=False).agg(list)
    slices = pa.table(
        {
            "id": ids,
            "is_whole": [user != -2 for user in ids],
            "partner": plays_by_user[SONG],
            "play_rows": [[1] * size for size in sizes],
            "listen_sum": plays_by_user[COUNT],
        }
    )
    partners = pa.table(
        {"id": list(song_vectors), "features": list(song_vectors.values())}
    )
    solver = RidgeSolver(0.1, implicit=False, shared_gram=np.zeros((length, length)))
    batches = solver.solve_slices(slices.to_batches(batch_rows), partners)

    actual = pa.Table.from_batches(batches).to_pylist()
    expected = solve_ridge_vectors(plays, USER, song_vectors)
    assert [row["id"] for row in actual] == ids
    assert [row["id"] for row in actual if row["sums"]] == [-2]
    assert all(np.allclose(row["features"], expected[row["id"]]) for row in actual)
