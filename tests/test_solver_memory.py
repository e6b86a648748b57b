"""Tests that the ridge solver processes a block without copying its input vectors."""

import numpy as np
import pyarrow as pa
import pytest

from playmill.functions.kernels.arrays import to_list_array
from playmill.functions.kernels.ridge import CELLS_PER_CHUNK, RidgeSolver
from tests.support import measure_peak_memory


def test_solver_does_not_copy_fixed_factors():
    rng = np.random.default_rng(0)
    ids = rng.permutation(200_000)
    vectors = rng.normal(size=(200_000, 10)).astype(np.float32)
    fixed_factors = pa.table({"id": ids, "features": to_list_array(vectors)})
    fixed_factors, indices = pa.Table.from_batches(fixed_factors.to_batches(70_000)), [
        0,
        70_000,
        199_999,
    ]
    entries = {
        "partner": [ids[indices]],
        "play_rows": [[1] * 3],
        "listen_sum": [[1.0, 2.0, 3.0]],
    }
    slices = pa.record_batch({"id": [1], "is_whole": [True], **entries})
    solver = RidgeSolver(0.1, implicit=False, shared_gram=np.zeros((10, 10)))
    results = []

    peak_bytes = measure_peak_memory(
        lambda: results.extend(solver.solve_slices([slices], fixed_factors))
    )
    assert peak_bytes < vectors.nbytes
    design = vectors[indices].astype(float)
    expected = np.linalg.solve(
        design.T @ design + 0.3 * np.eye(10), design.T @ [1, 2, 3]
    )
    assert np.allclose(results[0]["features"].to_pylist(), expected)


@pytest.mark.parametrize("implicit", [False, True])
def test_popular_song_is_aggregated_without_materializing_a_vector_per_play(implicit):
    rng = np.random.default_rng(0)
    sizes = [3, 400_000, 1, 2 * CELLS_PER_CHUNK - 1, 5]
    vectors = rng.normal(size=(1_000, 10))
    fixed_factors = pa.table(
        {"id": np.arange(len(vectors)), "features": to_list_array(vectors)}
    )
    entries = {
        "partner": [rng.integers(len(vectors), size=size) for size in sizes],
        "play_rows": [rng.integers(1, 4, size=size) for size in sizes],
        "listen_sum": [rng.uniform(1, 9, size=size) for size in sizes],
    }
    slices = pa.record_batch(
        {"id": range(len(sizes)), "is_whole": [True] * len(sizes), **entries}
    )
    solver = RidgeSolver(0.1, implicit, shared_gram=np.zeros((10, 10)))
    results = []

    peak_bytes = measure_peak_memory(
        lambda: results.extend(solver.solve_slices([slices], fixed_factors))
    )
    assert peak_bytes < max(sizes) * vectors[0].nbytes / 4
    actual = pa.Table.from_batches(results)["features"].to_pylist()
    for vector, ids, row_counts, listen_sums in zip(
        actual, *entries.values(), strict=True
    ):
        weights, targets = (
            (listen_sums, 1 + listen_sums) if implicit else (row_counts, listen_sums)
        )
        gram = vectors[ids].T * weights @ vectors[
            ids
        ] + 0.1 * row_counts.sum() * np.eye(10)
        assert np.allclose(vector, np.linalg.solve(gram, vectors[ids].T @ targets))
