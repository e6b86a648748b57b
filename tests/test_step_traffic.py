"""Tests that a training step's shuffle and checkpoint sizes stay close to the raw vector size."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa

from playmill.functions.kernels.arrays import to_list_array, to_double_matrix
from playmill.functions.kernels.parcels import pack_vectors, unpack_vectors
from playmill.operators.matrix import TrainingSet
from playmill.operators.training import TrainingSettings, fit
from tests.support import generate_uniform_plays


def test_packed_vectors_have_low_id_overhead():
    rng, count = np.random.default_rng(0), 10_000
    ids = 2**40 + np.cumsum(rng.integers(1, 100, count))
    vectors = rng.normal(size=(count, 10)).astype(np.float32)
    routes = {"id": ids, "word": [0] * count, "bits": [1] * count}
    routed = pa.table({**routes, "features": to_list_array(vectors)})
    packed = pa.Table.from_batches(
        pack_vectors(routed.to_batches(3_000))
    ).combine_chunks()
    assert packed.nbytes < vectors.nbytes + 2 * count
    unpacked = unpack_vectors(packed, 10)
    assert np.array_equal(unpacked["id"], ids)
    assert np.array_equal(to_double_matrix(unpacked["features"]), vectors)


def test_fit_checkpoints_factors_as_float32(spark):
    user_count, song_count, rank = 5_000, 1_000, 20
    training_set = TrainingSet(
        generate_uniform_plays(spark, user_count, song_count, plays_per_user=4)
    )
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_dirs = set(checkpoint_dir.iterdir())
    model = fit(training_set, TrainingSettings(rank, iterations=1))
    files = [
        file
        for step_dir in set(checkpoint_dir.iterdir()) - existing_dirs
        for file in step_dir.iterdir()
    ]
    vector_bytes = (model.users.max_rows + model.songs.max_rows) * rank * 4
    assert (
        vector_bytes < sum(file.stat().st_size for file in files) < 1.5 * vector_bytes
    )
