"""Test shuffle volume and vector routing during training when the factors are too large to broadcast."""

import numpy as np
import pyarrow as pa
import pytest

from playmill.functions.kernels.arrays import to_list_array
from playmill.functions.kernels.parcels import (
    BLOCKS_PER_WORD,
    pack_vectors,
    unpack_vectors,
)
from playmill.operators.matrix import TrainingSet
from playmill.operators.training import TrainingSettings, fit_models
from playmill.settings import BROADCAST_BYTES
from tests.support import capture_task_metrics, generate_uniform_plays, session_settings


def test_multi_model_training_limits_vector_replication_in_shuffle(spark):
    num_users, num_factors = 4_000, 40
    trials = [TrainingSettings(num_factors, 1, 0.1 * i) for i in range(1, 7)]
    training_set = TrainingSet(
        generate_uniform_plays(spark, num_users, songs=200, plays_per_user=16)
    )
    with session_settings(spark, {BROADCAST_BYTES.name: "0"}), capture_task_metrics(
        spark
    ) as metrics:
        fit_models(training_set, trials)
    replication_factor = metrics["shuffleWriteBytes"] / (
        len(trials) * num_users * num_factors * 4
    )
    assert 1 < replication_factor < 3 + spark.sparkContext.defaultParallelism / 4


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_pack_unpack_preserves_vectors_and_routes_only_to_target_blocks(precision):
    vectors = np.random.default_rng(0).normal(size=(3, 5)).astype(precision)
    routes = {"id": [-1, 2**40, 7], "word": [0, 0, 1], "bits": [5, 4 + 2**62, 2]}
    routed_vectors = pa.table({**routes, "features": to_list_array(vectors)})
    packed = pa.Table.from_batches(pack_vectors(routed_vectors.to_batches()))
    rows_by_block = {}
    for i, block in enumerate(packed["to_block"].to_pylist()):
        rows_by_block[block] = unpack_vectors(packed.slice(i, 1), 5).to_pylist()
    rows = routed_vectors.select(["id", "features"]).to_pylist()
    assert rows_by_block == {
        0: rows[:1],
        2: rows[:2],
        62: rows[1:2],
        BLOCKS_PER_WORD + 1: rows[2:],
    }
