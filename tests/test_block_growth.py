"""The block count grows only as much as needed when users exceed the per-block limit."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmill.operators import matrix
from playmill.operators.factors import Factors
from playmill.schemas import FEATURES, USER
from playmill.settings import BROADCAST_BYTES
from tests.support import generate_uniform_plays, session_settings

NUM_PARTNERS = 1_000


@pytest.mark.parametrize(("users", "most_copies"), [(1_010, 6), (1_500, 14)])
def test_vector_replication_and_block_size_are_bounded(
    spark, monkeypatch, users, most_copies
):
    def count_vectors(_, partners):
        yield pa.record_batch({"vectors": [len(partners)]})

    monkeypatch.setattr(matrix, "PARTNERS_PER_BLOCK", NUM_PARTNERS)
    plays = matrix.TrainingSet(
        generate_uniform_plays(spark, users, songs=20_000, plays_per_user=20)
    )
    vectors = plays.entities(USER).select(USER, F.array(F.lit(1.0)).alias(FEATURES))
    with (
        session_settings(spark, {BROADCAST_BYTES.name: "0"}),
        matrix.BlockMatrix(plays, fits=spark.sparkContext.defaultParallelism) as blocks,
    ):
        counts = blocks.map_blocks(
            count_vectors, Factors(vectors, USER, users, 1), "vectors long"
        )
        vectors_per_block = [row.vectors for row in counts.collect()]
    assert users < sum(vectors_per_block) < most_copies * users
    assert max(vectors_per_block) < 1.1 * NUM_PARTNERS
