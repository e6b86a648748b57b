import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmill.llm.batches import align_batches_to_groups
from playmill.llm.components import find_roots
from playmill.llm.frames import join_skewed_groups
from tests.llm.support import get_component_ids
from tests.support import make_dataframe


def test_find_roots_merges_long_chains_and_hubs_across_partitions(spark, as_if_large):
    nodes = random.Random(0).sample(range(600), 600)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], node) for node in nodes[300:550]),
    ]
    actual = find_roots(
        make_dataframe(spark, edges, "node bigint, root bigint").repartition(8)
    ).collect()
    expected = enumerate(get_component_ids(list(range(600)), edges))
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in expected if node != root
    ]


def test_skewed_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(30_000).select(
        "id", F.greatest(F.col("id") - 20_000, F.lit(0)).alias("key")
    )
    joined = join_skewed_groups(df, df.groupBy("key").count(), "key", "count", "id")
    partition_sizes = [
        row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 8_000


@pytest.mark.parametrize("size", [1, 2, 3, 10])
def test_aligned_batches_keep_groups_intact_with_bounded_size(size):
    keys = [1, 1, 2, 3, 3, 3, 3, 4, 5, 6]
    batches = [
        pa.record_batch({"key": keys[offset : offset + size]})
        for offset in range(0, 10, size)
    ]
    actual = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ]
    assert sum(actual, []) == keys
    assert all(
        previous[-1] != current[0] for previous, current in zip(actual, actual[1:])
    )
    assert max(map(len, actual)) <= size + 3
