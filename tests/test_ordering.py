import random
from itertools import accumulate

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from playmill.operators import ordering
from playmill.operators.numbering import build_id_mapping
from playmill.schemas import SONG
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows

VALUES = sorted(random.Random(3).sample(range(-(2**40), 2**40), 500))


@pytest.fixture
def values(spark, any_size):
    return make_dataframe(
        spark, [(value,) for value in VALUES], "value bigint"
    ).repartition(5)


def test_row_numbers_are_consecutive(values):
    numbered = ordering.add_row_numbers(values, [F.desc("value")], "place", start=2**40)
    assert list(map(tuple, numbered.collect())) == list(
        zip(VALUES[::-1], range(2**40, 2**41))
    )


def test_running_sum(values):
    sums = ordering.add_running_sum(values, ["value"], "value", "so_far", start=7)
    assert sorted(collect_sorted_rows(sums)) == [
        (v, total + 7) for v, total in zip(VALUES, accumulate(VALUES))
    ]


def test_previous_value(values):
    pairs = ordering.add_previous_value(values, "value", "previous")
    assert sorted(collect_sorted_rows(pairs)) == list(zip(VALUES, [None, *VALUES]))


def test_running_sketch_counts_distinct_ids(spark, any_size):
    rows = [
        (step, id_value) for step in range(30) for id_value in range(step, step + 3)
    ]
    by_step = make_dataframe(spark, rows, "step int, id bigint").groupBy("step")
    sketches = by_step.agg(F.hll_sketch_agg("id").alias("sketch"))
    running_sketches = ordering.add_running_sketch(
        sketches, ["step"], "sketch", "so_far"
    )
    estimates = running_sketches.select("step", F.hll_sketch_estimate("so_far"))
    assert sorted(collect_sorted_rows(estimates)) == [
        (step, step + 3) for step in range(30)
    ]


def test_ties_share_rank_only_with_keep_ties(spark):
    scores = make_dataframe(
        spark, [(1, 9), (1, 9), (1, 5), (1, 5), (1, 2)], "user int, score int"
    )
    for keep_ties, expected_ranks in [(True, [1, 1, 3, 3]), (False, [1, 2, 3])]:
        top_k = ordering.top_k_per_key(
            scores, "user", [F.desc("score")], 3, "place", keep_ties
        )
        assert sorted(row.place for row in top_k.collect()) == expected_ranks


def test_hot_keys_are_limited_before_shuffle(spark):
    df = spark.range(1_000, numPartitions=4).withColumn("key", F.col("id") % 2)
    plan = get_physical_plan(ordering.first_per_key(df, "key", [F.desc("id")]))
    assert "row_number(), 1, Partial" in plan


def test_id_mapping_matches_string_indexer(spark, sample):
    plays = spark.read.parquet(f"{sample}/plays.parquet")
    labels = StringIndexer(inputCol="song_id", outputCol="index").fit(plays).labels
    id_mapping = dict(build_id_mapping(plays, SONG).rows.collect())
    assert id_mapping == {label: index for index, label in enumerate(labels)}


@pytest.mark.parametrize("k", [0, 5, 6, 150, 2**40])
def test_take_ordered_single_partition_and_distributed(
    spark, as_if_large, monkeypatch, k
):
    monkeypatch.setattr(ordering, "MAX_GATHERED_ROWS", 5)
    first_k = ordering.take_ordered(
        spark.range(200).selectExpr("id % 50 AS value"), ["value"], k
    )
    assert (
        sorted(row.value for row in first_k.collect()) == sorted([*range(50)] * 4)[:k]
    )
    assert k < 150 or first_k.selectExpr("spark_partition_id()").distinct().count() > 1
