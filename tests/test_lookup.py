import pytest
from pyspark.sql import functions as F

from playmill.operators.lookup import Dimension, attach
from playmill.settings import BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    session_settings,
)

ROWS = 90_000


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 1_000
    )
    return spark.range(ROWS, numPartitions=64).select(key.cast("bigint").alias("key"))


@pytest.fixture(scope="module")
def names(spark):
    names_df = spark.range(900).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    return Dimension.measured(names_df, "key")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_attach_matches_plain_join(facts, names, any_size, how):
    actual = attach(facts, names, how=how)
    expected = facts.join(names.rows, "key", how)
    assert_same_rows(
        actual.groupBy(actual.columns).count(),
        expected.groupBy(expected.columns).count(),
    )


def test_hot_key_is_spread_across_partitions(facts, names, as_if_large):
    joined = attach(facts, names).withColumn("task", F.spark_partition_id())
    partition_counts = joined.groupBy("task", "key").agg(
        F.count("*").alias("rows"), F.max("name")
    )
    assert max(row.rows for row in partition_counts.collect()) < ROWS / 3 / 2


def test_dimension_is_broadcast_only_within_size_limit(spark, facts, names):
    for limit, expect_salted in [
        (names.size_bytes, False),
        (names.size_bytes - 1, True),
    ]:
        with session_settings(spark, {BROADCAST_BYTES.name: str(limit)}):
            assert ("_salt" in get_physical_plan(attach(facts, names))) == expect_salted


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_fact_table_prefilters_large_dimension_before_shuffle(spark, names, how):
    small_facts = make_dataframe(
        spark, [(7,), (7,), (None,), (899,), (900,)], "key bigint"
    )
    with session_settings(spark, {BROADCAST_BYTES.name: str(names.size_bytes - 1)}):
        actual = attach(small_facts, names, how=how)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(actual)
    assert_same_rows(actual, small_facts.join(names.rows, "key", how))


def test_dimension_size_accounts_for_long_strings(spark):
    df = spark.range(10).withColumn("entry", F.struct(F.repeat(F.lit("é"), 50_000)))
    assert Dimension.measured(df, "id").size_bytes > 1_000_000
