"""Shared helpers for the corpus operators: durable intermediate tables and salted skew joins."""

import pickle
import uuid

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.runtime import default_settings, get_shared_dir

# Hot keys are salted into slices of at most 1 / SLICES_PER_TASK of an average task's rows.
SLICES_PER_TASK = 4
# Below this size, replicating the group's row costs more than salting saves.
MIN_SLICE_ROWS = 64

_STORE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows contain full texts, and both the JVM and its Python worker hold a batch off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as 32 raw bytes."""
    return F.unhex(F.sha2(content, 256))


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, accessible to all executors."""
    get_shared_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet in shared storage so that it survives executor loss."""
    spark = df.sparkSession
    path = path or scratch_path(spark)
    with default_settings(spark, _STORE_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def store_with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique id to each row and :func:`store` the result so that the ids are stable."""
    return store(df.withColumn(id_col, F.monotonically_increasing_id()))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its code, for workers that cannot import this package."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    size_col: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups`` on ``key``, salting hot keys to handle skew.

    ``groups`` must be cheap to re-read and hold each key's row count in ``size_col``. The salt is a
    hash of the ``salt_by`` column and the partition id, so even identical rows can be spread across
    tasks. Only the hot keys are broadcast, and there are fewer of those than
    ``SLICES_PER_TASK`` times the number of shuffle partitions.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = groups.agg(F.sum(size_col)).first()[0] or 0
    num_slices = F.ceil(
        F.col(size_col)
        / max(total_rows / (SLICES_PER_TASK * num_partitions), MIN_SLICE_ROWS)
    )
    hot_keys = F.broadcast(
        groups.filter(num_slices > 1).select(key, num_slices.alias("_slices"))
    )

    salt = F.pmod(
        F.xxhash64(salt_by, F.spark_partition_id()), F.coalesce("_slices", F.lit(1))
    )
    salted = rows.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_slices")
    replicated = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
