"""Skew-aware joins between plays and user or song dimension tables.

Tables within the broadcast threshold are broadcast. Larger tables use a shuffle join with salted
hot keys. Adaptive query execution alone is not enough here: it does not split a skewed partition
when the other side of the join comes directly from an aggregation, as most of our dimensions do.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from playmill.functions.measures import sum_or_zero
from playmill.runtime import pin, checkpoint_to_parquet
from playmill.settings import BROADCAST_BYTES

# In a broadcast table, a numeric value takes one word; each row and string adds two of overhead.
WORD_BYTES = 8
OVERHEAD_BYTES = 2 * WORD_BYTES
# Fraction of rows sampled to detect hot keys; the join itself uses every row.
SAMPLE_FRACTION = 0.01
# Hot keys are split into salt buckets of at most 1 / SLICES_PER_TASK of an average task's rows.
SLICES_PER_TASK = 4

_SALT = "_salt"
_SLICES = "_slices"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or -1 if the session disables broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return BROADCAST_BYTES.of(spark)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its join key and estimated size."""

    rows: DataFrame
    key: str
    size_bytes: int

    @classmethod
    def counted(cls, df: DataFrame, key: str, max_rows: int) -> "Dimension":
        """Create a dimension of numeric columns, sized from the upper bound ``max_rows``."""
        return cls(df, key, max_rows * (OVERHEAD_BYTES + len(df.columns) * WORD_BYTES))

    @classmethod
    def measured(cls, df: DataFrame, key: str) -> "Dimension":
        """Create a dimension sized by scanning ``df``, which should be cheap to recompute."""
        size_expr = sum_or_zero(_estimate_size_bytes(F.struct(*df.columns), df.schema))
        return cls(df, key, df.agg(size_expr).first()[0])

    @classmethod
    def pinned(cls, df: DataFrame, key: str) -> "Dimension":
        """Materialise an expensive DataFrame once, then measure its size."""
        return cls.measured(pin(df), key)

    @classmethod
    def of_keys(cls, facts: DataFrame, key: str) -> "Dimension":
        """Create a dimension of the distinct values of ``key``, for a semi or anti join."""
        return cls.pinned(facts.select(key).distinct(), key)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table's size is within :func:`get_broadcast_threshold`."""
        return self.size_bytes <= get_broadcast_threshold(self.rows.sparkSession)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        return sum(field_sizes, F.lit(OVERHEAD_BYTES).cast("bigint"))
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + OVERHEAD_BYTES
    if isinstance(data_type, ArrayType | MapType):
        raise TypeError("state the size of a dimension that holds arrays or maps")
    return F.lit(WORD_BYTES)


def attach(
    facts: DataFrame,
    *dimensions: Dimension,
    how: str = "left",
    source: DataFrame | None = None
) -> DataFrame:
    """Join ``facts`` to each dimension: ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    Large dimensions with the same join key share one shuffle, planned by sampling the facts.
    If ``facts`` is expensive to recompute, pass its upstream table as ``source`` to sample instead.
    """
    broadcast_dims = [dimension for dimension in dimensions if dimension.fits_broadcast]
    shuffle_dims = [
        dimension for dimension in dimensions if not dimension.fits_broadcast
    ]
    # Join the smallest first: its columns go through later shuffles, where fewer values compress better.
    shuffle_dims.sort(key=lambda dimension: dimension.size_bytes)
    joined = facts
    for key in dict.fromkeys(dimension.key for dimension in shuffle_dims):
        tables = [dimension.rows for dimension in shuffle_dims if dimension.key == key]
        joined = _SaltedJoin(facts if source is None else source, key).join(
            joined, tables, how
        )
    for dimension in broadcast_dims:
        joined = joined.join(F.broadcast(dimension.rows), dimension.key, how)
    return joined


def attach_without_recompute(facts: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Left join via :func:`attach`, checkpointing if needed so ``facts`` is computed only once.

    Use this for facts that have no cheap source to sample.
    """
    if not all(dimension.fits_broadcast for dimension in dimensions):
        facts = checkpoint_to_parquet(facts)
    return attach(facts, *dimensions)


class _SaltedJoin:
    """A shuffle join on ``key`` that salts hot keys to spread them across tasks."""

    def __init__(self, facts: DataFrame, key: str):
        spark = facts.sparkSession
        self._key = key
        key_counts = pin(
            facts.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
        )
        sample_size = key_counts.agg(sum_or_zero("count")).first()[0]

        # Fewer than `max_buckets` keys can need multiple salt buckets, which bounds this broadcast.
        max_buckets = SLICES_PER_TASK * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = F.ceil(F.col("count") * max_buckets / max(sample_size, 1)).cast(
            "int"
        )
        self._hot_keys = F.broadcast(
            key_counts.filter(num_buckets > 1).select(key, num_buckets.alias(_SLICES))
        )

        # For small inputs, such as a micro-batch, prefilter large tables to avoid a full shuffle.
        key_bytes = sample_size / SAMPLE_FRACTION * (OVERHEAD_BYTES + WORD_BYTES)
        can_broadcast_keys = key_bytes <= get_broadcast_threshold(spark)
        self._used_keys = Dimension.of_keys(facts, key) if can_broadcast_keys else None

    def join(self, facts: DataFrame, tables: list[DataFrame], how: str) -> DataFrame:
        """Join on key and salt, replicating each row of ``tables`` across its key's salt buckets.

        Each fact's salt is derived from its partition ID, which spreads even identical rows and
        is stable across task retries. Null keys never match, so they can take any salt.
        """
        partition_id = F.spark_partition_id()
        num_buckets = F.coalesce(_SLICES, F.lit(1))
        joined = self._salted(
            facts,
            F.when(F.isnull(self._key), partition_id).otherwise(
                partition_id % num_buckets
            ),
        )
        for table in tables:
            if self._used_keys and self._used_keys.fits_broadcast:
                table = attach(table, self._used_keys, how="left_semi")
            replicated = self._salted(
                table, F.explode(F.sequence(F.lit(0), num_buckets - 1))
            )
            joined = joined.join(replicated, [self._key, _SALT], how)
        return joined.drop(_SALT)

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._hot_keys, self._key, "left")
            .withColumn(_SALT, salt)
            .drop(_SLICES)
        )
