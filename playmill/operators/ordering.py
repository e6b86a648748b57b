"""Per-key and global rankings and running aggregates that avoid a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmill.functions.columns import integer_at
from playmill.runtime import pin

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_PLACE_MASK = 2**33 - 1
# limit(k) moves up to k rows from every partition into one task, so use it only for small k.
MAX_GATHERED_ROWS = 10_000


def top_k_per_key(
    df: DataFrame,
    key: str,
    order: SortOrder,
    k: int,
    name: str,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1 in column ``name``.

    Spark also applies the limit in each task before the shuffle, so only the top rows of a hot
    key are shuffled. With ``keep_ties``, tied rows share a rank and leave gaps.
    """
    rank = F.rank() if keep_ties else F.row_number()
    ranked = df.withColumn(name, rank.over(Window.partitionBy(key).orderBy(*order)))
    return ranked.filter(F.col(name) <= k)


def first_per_key(df: DataFrame, key: str, order: SortOrder) -> DataFrame:
    """Return the first row by ``order`` for each non-null key."""
    return top_k_per_key(
        df.filter(F.col(key).isNotNull()), key, order, 1, "_rank"
    ).drop("_rank")


def rank_first_k_rows(
    df: DataFrame, ascending_cols: SortOrder, k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows, nulls first, numbered from 1 in the leading column ``name``."""
    sort_key = F.struct(*ascending_cols)
    keyed_row = F.struct(sort_key, F.struct(*df.columns).alias("row"))
    collected = (
        df.orderBy(*ascending_cols)
        .limit(k)
        .agg(F.sort_array(F.collect_list(keyed_row)).alias("rows"))
    )
    exploded = collected.select(F.posexplode("rows.row").alias("place", "row"))
    return exploded.select((F.col("place") + 1).alias(name), "row.*")


class _RangePartitionedFrame:
    """A globally sorted, range-partitioned DataFrame.

    A global running aggregate is computed within each partition, then combined with one summary
    value from each preceding partition. The partitions are materialised so that task retries
    cannot change their boundaries.
    """

    def __init__(self, df: DataFrame, order: SortOrder):
        position_cols = {
            "_range": F.spark_partition_id(),
            "_place": F.monotonically_increasing_id().bitwiseAND(_PLACE_MASK),
        }
        self._rows = pin(df.orderBy(*order).withColumns(position_cols))
        self.within = Window.partitionBy("_range").orderBy("_place")

    def summaries(self, agg_expr: Column, default=None) -> list:
        """Collect one aggregate value per partition, in partition order."""
        by_partition = dict(self._rows.groupBy("_range").agg(agg_expr).collect())
        return [
            by_partition.get(i, default)
            for i in range(max(by_partition, default=0) + 1)
        ]

    def with_column(self, name: str, value: Column) -> DataFrame:
        return self._rows.withColumn(name, value).drop("_range", "_place")


def add_row_numbers(
    df: DataFrame, order: SortOrder, name: str, start: int = 0
) -> DataFrame:
    """Number all rows consecutively from ``start``. The result stays sorted by ``order``."""
    partitions = _RangePartitionedFrame(df, order)
    offsets = accumulate(partitions.summaries(F.count("*"), 0)[:-1], initial=start)
    return partitions.with_column(
        name, integer_at(offsets, F.col("_range")) + F.col("_place")
    )


def take_ordered(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, keeping the result distributed for large ``k``."""
    if k <= MAX_GATHERED_ROWS:
        return pin(df.orderBy(*order).limit(k))
    return (
        add_row_numbers(df, order, "_number")
        .filter(F.col("_number") < k)
        .drop("_number")
    )


def add_running_sum(
    df: DataFrame, order: SortOrder, column: str, name: str, start: int = 0
) -> DataFrame:
    """Add the inclusive running sum of an integer ``column``, offset by ``start``."""
    partitions = _RangePartitionedFrame(df, order)
    offsets = accumulate(partitions.summaries(F.sum(column), 0)[:-1], initial=start)
    running_sum = F.sum(column).over(partitions.within)
    return partitions.with_column(
        name, integer_at(offsets, F.col("_range")) + running_sum
    )


def add_previous_value(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the lag of a unique integer ``column`` in ascending order; null for the first row."""
    partitions = _RangePartitionedFrame(df, [column])
    max_values = partitions.summaries(F.max(column))
    preceding_max = [
        None,
        *accumulate(max_values, lambda acc, x: acc if x is None else x),
    ]
    previous = F.lag(column).over(partitions.within)
    return partitions.with_column(
        name, F.coalesce(previous, integer_at(preceding_max, F.col("_range")))
    )


def add_running_sketch(
    df: DataFrame, order: SortOrder, column: str, name: str
) -> DataFrame:
    """Add the union of the HyperLogLog sketches in ``column`` up to and including each row."""
    partitions = _RangePartitionedFrame(df, order)
    sketches = [
        F.lit(sketch).cast("binary")
        for sketch in partitions.summaries(F.hll_union_agg(column))
    ]
    preceding_sketches = F.array_compact(
        F.slice(F.array(*sketches), 1, F.col("_range"))
    )
    running_sketch = F.hll_union_agg(column).over(partitions.within)
    return partitions.with_column(
        name,
        F.reduce(
            preceding_sketches, running_sketch, lambda acc, x: F.hll_union(acc, x)
        ),
    )
