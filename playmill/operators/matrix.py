"""Statistics and partitioned layouts of the user-song matrix for alternating optimisation."""

import threading
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import cached_property
from math import ceil
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.kernels.parcels import (
    CELL_PARCELS,
    CELLS_PER_PART,
    ROUTES,
    SLICE_PARCELS,
    VECTOR_PARCELS,
    pack_cells,
    pack_slices,
    pack_vectors,
    build_routes,
    unpack_slices,
    unpack_vectors,
)
from playmill.functions.measures import sum_or_zero
from playmill.operators.factors import Factors
from playmill.operators.history import (
    is_entity_type,
    is_valid_play,
    select_entity_type,
    aggregate_by_entity,
)
from playmill.operators.lookup import Dimension
from playmill.runtime import pin, task_count
from playmill.schemas import COUNT, FEATURES, OPPOSITE_KEY, SONG, USER
from playmill.settings import SLICE_ROWS

PLAYS_PER_TASK = 2_000_000
# Per-block limits: compressed plays, users or songs to solve, and opposite-side IDs (partners).
PLAYS_PER_BLOCK = 32_000_000
MEMBERS_PER_BLOCK = 1_500_000
PARTNERS_PER_BLOCK = 8_000_000
# Concurrent fits run at different speeds, so oversubscribe the cores to keep them busy.
TASKS_PER_CORE = 1.5
# The hot key list is broadcast, so the slice size grows to keep it within this limit.
MAX_HOT_KEYS = 1_000_000

# Maps a block's slices and the opposite side's `id` and `features` to result rows.
BlockKernel = Callable[[Iterable[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]


class TrainingSet:
    """Plays with a non-null user, song and count, profiled once for reuse across fits.

    The input is read once into ``terms``. ``cells`` aggregates these by user and song and is the
    only play data a fit needs. ``sizes`` holds the number of users and songs. ``has_hot`` flags
    whether each side has a key with too many plays for one task. With ``implicit``, only positive
    counts are used and each cell counts as one play.
    """

    def __init__(self, plays: DataFrame, implicit: bool = False):
        self.spark = plays.sparkSession
        self.implicit = implicit
        count = F.col(COUNT)
        is_training_row = is_valid_play() & (count > 0) if implicit else is_valid_play()
        self.rows = training_rows = plays.filter(is_training_row).select(
            USER, SONG, COUNT
        )
        if implicit:
            training_rows = training_rows.groupBy(USER, SONG).agg(
                F.sum(count).alias(COUNT)
            )
        play_rows = F.lit(1).cast("bigint").alias("play_rows")
        self.terms = pin(training_rows).select(
            USER, SONG, play_rows, count.alias("listen_sum")
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("play_rows", "listen_sum"))
        self.cells = (
            self.terms if implicit else self.terms.groupBy(USER, SONG).agg(*sum_exprs)
        )
        self._entities = pin(
            aggregate_by_entity(self.terms, F.sum("play_rows").alias("fitted_rows"))
        )
        user_stats, song_stats = self._entities.agg(
            _entity_totals(USER), _entity_totals(SONG)
        ).first()
        self.row_count: int = user_stats.fitted_rows
        self.sizes = {USER: user_stats.entities, SONG: song_stats.entities}
        self._slice_rows = max(
            SLICE_ROWS.of(self.spark), ceil(self.row_count / MAX_HOT_KEYS)
        )
        max_entity_rows = {USER: user_stats.largest or 0, SONG: song_stats.largest or 0}
        self.has_hot = {
            key: rows > self._slice_rows for key, rows in max_entity_rows.items()
        }

    @cached_property
    def mean(self) -> float | None:
        """The mean count, or ``None`` if there are no plays."""
        return self.terms.agg(F.avg("listen_sum")).first()[0]

    @cached_property
    def square_sum(self) -> float:
        """The sum of the squared counts."""
        count = F.col("listen_sum")
        return self.terms.agg(sum_or_zero(count * count)).first()[0]

    def entities(self, key: str) -> DataFrame:
        """Return each user or song with its ``fitted_rows``."""
        return select_entity_type(self._entities, key).select(key, "fitted_rows")

    def with_slices(self, rows: DataFrame, key: str) -> DataFrame:
        """Add ``slices``, the number of salt buckets for each row's key (1 unless it is hot)."""
        if not self.has_hot[key]:
            return rows.withColumn("slices", F.lit(1))
        num_slices = F.ceil(F.col("fitted_rows") / self._slice_rows).alias("slices")
        hot_keys = self.entities(key).select(key, num_slices).filter("slices > 1")
        return rows.join(F.broadcast(hot_keys), key, "left").fillna({"slices": 1})

    def sliced(self, cells: DataFrame, key: str) -> DataFrame:
        """Add ``slices`` and assign each cell to a ``slice`` by hashing the opposite key."""
        slice_id = F.pmod(F.xxhash64(OPPOSITE_KEY[key]), "slices")
        return self.with_slices(cells, key).withColumn("slice", slice_id)


def _entity_totals(key: str) -> Column:
    row_count = F.when(is_entity_type(key), F.col("fitted_rows"))
    return F.struct(
        F.count_if(is_entity_type(key)).alias("entities"),
        F.max(row_count).alias("largest"),
        sum_or_zero(row_count).alias("fitted_rows"),
    )


class _Matrix:
    """A training set's cells, lazily cached in one layout by user and another by song.

    Use as a context manager and materialise results before it exits. Concurrent fits can share
    an instance; ``steps`` is the total number of steps across all of them.
    """

    def __init__(self, plays: TrainingSet, steps: int = 1):
        self.plays = plays
        self._steps = steps
        self._tasks = task_count(plays.spark, plays.row_count, PLAYS_PER_TASK)
        self._cached: dict[tuple[Callable, str], DataFrame] = {}
        self._lock = threading.RLock()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for df in reversed(self._cached.values()):
            df.unpersist()

    def broadcasts(self, dimension: Dimension) -> bool:
        """Return whether ``dimension``'s size summed over all steps fits the broadcast threshold."""
        return replace(
            dimension, size_bytes=dimension.size_bytes * self._steps
        ).fits_broadcast

    def _once(self, build_layout: Callable[[str], DataFrame], key: str) -> DataFrame:
        with self._lock:
            if (build_layout, key) not in self._cached:
                self._cached[build_layout, key] = build_layout(key).persist()
            return self._cached[build_layout, key]


class CellMatrix(_Matrix):
    """A layout with one row per cell, for fits where each step is a join and an aggregation."""

    def joined(self, fixed: Dimension) -> DataFrame:
        """Join the cells to one side's current values without reshuffling the cells.

        Broadcasting the smaller side is enough: the cells are then partitioned by the larger
        side's key, so its values can be joined without passing through the driver.
        """
        is_smaller_side = fixed.key == min((SONG, USER), key=self.plays.sizes.get)
        if self.broadcasts(fixed) or (is_smaller_side and fixed.fits_broadcast):
            cells = self._once(self._cells_by, OPPOSITE_KEY[fixed.key])
            return cells.join(F.broadcast(fixed.rows), fixed.key)
        join_keys = self._task_key(fixed.key)
        slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        replicated = self.plays.with_slices(fixed.rows, fixed.key).withColumn(
            "slice", slice_ids
        )
        cells = self._once(self._cells_by, fixed.key)
        return cells.join(replicated.hint("merge"), join_keys).drop("slice", "slices")

    def _cells_by(self, key: str) -> DataFrame:
        cells = self.plays.sliced(self.plays.cells, key).drop("slices")
        partition_cols = self._task_key(key)
        return cells.repartition(self._tasks, *partition_cols).sortWithinPartitions(
            *partition_cols
        )

    def _task_key(self, key: str) -> list[str]:
        return [key, "slice"] if self.plays.has_hot[key] else [key]


class BlockMatrix(_Matrix):
    """A layout for fitting factor vectors, with one row per user or song slice and one block per task.

    Each slice holds the user or song ``id``, an ``is_whole`` flag, and its cells as the parallel
    arrays ``partner``, ``play_rows`` and ``listen_sum``.

    Each vector is shuffled once to every block that needs it, so the block count is kept as low as
    memory and parallelism allow. Blocks are cached compressed. ``fits`` is the number of
    concurrent fits sharing the cores.
    """

    def __init__(self, plays: TrainingSet, steps: int = 1, fits: int = 1):
        super().__init__(plays, steps)
        self._fits = fits

    def map_blocks(self, kernel: BlockKernel, fixed: Factors, schema: str) -> DataFrame:
        """Run ``kernel`` on each block of the side opposite ``fixed``.

        Blocks are not reshuffled. ``fixed`` is broadcast if it is small enough; otherwise each of
        its vectors is shuffled once to every block that references it.
        """
        key, rank = OPPOSITE_KEY[fixed.key], fixed.length
        blocks = self._once(self._blocks_of, key)
        vectors = fixed.rows.select(F.col(fixed.key).alias("id"), FEATURES)
        if self.broadcasts(fixed.dimension()):
            vectors_bc = self.plays.spark.sparkContext.broadcast(
                vectors.toArrow().combine_chunks()
            )
            return blocks.mapInArrow(
                lambda batches: kernel(unpack_slices(batches), vectors_bc.value), schema
            )

        def run_block(packed_slices: pa.Table, packed_vectors: pa.Table) -> pa.Table:
            slices = unpack_slices(packed_slices.to_batches())
            return pa.Table.from_batches(
                kernel(slices, unpack_vectors(packed_vectors, rank))
            )

        routed = self._once(self._routes_to, key).join(vectors.hint("merge"), "id")
        packed = routed.mapInArrow(pack_vectors, VECTOR_PARCELS)
        vectors_by_block = packed.repartitionById(
            self._block_count(key), "to_block"
        ).groupBy("to_block")
        return (
            blocks.groupBy("block")
            .cogroup(vectors_by_block)
            .applyInArrow(run_block, schema)
        )

    def _block_count(self, key: str) -> int:
        plays = self.plays
        cores = min(self._tasks, plays.spark.sparkContext.defaultParallelism)
        return max(
            min(cores, ceil(TASKS_PER_CORE * cores / self._fits)),
            ceil(plays.row_count / PLAYS_PER_BLOCK),
            ceil(plays.sizes[key] / MEMBERS_PER_BLOCK),
            _min_block_count(plays.sizes[OPPOSITE_KEY[key]], plays.row_count),
        )

    def _blocks_of(self, key: str) -> DataFrame:
        """Build the blocks of packed slices, assembling them in chunks of bounded size.

        Plays are packed before the shuffle and aggregated into cells along the way, so no shuffle
        or sort has to process one row per play.
        """
        num_blocks = self._block_count(key)
        num_parts = num_blocks * max(
            1, ceil(self.plays.row_count / CELLS_PER_PART / num_blocks)
        )
        cells = self.plays.sliced(self.plays.terms, key).select(
            F.pmod(F.hash(key, "slice"), F.lit(num_parts)).alias("part"),
            F.col(key).alias("id"),
            (F.col("slices") == 1).alias("is_whole"),
            F.col(OPPOSITE_KEY[key]).alias("partner"),
            "play_rows",
            "listen_sum",
        )
        packed_cells = cells.mapInArrow(pack_cells, CELL_PARCELS).repartitionById(
            self._tasks, "part"
        )
        packed_slices = packed_cells.groupBy("part").applyInArrow(
            lambda part: pack_slices(part, num_blocks), SLICE_PARCELS
        )
        return packed_slices.repartitionById(num_blocks, "block").sortWithinPartitions(
            "block"
        )

    def _routes_to(self, key: str) -> DataFrame:
        """Build a routing table from each opposite-side ``id`` to the blocks needing its vector."""
        block_routes = self._once(self._blocks_of, key).mapInArrow(build_routes, ROUTES)
        routes = block_routes.groupBy("id", "word").agg(F.bit_or("bits").alias("bits"))
        num_partitions = self._block_count(OPPOSITE_KEY[key])
        return routes.repartition(num_partitions, "id").sortWithinPartitions("id")


def _min_block_count(num_partners: int, plays: int) -> int:
    """Return the fewest blocks that keep expected partners per block within ``PARTNERS_PER_BLOCK``.

    Blocks are hash-partitioned, so a partner with n plays is absent from a given one of b blocks
    with probability at least (1 - 1/b)^n. In the worst case, all partners have equally many plays.
    """
    if num_partners <= PARTNERS_PER_BLOCK:
        return 1
    return ceil(
        1 / (1 - (1 - PARTNERS_PER_BLOCK / num_partners) ** (num_partners / plays))
    )
