"""Pairwise comparison of items that share a bucket in any of several hash tables.

Each item is a ``node`` with one entry in ``keys`` per table. A bucket's pairs are never
materialized as rows: its members are split into blocks of bounded size, and a pair of blocks forms
a *tile*, the unit of work. A pair that shares several buckets is compared only in the first of
those tables.

Items in the same ``group`` are already known to match and are not compared. Blocks of a bucket's
largest group are not paired with each other, so a group of any size costs linear work. Tiles are
prefiltered using sketches, so large payloads are shuffled only to tiles with a candidate match.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmill.llm.batches import (
    Batches,
    group_start_mask,
    lists_to_matrix,
    run_offsets,
    align_batches_to_groups,
)
from playmill.llm.frames import join_skewed_groups, store

# Given a batch, builds a predicate that selects the pairs of row indices worth comparing.
CandidateFilter = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

TILE_KEYS = ("bucket", "low_block", "high_block")
_LOW_SIDE, _BOTH_SIDES = -1, 0


def find_shared_buckets(items: DataFrame, *scope_cols: str) -> DataFrame:
    """Return (bucket, table, node, size, leader) for each member of every multi-member bucket.

    Items share a bucket only if they match on ``scope_cols``. The ``leader`` is the smallest node.
    """
    entries = items.select(
        "node", *scope_cols, F.posexplode("keys").alias("table", "key")
    )
    members = entries.select(
        F.xxhash64(*scope_cols, "table", "key").alias("bucket"), "table", "node"
    )
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    return store(
        join_skewed_groups(
            members, store(sizes.filter("size > 1")), "bucket", "size", "node"
        )
    )


def join_leaders(members: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    """Join item ``columns`` to each distinct (node, leader) as the structs ``own`` and ``lead``."""
    pairs = store(members.select("node", "leader").distinct())
    payloads = items.select("node", F.struct(*columns).alias("own"))
    member_counts = store(pairs.groupBy("leader").count())
    leaders = member_counts.join(payloads.toDF("leader", "lead"), "leader")
    return join_skewed_groups(
        pairs.join(payloads, "node"), leaders, "leader", "count", "node"
    )


def build_candidate_tiles(
    members: DataFrame, items: DataFrame, block_load: int, prefilter: CandidateFilter
) -> DataFrame:
    """Replicate ``items`` (node, keys, group, load) to each tile where they have a candidate match.

    The loads in a block sum to about ``block_load``. Members outside a bucket's largest group are
    assigned to its first blocks, which are paired with every block in the bucket.
    """
    members = members.select("bucket", "table", "node")
    members = store(members.join(items.select("node", "group", "load"), "node"))
    group_stats = members.groupBy("bucket", "group").agg(
        F.sum("load").alias("load"), F.count("*").alias("size")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.max_by("group", "load").alias("main_group"),
        F.ceil(F.max("load") / block_load).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_load).alias("stray_blocks"),
    )
    other_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    members = join_skewed_groups(
        members, store(bucket_stats.filter(other_blocks > 0)), "bucket", "size", "node"
    )

    is_other_group = F.col("group") != F.col("main_group")
    node_hash = F.xxhash64("node")
    block = F.when(is_other_group, F.pmod(node_hash, other_blocks)).otherwise(
        other_blocks + F.pmod(node_hash, main_blocks)
    )
    num_tiles = F.when(is_other_group, other_blocks + main_blocks).otherwise(
        other_blocks
    )
    assignments = members.select(
        "bucket", "table", "node", block.alias("block"), num_tiles.alias("met")
    )
    paired_block = F.explode(F.sequence(F.lit(0), F.col("met") - 1))
    replicated = assignments.join(items, "node").withColumn("partner", paired_block)
    tiles = replicated.select(
        "bucket",
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
        F.signum(F.col("block") - F.col("partner")).cast("int").alias("side"),
        "table",
        *items.columns,
    )

    def filter_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        has_candidate = np.zeros(batch.num_rows, dtype=bool)
        for left, right in candidates(batch, prefilter):
            has_candidate[left] = has_candidate[right] = True
        return batch.filter(has_candidate)

    return map_tiles(tiles, filter_candidates, tiles.schema)


def map_tiles(
    tiles: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return map(func, align_batches_to_groups(batches, TILE_KEYS))

    return (
        tiles.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "side")
        .mapInArrow(process_partition, schema)
    )


def candidates(
    batch: pa.RecordBatch, prefilter: CandidateFilter
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of candidate pairs in a batch of tiles, up to ``num_rows`` at a time."""
    keys = lists_to_matrix(batch["keys"])
    is_candidate = prefilter(batch)
    table = batch["table"].to_numpy()
    group = batch["group"].to_numpy()
    for left, right in _iter_candidate_pairs(batch):
        is_eligible = (group[left] != group[right]) & (table[left] == table[right])
        left = left[is_eligible]
        right = right[is_eligible]
        matches = keys[left] == keys[right]
        selected = np.flatnonzero(
            (matches.argmax(axis=1) == table[left]) & matches.any(axis=1)
        )
        selected = selected[is_candidate(left[selected], right[selected])]
        yield left[selected], right[selected]


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Enumerate the row pairs of all tiles at once, yielding each row's next pair per iteration."""
    tile = (
        np.cumsum(group_start_mask(*(batch[name].to_numpy() for name in TILE_KEYS))) - 1
    )
    side = batch["side"].to_numpy()
    left = np.arange(batch.num_rows)
    sizes = np.bincount(tile)
    end = np.cumsum(sizes)[tile]
    high_start = run_offsets(sizes) + np.bincount(
        tile[side == _LOW_SIDE], minlength=len(sizes)
    )
    right = np.select(
        [side == _BOTH_SIDES, side == _LOW_SIDE], [left + 1, high_start[tile]], end
    )
    while (is_active := right < end).any():
        left = left[is_active]
        right = right[is_active]
        end = end[is_active]
        yield left, right
        right = right + 1
