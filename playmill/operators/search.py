"""Top-k maximum inner product search between two sets of vectors, without a cross join.

Targets are partitioned into blocks of bounded size. The first block holds the vectors with the
largest norms and is broadcast for a map-side search. If there are more blocks, that search gives
each query a score threshold: the score of its k-th match so far. The remaining blocks group
targets by norm and direction, and a query is shuffled only to those whose bounding cones could
contain a target that meets its threshold.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    StructField,
    StructType,
)

from playmill.functions.columns import integer_at
from playmill.functions.kernels.arrays import to_double_matrix
from playmill.functions.kernels.cones import (
    BAND_RATIO,
    EXACT_COSINE,
    Cones,
    fit_axes,
    sort_axes_by_locality,
    find_nearest_axis,
)
from playmill.functions.kernels.products import TargetBlock, may_improve
from playmill.functions.lists import collect_ranked_list
from playmill.functions.measures import dot
from playmill.operators.factors import Factors
from playmill.operators.lookup import WORD_BYTES, Dimension, attach
from playmill.operators.ordering import add_row_numbers, top_k_per_key
from playmill.runtime import pin, task_count
from playmill.schemas import FEATURES, PREDICTION
from playmill.settings import BROADCAST_BYTES, SEARCH_BLOCK_ROWS

MATCHES = "matches"

QUERIES_PER_TASK = 250_000
# A zero query vector ties on every target, so it matches the lowest ids. Reserve one in this many
# rows of the first block for those ids, so that such queries can skip the remaining blocks.
LOWEST_ID_SPACING = 64
# Number of cone axes to fit per block. Using several keeps each bounding cone narrow.
AXES_PER_BLOCK = 2


class VectorIndex:
    """A reusable index of target vectors for top-k search.

    The number of targets per task or broadcast is limited by ``spark.playmill.searchBlockRows``
    and ``spark.playmill.broadcastBytes``. A ``reach`` below ``EXACT_COSINE`` makes the search
    approximate: blocks and their cells are pruned unless a target within that fraction of their
    cone's angle could enter the top k. Result lists keep their full length and exact scores, but
    may miss some of the best targets.
    """

    def __init__(self, targets: Factors, reach: float = EXACT_COSINE):
        self._spark = targets.rows.sparkSession
        self._targets = targets
        self._reach = reach
        row_bytes = (targets.length + len(targets.rows.columns)) * WORD_BYTES
        max_broadcast_rows = max(1, BROADCAST_BYTES.of(self._spark) // row_bytes)
        self._block_rows = min(SEARCH_BLOCK_ROWS.of(self._spark), max_broadcast_rows)
        self._blocks = targets.rows.withColumn("block", F.lit(0))
        self._later_cones: Cones | None = None
        self._block_of_cone = np.empty(0, int)
        self._last_low_id: int | None = None
        if targets.max_rows > self._block_rows:
            self._cut_into_blocks()
        first_block = self._blocks.filter("block = 0").drop("block").toArrow()
        self._is_empty = not len(first_block)
        self._first_block = self._spark.sparkContext.broadcast(first_block)

        schema = targets.rows.drop(FEATURES).schema
        self._to_block = partial(
            TargetBlock, key=targets.key, listed=schema.names, reach=reach
        )
        match_type = StructType([*schema, StructField(PREDICTION, DoubleType())])
        self._matches = StructField(MATCHES, ArrayType(match_type))

    def search(
        self, queries: Factors, k: int, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return each query row with its vector replaced by a ``matches`` array.

        The array holds the top ``k`` targets by ``prediction``, with ties broken by lowest id.
        Extra query and target columns are passed through, which avoids a later join against ``k``
        times as many rows. ``excluded`` contains the (query, target) key pairs to skip.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        if self._is_empty:
            empty_matches = F.array().cast(self._matches.dataType)
            return queries.rows.drop(FEATURES).withColumn(MATCHES, empty_matches)
        exclusions = (
            None if excluded is None else self._lists_per_block(excluded, queries.key)
        )
        initial = self._search_first_block(queries, k, exclusions)
        if not self._later_cones:
            return initial.drop(FEATURES)

        # Materialize separately: two Python operators in one stage need two workers per core.
        initial = pin(initial.withColumn("floor", self._floor(queries, k)))
        is_final = ~F.col("may_improve") | (F.col("floor") == inf)
        pending = initial.filter(~is_final)
        routed_queries = pin(
            pending.drop(MATCHES).withColumn("to_visit", self._blocks_in_reach())
        )
        extra = self._search_later_blocks(routed_queries, queries, k, exclusions)
        merged = self._merge(
            pending.select(extra.columns).unionByName(extra), queries.key, k
        )
        return initial.filter(is_final).select(extra.columns).unionByName(merged)

    def _cut_into_blocks(self) -> None:
        """Assign each target a ``block`` and compute bounding cones for blocks after the first."""
        df = self._targets.rows
        key = self._targets.key
        norm = _length(self._targets)
        lowest_ids = (
            df.select(key)
            .orderBy(key)
            .limit(ceil(self._block_rows / LOWEST_ID_SPACING))
        )
        self._last_low_id = lowest_ids.agg(F.max(key)).first()[0]
        ranked = add_row_numbers(
            df, [F.col(key) > self._last_low_id, norm.desc(), key], "place"
        )
        block = F.expr(f"int(place div {self._block_rows})").alias("block")
        first = ranked.filter(block == 0)
        rest = ranked.filter(block > 0)
        if rest.isEmpty():
            return

        sample = to_double_matrix(first.select(FEATURES).toArrow()[FEATURES])
        axes = fit_axes(
            sample, AXES_PER_BLOCK * ceil(self._targets.max_rows / self._block_rows)
        )
        axes = sort_axes_by_locality(axes)

        @F.arrow_udf("struct<axis bigint, cosine double>")
        def assign_axis(vectors: pa.Array) -> pa.Array:
            nearest = find_nearest_axis(to_double_matrix(vectors), axes)
            return pa.StructArray.from_arrays(nearest, ["axis", "cosine"])

        max_norm = rest.agg(F.max(norm)).first()[0]
        band = F.floor(F.log(BAND_RATIO, F.try_divide(F.lit(max_norm), norm)))
        rest = rest.select(
            *df.columns, band.alias("band"), assign_axis(FEATURES).alias("bearing")
        )
        rest = add_row_numbers(
            rest, ["band", "bearing.axis", key], "place", self._block_rows
        )
        cones = rest.groupBy(block, "band", "bearing.axis")
        cones = cones.agg(F.min("bearing.cosine"), F.max(norm))
        self._block_of_cone, _, axis_ids, cosines, norms = map(
            np.array, zip(*cones.collect())
        )
        self._later_cones = Cones(axes[axis_ids], cosines, norms)
        self._blocks = first.select(*df.columns, block).union(
            rest.select(*df.columns, block)
        )

    def _lists_per_block(self, excluded: DataFrame, query_key: str) -> DataFrame:
        """Collect excluded target ids per query and block, so no array exceeds the block size."""
        key = self._targets.key
        lookup = Dimension.counted(
            self._blocks.select(key, "block"), key, self._targets.max_rows
        )
        joined = attach(excluded.select(query_key, key), lookup, how="inner")
        exclusions = joined.groupBy(query_key, "block").agg(
            F.collect_set(key).alias("excluded")
        )
        return pin(exclusions) if self._later_cones else exclusions

    def _search_first_block(
        self, queries: Factors, k: int, exclusions: DataFrame | None
    ) -> DataFrame:
        first_block = self._first_block
        to_block = self._to_block
        columns = queries.rows.columns
        cones, reach = self._later_cones, self._reach

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = to_block(first_block.value)
            for batch in batches:
                matches = block.best(batch, k)
                result = batch.select(columns).append_column(MATCHES, matches)
                if cones:
                    can_improve = may_improve(batch[FEATURES], matches, k, cones, reach)
                    result = result.append_column("may_improve", can_improve)
                yield result

        num_partitions = task_count(self._spark, queries.max_rows, QUERIES_PER_TASK)
        join_key = [] if exclusions is None else [queries.key]
        probes = queries.rows.repartition(num_partitions, *join_key)
        probes = probes.withColumns({"block": F.lit(0), "floor": F.lit(-inf)})
        schema = StructType([*queries.rows.schema, self._matches]).toNullable()
        if cones:
            schema = schema.add("may_improve", BooleanType())
        return _join_exclusions(probes, exclusions, queries.key).mapInArrow(
            search_batches, schema
        )

    def _floor(self, queries: Factors, k: int) -> Column:
        """Return the minimum score a remaining target needs to enter the query's top ``k``."""
        kth_match = F.get(MATCHES, k - 1)
        is_final = (_length(queries) == 0) & (
            kth_match[self._targets.key] <= self._last_low_id
        )
        return F.when(is_final, inf).otherwise(
            F.coalesce(kth_match[PREDICTION], F.lit(-inf))
        )

    def _blocks_in_reach(self) -> Column:
        """Return the remaining blocks that may hold a target scoring at least ``floor``."""
        cones = self._later_cones
        cone_to_block = self._block_of_cone
        reach = self._reach

        @F.arrow_udf("array<int>")
        def find_candidate_blocks(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            query, cone = cones.in_reach(
                to_double_matrix(vectors), np.asarray(thresholds), reach
            )
            offsets = np.searchsorted(query, np.arange(len(thresholds) + 1))
            return pa.ListArray.from_arrays(
                offsets, cone_to_block[cone].astype(np.int32)
            )

        return F.array_distinct(find_candidate_blocks(FEATURES, "floor"))

    def _search_later_blocks(
        self,
        routed_queries: DataFrame,
        queries: Factors,
        k: int,
        exclusions: DataFrame | None,
    ) -> DataFrame:
        """Search the candidate blocks, replicating each once per block-sized shard of queries."""
        to_block = self._to_block
        schema = queries.rows.drop(FEATURES).schema

        def search_shard(shard_queries: pa.Table, targets: pa.Table) -> pa.Table:
            matches = pa.chunked_array(
                to_block(targets).best_in_parts(shard_queries, k)
            )
            return shard_queries.select(schema.names).append_column(MATCHES, matches)

        num_shards = integer_at(self._shard_counts(routed_queries), F.col("block"))
        block = F.explode("to_visit").alias("block")
        probes = routed_queries.select(*queries.rows.columns, "floor", block)
        probes = _join_exclusions(probes, exclusions, queries.key)
        probes = probes.withColumn("shard", F.pmod(F.xxhash64(queries.key), num_shards))
        replicas = self._blocks.filter(num_shards > 0).withColumn(
            "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        groups = probes.groupBy("block", "shard").cogroup(
            replicas.groupBy("block", "shard")
        )
        return groups.applyInArrow(
            search_shard, StructType([*schema, self._matches]).toNullable()
        )

    def _shard_counts(self, routed_queries: DataFrame) -> list[int]:
        """Return the number of query shards for each block."""
        probes = routed_queries.select(F.explode("to_visit").alias("block"))
        query_counts = dict(probes.groupBy("block").count().collect())
        blocks = range(self._block_of_cone.max() + 1)
        return [ceil(query_counts.get(block, 0) / self._block_rows) for block in blocks]

    def _merge(self, block_matches: DataFrame, query_key: str, k: int) -> DataFrame:
        """Merge each query's per-block matches into a single top-k list."""
        cols = block_matches.drop(MATCHES).columns
        candidates = block_matches.select(
            *cols, F.explode_outer(MATCHES).alias("match")
        )
        sort_order = [F.desc(f"match.{PREDICTION}"), f"match.{self._targets.key}"]
        top_k = top_k_per_key(candidates, query_key, sort_order, k, "place")
        return top_k.groupBy(*cols).agg(
            collect_ranked_list("place", F.col("match")).alias(MATCHES)
        )


def _length(factors: Factors) -> Column:
    return F.sqrt(dot(FEATURES, FEATURES, factors.length))


def _join_exclusions(
    probes: DataFrame, exclusions: DataFrame | None, key: str
) -> DataFrame:
    if exclusions is None:
        return probes.withColumn("excluded", F.lit(None).cast("array<bigint>"))
    return probes.join(exclusions, [key, "block"], "left")
