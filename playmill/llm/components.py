"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.functions.columns import explode_rows
from playmill.llm.batches import Batches
from playmill.llm.frames import join_skewed_groups, store

# Number of Arrow batches (10,000 edges each by default) processed per union-find.
BATCHES_PER_UNION = 100


class UnionFind:
    """Disjoint sets over 0 to ``count`` - 1; ``root`` maps each element to its set's minimum."""

    def __init__(self, count: int):
        self.root = np.arange(count)

    def apart(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose elements are in different sets."""
        roots_differ = self.root[left] != self.root[right]
        return left[roots_differ], right[roots_differ]

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge each pair's sets, attaching larger roots to smaller ones with path compression."""
        while len((pairs := self.apart(left, right))[0]):
            left = self.root[pairs[0]]
            right = self.root[pairs[1]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents


def find_roots(edges: DataFrame) -> DataFrame:
    """Reduce edges (node, root) to one row per node, with the smallest node in its component.

    The smallest node of each component has no row. Each iteration partitions the edges by source
    node, runs union-find within each task, and then applies one round of pointer jumping.
    A node's *incoming* edges are never collected into one task, so components can be of any size.
    """
    edges = edges.select("node", "root").mapInArrow(
        _union_links, "node bigint, root bigint"
    )
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        edges = store(partitioned.mapInArrow(_union_links, edges.schema))
        endpoints = explode_rows(
            {"root": F.col("node"), "above": F.col("root")},
            {"root": F.col("root"), "above": F.lit(None).cast("bigint")},
        )
        unresolved = store(
            edges.select(endpoints)
            .groupBy("root")
            .agg(F.min("above").alias("above"), F.count("*").alias("links"))
            .filter(F.isnotnull("above") & (F.col("links") > 1))
        )
        if unresolved.isEmpty():
            return edges
        edges = join_skewed_groups(edges, unresolved, "root", "links", "node", "left")
        edges = edges.select("node", F.coalesce("above", "root").alias("root"))


def with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's ``root`` from the result of :func:`find_roots`."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def label_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Label exact-duplicate groups (node, digest, first_id) with their connected component.

    ``component_id`` is the component's smallest ``first_id``; ``leads`` flags the group it is from.
    """
    with_roots = store(with_root(groups, find_roots(edges)))
    sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
    components = store(
        with_roots.groupBy("root").agg(
            F.min(sort_key).alias("lead"), F.count("*").alias("classes")
        )
    )
    return join_skewed_groups(with_roots, components, "root", "classes", "node").select(
        *groups.columns,
        F.col("lead.first_id").alias("component_id"),
        (F.col("lead.digest") == F.col("digest")).alias("leads"),
    )


def _union_links(batches: Batches) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_UNION)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(chunk).columns]
        )
        nodes, local_ids = np.unique(endpoints, return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.unite(*local_ids.reshape(2, -1))
        root = nodes[union_find.root]
        yield pa.record_batch({"node": nodes, "root": root}).filter(nodes != root)
