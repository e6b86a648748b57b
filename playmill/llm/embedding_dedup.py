"""Near-duplicate vectors: learnt binary codes, multi-index Hamming tables, exact reranking."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.kernels.arrays import to_list_array
from playmill.llm.batches import Batches
from playmill.llm.buckets import (
    CandidateFilter,
    join_leaders,
    candidates,
    map_tiles,
    build_candidate_tiles,
    find_shared_buckets,
)
from playmill.llm.components import UnionFind, label_components
from playmill.llm.frames import join_skewed_groups, sha256, store, store_with_row_ids
from playmill.llm.quantisation import fit_quantiser

# Number of vectors projected onto the hyperplanes at a time.
ENCODING_BATCH_ROWS = 1000
# Shrinks the cluster radius so that floating-point error cannot determine whether a pair links.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the approximate similarity index.

    ``recall`` is the probability of finding a pair exactly at the cosine threshold; it is higher for
    closer pairs. It holds at any scale: keys grow by one bit whenever the row count doubles, which
    keeps buckets small, and hash tables are added to compensate. The rotations are fitted on at
    most ``sample_rows`` vectors, but every vector is indexed. Buckets larger than ``block_rows``
    are split across tasks.
    """

    recall: float = 0.99
    sample_rows: int = 5000
    block_rows: int = 256
    seed: int = 0


def link_embeddings(
    embeddings: DataFrame, cosine: float = 0.93, index: IndexSettings = IndexSettings()
) -> DataFrame:
    """Link rows (vec_id, embedding, label) with the same label and cosine similarity >= ``cosine``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that is its own id).
    Every link is verified in double precision on the original vectors.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths never link. Duplicate rows count separately
    and link to each other. A null id is never the smallest. Other columns are ignored.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must be above 0 and at most 1")
    vector = F.col("embedding").cast("array<double>")
    scope = sha256(F.to_json(F.struct("label", F.size(vector))))
    content_hash = sha256(F.to_json(F.struct("label", "embedding")))
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.when(_can_link(vector), content_hash).alias("digest"),
        scope.alias("scope"),
        "embedding",
    )
    rows = store(rows)
    linkable = rows.filter(F.isnotnull("digest"))
    unique_vectors = store_with_row_ids(
        linkable.groupBy("digest").agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            *(F.first(name).alias(name) for name in ("scope", "embedding")),
        ),
        "node",
    )

    links = store(_find_links(unique_vectors, cosine, index))
    neighbours = links.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    with_counts = unique_vectors.drop("scope", "embedding").join(
        neighbours, "node", "left"
    )
    labelled = store(label_components(with_counts, links))
    row_digests = linkable.select("vec_id", "digest")
    linked = join_skewed_groups(row_digests, labelled, "digest", "copies", "vec_id")
    n_links = F.coalesce("neighbours", F.lit(0)) + F.col("copies") - 1
    unlinkable = rows.filter(F.isnull("digest")).select("vec_id", F.lit(0), "vec_id")
    result = linked.select("vec_id", n_links.alias("n_links"), "component_id").union(
        unlinkable
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _can_link(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.isnotnull("label") & is_finite & F.exists(vector, lambda x: x != 0)


def _find_links(
    unique_vectors: DataFrame, cosine: float, index: IndexSettings
) -> DataFrame:
    """Return a reachable ``root`` and a ``neighbours`` count for each linked vector, per tile."""
    count, width = unique_vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return unique_vectors.select(
            "node", F.col("node").alias("root"), F.lit(0).alias("neighbours")
        )
    sample = (
        unique_vectors.orderBy("digest")
        .limit(index.sample_rows)
        .select("embedding")
        .toArrow()
    )
    sample = _pad_vectors(sample["embedding"].combine_chunks(), width)
    quantiser = fit_quantiser(
        sample, cosine, count.bit_length(), index.recall, index.seed
    )

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ENCODING_BATCH_ROWS):
                chunk = batch.slice(start, ENCODING_BATCH_ROWS)
                keys = to_list_array(
                    quantiser.keys(_pad_vectors(chunk["embedding"], width))
                )
                yield chunk.drop_columns("embedding").append_column("keys", keys)

    items = unique_vectors.select("node", "scope", "embedding")
    items = store(
        items.mapInArrow(encode, "node bigint, scope binary, keys array<bigint>")
    )
    members = find_shared_buckets(items, "scope")
    candidate_filter = quantiser.screen
    clusters = _cluster_around_leaders(
        members.filter(F.col("size") > index.block_rows), unique_vectors, cosine
    )
    items = items.join(clusters, "node", "left").select(
        "node",
        "keys",
        F.coalesce("root", "node").alias("group"),
        F.lit(1).alias("load"),
    )
    tiles = build_candidate_tiles(members, items, index.block_rows, candidate_filter)
    tiles = tiles.join(
        unique_vectors.select("node", "copies", "scope", "embedding"), "node"
    )
    rerank = partial(_rerank, near=candidate_filter, cosine=cosine, width=width)
    return map_tiles(
        tiles, rerank, "node bigint, root bigint, neighbours bigint"
    ).union(clusters)


def _cluster_around_leaders(
    members: DataFrame, unique_vectors: DataFrame, cosine: float
) -> DataFrame:
    """Cluster members of oversized buckets around leaders, within half the threshold angle.

    Every pair in such a cluster meets the threshold, so links are counted without pairwise checks.
    """
    pairs = join_leaders(members, unique_vectors, "copies", "scope", "embedding")
    member_col = "own.embedding"
    leader_col = "lead.embedding"
    norm_product = F.sqrt(_dot(member_col, member_col) * _dot(leader_col, leader_col))
    matches = pairs.filter(
        _dot(member_col, leader_col)
        > (sqrt((1 + cosine) / 2) + ROUNDING_TOLERANCE) * norm_product
    )
    matches = matches.filter("own.scope = lead.scope").groupBy("node", "own.copies")
    assignments = store(matches.agg(F.min("leader").alias("root")))
    sizes = assignments.groupBy("root").agg(
        F.count("*").alias("size"), F.sum("copies").alias("rows")
    )
    with_counts = join_skewed_groups(assignments, sizes, "root", "size", "node")
    return store(with_counts.selectExpr("node", "root", "rows - copies AS neighbours"))


def _dot(left: str, right: str) -> Column:
    terms = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def _rerank(
    batch: pa.RecordBatch, near: CandidateFilter, cosine: float, width: int
) -> pa.RecordBatch:
    vectors = _pad_vectors(batch["embedding"], width)
    copies = batch["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    scope = batch["scope"].dictionary_encode().indices.to_numpy()
    neighbours = np.zeros(batch.num_rows, dtype=np.int64)
    union_find = UnionFind(batch.num_rows)
    for left, right in candidates(batch, near):
        similarity = np.vecdot(vectors[left], vectors[right]) / (
            norms[left] * norms[right]
        )
        is_linked = (similarity >= cosine) & (scope[left] == scope[right])
        left, right = left[is_linked], right[is_linked]
        np.add.at(neighbours, left, copies[right])
        np.add.at(neighbours, right, copies[left])
        union_find.unite(left, right)
    nodes = batch["node"].to_numpy()
    links = pa.record_batch(
        {"node": nodes, "root": nodes[union_find.root], "neighbours": neighbours}
    )
    return links.filter(neighbours > 0)


def _pad_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding each row to ``width``."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
