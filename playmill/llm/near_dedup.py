"""Detect near-duplicates with SuperMinHash LSH, exact Jaccard verification and union-find.

Exact duplicates are collapsed into one equivalence class. Bucket members are first compared only
with the bucket leader, which resolves a near-duplicate cluster of any size in linear time. If a
bucket still contains several components, every member outside the largest is compared with all
other members, so no link is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.kernels.arrays import to_list_array
from playmill.llm.batches import Batches, as_lists, lists_to_matrix, slices
from playmill.llm.buckets import (
    join_leaders,
    candidates,
    map_tiles,
    build_candidate_tiles,
    find_shared_buckets,
)
from playmill.llm.components import UnionFind, label_components, find_roots, with_root
from playmill.llm.frames import (
    doc_id,
    join_skewed_groups,
    sha256,
    store,
    store_with_row_ids,
    text_or_empty,
)
from playmill.llm.superminhash import (
    compute_band_keys,
    compute_parity_bitmaps,
    compute_shingle_sets,
    compute_signatures,
)
from playmill.operators.lookup import Dimension, attach

BAND_SLOTS = 6
BITMAP_WORDS = 16
# Bytes of text a task shingles per batch.
SLICE_BYTES = 2**19
# Tolerance for mismatched signature slots, in standard deviations above the mean at the threshold.
FILTER_STDDEVS = 6
# Per-row overhead added to each text's shingle count, which bounds the number of rows in a block.
ROW_SHINGLES = 2000

# Returns the shingle sets for the given nodes.
ShingleLookup = Callable[[DataFrame], DataFrame]

_SKETCH_COLUMNS = ("n_shingles", "keys", "bitmap")
_SIGNATURE_SCHEMA = (
    "doc_id long, digest binary, n_shingles long, keys array<long>, bitmap array<long>"
)
_SHINGLE_SET_SCHEMA = "node long, shingles array<long>"


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate settings: ``words`` per shingle and the Jaccard ``similarity`` threshold.

    ``miss`` is the LSH false negative rate for pairs at the threshold; it is much lower for more
    similar pairs. Buckets larger than ``block_shingles`` are split across tasks.
    """

    words: int = 5
    similarity: float = 0.8
    miss: float = 1e-5
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if self.words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "words must be positive, and similarity above 0 and at most 1"
            )

    @property
    def slots(self) -> int:
        """The signature length."""
        band_miss_prob = max(1 - self.similarity**BAND_SLOTS, self.miss)
        return BAND_SLOTS * ceil(log(self.miss) / log(band_miss_prob))

    @property
    def ratio(self) -> tuple[int, int]:
        """The similarity threshold as an integer ratio, for exact comparisons at the boundary."""
        return Fraction(self.similarity).limit_denominator().as_integer_ratio()

    def screen(
        self, batch: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a pair prefilter from bitmaps (which saturate on long texts) and full signatures."""
        keys = lists_to_matrix(batch["keys"])
        sizes = batch["n_shingles"].to_numpy()
        ratio = self.ratio
        bitmaps = lists_to_matrix(batch["bitmap"]).view(np.uint64)
        expected_mismatches = self.slots * (1 - self.similarity)
        max_mismatches = expected_mismatches + FILTER_STDDEVS * sqrt(
            expected_mismatches * self.similarity
        )

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                axis=1, dtype=int
            )
            max_overlap = (sizes[left] + sizes[right] - hamming_distance) // 2
            mismatches = np.count_nonzero(
                (keys[left] ^ keys[right]).view(np.uint8), axis=1
            )
            return _meets_jaccard_threshold(
                max_overlap, sizes[left], sizes[right], ratio
            ) & (mismatches <= max_mismatches)

        return is_candidate


def find_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster rows (doc_id, text) into connected components of near-duplicates.

    Returns per row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component)
    and ``kept`` (whether the row has that id). Shingles are compared by 64-bit hash.

    Text is split on ASCII whitespace, and A-Z is lowercased. Text shorter than the shingle size
    forms one shingle. Null text and text with no words never match. Long text is never truncated.
    Duplicate rows are preserved. Null ids are ignored when taking the minimum, and sharing an id
    does not link rows. Other columns are ignored.
    """
    signatures, classes = _find_components(docs, likeness)
    rows = join_skewed_groups(
        signatures.select("doc_id", "digest"), classes, "digest", "copies", "doc_id"
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    is_representative = F.col("doc_id").eqNullSafe(component_id)
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate each :func:`find_near_duplicates` component to one row with the smallest id.

    Rows with no words are always retained. All columns are preserved regardless of name.
    """
    _, classes = _find_components(docs, likeness)
    duplicate_classes = classes.filter("n_shingles > 0 AND (copies > 1 OR NOT leads)")
    duplicate_classes = Dimension.measured(
        duplicate_classes.select("digest", "leads", "first_id"), "digest"
    )
    rows = docs.select(F.struct("*").alias("row"), doc_id(), _digest())
    representatives = attach(rows, duplicate_classes, how="inner").filter(
        "leads AND doc_id <=> first_id"
    )
    unmatched_df = attach(rows, duplicate_classes, how="left_anti")
    return unmatched_df.select("row.*").union(
        representatives.dropDuplicates(["digest"]).select("row.*")
    )


def _digest() -> Column:
    return sha256(text_or_empty()).alias("digest")


def _find_components(
    docs: DataFrame, likeness: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return per-row signatures with the text ``digest``, and the component for each digest."""

    def compute_sketches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            shingles, sizes = compute_shingle_sets(batch["text"], likeness.words)
            keys = compute_band_keys(
                compute_signatures(shingles, sizes, likeness.slots), BAND_SLOTS
            )
            bitmaps = compute_parity_bitmaps(shingles, sizes, BITMAP_WORDS).view(
                np.int64
            )
            columns = [
                batch["doc_id"],
                batch["digest"],
                sizes,
                to_list_array(keys),
                to_list_array(bitmaps),
            ]
            yield pa.record_batch(columns, ["doc_id", "digest", *_SKETCH_COLUMNS])

    rows = docs.select(doc_id(), _digest(), text_or_empty())
    signatures = store(rows.mapInArrow(compute_sketches, _SIGNATURE_SCHEMA))
    class_aggs = F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    sketch_aggs = (F.first(name).alias(name) for name in _SKETCH_COLUMNS)
    classes = store_with_row_ids(
        signatures.groupBy("digest").agg(*class_aggs, *sketch_aggs), "node"
    )

    members = find_shared_buckets(classes.filter("n_shingles > 0"))
    sketches = store(
        classes.select("node", *_SKETCH_COLUMNS).join(members, "node", "left_semi")
    )
    get_shingles = partial(_build_shingle_table, rows, classes, likeness.words)
    initial_roots = find_roots(
        _find_leader_links(members, sketches, get_shingles, likeness)
    )
    remaining_links = _find_remaining_links(
        members, with_root(sketches, initial_roots), get_shingles, likeness
    )
    labelled_df = label_components(
        classes.drop("keys", "bitmap"), initial_roots.union(remaining_links)
    )
    return signatures, store(labelled_df)


def _build_shingle_table(
    rows: DataFrame, classes: DataFrame, words: int, nodes: DataFrame
) -> DataFrame:
    """Compute ``shingles`` only for ``nodes``, since most texts have no candidate match to verify."""

    def compute_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            shingles, sizes = compute_shingle_sets(batch["text"], words)
            shingle_lists = as_lists(shingles.view(np.int64), sizes)
            yield pa.record_batch({"node": batch["node"], "shingles": shingle_lists})

    node_digests = store(
        classes.select("digest", "node").join(nodes.distinct(), "node")
    )
    texts = attach(
        rows, Dimension.measured(node_digests, "digest"), how="inner"
    ).select("node", "text")
    return store(
        texts.dropDuplicates(["node"]).mapInArrow(compute_shingles, _SHINGLE_SET_SCHEMA)
    )


def _find_leader_links(
    members: DataFrame,
    sketches: DataFrame,
    get_shingles: ShingleLookup,
    likeness: SimilaritySettings,
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_candidate(node_sketches: pa.Array, leader_sketches: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(
            pa.concat_arrays([node_sketches, leader_sketches])
        )
        return pa.array(likeness.screen(batch)(*np.arange(len(batch)).reshape(2, -1)))

    sketch_pairs = join_leaders(
        members.filter("node != leader"), sketches, *_SKETCH_COLUMNS
    )
    pairs = store(
        sketch_pairs.filter(is_candidate("own", "lead")).select("node", "leader")
    )
    shingle_sets = get_shingles(
        pairs.select(F.explode(F.array("node", "leader")).alias("node"))
    )
    node_shingles = "own.shingles"
    leader_shingles = "lead.shingles"
    overlap = F.size(F.array_intersect(node_shingles, leader_shingles)).cast("bigint")
    is_similar = _meets_jaccard_threshold(
        overlap, F.size(node_shingles), F.size(leader_shingles), likeness.ratio
    )
    return (
        join_leaders(pairs, shingle_sets, "shingles")
        .filter(is_similar)
        .selectExpr("node", "leader AS root")
    )


def _find_remaining_links(
    members: DataFrame,
    sketches: DataFrame,
    get_shingles: ShingleLookup,
    likeness: SimilaritySettings,
) -> DataFrame:
    """Find links between components that share a bucket. Two-member buckets are already resolved."""
    members = members.filter("size > 2")
    sketches = sketches.withColumnRenamed("root", "group")
    sketches = sketches.withColumn("load", F.col("n_shingles") + ROW_SHINGLES)
    tiles = store(
        build_candidate_tiles(
            members, sketches, likeness.block_shingles, likeness.screen
        )
    )
    tiles = tiles.join(get_shingles(tiles.select("node")), "node")
    return map_tiles(
        tiles,
        partial(_verify_candidates, likeness=likeness),
        "node bigint, root bigint",
    )


def _verify_candidates(
    batch: pa.RecordBatch, likeness: SimilaritySettings
) -> pa.RecordBatch:
    shingles = batch["shingles"].to_numpy(zero_copy_only=False)
    ratio = likeness.ratio

    def is_similar(left_shingles: np.ndarray, right_shingles: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left_shingles, right_shingles, assume_unique=True))
        return _meets_jaccard_threshold(
            overlap, len(left_shingles), len(right_shingles), ratio
        )

    union_find = UnionFind(batch.num_rows)
    for pairs in candidates(batch, likeness.screen):
        left, right = union_find.apart(*pairs)
        is_match = np.fromiter(
            map(is_similar, shingles[left], shingles[right]), bool, len(left)
        )
        union_find.unite(left[is_match], right[is_match])
    nodes = batch["node"].to_numpy()
    roots = nodes[union_find.root]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _meets_jaccard_threshold(overlap, left_size, right_size, ratio: tuple[int, int]):
    """Check whether Jaccard similarity is at least ``ratio``, for scalars, arrays or Columns."""
    return overlap * ratio[1] >= (left_size + right_size - overlap) * ratio[0]
