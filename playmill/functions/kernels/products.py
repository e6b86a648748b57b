"""Top-k maximum inner product search for a batch of queries against a bounded block of targets.

The block is an inverted file (IVF) index whose cells hold targets of similar norm and direction.
Each query probes its most promising cells to get a lower bound on its k-th best score, and then
scans only the cells whose cone upper bound meets that threshold.

Each cell is prefiltered with a float32 matrix product. The few candidates that come close to a
query's top k are rescored in float64, term by term, so that the result does not depend on the CPU
and identical vectors tie exactly.
"""

from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmill.functions.kernels.arrays import as_matrix, to_double_matrix
from playmill.functions.kernels.cones import (
    BAND_RATIO,
    EXACT_COSINE,
    Cones,
    fit_axes,
    iter_double_chunks,
    find_nearest_axis,
    tiles,
    normalize_rows,
)

# The desired cell size is the square root of the block's row count, with this minimum.
MIN_CELL_ROWS = 64
# A probe splits a cell's targets into this many groups and records each group's maximum score.
GROUPS_PER_CELL = 32
# With this many groups per requested match, two top-k targets rarely share a group.
GROUPS_PER_MATCH = 12
# Limits on the (query, cell) and (query, candidate) pairs held in memory at once.
MAX_CELL_PAIRS = 2**20
MAX_HELD_PAIRS = 2**17
# Per-element float32 rounding error allowed when comparing two dot products of unit vectors.
TOLERANCE_PER_ELEMENT = 4 * float(np.finfo(np.float32).eps)


class TargetBlock:
    """An IVF index over a non-empty table of ``key``, ``features`` and the ``listed`` columns.

    Rows are sorted by descending vector norm.
    """

    def __init__(
        self,
        targets: pa.Table,
        key: str,
        listed: list[str],
        reach: float = EXACT_COSINE,
    ):
        # Keep the vectors in their storage precision and upcast them on use.
        self.vectors = np.vstack(
            [as_matrix(c) for c in targets["features"].chunks if len(c)]
        )
        ids = np.asarray(targets[key])
        norms = np.concatenate(
            [np.linalg.norm(c, axis=1) for c in iter_double_chunks(self.vectors)]
        )
        order = np.lexsort((ids, -norms))
        self.ids, self.vectors, self.lengths = (
            ids[order],
            self.vectors[order],
            norms[order],
        )
        self.columns = targets.select(listed).take(order)
        self.by_id = np.argsort(self.ids)
        self.reach = reach

        positions = np.arange(len(order))
        is_new_vector = np.r_[True, (self.vectors[1:] != self.vectors[:-1]).any(axis=1)]
        self.earlier_copies = positions - np.maximum.accumulate(
            positions * is_new_vector
        )

        self.cells, axes, cosines = zip(*self._cells())
        max_norms = self.lengths[[members[0] for members in self.cells]]
        self.cones = Cones(np.array(axes), np.array(cosines), max_norms)
        self.cell_of = np.empty_like(positions)
        for cell, members in enumerate(self.cells):
            self.cell_of[members] = cell

    def best(self, queries: pa.RecordBatch | pa.Table, k: int) -> pa.ListArray:
        """Return the columns and ``prediction`` of each query's top ``k`` targets, best first.

        Each query has ``features``, a list of ``excluded`` ids from this block, and a score
        ``floor`` below which matches may be omitted. Ties are broken by ascending id.
        """
        return pa.concat_arrays(self.best_in_parts(queries, k))

    def best_in_parts(
        self, queries: pa.RecordBatch | pa.Table, k: int
    ) -> list[pa.ListArray]:
        """Return the result of :meth:`best` as consecutive chunks, to avoid copying it."""
        step = max(1, MAX_CELL_PAIRS // max(len(self.cells), GROUPS_PER_MATCH * k))
        chunks = (
            queries.slice(start, step) for start in range(0, max(len(queries), 1), step)
        )
        return [_InnerProductSearch(self, chunk, k).lists() for chunk in chunks]

    def _cells(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Cluster each norm band by direction and yield (members, axis, min cosine) per cell."""
        cell_rows = max(MIN_CELL_ROWS, isqrt(len(self.ids)))
        start = 0
        while start < len(self.ids):
            end = np.searchsorted(
                -self.lengths, -self.lengths[start] / BAND_RATIO, side="right"
            )
            band = self.vectors[start : max(end, start + cell_rows)]
            axes = fit_axes(band, ceil(len(band) / cell_rows))
            nearest, cosines = find_nearest_axis(band, axes)
            order = np.argsort(nearest, kind="stable")
            for members in np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1):
                yield start + members, axes[nearest[members[0]]], cosines[members].min()
            start += len(band)


def may_improve(
    vectors: pa.Array, matches: pa.ListArray, k: int, cones: Cones, reach: float
) -> pa.BooleanArray:
    """Return, per query, whether ``cones`` may contain a target that belongs in its top ``k``."""
    offsets = np.asarray(matches.offsets)
    scores = np.asarray(matches.values.field("prediction"))
    is_full = np.diff(offsets) == k
    min_scores = np.full(len(matches), -np.inf)
    min_scores[is_full] = scores[offsets[1:][is_full] - 1]
    queries, _ = cones.in_reach(to_double_matrix(vectors), min_scores, reach)
    return pa.array(np.bincount(queries, minlength=len(matches)) > 0)


class _InnerProductSearch:
    """Top-k search for one chunk of queries. Queries and targets are identified by row index."""

    def __init__(self, block: TargetBlock, queries: pa.RecordBatch | pa.Table, k: int):
        self._block, self._k = block, k
        self._vectors = to_double_matrix(queries["features"], block.vectors.shape[1])
        self._lengths = np.linalg.norm(self._vectors, axis=1)

        # The prefilter divides by the query norm and the largest target norm to stay in [-1, 1].
        self._scale = block.lengths[0] or 1
        self._directions = normalize_rows(self._vectors).astype(np.float32)
        query_scales = np.where(self._lengths > 0, self._lengths, 1)
        self._floors = np.maximum(
            np.asarray(queries["floor"]) / query_scales / self._scale, -1
        )

        excluded_ids = np.asarray(pc.list_flatten(queries["excluded"]))
        excluded_targets = block.by_id[
            np.searchsorted(block.ids, excluded_ids, sorter=block.by_id)
        ]
        excluding_queries = np.asarray(
            pc.list_parent_indices(queries["excluded"]), dtype=np.int64
        )
        order = np.argsort(block.cell_of[excluded_targets], kind="stable")
        self._barred = excluded_targets[order]
        self._barring = excluding_queries[order]
        self._barred_at = (
            block.cell_of[self._barred] * len(self._vectors) + self._barring
        )
        # Among targets guaranteed to tie, only this many of the lowest ids can reach the top k.
        # This short-circuits zero-vector queries and prunes extra duplicates of a target vector.
        self._depth = k + np.bincount(excluding_queries).max(initial=0)

    def lists(self) -> pa.ListArray:
        """Return the top-k matches as one list per query."""
        buffered = [(np.empty(0, int),) * 2]
        pair_count = 0
        for pairs in self._close_pairs():
            buffered.append(pairs)
            if (pair_count := pair_count + len(pairs[0])) > MAX_HELD_PAIRS:
                buffered = [self._best_of(buffered)[:2]]
                pair_count = 0
        queries, targets, scores = self._best_of(buffered)
        entries = self._block.columns.take(targets).append_column(
            "prediction", pa.array(scores)
        )
        fields = [column.combine_chunks() for column in entries.columns]
        offsets = np.searchsorted(queries, np.arange(len(self._vectors) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, entries.column_names)
        )

    def _close_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, target) index arrays for the top-k candidates."""
        block, cones = self._block, self._block.cones
        for query in np.flatnonzero(self._lengths == 0):
            tied = block.by_id[: self._depth]
            tied = tied[~np.isin(tied, self._barred[self._barring == query])][: self._k]
            yield np.full(len(tied), query), tied

        max_norms = (cones.lengths / self._scale).astype(np.float32)
        is_nonzero = self._lengths > 0
        priorities = (
            self._directions @ cones.axes.astype(np.float32).T + 1
        ) * max_norms
        num_probes = min(
            len(max_norms), ceil(GROUPS_PER_MATCH * self._k / GROUPS_PER_CELL)
        )
        probes = np.argpartition(priorities, -num_probes)[:, -num_probes:]
        cutoffs = np.maximum(self._reached_by_k(probes), self._floors)
        cutoffs = np.where(
            is_nonzero, cutoffs - TOLERANCE_PER_ELEMENT * self._vectors.shape[1], np.inf
        )
        cutoffs = cutoffs.clip(max=2).astype(np.float32)

        scan_mask = (
            cones.bounds(self._directions, block.reach) * max_norms >= cutoffs[:, None]
        )
        np.put_along_axis(scan_mask, probes, is_nonzero[:, None], axis=1)
        for cell, query_mask in enumerate(np.ascontiguousarray(scan_mask.T)):
            for targets, queries, scores in self._screen(
                cell, np.flatnonzero(query_mask)
            ):
                rows, columns = np.divmod(
                    np.flatnonzero(scores >= cutoffs[queries]), len(queries)
                )
                yield queries[columns], targets[rows]

    def _reached_by_k(self, probes: np.ndarray) -> np.ndarray | float:
        """Return a lower bound on each query's k-th best score, based on its probed cells.

        The k-th largest of many group maxima is close to the overall k-th best and cheaper to find.
        """
        if probes.shape[1] * GROUPS_PER_CELL < self._k:
            return -np.inf
        group_maxima = np.full(
            (*probes.shape, GROUPS_PER_CELL), -np.inf, dtype=np.float32
        )
        probe_counts = np.zeros(len(probes), dtype=int)
        by_cell = np.argsort(probes, axis=None, kind="stable") // probes.shape[1]
        for cell, cell_queries in enumerate(
            np.split(by_cell, np.cumsum(np.bincount(probes.flat))[:-1])
        ):
            for targets, queries, scores in self._screen(cell, cell_queries):
                num_groups = min(len(targets), GROUPS_PER_CELL)
                truncated = scores[: len(targets) // num_groups * num_groups]
                grouped = truncated.reshape(-1, num_groups, len(queries))
                group_maxima[queries, probe_counts[queries], :num_groups] = grouped.max(
                    axis=0
                ).T
                probe_counts[queries] += 1
        group_maxima = group_maxima.reshape(
            len(probes), probes.shape[1] * GROUPS_PER_CELL
        )
        return np.partition(group_maxima, -self._k)[:, -self._k]

    def _screen(
        self, cell: int, cell_queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Score a cell in float32 and yield (targets, queries, scores) for each tile.

        ``cell_queries`` must be in ascending order. Excluded pairs score -inf.
        """
        members = self._block.cells[cell]
        targets = members[self._block.earlier_copies[members] < self._depth]
        if not len(cell_queries) or not len(targets):
            return
        scaled = (self._block.vectors[targets].astype(np.float64) / self._scale).astype(
            np.float32
        )
        for queries in tiles(cell_queries, len(targets)):
            scores = scaled @ self._directions[queries].T
            key_range = cell * len(self._vectors) + queries[[0, -1]] + [0, 1]
            span = slice(*np.searchsorted(self._barred_at, key_range))
            excluded_targets = self._barred[span]
            excluding_queries = self._barring[span]
            rows = np.searchsorted(targets[:-1], excluded_targets)
            columns = np.searchsorted(queries, excluding_queries)
            is_in_tile = (targets[rows] == excluded_targets) & (
                queries[columns] == excluding_queries
            )
            scores[rows[is_in_tile], columns[is_in_tile]] = -np.inf
            yield targets, queries, scores

    def _best_of(
        self, pairs: list[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, ...]:
        """Rescore pairs exactly and return the top-k (queries, targets, scores) by query and rank."""
        queries, targets = map(np.concatenate, zip(*pairs))
        scores = np.zeros(len(queries))
        for query_values, target_values in zip(self._vectors.T, self._block.vectors.T):
            scores += query_values[queries] * target_values[targets]
        order = np.lexsort((self._block.ids[targets], -scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_k = order[ranks < self._k]
        return queries[top_k], targets[top_k], scores[top_k]
