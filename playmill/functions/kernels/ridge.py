"""Batched ridge regression, solving one small system for each user or song in a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from playmill.functions.kernels.arrays import as_matrix, to_list_array, to_double_matrix

SOLUTION_SCHEMA = (
    "id bigint, features array<double>, fitted_rows bigint, penalty double, gain double"
)
SOLUTION_OR_SUMS_SCHEMA = f"{SOLUTION_SCHEMA}, sums array<double>"

# Approximate number of cells aggregated at a time, so that their vectors stay in the CPU cache.
CELLS_PER_CHUNK = 8_192
# A chunk that ends in a long slice is aggregated in spans of at most this many cells.
MAX_CELLS_AT_ONCE = 2 * CELLS_PER_CHUNK


@dataclass(frozen=True)
class RidgeSolver:
    """Solves ``(gram + shared_gram + regularisation * rows * I) x = moments`` for each id.

    An id's ``sums`` are its sufficient statistics: the row count, the moments and the upper
    triangle of its Gram matrix. They are additive, so its slices can be summed in different tasks.
    """

    regularisation: float
    implicit: bool
    shared_gram: np.ndarray

    def solve_slices(
        self, batches: Iterable[pa.RecordBatch], fixed_factors: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Solve each slice against ``fixed_factors``, giving one ``SOLUTION_OR_SUMS_SCHEMA`` row.

        A slice has an ``id`` and the parallel lists ``partner``, ``play_rows`` and ``listen_sum``.
        If ``is_whole`` is false, its row carries partial ``sums`` and is not the final solution.
        """
        factor_lookup = _Partners(fixed_factors, self._length)
        for slices in chunk_slices(batches, CELLS_PER_CHUNK):
            sums = self._sum_slices(slices, factor_lookup)
            partial_rows = pa.array(
                np.arange(len(slices)), mask=np.asarray(slices["is_whole"])
            )
            yield self._solve(slices["id"], sums).append_column(
                "sums", to_list_array(sums).take(partial_rows)
            )

    def solve_sums(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Solve each ``id`` from its complete ``sums``, giving one ``SOLUTION_SCHEMA`` row."""
        for batch in batches:
            yield self._solve(batch["id"], to_double_matrix(batch["sums"]))

    @property
    def _length(self) -> int:
        return len(self.shared_gram)

    def _sum_slices(
        self, slices: pa.RecordBatch, factor_lookup: "_Partners"
    ) -> np.ndarray:
        """Compute each slice's sums, using working memory independent of the longest slice."""
        columns = ("partner", "play_rows", "listen_sum")
        ids, row_counts, listens = (
            np.asarray(slices[name].flatten()) for name in columns
        )
        starts = _slice_offsets(slices)[:-1]
        sums = np.zeros((len(slices), (self._length + 1) * (self._length + 2) // 2))
        for offset in range(0, len(ids), MAX_CELLS_AT_ONCE):
            span = slice(offset, offset + MAX_CELLS_AT_ONCE)
            overlap = slice(
                starts.searchsorted(offset, "right") - 1, starts.searchsorted(span.stop)
            )
            factors = factor_lookup.vectors_of(ids[span]).T.copy()
            local_starts = np.maximum(starts[overlap] - offset, 0)
            sums[overlap] += self._sum_cells(
                factors, row_counts[span], listens[span], local_starts
            )
        return sums

    def _sum_cells(
        self,
        factors: np.ndarray,
        row_counts: np.ndarray,
        listens: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Compute the sums between consecutive ``starts``. ``factors`` has one column per cell."""
        weights, targets = (
            (listens, 1 + listens) if self.implicit else (row_counts, listens)
        )

        def sum_by_slice(terms: np.ndarray) -> np.ndarray:
            return np.add.reduceat(terms, starts, axis=-1)

        triangle = (
            sum_by_slice(weights * factors[i] * factors[i:])
            for i in range(self._length)
        )
        return np.vstack(
            [sum_by_slice(row_counts), sum_by_slice(targets * factors), *triangle]
        ).T

    def _solve(self, ids: pa.Array, sums: np.ndarray) -> pa.RecordBatch:
        dim = self._length
        row_counts = sums[:, 0]
        moments = sums[:, 1 : 1 + dim]
        triangles = sums[:, 1 + dim :]
        ridge_weights = self.regularisation * row_counts
        i, j = np.triu_indices(dim)
        systems = np.empty((len(ids), dim, dim))
        systems[:, i, j] = systems[:, j, i] = triangles
        systems += self.shared_gram + ridge_weights[:, None, None] * np.eye(dim)
        vectors = np.linalg.solve(systems, moments[:, :, None])[:, :, 0]
        return pa.record_batch(
            {
                "id": ids,
                "features": to_list_array(vectors),
                "fitted_rows": row_counts.astype(np.int64),
                "penalty": ridge_weights * (vectors * vectors).sum(axis=1),
                "gain": (vectors * moments).sum(axis=1),
            }
        )


class _Partners:
    """Looks up factor vectors by id in their original Arrow chunks, which are too large to copy."""

    def __init__(self, fixed_factors: pa.Table, length: int):
        self._length = length
        self._parts = [
            as_matrix(chunk, length) for chunk in fixed_factors["features"].chunks
        ]
        self._starts = np.cumsum([0, *map(len, self._parts)])
        self._ids = np.concatenate([np.empty(0, np.int64), *fixed_factors["id"].chunks])
        self._rows = np.argsort(self._ids, kind="stable").astype(np.int32)
        self._ids.sort(kind="stable")

    def vectors_of(self, ids: np.ndarray) -> np.ndarray:
        """Return a float64 matrix with one row for each of the ``ids``."""
        rows = self._rows[np.searchsorted(self._ids, ids)]
        vectors = np.empty((len(ids), self._length))
        for chunk, (start, end) in zip(self._parts, pairwise(self._starts)):
            in_chunk = np.flatnonzero((rows >= start) & (rows < end))
            vectors[in_chunk] = chunk.take(rows[in_chunk] - start, axis=0)
        return vectors


def _slice_offsets(slices: pa.RecordBatch) -> np.ndarray:
    """Return each slice's start offset in the flattened cells, followed by the final end offset."""
    offsets = np.asarray(slices["partner"].offsets)
    return offsets - offsets[0]


def chunk_slices(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches of slices into chunks of about ``chunk_size`` cells."""
    for slices in batches:
        _, starts = np.unique(
            _slice_offsets(slices)[:-1] // chunk_size, return_index=True
        )
        for start, end in pairwise([*starts, len(slices)]):
            yield slices[start:end]
