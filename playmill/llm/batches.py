"""Helpers for slicing and regrouping a task's Arrow batches and converting to and from numpy."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def slices(batches: Batches, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``, excluding the last row."""
    for batch in batches:
        slice_ids = run_offsets(byte_lengths(batch[column]) + 1) // max_bytes
        for start, end in pairwise(
            [*np.flatnonzero(group_start_mask(slice_ids)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)
        # Arrow's pool retains freed memory, which this worker would hold while others are busy.
        pa.default_memory_pool().release_unused()


def align_batches_to_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans a batch boundary."""
    buffered = []
    for batch in batches:
        last_start = np.flatnonzero(
            group_start_mask(*(batch[key].to_numpy() for key in keys))
        )[-1]
        if (
            last_start
            or buffered
            and any(buffered[-1][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_start)])
            buffered = []
        buffered.append(batch.slice(last_start))
    if buffered:
        yield pa.concat_batches(buffered)


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run when the runs are concatenated."""
    return np.cumsum(lengths) - lengths


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element when the runs are concatenated."""
    return np.repeat(np.arange(len(lengths)), lengths)


def binary_to_numpy(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the values of a binary column and interpret the bytes as a ``dtype`` array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    single_list = pa.ListArray.from_arrays([0, len(column)], column.cast(pa.binary()))
    return np.frombuffer(pc.binary_join(single_list, b"")[0].as_buffer(), dtype)


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix, preserving the dtype."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack runs of numbers with the given ``lengths`` into a binary column, one run per row."""
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into a column of lists with the given ``lengths``."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)], values)
