"""Serialise batches of matrix cells or vectors into single binary rows, called parcels.

Packing reduces caching, shuffle and memory overhead.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmill.functions.kernels.arrays import as_matrix

CELL_PARCELS = "part int, count int, cells binary"
SLICE_PARCELS = "block int, count int, cells binary"
VECTOR_PARCELS = "to_block int, count int, ids binary, vectors binary"
# An id is routed to block `BLOCKS_PER_WORD * word + n` for each bit n set in the `bits` bitmask.
ROUTES = "id bigint, word int, bits bigint"
BLOCKS_PER_WORD = 63
# Approximate number of cells compressed together.
CELLS_PER_BATCH = 2**16
# Approximate number of cells sorted at once, regardless of task or block size.
CELLS_PER_PART = 2**18

_FIELDS = {
    "id": np.int64,
    "partner": np.int64,
    "is_whole": np.int64,
    "play_rows": np.int64,
    "listen_sum": np.float64,
}
_ID = 0
_PARTNER = 1
_PLAY_ROWS = 3
_LISTEN_SUM = 4

Batches = Iterable[pa.RecordBatch]


def pack_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pack cells into ``CELL_PARCELS`` rows, grouped by the partition key ``part``.

    Each cell also has ``id``, ``is_whole``, ``partner``, ``play_rows`` and ``listen_sum``, and may
    span several rows. These are pre-aggregated per chunk so a hot key cannot skew its partition.
    """
    for table in _coalesce_batches(batches, CELLS_PER_PART):
        table = table.sort_by(
            [(name, "ascending") for name in ("part", "id", "partner")]
        )
        words, group_starts = _sum_adjacent_duplicates(_cells_to_words(table))
        partition_ids = np.asarray(table["part"])[group_starts]
        starts = _run_starts(partition_ids)
        yield _build_parcels(words, starts, "part", partition_ids[starts])


def pack_slices(parcels: pa.Table, blocks: int) -> pa.Table:
    """Merge all of a partition's ``CELL_PARCELS`` rows into ``SLICE_PARCELS`` rows.

    Cells with the same id stay in the same output row.
    """
    words = np.hstack(list(_decompress_parcels(parcels.to_batches())))
    order = np.lexsort((words[_PARTNER], words[_ID]))
    for field in words:
        field[:] = field[order]
    words, _ = _sum_adjacent_duplicates(words)
    starts = _run_starts(words[_ID])
    starts = starts[_run_starts(starts // CELLS_PER_BATCH)]
    block_ids = np.full(len(starts), parcels["part"][0].as_py() % blocks)
    return pa.Table.from_batches([_build_parcels(words, starts, "block", block_ids)])


def unpack_slices(parcels: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the slices in ``parcels``, decompressing one parcel at a time."""
    for batch in parcels:
        for block_id, words in zip(batch["block"], _decompress_parcels([batch])):
            ids, partners, is_whole, play_rows, listen_sums = words
            starts = _run_starts(ids)
            offsets = pa.array(np.r_[starts, len(ids)], pa.int32())
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(starts)),
                    "id": ids[starts],
                    "is_whole": is_whole[starts] != 0,
                    "partner": pa.ListArray.from_arrays(offsets, partners),
                    "play_rows": pa.ListArray.from_arrays(offsets, play_rows),
                    "listen_sum": pa.ListArray.from_arrays(
                        offsets, listen_sums.view(np.float64)
                    ),
                }
            )


def _coalesce_batches(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """Coalesce batches into tables of approximately ``rows`` rows."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        if (row_count := row_count + len(batch)) >= rows:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])


def _sum_adjacent_duplicates(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum adjacent cells with the same id and partner in place.

    Return the aggregated words and each group's start index in the input.
    """
    ids, partners = words[_ID], words[_PARTNER]
    starts = np.flatnonzero(
        np.r_[True, (ids[1:] != ids[:-1]) | (partners[1:] != partners[:-1])]
    )
    for field_idx, dtype in enumerate(_FIELDS.values()):
        field = words[field_idx].view(dtype)
        is_additive = field_idx in (_PLAY_ROWS, _LISTEN_SUM)
        field[: len(starts)] = (
            np.add.reduceat(field, starts) if is_additive else field[starts]
        )
    return words[:, : len(starts)], starts


def _cells_to_words(cells: pa.Table) -> np.ndarray:
    """Encode each field of ``cells`` as a row of 64-bit words, preserving doubles bit for bit."""
    words = np.empty((len(_FIELDS), len(cells)), np.int64)
    for field, (name, dtype) in zip(words, _FIELDS.items()):
        field.view(dtype)[:] = np.asarray(cells[name])
    return words


def _build_parcels(
    words: np.ndarray, starts: np.ndarray, name: str, keys: np.ndarray
) -> pa.RecordBatch:
    """Split ``words`` at ``starts`` into parcels, with partition ``keys`` in column ``name``."""
    chunks = np.split(words, starts[1:], axis=1)
    payloads = [_compress_words(chunk) for chunk in chunks]
    counts = pa.array([chunk.shape[1] for chunk in chunks], pa.int32())
    return pa.record_batch(
        {name: keys.astype(np.int32), "count": counts, "cells": payloads}
    )


def _compress_words(words: np.ndarray) -> bytes:
    """Compress with zstd, first delta-encoding ids and byte-shuffling to improve the ratio."""
    words = words.copy()
    words[_ID, 1:] = np.diff(words[_ID])
    byte_planes = words.view(np.uint8).reshape(*words.shape, -1).transpose(0, 2, 1)
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_parcels(
    parcels: Batches, column: str = "cells", fields: int = len(_FIELDS)
) -> Iterator[np.ndarray]:
    """Decompress each parcel's ``column`` into a matrix of 64-bit words with ``fields`` rows."""
    for batch in parcels:
        for count, payload in zip(batch["count"].to_pylist(), batch[column]):
            words = np.empty((fields, count), np.int64)
            byte_planes = pa.decompress(payload.as_buffer(), words.nbytes, "zstd")
            byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(
                len(words), -1, count
            )
            for byte_idx in range(words.itemsize):
                words.view(np.uint8)[:, byte_idx :: words.itemsize] = byte_planes[
                    :, byte_idx
                ]
            np.cumsum(words[_ID], out=words[_ID])
            yield words


def build_routes(parcels: Batches) -> Iterator[pa.RecordBatch]:
    """Yield ``ROUTES`` rows that map each partner id to the blocks whose slices reference it."""
    for slices in unpack_slices(parcels):
        ids = pc.unique(slices["partner"].flatten()).cast(pa.int64())
        word, bit = divmod(slices["block"][0].as_py(), BLOCKS_PER_WORD)
        words = np.full(len(ids), word, np.int32)
        masks = np.full(len(ids), 1 << bit, np.int64)
        yield pa.record_batch({"id": ids, "word": words, "bits": masks})


def pack_vectors(routed: Batches) -> Iterator[pa.RecordBatch]:
    """Pack ``ROUTES`` rows with ``features`` into a ``VECTOR_PARCELS`` row per batch and block."""
    for batch in filter(len, routed):
        ids, words, masks = (
            np.asarray(batch[name], np.int64) for name in ("id", "word", "bits")
        )
        vectors, block_ids, rows_by_block = as_matrix(batch["features"]), [], []
        for word in np.unique(words):
            rows = np.flatnonzero(words == word)
            for bit in range(int(masks[rows].max()).bit_length()):
                if len(block_rows := rows[masks[rows] & (1 << bit) != 0]):
                    block_ids.append(BLOCKS_PER_WORD * word + bit)
                    rows_by_block.append(block_rows)
        yield pa.record_batch(
            {
                "to_block": pa.array(block_ids, pa.int32()),
                "count": pa.array(
                    [len(block_rows) for block_rows in rows_by_block], pa.int32()
                ),
                "ids": [
                    _compress_words(ids[None, block_rows])
                    for block_rows in rows_by_block
                ],
                "vectors": [
                    vectors[block_rows].tobytes() for block_rows in rows_by_block
                ],
            }
        )


def unpack_vectors(parcels: pa.Table, length: int) -> pa.Table:
    """Unpack parcels into ``id`` and ``features``. Features are zero-copy and keep their dtype."""

    def unpack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = np.hstack(list(_decompress_parcels([batch], "ids", fields=1)))[_ID]
        data_buffer = _get_data_buffer(batch["vectors"])
        elements = np.frombuffer(
            data_buffer, f"f{len(data_buffer) // len(ids) // length}"
        )
        features = pa.FixedSizeListArray.from_arrays(elements, length)
        return pa.record_batch({"id": ids, "features": features})

    return pa.Table.from_batches(map(unpack_batch, filter(len, parcels.to_batches())))


def _get_data_buffer(values: pa.BinaryArray | pa.LargeBinaryArray) -> pa.Buffer:
    """Return the contiguous slice of the Arrow data buffer that backs ``values``."""
    _, offsets, data_buffer = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)
    return data_buffer[int(offsets[values.offset]) : int(offsets[-1])]
