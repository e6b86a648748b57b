"""Find repeated windows in texts by merging per-shard Burrows-Wheeler transforms (BWTs).

Suffixes are sorted only within a shard. The global order comes from iteratively refining an
interleave of the shard BWTs (Holt and McMillan, 2014). The pass in which two adjacent suffixes
first differ gives their longest common prefix (LCP) length (Egidi and Manzini, 2017).

Each pass extends the compared prefixes by one symbol, so symbols span several bytes to reduce the
number of passes: the suffix at byte p consists of the symbols at p, p + width, p + 2 * width and so
on. A suffix still starts at every byte.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from playmill.llm.batches import group_start_mask, run_indices

MAX_SYMBOL_BYTES = 40
SHARDS = 16


def find_repeated_windows(
    data: np.ndarray, lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find repeated windows in the concatenated texts in ``data``, each at least ``window`` bytes.

    Returns two boolean masks over the bytes: the start of every window that occurs more than once,
    and the start of one occurrence of each distinct window.
    """
    width = max(size for size in range(1, MAX_SYMBOL_BYTES + 1) if window % size == 0)
    # Add one position after each text so that all of its suffixes end in a sentinel.
    text_ids = run_indices(lengths + 1)
    ends = np.cumsum(lengths + 1) - 1
    remaining = ends[text_ids] - np.arange(len(text_ids))
    symbols = _encode_symbols(np.insert(data, np.cumsum(lengths), 0), remaining, width)

    suffixes, transforms = [], []
    shard_ids = (text_ids % SHARDS).astype(np.uint8)
    for shard in range(min(SHARDS, len(lengths))):
        positions = np.flatnonzero(shard_ids == shard)
        order = build_suffix_array(symbols[positions], width)
        suffixes.append(positions[order])
        transforms.append(np.roll(symbols[positions], width)[order])
    rows, lcp = merge(transforms, window // width)

    merged = np.concatenate(suffixes)[rows]
    is_interval_start = lcp * width < window
    is_repeated, is_first = np.empty((2, len(merged)), dtype=bool)
    is_repeated[merged] = ~(is_interval_start & np.r_[is_interval_start[1:], True])
    is_first[merged] = is_interval_start
    return is_repeated[remaining > 0], (is_first & (remaining >= window))[remaining > 0]


def build_suffix_array(symbols: np.ndarray, width: int) -> np.ndarray:
    """Sort a shard's suffixes by prefix doubling. Each suffix must end in a unique sentinel."""
    order = np.arange(len(symbols))
    rank = np.empty(len(symbols), dtype=np.int64)
    tied = np.arange(len(symbols))
    keys = symbols
    step = width
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        is_group_start = group_start_mask(keys[key_order])
        rank[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.r_[is_group_start[1:], True])]
        keys = rank[order[tied]] * len(rank) + rank[order[tied] + step]
        step = 2 * step
    return order


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the shard BWTs, ordering suffixes by their first ``depth`` symbols.

    Returns the sorted row indices into the concatenated shards, and each row's LCP length with the
    previous row, in symbols and capped at ``depth``.
    """
    symbols = np.concatenate(transforms)
    size = len(symbols)
    interleave = run_indices([len(bwt) for bwt in transforms]).astype(np.uint8)
    positions = np.arange(size)
    preceding = np.empty_like(symbols)
    bits = size.bit_length()
    block_ids, lcp = np.zeros((2, size), dtype=np.int32)
    for _ in range(depth):
        preceding[np.argsort(interleave, kind="stable")] = symbols
        # A stable sort by the preceding symbol orders the suffixes that are one symbol longer.
        packed = np.sort(preceding << bits | positions)
        source = packed & (2**bits - 1)
        interleave = interleave[source]
        is_boundary = group_start_mask(packed >> bits, block_ids[source])
        block_ids = np.cumsum(is_boundary, dtype=np.int32)
        lcp += ~is_boundary
        if block_ids[-1] == size:
            break
    rows = np.empty_like(positions)
    rows[np.argsort(interleave, kind="stable")] = positions
    return rows, lcp


def _encode_symbols(data: np.ndarray, remaining: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode ``width``-byte substrings, with unique sentinels where fewer bytes remain."""
    is_full_width = remaining >= width
    strings = sliding_window_view(data, width)[np.flatnonzero(is_full_width)]
    strings = pa.Array.from_buffers(
        pa.binary(width), len(strings), [None, pa.py_buffer(strings)]
    )
    symbols = np.arange(len(data))
    symbols[is_full_width] = strings.dictionary_encode().indices.to_numpy() + len(data)
    return symbols
