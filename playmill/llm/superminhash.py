"""Shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmill.llm.batches import group_start_mask, run_indices, run_offsets
from playmill.llm.words import extend_hashes, mix64, split_words

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)
_EMPTY_SLOT = np.iinfo(np.uint64).max
# Increment for each element's PRNG state: 2^64 divided by the golden ratio.
_STATE_STEP = 0x9E3779B97F4A7C15


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the set sizes.

    ASCII letters are lower-cased. A text with fewer than ``width`` words yields a single shingle,
    or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = np.r_[words.hashes()[words.codes], np.zeros(width, dtype=np.uint64)]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx = run_indices(counts)
    offsets = run_offsets(counts)
    start_idx = (
        np.arange(len(text_idx)) + (run_offsets(words.counts) - offsets)[text_idx]
    )
    shingles = hashes[start_idx]
    word_counts = words.counts[text_idx]
    for i in range(1, width):
        shingles = np.where(
            i < word_counts, extend_hashes(shingles, hashes[start_idx + i]), shingles
        )
    for text_shingles in np.split(shingles, offsets[1:]):
        text_shingles.sort()
    is_first = group_start_mask(text_idx, shingles)
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a SuperMinHash signature of ``n_slots`` values for each set.

    The probability that two signatures match in a slot equals the sets' Jaccard similarity.

    Each element generates a random permutation of the slots and hashes to j + u for the slot at
    rank j, with u uniform in [0, 1). Each slot keeps its minimum. No element has low values in many
    slots, which reduces the variance. Permutations are generated one rank at a time, and a set is
    finished once all its slots are filled, since later ranks only produce larger values.
    """
    signatures = np.full((len(sizes), n_slots), _EMPTY_SLOT)
    set_idx = run_indices(sizes)
    permutations = row_idx = None
    for rank in range(n_slots):
        random_bits = mix64(elements + np.uint64(rank * _STATE_STEP % 2**64))
        swap_idx = rank + (
            ((random_bits >> _HALF_BITS) * np.uint64(n_slots - rank)) >> _HALF_BITS
        ).astype(np.int64)
        slot = permutations[row_idx, swap_idx] if rank else swap_idx
        hash_values = np.uint64(rank << 32) | (random_bits & _LOW_HALF_MASK)
        np.minimum.at(signatures.reshape(-1), set_idx * n_slots + slot, hash_values)

        is_active = (signatures.max(axis=1) == _EMPTY_SLOT)[set_idx]
        elements = elements[is_active]
        set_idx = set_idx[is_active]
        swap_idx = swap_idx[is_active]
        if not len(set_idx):
            break
        if rank:
            row_idx = row_idx[is_active]
        else:
            # Allocate permutations lazily: large sets finish at the first rank and never need them.
            row_idx = np.arange(len(set_idx))
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), (len(row_idx), 1)
            )
        permutations[row_idx, swap_idx] = permutations[row_idx, rank]
    return signatures


def compute_band_keys(signatures: np.ndarray, slots_per_band: int) -> np.ndarray:
    """Build one key per LSH band by packing the low byte of each of its slots."""
    low_bytes = signatures.astype(np.uint8).reshape(len(signatures), -1, slots_per_band)
    return low_bytes @ (1 << 8 * np.arange(slots_per_band))


def compute_parity_bitmaps(
    elements: np.ndarray, sizes: np.ndarray, n_words: int
) -> np.ndarray:
    """Build a bitmap of ``n_words`` 64-bit words per set, toggling one bit for each element.

    Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    bitmaps = np.zeros((len(sizes), n_words), dtype=np.uint64)
    word, bit = np.divmod(elements % np.uint64(64 * n_words), np.uint64(64))
    np.bitwise_xor.at(
        bitmaps.reshape(-1), run_indices(sizes) * n_words + word.astype(int), 1 << bit
    )
    return bitmaps
