"""Word splitting, per-word caching and n-gram hashing for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Maximum size of a worker's word cache, counting both words and values.
CACHE_BYTES = 32 * 2**20

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_MIX_LAST_SHIFT = 31


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: ``codes`` index ``vocabulary``; ``counts`` holds words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class WordCache:
    """Size-bounded cache of values computed per word.

    When broadcast, it lives as long as its Python worker and is reused across tasks.
    """

    def __init__(self, value_type: pa.DataType):
        self._words = pa.array([], pa.binary())
        self._values = pa.array([], value_type)

    def recall(
        self, vocabulary: pa.Array, compute: Callable[[pa.Array], pa.Array | np.ndarray]
    ) -> pa.Array:
        """Return the value for each distinct word, calling ``compute`` only for cache misses."""
        pa.default_memory_pool().release_unused()
        words = vocabulary.cast(pa.binary())
        vocab_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        is_miss = cache_idx < 0
        if not is_miss.any():
            return self._values.take(cache_idx)

        cache_idx[is_miss] = len(self._words) + np.arange(is_miss.sum())
        values = pa.concat_arrays(
            [self._values, pa.array(compute(vocabulary.filter(is_miss)))]
        )
        words = pa.concat_arrays([self._words, words.filter(is_miss)])
        # Frequent words tend to appear early, so a full cache does not evict entries.
        if words.nbytes + values.nbytes <= CACHE_BYTES:
            self._words, self._values = words, values
        return values.take(cache_idx)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace (0x20 and 0x09-0x0D) and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    counts = np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[is_word], minlength=len(texts)
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(_MIX_LAST_SHIFT))


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    return mix64(prefix_hashes) + word_hashes
