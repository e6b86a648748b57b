"""Toxicity classifier based on how well two Zstandard dictionaries compress a text.

A few words can make a text toxic, and a long window would dilute their signal, so each word is its
own window. A window's *gain* is the number of bytes saved by compressing it with the toxic rather
than the non-toxic dictionary. Texts are scored by how many windows reach each gain threshold.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from playmill.llm.batches import run_indices, run_offsets
from playmill.llm.words import WordCache, EncodedWords, split_words

GAIN_THRESHOLDS = np.arange(1, 10)
FEATURES = 1 + 4 * len(GAIN_THRESHOLDS)
TYPICAL_WINDOWS = 1000
PARAGRAPH_WINDOWS = 100
RIDGE_PENALTY = 0.3
NEWTON_STEPS = 25

# Many windows share a prefix, so finding the longest match requires a deep search.
_MATCH_FINDER_PARAMS = {
    "strategy": zstandard.STRATEGY_BTLAZY2,
    "window_log": 18,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 6,
    "min_match": 5,
    "target_length": 32,
}
_SEPARATOR = b"  "
# Zstandard does not search for matches in the last bytes of its input, or in very short input.
_PADDING = bytes(24)


def extract_windows(texts: pa.Array) -> EncodedWords:
    """Tokenise texts into lowercase words, treating punctuation as whitespace."""
    words = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN\pM]+", " "
    )
    parts = split_words(normalised)
    part_counts = parts.counts[words.codes]
    word_idx = run_indices(part_counts)
    part_idx = (run_offsets(parts.counts)[words.codes] - run_offsets(part_counts))[
        word_idx
    ] + np.arange(len(word_idx))
    counts = np.bincount(run_indices(words.counts)[word_idx], minlength=len(texts))
    return EncodedWords(
        parts.vocabulary.cast(pa.binary()), parts.codes[part_idx], counts
    )


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the toxic and non-toxic (``ordinary``) compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, windows: pa.Array) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one."""
        return compressed_sizes(windows, self.ordinary) - compressed_sizes(
            windows, self.toxic
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the ``weights`` that map gain features to toxicity log-odds."""

    dictionaries: Dictionaries
    weights: np.ndarray

    def chances(self, texts: pa.Array, cache: WordCache) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            (extract_features(texts, self.dictionaries, cache) * self.weights).sum(
                axis=1
            )
        )


def build_dictionary(windows: Iterable[str]) -> bytes:
    """Build a raw-content Zstandard dictionary from the given windows."""
    return b"".join(_SEPARATOR + window.encode() + _SEPARATOR for window in windows)


def compressed_sizes(windows: pa.Array, content: bytes) -> np.ndarray:
    """Return the size of each window when compressed separately with the dictionary ``content``."""
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(**_MATCH_FINDER_PARAMS)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    values = windows.cast(pa.binary()).to_numpy(zero_copy_only=False)
    suffix = _SEPARATOR + _PADDING
    return np.array(
        [len(compress(_SEPARATOR + window + suffix)) for window in values],
        dtype=np.int64,
    )


def extract_features(
    batch: pa.Array, dictionaries: Dictionaries, cache: WordCache
) -> np.ndarray:
    """Return one row per text: an intercept and four hit-frequency features per gain threshold.

    ``cache`` holds the gains already computed with these dictionaries.
    """
    windows = extract_windows(batch)
    gain = cache.recall(windows.vocabulary, dictionaries.gains).to_numpy()[
        windows.codes
    ]
    is_hit = gain >= GAIN_THRESHOLDS[0]
    text_ids, gain, num_texts = (
        run_indices(windows.counts)[is_hit],
        gain[is_hit],
        len(windows.counts),
    )
    hits = np.array(
        [
            np.bincount(text_ids[gain >= threshold], minlength=num_texts)
            for threshold in GAIN_THRESHOLDS
        ]
    ).T
    # Random hits scale with text length, and their standard deviation with its square root.
    length = (windows.counts[:, None] + 1) / TYPICAL_WINDOWS
    hit_features = (
        np.tanh(hits),
        np.tanh(hits / np.sqrt(length)),
        np.log1p(hits / length) / 2,
    )
    # Discount the first hit: in a very short text it gives a high rate but may still be noise.
    extra_hits = np.maximum(hits - 1, 0) / (
        1 + windows.counts[:, None] / PARAGRAPH_WINDOWS
    )
    return np.column_stack([np.ones(num_texts), *hit_features, 2 * np.tanh(extra_hits)])


def fit_weights(
    features: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression with non-negative weights, apart from the intercept.

    One empty non-toxic sample is appended so that the fit succeeds even without labelled data.
    """
    features = np.vstack([features, np.eye(1, features.shape[1])])
    labels = np.r_[labels, False]
    sample_weight = np.r_[sample_weight, 1.0]
    sample_weight = sample_weight / sample_weight.mean()
    ridge = RIDGE_PENALTY * np.eye(features.shape[1])
    while True:
        weights = np.zeros(features.shape[1])
        for _ in range(NEWTON_STEPS):
            probs = _sigmoid(features @ weights)
            gradient = features.T @ (sample_weight * (probs - labels)) + ridge @ weights
            hessian = (
                features.T * (sample_weight * probs * (1 - probs))
            ) @ features + ridge
            weights -= np.linalg.solve(hessian, gradient)
        if weights[1:].min() >= 0:
            return weights
        features[:, 1 + weights[1:].argmin()] = 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
