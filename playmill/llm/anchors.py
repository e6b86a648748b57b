"""Content-defined anchors (minimizers) for matching identical windows across texts.

A window's anchor is the minimum hash of its substrings of ``gram_size`` bytes. Identical windows
have the same anchor, and adjacent windows usually share one, so each text has few anchors.
"""

import numpy as np

from playmill.llm.batches import group_start_mask, run_offsets

# The low bits of each hash are replaced with its position, so the minimum also encodes its offset.
_POSITION_MASK = np.uint64(2**24 - 1)


class AnchorFinder:
    """Finds the anchors of ``window``-byte windows in at most ``max_bytes`` of text at a time."""

    def __init__(self, window: int, gram_size: int, max_bytes: int, seed: int):
        if max_bytes > _POSITION_MASK:
            raise ValueError("the window is too long")
        self._window, self._gram = window, gram_size
        base = int(np.random.default_rng(seed).integers(2**61)) * 8 + 5
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(max_bytes, factor, dtype=np.uint64))
            for factor in (base, pow(base, -1, 2**64))
        )
        self._powers *= np.uint64(base)

    def runs(
        self, data: np.ndarray, lengths: np.ndarray, cell_size: int
    ) -> dict[str, np.ndarray]:
        """Find runs of consecutive windows that share an anchor in the concatenated texts ``data``.

        Each run has a ``text`` index, an ``anchor``, its ``first`` and ``end`` window offsets, and
        the number of anchor ``occurrences`` it covers. Multiple occurrences arise only in periodic
        text, where a run extends at most to the next multiple of ``cell_size``.
        """
        hashes = self._hashes(data)
        minimizers = self._lowest(hashes)
        starts = run_offsets(lengths)
        stops = starts + lengths - self._window + 1
        is_boundary = np.r_[group_start_mask(minimizers), True]
        is_boundary[starts] = is_boundary[stops] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(starts, boundaries[:-1], side="right") - 1
        in_text = boundaries[:-1] < stops[text_idx]
        text_idx = text_idx[in_text]
        first = boundaries[:-1][in_text]
        end = boundaries[1:][in_text]
        anchor = hashes[minimizers[first] & _POSITION_MASK].view(np.int64)
        first = first - starts[text_idx]
        end = end - starts[text_idx]

        run_starts = np.flatnonzero(
            group_start_mask(text_idx, anchor, first // cell_size)
        )
        occurrences = np.diff(run_starts, append=len(text_idx))
        return {
            "text": text_idx[run_starts],
            "anchor": anchor[run_starts],
            "first": first[run_starts].astype(np.int32),
            "end": end[run_starts + occurrences - 1].astype(np.int32),
            "occurrences": occurrences.astype(np.int32),
        }

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash, modulo 2^64, of the n-gram at each position."""
        prefix_sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        gram_sums = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        return gram_sums * self._inverse_powers[: len(gram_sums)]

    def _lowest(self, hashes: np.ndarray) -> np.ndarray:
        minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        grams_per_window = self._window - self._gram + 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima
