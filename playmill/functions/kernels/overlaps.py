"""Count shared listeners within a bounded group of songs and keep each song's top-k neighbours.

Pairs are materialised for only a few songs at a time. Those songs' co-occurrence counts are then
complete within the group, so all but their nearest neighbours can be pruned immediately.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

COUNTED = "id bigint, listeners bigint, other_id bigint, other_listeners bigint, shared bigint"

# Approximate number of song pairs materialised at a time.
PAIRS_PER_CHUNK = 2**17
_BITS_SET = np.array([mask.bit_count() for mask in range(2**16)], dtype=np.int8)


class _SongGroup:
    """A group's songs, sorted by listener count and id, with each user's song indices."""

    def __init__(
        self,
        songs: list[pa.Array],
        sizes: bytearray,
        histories: bytearray,
        key: str | None,
    ):
        records = pa.concat_arrays(songs)
        listeners, ids, masks = (
            np.asarray(records.field(n)) for n in ("listeners", "id", "mask")
        )
        order = np.lexsort((ids, listeners))
        self.listeners = listeners[order]
        self.ids = ids[order]
        self.masks = masks[order]
        self.sizes = np.frombuffer(sizes, np.int32)
        self.places = np.frombuffer(histories, np.int32)
        self.offsets = np.r_[0, np.cumsum(self.sizes)]
        if key:
            keys, song_idx = np.unique(
                np.asarray(records.field(key))[order], return_index=True
            )
            for chunk in np.array_split(
                self.places, len(self.places) // PAIRS_PER_CHUNK + 1
            ):
                chunk[:] = song_idx[np.searchsorted(keys, chunk)]

    def heard_by(self, users: np.ndarray) -> np.ndarray:
        """Return the song indices in each user's history, concatenated in ``users`` order."""
        sizes = self.sizes[users]
        shifts = np.repeat(self.offsets[users] - (np.cumsum(sizes) - sizes), sizes)
        return self.places[shifts + np.arange(len(shifts))]

    def audiences(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of song and user indices, sorted by song, for each song range."""
        for start, end in _iter_chunk_ranges(self.listeners):
            positions = np.flatnonzero((self.places >= start) & (self.places < end))
            users = np.searchsorted(self.offsets, positions, side="right") - 1
            order = np.argsort(self.places[positions])
            if len(positions):
                yield self.places[positions][order].astype(np.int64), users[order]


def iter_grid_lines(song_numbers: np.ndarray, side: int) -> Iterator[np.ndarray]:
    """For each direction in a square grid, yield the id of the line containing each song number.

    Lines wrap around the edges. Because ``side`` is prime, exactly one line joins any two cells.
    Consecutive numbers follow a parabola, which no line intersects more than twice. This avoids
    skew by spreading the most popular songs across tiles.
    """
    row, column = np.divmod(song_numbers, side)
    row = (row + column**2) % side
    yield column
    for slope in range(1, side + 1):
        yield slope * side + (row + slope * column) % side


def assign_songs_to_tiles(
    batches: Iterable[pa.RecordBatch], side: int
) -> Iterator[pa.RecordBatch]:
    """Replicate each ``song`` to every ``tile`` that its number maps to."""
    for batch in batches:
        for tiles in iter_grid_lines(np.asarray(batch["song"].field("number")), side):
            yield pa.record_batch({"tile": tiles, "song": batch["song"]})


def split_histories_by_tile(
    batches: Iterable[pa.RecordBatch], side: int
) -> Iterator[pa.RecordBatch]:
    """Group each user's song ``numbers`` by ``tile``, keeping groups of at least two ``songs``."""
    for batch in batches:
        for start, end in _iter_chunk_ranges(
            np.asarray(batch["numbers"].value_lengths())
        ):
            histories = batch["numbers"][start:end]
            song_numbers = np.asarray(histories.flatten())
            users = np.asarray(histories.value_parent_indices())
            for tiles in iter_grid_lines(song_numbers, side):
                order = np.argsort(tiles, kind="stable")
                is_boundary = (np.diff(tiles[order]) != 0) | (
                    np.diff(users[order]) != 0
                )
                offsets = np.flatnonzero(np.r_[True, is_boundary, True])
                songs = pa.ListArray.from_arrays(offsets, song_numbers[order])
                grouped = pa.record_batch(
                    {"tile": tiles[order[offsets[:-1]]], "songs": songs}
                )
                yield grouped.filter(np.diff(offsets) > 1)


def closest_in_tile(
    batches: Iterable[pa.RecordBatch], k: int, key: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield each song's ``k`` nearest neighbours within its group, using the ``COUNTED`` schema.

    An input row holds either a ``song`` (listeners, id and mask) or one user's ``songs``. Those
    songs are referenced by the ``key`` field if given, otherwise by index. Each bit set in both
    songs' masks counts as one additional shared listener.
    """
    # Bytearrays grow in place, which avoids holding a second copy of the histories in memory.
    song_arrays = []
    sizes = bytearray()
    history_buffer = bytearray()
    for batch in batches:
        song_arrays.append(batch["song"].drop_null())
        histories = batch["songs"].drop_null()
        sizes.extend(np.asarray(histories.value_lengths(), np.int32).tobytes())
        history_buffer.extend(np.asarray(histories.flatten(), np.int32).tobytes())
    if not history_buffer:
        return
    group = _SongGroup(song_arrays, sizes, history_buffer, key)
    for songs, neighbors, counts in _count_cooccurrences(group):
        not_self = songs != neighbors
        songs = songs[not_self]
        neighbors = neighbors[not_self]
        counts = counts[not_self]
        shared = counts + _BITS_SET[group.masks[songs] & group.masks[neighbors]]
        top_k = _top_k_neighbor_indices(songs, neighbors, shared, group, k)
        yield pa.record_batch(
            {
                "id": group.ids[songs[top_k]],
                "listeners": group.listeners[songs[top_k]],
                "other_id": group.ids[neighbors[top_k]],
                "other_listeners": group.listeners[neighbors[top_k]],
                "shared": shared[top_k],
            }
        )


def _count_cooccurrences(group: _SongGroup) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sorted song index pairs with their shared listener counts.

    All pairs for a given song are yielded together.
    """
    bits = len(group.ids).bit_length()
    # Carry over partial counts for the last song, whose listeners may continue in the next chunk.
    pending_song, pending_counts = 0, np.zeros(len(group.ids), dtype=np.int64)

    def flush_pending() -> tuple[np.ndarray, ...]:
        neighbors = np.flatnonzero(pending_counts != 0)
        counts, pending_counts[neighbors] = pending_counts[neighbors], 0
        return np.full(len(neighbors), pending_song), neighbors, counts

    for songs, users in _iter_audience_chunks(group):
        pairs = np.repeat(
            (songs - pending_song) << bits, group.sizes[users]
        ) | group.heard_by(users)
        last_song_key = (songs[-1] - pending_song) << bits
        # Downcast to int32 when possible for a faster sort.
        pairs = pairs.astype(np.int32) if last_song_key + (1 << bits) < 2**31 else pairs
        pairs, counts = np.unique(pairs, return_counts=True)
        neighbors = (pairs & ((1 << bits) - 1)).astype(np.intp)
        start, end = np.searchsorted(
            pairs, np.array([1 << bits, last_song_key], pairs.dtype)
        )
        pending_counts[neighbors[:start]] += counts[:start]
        if last_song_key:
            completed = (
                (pairs[start:end] >> bits) + pending_song,
                neighbors[start:end],
                counts[start:end],
            )
            yield tuple(map(np.concatenate, zip(flush_pending(), completed)))
            pending_song, pending_counts[neighbors[end:]] = songs[-1], counts[end:]
    yield flush_pending()


def _iter_audience_chunks(group: _SongGroup) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield song and user indices in chunks that each produce about ``PAIRS_PER_CHUNK`` pairs."""
    for songs, users in group.audiences():
        for start, end in _iter_chunk_ranges(group.sizes[users]):
            yield songs[start:end], users[start:end]


def _iter_chunk_ranges(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` ranges whose ``sizes`` sum to about ``PAIRS_PER_CHUNK``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS_PER_CHUNK)) + 1
    return pairwise([0, *boundaries.tolist(), len(sizes)])


def _top_k_neighbor_indices(
    songs: np.ndarray,
    neighbors: np.ndarray,
    shared: np.ndarray,
    group: _SongGroup,
    k: int,
) -> np.ndarray:
    """Return the pair indices of each song's ``k`` nearest neighbours.

    Each song's neighbours arrive sorted by ascending listener count. A candidate after the first
    ``k`` must therefore share more than one listener and score at least as high as the k-th
    neighbour would with a single shared listener.
    """
    starts = np.flatnonzero(np.diff(songs, prepend=-1) != 0)
    sizes = np.diff(starts, append=len(songs))
    kth_idx = np.repeat(starts + np.minimum(sizes, k) - 1, sizes)
    candidates = np.flatnonzero((shared > 1) | (np.arange(len(songs)) <= kth_idx))
    scores = shared[candidates] ** 2 / group.listeners[neighbors[candidates]]
    meets_threshold = scores >= 1 / group.listeners[neighbors[kth_idx[candidates]]]
    candidates = candidates[meets_threshold]
    scores = scores[meets_threshold]
    candidates = candidates[
        np.lexsort((group.ids[neighbors[candidates]], -scores, songs[candidates]))
    ]
    return candidates[
        np.arange(len(candidates))
        - np.searchsorted(songs[candidates], songs[candidates])
        < k
    ]
