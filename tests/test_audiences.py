"""Test that song similarity is exact and shuffle volume scales with plays, not song pairs."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playmill.functions.kernels import overlaps
from playmill.operators import audiences
from playmill.operators.audiences import find_similar_songs
from playmill.schemas import LOGGED_PLAYS
from tests.support import (
    make_dataframe,
    capture_task_metrics,
    collect_sorted_rows,
    generate_uniform_plays,
)


def brute_force_closest_songs(interactions, k):
    """Return the top ``k`` (song, rank, other song, shared listeners) rows for each song.

    ``interactions`` is a boolean user-by-song matrix.
    """
    cooccurrence = (interactions.T.astype(int) @ interactions).tolist()
    rows = []
    for song, counts in enumerate(cooccurrence):
        candidates = [
            other for other, count in enumerate(counts) if count and other != song
        ]
        ranked = sorted(
            (-Fraction(counts[c] ** 2, cooccurrence[c][c]), c) for c in candidates
        )
        rows += [
            (song, rank, c, counts[c])
            for rank, (_, c) in enumerate(ranked[:k], start=1)
        ]
    return rows


def collect_closest_songs(spark, interactions, k):
    plays_df = make_dataframe(
        spark,
        [(*pair, 1.0, 0) for pair in np.argwhere(interactions).tolist()],
        LOGGED_PLAYS,
    )
    return sorted(
        collect_sorted_rows(find_similar_songs(plays_df, k).drop("similarity"))
    )


def generate_skewed_audiences(seed):
    rng = np.random.default_rng(seed)
    return rng.random((60, 200)) < np.outer(rng.random(60) ** 2, rng.random(200))


def test_long_histories_are_counted_without_shuffling_song_pairs(spark):
    interactions = np.random.default_rng(1).random((24, 1_200)) < 0.5
    with capture_task_metrics(spark) as metrics:
        actual = collect_closest_songs(spark, interactions, 3)
    assert actual == brute_force_closest_songs(interactions, 3)
    assert metrics["shuffleWriteRecords"] < 20 * interactions.sum()


def test_plays_are_aggregated_into_histories_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(audiences, "task_count", lambda *_: 6)
    plays_df = generate_uniform_plays(
        spark, users=400, songs=300, plays_per_user=150
    ).coalesce(2)
    with capture_task_metrics(spark) as metrics:
        assert len(find_similar_songs(plays_df, 3).collect()) == 300 * 3
    assert metrics["shuffleWriteRecords"] < 400 * 150 / 2


def test_heavy_users_are_detected_by_distinct_song_count(spark):
    plays = [(user, 0, 1.0, 0) for user in range(20) for _ in range(100)]
    plays += [(20, song, 1.0, 0) for song in range(50)]
    assert (20, 2) in collect_sorted_rows(
        audiences._find_heavy_users(make_dataframe(spark, plays, LOGGED_PLAYS))
    )


def test_matches_brute_force_with_heavy_and_light_users(spark, any_size):
    interactions = generate_skewed_audiences(2)
    assert collect_closest_songs(spark, interactions, 4) == brute_force_closest_songs(
        interactions, 4
    )


def test_ignores_duplicate_plays_nulls_and_non_positive_counts(spark, any_size):
    interactions = generate_skewed_audiences(3)
    id_offset = 2**62
    pairs = [
        (user - id_offset, song + id_offset)
        for user, song in np.argwhere(interactions).tolist()
    ]
    plays = [(*pair, 1.0, 0) for pair in pairs + pairs[::2]]
    plays += [
        (7, song, count, 0) for _, song in pairs[::9] for count in (None, 0.0, -1.0)
    ]
    plays += [(None, song, 1.0, 0) for _, song in pairs[::9]]
    plays += [(user, None, 1.0, 0) for user, _ in pairs[::9]]
    result_df = find_similar_songs(make_dataframe(spark, plays, LOGGED_PLAYS), 4).drop(
        "similarity"
    )
    expected = [
        (song + id_offset, rank, other + id_offset, n)
        for song, rank, other, n in brute_force_closest_songs(interactions, 4)
    ]
    assert sorted(collect_sorted_rows(result_df)) == expected


def test_tiling_bounds_tile_size_and_history_replication(spark, monkeypatch):
    history_entry_count = spark.sparkContext.accumulator(0)
    original_kernel = overlaps.closest_in_tile

    def counting_kernel(batches, **kwargs):
        batches = list(batches)
        columns = [column for batch in batches for column in batch.columns]
        history_entry_count.add(
            sum(
                len(column.flatten())
                for column in columns
                if pa.types.is_list(column.type)
            )
        )
        assert sum(len(batch["song"].drop_null()) for batch in batches) <= 180 / 3
        return original_kernel(batches, **kwargs)

    monkeypatch.setattr(audiences, "task_count", lambda *_: 6)
    monkeypatch.setattr(audiences, "closest_in_tile", counting_kernel)
    plays_df = generate_uniform_plays(spark, users=200, songs=180, plays_per_user=40)
    assert len(find_similar_songs(plays_df, 3).collect()) == 180 * 3
    assert (
        0
        < history_entry_count.value
        <= 4 * plays_df.drop("listen_count").distinct().count()
    )


@pytest.mark.parametrize("least", [0, 3, 4, 8])
def test_all_song_pairs_share_a_tile_but_no_three_of_similar_popularity_do(least):
    grid_size = audiences._next_prime(least)
    song_tiles = [
        set(tiles)
        for tiles in zip(
            *overlaps.iter_grid_lines(np.arange(2 * grid_size**2 + 1), grid_size)
        )
    ]
    assert set().union(*song_tiles) == set(range(grid_size * (grid_size + 1)))
    assert all(left & right for left, right in combinations(song_tiles, 2))
    assert (
        max(
            Counter(tile for tiles in song_tiles[:grid_size] for tile in tiles).values()
        )
        == 2
    )


@pytest.mark.parametrize("chunk", [1, 50, 1_000, 10**6])
@pytest.mark.parametrize("k", [1, 5, 300])
def test_tile_kernel_matches_brute_force_for_any_chunk_size(monkeypatch, chunk, k):
    monkeypatch.setattr(overlaps, "PAIRS_PER_CHUNK", chunk)
    interactions = generate_skewed_audiences(chunk)
    listener_counts = interactions.sum(axis=0)
    songs = [
        {"listeners": count, "id": song, "mask": 0}
        for song, count in enumerate(listener_counts)
    ]
    histories = [
        np.flatnonzero(user_row)
        for user_row in interactions[:, np.argsort(listener_counts, kind="stable")]
    ]
    song_col = pa.array(songs + [None] * len(interactions))
    history_col = pa.array([None] * len(songs) + histories)
    null_cols = [
        pa.nulls(len(song_col), column.type) for column in (song_col, history_col)
    ]
    tile = pa.table(
        [song_col, history_col, *null_cols], ["song", "songs", "other", "others"]
    )
    actual = pa.Table.from_batches(overlaps.closest_in_tile(tile.to_batches(7), k))
    expected = [
        (song, other, shared)
        for song, _, other, shared in brute_force_closest_songs(interactions, k)
    ]
    assert sorted(
        collect_sorted_rows(actual.select(["id", "other_id", "shared"]))
    ) == sorted(expected)
