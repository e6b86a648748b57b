import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmill.functions.kernels.arrays import to_list_array
from playmill.functions.kernels.cones import EXACT_COSINE, tiles, normalize_rows
from playmill.functions.kernels.products import TargetBlock
from playmill.functions.lists import unnest
from playmill.operators import recommending
from playmill.operators.factors import FactorModel, Factors
from playmill.operators.search import MATCHES, VectorIndex
from playmill.plans import recommendations
from playmill.schemas import FACTORS, SONG, USER
from playmill.settings import BROADCAST_BYTES, SEARCH_BLOCK_ROWS
from tests.support import (
    brute_force_top_k,
    make_dataframe,
    collect_sorted_rows,
    get_sample_dir,
    session_settings,
    vectors_of,
)


def generate_vectors(rng, count, style):
    """Generate vectors keyed by ID, including zeros and duplicates. "coarse" ones often tie."""
    vectors = rng.normal(size=(count, 4))
    if style == "coarse":
        vectors = np.rint(vectors)
    elif style == "uneven":
        vectors = (vectors + 1) * rng.lognormal(size=(count, 1))
    elif style == "extreme":
        vectors *= 10.0 ** rng.integers(-30, 30, (count, 1))
    elif style == "close":
        vectors = 1 + vectors * 1e-7
    vectors[rng.random(count) < 0.3] = vectors[0]
    vectors[rng.random(count) < 0.1] = 0
    ids = rng.choice(2**40, count, replace=False) - 2**39
    return dict(zip(ids.tolist(), vectors.astype(np.float32).tolist()))


def generate_listening_history(rng, users, songs):
    """Generate (user, song) pairs where each user has played no, few, most or all songs."""
    play_probs = dict(zip(users, rng.choice([0, 0.05, 0.95, 1], len(users))))
    return {
        (user, song)
        for user in users
        for song in songs
        if rng.random() < play_probs[user]
    }


def factors(spark, vectors, key):
    return Factors.measured(
        make_dataframe(spark, list(vectors.items()), FACTORS[key]), key
    )


@settings(max_examples=100, deadline=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    user_count=st.sampled_from([1, 7, 600]),
    song_count=st.sampled_from([1, 5, 300, 900, 4_000]),
    k=st.sampled_from([1, 20, 400]),
    style=st.sampled_from(["plain", "coarse", "uneven", "extreme", "close"]),
    with_heard=st.booleans(),
)
def test_single_block_matches_brute_force(
    seed, user_count, song_count, k, style, with_heard
):
    rng = np.random.default_rng(seed)
    users = generate_vectors(rng, user_count, style)
    songs = generate_vectors(rng, song_count, style)
    history = generate_listening_history(rng, users, songs) if with_heard else set()
    excluded = [
        [song for song in songs if (user, song) in history] or None for user in users
    ]
    queries = pa.table(
        {
            "features": list(users.values()),
            "floor": [-np.inf] * user_count,
            "excluded": pa.array(excluded, pa.list_(pa.int64())),
        }
    )
    targets = pa.table({"song": list(songs), "features": list(songs.values())})
    top_k = TargetBlock(targets, "song", ["song"]).best(queries, k).to_pylist()
    actual = [
        (user, rank, match["song"], match["prediction"])
        for user, matches in zip(users, top_k)
        for rank, match in enumerate(matches, start=1)
    ]
    assert sorted(actual) == brute_force_top_k(users, songs, k, history)


@pytest.mark.parametrize("style", ["coarse", "uneven"])
@pytest.mark.parametrize(
    ("block_rows", "with_heard"), [(7, True), (130, False), (130, True)]
)
def test_multiple_blocks_match_brute_force(spark, style, block_rows, with_heard):
    rng = np.random.default_rng(block_rows)
    users = generate_vectors(rng, 150, style)
    songs = generate_vectors(rng, 400, style)
    history = generate_listening_history(rng, users, songs) if with_heard else set()
    history_df = (
        make_dataframe(spark, list(history), f"{USER} bigint, {SONG} bigint")
        if with_heard
        else None
    )
    k = 10 if block_rows < 10 else 2
    with session_settings(spark, {SEARCH_BLOCK_ROWS.name: str(block_rows)}):
        top_k = recommending.recommend_songs_for_users(
            factors(spark, users, USER), factors(spark, songs, SONG), k, history_df
        )
        assert sorted(collect_sorted_rows(top_k)) == brute_force_top_k(
            users, songs, k, history
        )


def test_model_without_songs_returns_empty_recommendations(spark):
    users = factors(spark, {1: [1.0]}, USER)
    songs = factors(spark, {}, SONG)
    assert collect_sorted_rows(recommending.serving_lists(users, songs)) == [(1, [])]


def test_rejects_mismatched_vector_dimensions(spark):
    with pytest.raises(ValueError, match="1 to 2 elements"):
        factors(spark, {1: [1.0], 2: [1.0, 2.0]}, USER)
    with pytest.raises(ValueError, match="differ in length"):
        FactorModel(
            factors(spark, {1: [1.0]}, USER), factors(spark, {1: [1.0, 2.0]}, SONG)
        )


def test_exact_and_approximate_search_prune_most_unit_vectors(monkeypatch):
    users, songs = np.split(
        normalize_rows(np.random.default_rng(4).normal(size=(101_000, 10))), [1_000]
    )
    min_scores = [-np.inf] * len(users)
    excluded = pa.nulls(len(users), pa.list_(pa.int64()))
    queries = pa.table(
        {"features": to_list_array(users), "floor": min_scores, "excluded": excluded}
    )
    targets = pa.table(
        {"song": np.arange(len(songs)), "features": to_list_array(songs)}
    )
    scanned_counts = []
    scanned_fractions = []
    scores = []

    def spy_tiles(rows, width):
        scanned_counts.append(len(rows) * width)
        return tiles(rows, width)

    monkeypatch.setattr("playmill.functions.kernels.products.tiles", spy_tiles)
    for reach in (EXACT_COSINE, recommending.APPROX_SEARCH_REACH):
        scanned_counts.clear()
        top_k = TargetBlock(targets, "song", ["song"], reach).best(queries, 20)
        scores.append(np.reshape(top_k.flatten().field("prediction"), (-1, 20)))
        scanned_fractions.append(sum(scanned_counts) / len(users) / len(songs))
    assert scanned_fractions[0] < 0.4 and scanned_fractions[1] < 0.1
    assert (scores[1] >= scores[0][:, -1:]).mean() > 0.93


def test_unit_vector_search_probes_few_blocks_per_user(spark):
    users, songs = np.split(
        normalize_rows(np.random.default_rng(5).normal(size=(20_200, 3))), [200]
    )
    users = dict(enumerate(users.tolist()))
    songs = dict(enumerate(songs.tolist()))
    factor_tables = factors(spark, users, USER), factors(spark, songs, SONG)
    with session_settings(spark, {BROADCAST_BYTES.name: str(400 * 5 * 8)}):
        index = VectorIndex(factor_tables[1])
    queries = factor_tables[0].rows.withColumn("floor", F.lit(0.98))
    assert index._block_of_cone.max() == 20_000 // 400 - 1
    assert queries.select(F.avg(F.size(index._blocks_in_reach()))).first()[0] < 10
    actual = sorted(
        collect_sorted_rows(unnest(index.search(factor_tables[0], 3), MATCHES, "rank"))
    )
    assert actual == brute_force_top_k(
        *(vectors_of(table.rows) for table in factor_tables), 3
    )


def test_approximate_recommendations_are_complete_with_high_recall(spark):
    sample_dir = get_sample_dir("sf0.1")
    exact = recommendations.top_songs_per_user(spark, sample_dir).toPandas()
    approx = recommendations.approx_top_songs_per_user(spark, sample_dir).toPandas()
    assert sorted(zip(approx[USER], approx.song_rank)) == sorted(
        zip(exact[USER], exact.song_rank)
    )
    assert not approx.duplicated([USER, SONG]).any()
    assert (
        approx.prediction >= approx[USER].map(exact.groupby(USER).prediction.min())
    ).mean() > 0.95
