"""Model training has no reference SQL, so it is validated with the normal equations and holdout plays."""

from collections import defaultdict

import numpy as np
import pytest

from playmill.operators.history import split, union_history_and_log
from playmill.operators.matrix import TrainingSet
from playmill.operators.training import TrainingSettings, fit
from playmill.plans import (
    baselines_sql,
    blends,
    blends_sql,
    loading_sql,
    recommendations,
    training,
)
from playmill.plans.shared_sql import (
    ALL_PLAYS_CTE,
    AVERAGES_CTE,
    IS_HELD_OUT,
    SONG_DELIVERY_CTE,
    IS_VALID_PLAY,
    scored,
)
from playmill.schemas import LOGGED_PLAYS, SONG, USER
from playmill.settings import BROADCAST_BYTES, SLICE_ROWS
from playmill.sources.inputs import InputTables
from playmill.sources.models import ModelStore
from playmill.sources.tables import Table
from playmill.streaming.shared_sql import STREAMED
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    assert_same_rows,
    brute_force_top_k,
    make_dataframe,
    solve_ridge_vectors,
    collect_sorted_rows,
    run_sql,
    get_sample_dir,
    session_settings,
    vectors_of,
    write_tables,
)


def read_usable_plays(data_dir, condition="origin = 'history'"):
    sql = f"WITH {ALL_PLAYS_CTE} SELECT * FROM all_plays WHERE {IS_VALID_PLAY} AND {condition}"
    return run_sql(sql, data_dir).to_pandas()


def collect_model_vectors(model):
    return vectors_of(model.users.rows), vectors_of(model.songs.rows)


def compute_rmse(plays, users, songs):
    """Return the RMSE over (user, song, count) rows, predicting 0 when either vector is missing."""
    errors = [
        count
        - (np.dot(users[user], songs[song]) if user in users and song in songs else 0)
        for user, song, count in plays
    ]
    return np.sqrt(np.mean(np.square(errors)))


def to_rating_triples(plays):
    return list(zip(plays[USER], plays[SONG], plays.listen_count))


def assert_fitted(result, plays):
    """Assert that all entities have the expected row counts and user vectors solve the normal equations."""
    rows = result.collect()
    users = {row.entity_id: row.features for row in rows if row.side == "user"}
    songs = {row.entity_id: row.features for row in rows if row.side == "song"}
    assert {(row.side, row.entity_id): row.fitted_rows for row in rows} == {
        (side, entity): count
        for side, key in [("user", USER), ("song", SONG)]
        for entity, count in plays[key].value_counts().items()
    }
    for user, expected in solve_ridge_vectors(plays, USER, songs).items():
        assert np.linalg.norm(users[user] - expected) <= 1e-4 * np.linalg.norm(expected)
    return users, songs


@pytest.fixture(scope="module")
def usual_model(spark, sample):
    return collect_model_vectors(fit(TrainingSet(InputTables(spark, sample).plays())))


def test_training_fits_historical_plays(spark, sample, any_size):
    plays = read_usable_plays(sample)
    vectors = assert_fitted(training.train_factor_model(spark, sample), plays)
    assert (
        compute_rmse(to_rating_triples(plays), *vectors)
        < 0.6 * plays.listen_count.std()
    )


def test_retraining_includes_logged_plays_and_64_bit_ids(spark, odd):
    assert_fitted(training.retrain_on_union(spark, odd), read_usable_plays(odd, "true"))


def test_recovers_synthetic_low_rank_matrix_regardless_of_partitioning(spark, any_size):
    rng = np.random.default_rng(6)
    ratings = rng.uniform(0, 1.5, (60, 3)) @ rng.uniform(0, 1.5, (3, 40))
    train_mask = rng.random(ratings.shape) < 0.6
    train_rows, test_rows = (
        [(user, song, ratings[user, song]) for user, song in np.argwhere(mask).tolist()]
        for mask in (train_mask, ~train_mask)
    )
    plays = make_dataframe(spark, [(*row, 0) for row in train_rows], LOGGED_PLAYS)
    settings = TrainingSettings(factors=3, iterations=5, regularisation=0.01)
    first, second = (
        collect_model_vectors(fit(TrainingSet(plays.repartition(n)), settings))
        for n in (1, 7)
    )
    assert compute_rmse(test_rows, *first) < 0.15 * ratings.std()
    assert all(
        np.allclose(first[0][user], second[0][user], atol=1e-4) for user in first[0]
    )


@pytest.mark.parametrize(
    ("limits", "stranger"),
    [
        ({SLICE_ROWS.name: "40"}, []),
        ({BROADCAST_BYTES.name: "0"}, []),
        ({SLICE_ROWS.name: "7", BROADCAST_BYTES.name: "0"}, []),
        ({}, [(2**40, -(2**50), 3.0, 0)]),
    ],
    ids=["slices", "no broadcast", "both", "an unrelated play with wide ids"],
)
def test_model_is_independent_of_size_limits_and_id_width(
    spark, sample, usual_model, limits, stranger
):
    plays = union_history_and_log(
        InputTables(spark, sample).plays(),
        make_dataframe(spark, stranger, LOGGED_PLAYS),
    )
    with session_settings(spark, limits):
        vectors = collect_model_vectors(fit(TrainingSet(plays)))
    for actual, expected in zip(vectors, usual_model):
        assert all(
            np.allclose(actual[entity], expected[entity], atol=1e-4, rtol=0)
            for entity in expected
        )


def test_implicit_user_vectors_solve_weighted_normal_equations_over_all_songs(
    spark, sample, any_size
):
    training_set = TrainingSet(InputTables(spark, sample).plays(), implicit=True)
    users, songs = collect_model_vectors(
        fit(training_set, TrainingSettings(implicit=True, iterations=2))
    )
    listen_totals = (
        read_usable_plays(sample)
        .query("listen_count > 0")
        .groupby([USER, SONG])
        .listen_count.sum()
    )
    design = np.array(list(songs.values()))
    for user, vector in users.items():
        listens = np.array([listen_totals.get((user, song), 0) for song in songs])
        weighted = design.T * (1 + listens)
        gram = weighted @ design + 0.1 * np.count_nonzero(listens) * np.eye(10)
        assert np.allclose(
            vector, np.linalg.solve(gram, weighted @ (listens > 0)), atol=1e-4
        )


def test_implicit_training_counts_each_positive_user_song_pair_once(spark, output):
    plays = [
        (1, 7, 2.0, 0),
        (1, 7, 3.0, 1),
        (1, 8, -5.0, 2),
        (2, 7, 1.0, 3),
        (3, 7, 0.0, 4),
    ]
    settings = TrainingSettings(implicit=True, iterations=1)
    factors_df = training.run_train(
        make_dataframe(spark, plays, LOGGED_PLAYS), output, settings
    )
    assert collect_sorted_rows(factors_df.drop("features")) == [
        ("song", 7, 2),
        ("user", 1, 1),
        ("user", 2, 1),
    ]


def test_implicit_recommendations_beat_random_baseline_on_holdout(spark):
    data_dir = get_sample_dir("sf0.01")
    is_positive = "origin = 'history' AND listen_count > 0"
    train, test = (
        read_usable_plays(data_dir, f"{is_positive} AND {negation} {IS_HELD_OUT}")
        for negation in ("NOT", "")
    )
    users, songs = set(train[USER]), set(train[SONG])
    train_pairs = set(zip(train[USER], train[SONG]))
    relevant_pairs = {
        (u, s) for u, s in zip(test[USER], test[SONG]) if u in users and s in songs
    } - train_pairs
    candidate_counts = len(songs) - train.groupby(USER)[SONG].nunique()
    expected_random_hits = sum(
        10 / candidate_counts[user] for user, _ in relevant_pairs
    )
    recommended = {
        (u, s)
        for u, _, s, _ in collect_sorted_rows(
            training.implicit_recommendations(spark, data_dir)
        )
    }
    assert len(recommended) == 10 * len(users)
    assert not recommended & train_pairs
    assert len(recommended & relevant_pairs) > 3 * expected_random_hits


def test_holdout_predictions_beat_mean_baseline(spark, sample):
    predictions_df = training.holdout_predictions(spark, sample)
    columns = "tid, newuserid, newsongid, listen_count"
    expected_sql = f"""
        WITH fitted AS (SELECT * FROM plays WHERE {IS_VALID_PLAY} AND NOT {IS_HELD_OUT})
        SELECT {columns}, NOT coalesce(newuserid IN (SELECT newuserid FROM fitted)
            AND newsongid IN (SELECT newsongid FROM fitted), false) AS cold
        FROM plays WHERE {IS_HELD_OUT}"""
    assert_same_rows(predictions_df.drop("prediction"), run_sql(expected_sql, sample))

    plays = predictions_df.toPandas()
    assert (plays[plays.cold].prediction == 0).all()
    test = plays.dropna()
    squared_errors = (test.prediction - test.listen_count) ** 2
    report = training.evaluate_factor_model(spark, sample).first()
    assert (report.test_rows, report.cold_rows) == (len(test), test.cold.sum())
    assert report.train_rows == len(read_usable_plays(sample)) - len(test)
    assert report.rmse_filled == pytest.approx(np.sqrt(squared_errors.mean()))
    assert report.rmse_known == pytest.approx(
        np.sqrt(squared_errors[~test.cold].mean())
    )
    assert report.train_rmse < report.rmse_known < test[~test.cold].listen_count.std()


def test_holdout_counts_do_not_leak_into_training(spark, sample, tmp_path):
    train_df, test_df = split(InputTables(spark, sample).plays())
    perturbed_df = train_df.unionByName(
        test_df.withColumn("listen_count", test_df.listen_count * 100)
    )
    perturbed_df.write.parquet(str(tmp_path / "plays.parquet"))
    actual, expected = (
        collect_sorted_rows(
            training.holdout_predictions(spark, data_dir).drop("listen_count")
        )
        for data_dir in (str(tmp_path), sample)
    )
    assert actual == [
        (*play, pytest.approx(score, abs=1e-3)) for *play, score in expected
    ]


def test_history_job_recommendations_match_saved_model(spark, odd, output, tmp_path):
    result = training.run_history(InputTables(spark, odd).plays(), output)
    users, songs = collect_model_vectors(ModelStore(spark, f"{output}/models").load())
    assert [
        row[:4] for row in sorted(collect_sorted_rows(result))
    ] == brute_force_top_k(users, songs, 20)

    saved_factors = {
        "user_factors": list(users.items()),
        "song_factors": list(songs.items()),
    }
    data_dir = write_tables(
        tmp_path / "tables", **{**make_edge_case_rows(), **saved_factors}
    )
    expected_blend = run_sql(blends_sql.BLEND_RECOMMENDATIONS, data_dir)
    assert_same_rows(result.drop("song_rank", "test_rmse"), expected_blend)

    metrics_sql = f"""
        SELECT count(*) AS test_rows, count(*) - count(prediction) AS bad_before, 0 AS bad_after,
            sqrt(avg((coalesce(prediction, 0) - listen_count) ** 2)) AS rmse_filled,
            sqrt(avg((prediction - listen_count) ** 2)) AS rmse_known
        FROM {scored("plays")} WHERE {IS_HELD_OUT} AND listen_count IS NOT NULL"""
    evaluation = Table(spark, f"{output}/evaluation").read()
    assert_same_rows(evaluation, run_sql(metrics_sql, data_dir))
    assert {row.test_rmse for row in result.collect()} == {
        evaluation.first().rmse_filled
    }
    for table in ("song_baseline", "user_baseline"):
        expected = run_sql(getattr(baselines_sql, table.upper()), data_dir)
        assert_same_rows(Table(spark, f"{output}/{table}").read(), expected)


def test_history_job_rmse_is_below_holdout_stddev(spark, sample):
    stddev = run_sql(
        f"SELECT stddev_pop(listen_count) FROM plays WHERE {IS_HELD_OUT}", sample
    )
    result = training.historical_recommendation_job(spark, sample)
    assert result.first().test_rmse < stddev[0][0].as_py()


def test_raw_files_produce_recommendations_with_song_metadata(
    spark, odd, output, any_size
):
    inputs = InputTables(spark, odd)
    result = training.run_delivery_to_lists(
        inputs.play_lines(), inputs.song_lines(), output, TrainingSettings(iterations=1)
    )
    plays, catalog = (
        Table(spark, f"{output}/{name}").read() for name in ("plays", "songs")
    )
    assert_same_rows(plays, run_sql(loading_sql.LOAD_PLAYS_JOB, odd))
    assert_same_rows(catalog, run_sql(loading_sql.LOAD_SONGS_JOB, odd))

    train_rows = plays.dropna().collect()
    user_ids = {row.newuserid: row.user_id for row in train_rows}
    song_ids = {row.newsongid: row.song_id for row in train_rows}
    lines = run_sql(
        f"WITH {SONG_DELIVERY_CTE} FROM delivered_songs ORDER BY line_id", odd
    ).to_pylist()
    song_metadata = {
        line["song_id"]: (line["title"], line["artist_name"]) for line in lines
    }
    users, songs = collect_model_vectors(ModelStore(spark, f"{output}/models").load())
    assert (users.keys(), songs.keys()) == (user_ids.keys(), song_ids.keys())
    assert sorted(collect_sorted_rows(result)) == sorted(
        (
            user_ids[user],
            rank,
            song_ids[song],
            score,
            *song_metadata.get(song_ids[song], (None, None)),
        )
        for user, rank, song, score in brute_force_top_k(users, songs, 20)
    )


def test_tuning_saves_model_with_lowest_rmse(spark, sample, output):
    trials = training.run_tune(InputTables(spark, sample).plays(), output).collect()
    (best_trial,) = [trial for trial in trials if trial.chosen]
    assert len({(trial.factors, trial.regularisation) for trial in trials}) == 6
    assert best_trial.rmse == min(trial.rmse for trial in trials)

    store = ModelStore(spark, f"{output}/models")
    users, songs = collect_model_vectors(store.load())
    test = read_usable_plays(sample, f"origin = 'history' AND {IS_HELD_OUT}")
    scorable_plays = test[test[USER].isin(users) & test[SONG].isin(songs)]
    assert (store.notes()["factors"], store.notes()["regularisation"]) == best_trial[:2]
    assert best_trial.scored_rows == len(scorable_plays)
    assert best_trial.rmse == pytest.approx(
        compute_rmse(to_rating_triples(scorable_plays), users, songs)
    )
    assert best_trial.rmse < scorable_plays.listen_count.std()


def test_tuning_without_test_plays_chooses_the_simplest_model(spark, empty):
    trials = training.tune_factor_model(spark, empty)
    assert collect_sorted_rows(trials.where("chosen")) == [(5, 1.0, 0, None, True)]


@pytest.mark.parametrize(
    ("regularisation", "winner"), [(0.1, "retrained"), (1e6, "stored")]
)
def test_model_comparison_promotes_better_model(
    spark, sample, output, regularisation, winner
):
    inputs = InputTables(spark, sample)
    settings = TrainingSettings(regularisation=regularisation)
    sources = (inputs.model(), inputs.plays(), inputs.log(), inputs.messages())
    rows = training.run_model_comparison(*sources, output, settings).collect()
    streamed_sql = f"WITH {STREAMED} SELECT {USER}, {SONG}, listen_count FROM streamed"
    plays = collect_sorted_rows(run_sql(streamed_sql, sample))
    store = ModelStore(spark, f"{output}/models")
    for version, row in enumerate(rows):
        users, songs = collect_model_vectors(store.load(version))
        assert row.scored_rows == len(plays)
        assert row.cold_rows == sum(
            u not in users or s not in songs for u, s, _ in plays
        )
        assert row.rmse == pytest.approx(compute_rmse(plays, users, songs))
        assert (
            row.is_current
            == (row.model == winner)
            == (store.current_version() == version)
        )


def test_warm_start_matches_reference_als_at_each_iteration(
    spark, odd, output, any_size
):
    inputs = InputTables(spark, odd)
    plays = read_usable_plays(odd, "true")
    stored_songs = vectors_of(inputs.factors(SONG).rows)
    songs = {song: stored_songs.get(song, np.zeros(10)) for song in plays[SONG]}
    expected = []
    for iteration in range(1, 4):
        users = solve_ridge_vectors(plays, USER, songs)
        songs = solve_ridge_vectors(plays, SONG, users)
        rmse = compute_rmse(to_rating_triples(plays), users, songs)
        penalty = 0.1 * sum(
            users[u] @ users[u] + songs[s] @ songs[s]
            for u, s, _ in to_rating_triples(plays)
        )
        expected.append((iteration, len(plays), rmse, rmse**2 * len(plays) + penalty))

    report = training.run_refresh(
        inputs.factors(SONG), inputs.plays(), inputs.log(), output, 3
    )
    assert np.allclose(sorted(collect_sorted_rows(report)), expected, rtol=1e-9)
    _, saved_songs = collect_model_vectors(ModelStore(spark, f"{output}/models").load())
    assert all(np.allclose(saved_songs[song], songs[song], atol=1e-5) for song in songs)


def test_fold_in_adds_new_users_and_preserves_existing_vectors(
    spark, odd, output, any_size
):
    inputs = InputTables(spark, odd)
    existing_users, songs = collect_model_vectors(inputs.model())
    log = read_usable_plays(odd, "origin = 'stream'")
    fold_in_plays = log[~log[USER].isin(existing_users) & log[SONG].isin(songs)]
    new_users = solve_ridge_vectors(fold_in_plays, USER, songs)
    row_counts = fold_in_plays[USER].value_counts()

    actual = sorted(
        collect_sorted_rows(
            recommendations.run_fold_in_users(inputs.model(), inputs.log(), output)
        )
    )
    assert new_users and actual == [
        (user, rank, song, pytest.approx(score), row_counts[user])
        for user, rank, song, score in brute_force_top_k(new_users, songs, 10)
    ]
    saved_users, saved_songs = collect_model_vectors(
        ModelStore(spark, f"{output}/models").load()
    )
    assert saved_songs == songs
    assert saved_users == {
        **existing_users,
        **{user: pytest.approx(list(new_users[user])) for user in new_users},
    }


def test_fold_in_adds_new_songs_and_preserves_existing_vectors(spark, odd, output):
    inputs = InputTables(spark, odd)
    users, existing_songs = collect_model_vectors(inputs.model())
    log = read_usable_plays(odd, "origin = 'stream'")
    fold_in_plays = log[log[USER].isin(users) & ~log[SONG].isin(existing_songs)]
    new_songs = solve_ridge_vectors(fold_in_plays, SONG, users)
    row_counts = fold_in_plays[SONG].value_counts()

    actual = sorted(
        collect_sorted_rows(
            recommendations.run_fold_in_songs(inputs.model(), inputs.log(), output)
        )
    )
    assert new_songs and actual == [
        (song, rank, user, pytest.approx(score), row_counts[song])
        for song, rank, user, score in brute_force_top_k(new_songs, users, 10)
    ]
    saved_users, saved_songs = collect_model_vectors(
        ModelStore(spark, f"{output}/models").load()
    )
    assert saved_users == users
    assert saved_songs == {
        **existing_songs,
        **{song: pytest.approx(list(new_songs[song])) for song in new_songs},
    }


def test_churn_has_a_row_for_every_user_of_either_model(spark, odd, output):
    inputs = InputTables(spark, odd)
    models = inputs.model(), fit(
        TrainingSet(inputs.all_plays()), TrainingSettings(iterations=1)
    )
    before = defaultdict(list)
    after = defaultdict(list)
    for songs_by_user, model in zip((before, after), models):
        for user, _, song, _ in brute_force_top_k(*collect_model_vectors(model), 20):
            songs_by_user[user].append(song)
    status = dict.fromkeys(before, "lost") | dict.fromkeys(after, "gained")
    status |= dict.fromkeys(before.keys() & after.keys(), "compared")
    expected = []
    for user in sorted(status):
        old_songs = set(before[user])
        new_songs = set(after[user])
        counts = map(
            len, (old_songs & new_songs, new_songs - old_songs, old_songs - new_songs)
        )
        expected.append(
            (user, status[user], *counts, before[user][:1] == after[user][:1])
        )
    assert len(set(status.values())) == 3
    assert (
        sorted(collect_sorted_rows(recommendations.run_churn(*models, output)))
        == expected
    )


def test_history_size_buckets_cover_all_logged_plays(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        plays=[
            (tid, None, None, 2.0, user, 7) for tid, user in enumerate([1, 1, 1, 2])
        ],
        stream_plays=[(1, 7, 4.0, 0), (1, 8, 4.0, 1), (2, 7, 4.0, 2), (3, 7, 5.0, 3)],
        user_factors=[(1, [3.0])],
        song_factors=[(7, [1.0])],
    )
    buckets_df = blends.error_by_history_size(spark, data_dir)
    columns = (
        "history_rows",
        "scored_rows",
        "cold_rows",
        "model_rmse",
        "model_rmse_known",
    )
    assert collect_sorted_rows(buckets_df.select(*columns)) == [
        (0, 1, 1, 5.0, None),
        (1, 1, 1, 4.0, None),
        (2, 2, 1, pytest.approx(8.5**0.5), 1.0),
    ]


def test_blend_weights_match_least_squares_solution(spark, odd):
    regression_sql = f"""
        WITH {AVERAGES_CTE}
        SELECT 1.0::DOUBLE, prediction, songavg - mean, useravg - mean, listen_count
        FROM {scored("stream_plays")}
        JOIN song_averages USING (newsongid) JOIN user_averages USING (newuserid)"""
    rows = run_sql(regression_sql, odd).to_pandas().dropna().to_numpy()
    weights = np.linalg.lstsq(rows[:, :-1], rows[:, -1])[0]
    assert list(map(tuple, blends.learn_blend_weights(spark, odd).collect())) == [
        (term, pytest.approx(weight), len(rows))
        for term, weight in zip(
            ["intercept", "prediction", "avgsongdiff", "avguserdiff"], weights
        )
    ]


@pytest.mark.parametrize(
    "pairs",
    [[(10, song) for song in range(100, 120)], [(10, 100), (15, 101), (16, 102)] * 5],
    ids=["one user", "three plays"],
)
def test_blend_weights_are_null_without_unique_solution(spark, tmp_path, pairs):
    log = [(user, song, float(tid), tid) for tid, (user, song) in enumerate(pairs)]
    data_dir = write_tables(tmp_path, **{**make_edge_case_rows(), "stream_plays": log})
    actual = blends.learn_blend_weights(spark, data_dir).collect()
    assert [(row.weight, row.fitted_rows) for row in actual] == [(None, len(pairs))] * 4
