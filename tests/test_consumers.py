"""Tests for streaming consumers under restarts, batch replays and arbitrary batch boundaries."""

import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmill.operators.training import TrainingSettings
from playmill.plans.shared_sql import ALL_PLAYS_CTE, IS_VALID_PLAY
from playmill.schemas import MESSAGES
from playmill.sources.inputs import InputTables
from playmill.sources.models import ModelStore
from playmill.sources.tables import Table
from playmill.sources.topics import FolderTopic
from playmill.streaming import (
    consumers_sql,
    end_to_end,
    end_to_end_sql,
    learning,
    sessions,
    totals,
    windows,
    windows_sql,
)
from playmill.streaming.runner import AVAILABLE_NOW
from playmill.streaming.shared_sql import STREAMED
from tests.fake_services import FakeBroker, FakeDatabase
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    brute_force_top_k,
    collect_sorted_rows,
    run_sql,
    session_settings,
    fail_before_commit,
    vectors_of,
)

FAST_TRAINING_SETTINGS = TrainingSettings(iterations=1)


class TopicFeed:
    """Writes messages to a folder topic that is read one file per micro-batch."""

    def __init__(self, spark, folder: Path, **settings):
        folder.mkdir()
        self._folder = folder
        self.topic = FolderTopic(spark, str(folder), files_per_batch=1, **settings)

    def deliver(self, messages):
        file_name = f"{len(list(self._folder.iterdir())):04d}.parquet"
        pq.write_table(make_arrow_table(messages, MESSAGES), self._folder / file_name)


@pytest.fixture
def feed(spark, tmp_path):
    return TopicFeed(spark, tmp_path / "topic")


def make_message(msg_id, seconds=0, user=1, song=1):
    return (
        msg_id,
        None,
        f"{user},{song},1.0,{msg_id}",
        timestamp_at(seconds),
        timestamp_at(seconds),
    )


def remove_last_checkpoint_commit(output):
    """Delete the last checkpoint commit to simulate a crash just after the batch's writes."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def read_messages_by_arrival(folder):
    return sorted(
        collect_sorted_rows(pq.read_table(f"{folder}/play_messages.parquet")),
        key=lambda m: m[4],
    )


def test_window_state_stays_small_for_messages_in_arrival_order(
    spark, sample, tmp_path, output
):
    feed = TopicFeed(spark, tmp_path / "topic", max_disorder="1 minute")
    messages = read_messages_by_arrival(sample)
    for batch in (messages[:500], messages[500:]):
        feed.deliver(batch)
        consumer = windows.start_song_windows(feed.topic, output, AVAILABLE_NOW)
        result = consumer.wait()
    assert_same_rows(result, run_sql(windows_sql.STREAM_SLIDING_SONG_TOTALS, sample))
    assert (
        consumer.query.lastProgress.stateOperators[0].numRowsTotal < result.count() / 20
    )


def test_late_and_undated_messages_are_quarantined(spark, feed, output):
    event_times = {
        1: timestamp_at(0),
        2: timestamp_at(-0.000001),
        3: None,
        4: timestamp_at(9_000),
    }
    feed.deliver(
        [
            (msg_id, None, "1,2,3,4", ts, timestamp_at(600))
            for msg_id, ts in event_times.items()
        ]
    )
    windows.start_event_time_windows(feed.topic, output, AVAILABLE_NOW).wait()
    quarantined = Table(spark, f"{output}/set_aside").read()
    assert collect_sorted_rows(quarantined.select("msg_id", "reason")) == [
        (2, "late"),
        (3, "undated"),
    ]


def test_heavy_hitters_are_detected_with_bounded_counters(spark, feed, output):
    rng = random.Random(8)
    # Song 1 is exactly 1%, spread across batches; song 2 stays below 0.8% but arrives in one burst.
    batches = [
        [1] * 100 + [3] * 900 + rng.choices(range(10, 9_000), k=9_000) for _ in range(4)
    ]
    batches[0][-319:] = [2] * 319
    for songs in batches:
        feed.deliver([make_message(i, song=song) for i, song in enumerate(songs)])
        heavy_hitters = totals.start_heavy_songs(
            feed.topic, output, AVAILABLE_NOW
        ).wait()
        remove_last_checkpoint_commit(output)
    exact_counts = Counter(song for songs in batches for song in songs)
    assert [(song, total) for song, _, total in collect_sorted_rows(heavy_hitters)] == [
        (1, 40_000),
        (3, 40_000),
    ]
    assert all(
        0 <= exact_counts[song] - estimate <= 40
        for song, estimate, _ in collect_sorted_rows(heavy_hitters)
    )
    assert Table(spark, f"{output}/counters").read().count() <= totals.COUNTERS + 1


def test_retrains_at_message_count_intervals_and_end_of_stream(
    spark, sample, feed, output
):
    inputs = InputTables(spark, sample)
    for batch_size in (3, 9, 1, 7, 2):
        feed.deliver([make_message(i) for i in range(batch_size)])
        # Topic files are read in order of modification time.
        time.sleep(0.02)
    sources = (inputs.plays(), inputs.log().limit(0))
    learning.start_retraining(
        feed.topic, *sources, output, AVAILABLE_NOW, settings=FAST_TRAINING_SETTINGS
    ).wait()
    store = ModelStore(spark, f"{output}/models")
    assert (store.versions(), store.current_version()) == ([12, 20, 22], 22)


def test_retraining_recovers_from_crash_at_any_step(spark, sample, feed, output):
    inputs = InputTables(spark, sample)

    def consume():
        sources = (inputs.plays(), inputs.log())
        return learning.start_retraining(
            feed.topic, *sources, output, AVAILABLE_NOW, 10, FAST_TRAINING_SETTINGS
        ).wait()

    feed.deliver(read_messages_by_arrival(sample))
    for step in ("versions", "current", "recommendations"):
        with fail_before_commit(step), pytest.raises(StreamingQueryException):
            consume()
    recommendations = sorted(collect_sorted_rows(consume()))

    training_counts_sql = f"""
        WITH {STREAMED}, {ALL_PLAYS_CTE}
        SELECT count(*), count(DISTINCT newuserid), count(DISTINCT newsongid)
        FROM (FROM all_plays UNION ALL BY NAME FROM streamed) WHERE {IS_VALID_PLAY}"""
    ((row_count, user_count, song_count),) = collect_sorted_rows(
        run_sql(training_counts_sql, sample)
    )
    store = ModelStore(spark, f"{output}/models")
    users = vectors_of(store.load().users.rows)
    songs = vectors_of(store.load().songs.rows)
    assert (len(store.versions()), len(users), len(songs)) == (
        1,
        user_count,
        song_count,
    )
    assert recommendations == [
        (*entry, row_count) for entry in brute_force_top_k(users, songs, 20)
    ]


def test_each_day_is_scored_by_model_trained_on_prior_days(spark, sample, feed, output):
    inputs, day = InputTables(spark, sample), 86_400
    known_user, new_user, song = 299, 777_777, 417

    def consume():
        sources = (inputs.model(), inputs.plays(), inputs.log())
        return learning.start_model_swap(
            feed.topic, *sources, output, AVAILABLE_NOW, FAST_TRAINING_SETTINGS
        ).wait()

    feed.deliver(
        [make_message(1, 0, known_user, song), make_message(2, 1, new_user, song)]
    )
    consume()
    feed.deliver(
        [
            make_message(7, 9 * day, new_user + 1, song),
            make_message(3, day - 0.001, new_user, song),
            make_message(4, day, new_user, song),
            make_message(5, day, new_user + 1, song),
            (
                6,
                None,
                "a day with nothing but this made-up broken value",
                None,
                timestamp_at(4 * day),
            ),
        ]
    )
    for step in ("arrivals", "versions", "scored"):
        with fail_before_commit(step), pytest.raises(
            (StreamingQueryException, SimulatedCrash)
        ):
            consume()
    scored = sorted(consume().collect())
    assert [(row.msg_id, row.model_version, row.cold) for row in scored] == [
        (1, 0, False),
        (2, 0, True),
        (3, 0, True),
        (4, 1, False),
        (5, 1, True),
        (7, 2, False),
    ]
    store = ModelStore(spark, f"{output}/models")
    assert vectors_of(store.load(0).users.rows) == vectors_of(inputs.model().users.rows)
    for row in scored:
        model = store.load(row.model_version)
        user_vector = vectors_of(model.users.rows).get(row.newuserid, np.zeros(10))
        assert row.prediction == pytest.approx(
            np.dot(user_vector, vectors_of(model.songs.rows)[song])
        )


def test_model_versions_are_independent_of_batch_order(spark, sample, feed, output):
    inputs = InputTables(spark, sample)
    days = [5, 0, 2, 5, 0]
    for msg_id, day in enumerate(days):
        feed.deliver([make_message(msg_id, day * 86_400, user=777_777, song=417)])
    sources = (inputs.model(), inputs.plays(), inputs.log())
    scored = learning.start_model_swap(
        feed.topic, *sources, output, AVAILABLE_NOW, FAST_TRAINING_SETTINGS
    ).wait()
    actual = collect_sorted_rows(scored.select("msg_id", "model_version", "cold"))
    assert actual == [
        (0, 2, False),
        (1, 0, True),
        (2, 1, False),
        (3, 2, False),
        (4, 0, True),
    ]


def test_running_scorer_quarantines_and_logs_out_of_order_day(
    spark, sample, feed, output, caplog
):
    inputs = InputTables(spark, sample)
    sources = (inputs.model(), inputs.plays(), inputs.log())
    consumer = learning.start_model_swap(
        feed.topic, *sources, output, settings=FAST_TRAINING_SETTINGS
    )
    try:
        for msg_id, day in enumerate([3, 0, 3]):
            feed.deliver([make_message(msg_id, day * 86_400)])
            consumer.query.processAllAvailable()
    finally:
        scored = consumer.stop()
    assert collect_sorted_rows(scored.select("msg_id", "model_version")) == [
        (0, 0),
        (2, 0),
    ]
    assert collect_sorted_rows(
        Table(spark, f"{output}/set_aside").read().select("msg_id")
    ) == [(1,)]
    assert "2025-03-07 came after a later day" in caplog.text


def test_late_play_merges_two_sessions(spark, feed, output):
    feed.deliver(
        [
            make_message(1, 0),
            make_message(2, 3_600, song=2),
            make_message(3, 5_400.000001),
        ]
    )
    assert (
        sessions.start_sessions(feed.topic, output, AVAILABLE_NOW).wait().count() == 3
    )
    feed.deliver([make_message(4, 1_800)])
    sessions.start_sessions(feed.topic, output, AVAILABLE_NOW).wait()
    assert sorted(collect_sorted_rows(sessions.read_sessions(spark, output))) == [
        (1, timestamp_at(0), timestamp_at(3_600), 3, 2, 3.0),
        (1, timestamp_at(5_400.000001), timestamp_at(5_400.000001), 1, 1, 1.0),
    ]


def test_reconciliation_resumes_without_duplicate_messages_or_rows(spark, odd, output):
    plays = InputTables(spark, odd).plays()
    for step, error in [("topic", SimulatedCrash), ("log", StreamingQueryException)]:
        with fail_before_commit(step), pytest.raises(error):
            end_to_end.run_reconciliation(plays, output)
    expected = run_sql(end_to_end_sql.PRODUCE_CONSUME_JOB, odd)
    for _ in range(2):
        assert_same_rows(end_to_end.run_reconciliation(plays, output), expected)


def assert_all_messages_processed(input_dir, broker, store):
    """Return the expected summary rows, where each consumer stores or rejects every message."""
    tables = make_edge_case_rows()
    sent = len(tables["plays"]) + len(tables["play_messages"])
    stored = sum(
        run_sql(end_to_end_sql.PRODUCE_CONSUME_JOB, input_dir)["stored"].to_pylist()
    )
    stored += len(run_sql(consumers_sql.INGEST_CONSUMER_JOB, input_dir))
    return [
        (name, broker, store, sent, stored, sent - stored)
        for name in ("ingest", "scoring")
    ]


def test_live_job_with_file_backends(spark, odd):
    actual = collect_sorted_rows(end_to_end.live_broker_and_store_job(spark, odd))
    assert actual == assert_all_messages_processed(odd, "folder", "json")


def test_live_job_with_connectors(spark, odd, tmp_path, monkeypatch):
    spark.dataSource.register(FakeBroker)
    spark.dataSource.register(FakeDatabase)
    monkeypatch.setattr("playmill.sources.topics.KAFKA_FORMAT", FakeBroker.name())
    connector_settings = {
        "spark.playmill.kafka.bootstrap.servers": str(tmp_path / "broker"),
        "spark.playmill.documents.format": FakeDatabase.name(),
        "spark.playmill.documents.connection.uri": str(tmp_path / "database"),
    }
    with session_settings(spark, connector_settings):
        actual = collect_sorted_rows(end_to_end.live_broker_and_store_job(spark, odd))
    assert actual == assert_all_messages_processed(odd, "kafka", FakeDatabase.name())
