"""Tests for document collections and Kafka settings. No real service is needed or contacted."""

from datetime import UTC, datetime

import pytest

from playmill.schemas import LOGGED_PLAYS, MESSAGES, SONGS
from playmill.sources.services import Services
from playmill.sources.tables import Table
from playmill.sources.topics import EARLIEST, KafkaTopic, from_kafka
from playmill.streaming.runner import AVAILABLE_NOW
from playmill.streaming.windows import start_event_time_windows
from tests.fake_services import KAFKA_RECORD_SCHEMA, FakeBroker
from tests.support import (
    timestamp_at,
    make_dataframe,
    collect_sorted_rows,
    session_settings,
)

# Placeholder addresses.
LIVE_SETTINGS = {
    "spark.playmill.kafka.bootstrap.servers": "broker.example:9092",
    "spark.playmill.kafka.security.protocol": "SSL",
    "spark.playmill.documents.format": "mongodb",
    "spark.playmill.documents.connection.uri": "mongodb://database.example",
    "spark.playmill.documents.database": "music",
}


def test_session_settings_configure_broker_and_database(spark):
    with session_settings(spark, LIVE_SETTINGS):
        services = Services(spark)
    topic = services.topic("plays")
    collection = services.collection("log")
    client_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.sink_options() == {"topic": "plays", **client_options}
    expected = {"subscribe": "plays", "startingOffsets": "latest", **client_options}
    assert expected.items() <= topic.source_options().items()
    assert collection.format == "mongodb"
    assert collection.options == {
        "connection.uri": "mongodb://database.example",
        "database": "music",
        "collection": "log",
    }


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    rows = [
        (b"7", b"1,2,3,4", 0, 5, timestamp_at(1), None),
        (None, None, 1, 5, timestamp_at(2), [("trace", b"9"), ("sent_at", b"0")]),
        (None, None, 1, 6, timestamp_at(3), [("sent_at", b"soon")]),
    ]
    messages = from_kafka(make_dataframe(spark, rows, KAFKA_RECORD_SCHEMA))
    assert messages.schema.simpleString() == MESSAGES.simpleString()
    assert sorted(collect_sorted_rows(messages)) == [
        (5, "7", "1,2,3,4", timestamp_at(1), timestamp_at(1)),
        (2**48 + 5, None, None, datetime.fromtimestamp(0, UTC), timestamp_at(2)),
        (2**48 + 6, None, None, None, timestamp_at(3)),
    ]


def test_late_messages_are_detected_after_kafka_round_trip(
    spark, tmp_path, output, monkeypatch
):
    spark.dataSource.register(FakeBroker)
    monkeypatch.setattr("playmill.sources.topics.KAFKA_FORMAT", FakeBroker.name())
    topic = KafkaTopic(spark, str(tmp_path), "plays", start=EARLIEST)
    event_times = (datetime.now(UTC), timestamp_at(0), None)
    topic.publish(
        make_dataframe(
            spark, [(0, None, "1,2,3,4", time, None) for time in event_times], MESSAGES
        )
    )
    start_event_time_windows(topic, output, AVAILABLE_NOW).wait()
    quarantined = Table(spark, f"{output}/set_aside").read()
    assert collect_sorted_rows(quarantined.select("reason")) == [
        ("late",),
        ("undated",),
    ]
