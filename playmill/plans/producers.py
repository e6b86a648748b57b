"""Jobs that publish stored plays to a topic."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.operators.history import PLAY_FIELDS
from playmill.operators.messages import encode
from playmill.operators.ordering import take_ordered
from playmill.runtime import new_run_dir
from playmill.sources.inputs import InputTables
from playmill.sources.topics import FolderTopic, Topic

REPLAY_ROWS = 10_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishMetrics:
    """Message count, duration and throughput of a producer run."""

    messages: int
    seconds: float
    per_second: float


def publish_messages(messages: DataFrame, topic: Topic) -> PublishMetrics:
    """Publish ``messages`` and return throughput metrics.

    Messages are counted up front because not every sink reports observed metrics. The count
    does not read any columns.
    """
    count = messages.count()
    start_time = time.perf_counter()
    topic.publish(messages)
    elapsed_seconds = time.perf_counter() - start_time
    logger.info("sent %d messages, %.0f per second", count, count / elapsed_seconds)
    return PublishMetrics(count, elapsed_seconds, count / elapsed_seconds)


def run_export(plays: DataFrame, topic: Topic) -> PublishMetrics:
    """Publish every play as a comma-separated message without parentheses."""
    return publish_messages(encode(plays, parenthesised=False), topic)


def run_replay(
    plays: DataFrame, topic: Topic, replay_rows: int = REPLAY_ROWS
) -> PublishMetrics:
    """Publish the first ``replay_rows`` plays by ``tid`` as messages wrapped in parentheses."""
    sort_cols = [F.asc_nulls_last(name) for name in PLAY_FIELDS]
    first_plays = take_ordered(plays.select(*PLAY_FIELDS), sort_cols, replay_rows)
    return publish_messages(encode(first_plays, parenthesised=True), topic)


def export_producer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored play and return the topic's messages."""
    topic = FolderTopic(spark, new_run_dir(spark, "export-topic"))
    run_export(InputTables(spark, data_dir).plays(), topic)
    return topic.records().select("msg_key", "msg_value")


def replay_producer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the first 10,000 stored plays and return the topic's messages."""
    topic = FolderTopic(spark, new_run_dir(spark, "replay-topic"))
    run_replay(InputTables(spark, data_dir).plays(), topic)
    return topic.records().select("msg_key", "msg_value")
