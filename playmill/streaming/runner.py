"""Run checkpointed consumers that can be stopped and resumed at any time.

A consumer owns one output folder, which holds its checkpoint and its tables. Spark replays an
incomplete batch with the same rows and batch ID, and the tables skip writes that are already
committed. Together these provide exactly-once processing.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmill.operators.messages import decode, select_valid_plays
from playmill.runtime import default_settings, create_summary_df
from playmill.sources.tables import MergeRule, Table
from playmill.sources.topics import Topic

# A processing-time trigger interval, such as "1 second", or AVAILABLE_NOW.
Interval = str | None
# Process all records currently in the topic, then stop.
AVAILABLE_NOW = None
DEFAULT_INTERVAL = "60 seconds"
# Write number for a table's initial contents; micro-batch writes start at 1.
INITIAL_WRITE_NUMBER = 0

# Keep aggregation state on executor disks rather than the heap, and checkpoint only each batch's
# changes. A cached batch is too short-lived to be worth compressing. Explicit session settings
# take precedence.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Consumer:
    """Handle to a started consumer. ``result()`` reads its output as of the last finished batch."""

    query: StreamingQuery
    result: Callable[[], DataFrame]
    finish: Callable[[], None]

    def wait(self) -> DataFrame:
        """Block until the consumer has caught up or is stopped, and return its result."""
        self.query.awaitTermination()
        self.finish()
        return self.result()

    def stop(self) -> DataFrame:
        """Stop the consumer and return its result."""
        self.query.stop()
        return self.wait()


def read_decoded_messages(topic: Topic, output: str) -> DataFrame:
    """Stream the topic's records with their decoded fields and rejection ``reason``."""
    return decode(topic.subscribe(output))


def read_valid_plays(topic: Topic, output: str) -> DataFrame:
    """Stream the topic's valid play messages."""
    return select_valid_plays(read_decoded_messages(topic, output))


def with_arrival_watermark(stream: DataFrame, topic: Topic) -> DataFrame:
    """Watermark ``arrived_at`` to evict old window state, if the topic sets ``max_disorder``."""
    return (
        stream.withWatermark("arrived_at", topic.max_disorder)
        if topic.max_disorder
        else stream
    )


def period_start(timestamp_col: str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC period, regardless of the session time zone."""
    micros = F.unix_micros(timestamp_col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def start_consumer(
    stream: DataFrame,
    output: str,
    interval: Interval,
    write_batch: Callable[[DataFrame, int], object],
    read_result: Callable[[], DataFrame],
    on_finish: Callable[[], object] = lambda: None,
) -> Consumer:
    """Start a streaming query that calls ``write_batch`` for each micro-batch.

    The callback receives the batch's rows (or updated aggregates) and its write number.
    """
    spark = stream.sparkSession
    batch_completed = threading.Event()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id + 1)
        batch_completed.set()

    def finish() -> None:
        if not batch_completed.is_set():
            # Create empty output tables if no batch completed; existing tables skip this write.
            write_batch(
                create_summary_df(spark, [], stream.schema), INITIAL_WRITE_NUMBER
            )
        on_finish()

    trigger = (
        {"availableNow": True}
        if interval is AVAILABLE_NOW
        else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # A query copies the session config at startup, so the original values can then be restored.
    with _settings_lock, default_settings(spark, STREAM_SETTINGS):
        return Consumer(
            writer.start(checkpointLocation=f"{output}/checkpoint"), read_result, finish
        )


def start_upserts(
    aggregates: DataFrame,
    keys: Sequence[str],
    output: str,
    interval: Interval,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Consumer:
    """Upsert a streaming aggregation's changed rows into ``output/totals`` after each batch."""
    totals = Table(aggregates.sparkSession, f"{output}/totals", MergeRule(keys))

    def upsert(updates_df: DataFrame, write_number: int) -> None:
        if totals.has(write_number):
            # A replayed batch must still be evaluated, or the state store would miss its messages.
            updates_df.write.save(format="noop", mode="append")
        totals.append(updates_df, write_number)

    return start_consumer(
        aggregates, output, interval, upsert, lambda: transform(totals.read())
    )


def start_incremental_sums(
    stream: DataFrame,
    compute_sums: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    output: str,
    interval: Interval,
) -> Consumer:
    """Add each batch's sums to ``output/totals`` without using streaming state."""
    rule = MergeRule(keys, summed=compute_sums(stream).drop(*keys).columns)
    totals = Table(stream.sparkSession, f"{output}/totals", rule)

    def append_sums(batch_df: DataFrame, write_number: int) -> None:
        totals.append(compute_sums(batch_df), write_number)

    return start_consumer(stream, output, interval, append_sums, totals.read)
