"""Message topics backed by Kafka or by a folder of Parquet files with the same record schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.schemas import MESSAGES
from playmill.sources.commits import CommitLog
from playmill.sources.files import Folder, to_stream_glob

EARLIEST = "earliest"
LATEST = "latest"
KAFKA_FORMAT = "kafka"

# Maximum micro-batch size when processing a backlog.
DEFAULT_BATCH_BYTES = 256 * 2**30
DEFAULT_BATCH_MESSAGES = 2_000_000_000
# A Kafka record's msg_id packs its offset into this many low bits and its partition into the rest.
OFFSET_BITS = 48
# Record header with the producer timestamp, as a decimal string of epoch microseconds.
SENT_AT_HEADER = "sent_at"


class Topic(Protocol):
    """The topic interface used by producers and consumers.

    ``max_disorder`` is the watermark delay, such as ``"10 minutes"``: how far a record can lag the
    latest ``arrived_at`` when it is read. Consumers evict the state of older windows. With ``None``
    they use no watermark, so out-of-order records are never dropped.
    """

    spark: SparkSession
    max_disorder: str | None

    def subscribe(self, state_folder: str) -> DataFrame:
        """Return a stream of ``schemas.MESSAGES`` for the consumer that owns ``state_folder``."""

    def publish(self, messages: DataFrame) -> None:
        """Publish ``msg_key``, ``msg_value`` and ``sent_at`` (default: now) from the executors."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or an append-only folder of Parquet files."""

    spark: SparkSession
    path: str
    start: str = EARLIEST
    files_per_batch: int | None = None
    bytes_per_batch: int = DEFAULT_BATCH_BYTES
    max_disorder: str | None = None

    def records(self) -> DataFrame:
        """Read all records currently in the topic as a batch DataFrame."""
        return self.spark.read.schema(MESSAGES).parquet(self.path)

    def subscribe(self, state_folder: str) -> DataFrame:
        """Stream the files. Spark's file source cannot start at ``LATEST``, so a filter is used."""
        reader = self.spark.readStream.schema(MESSAGES)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        stream = reader.parquet(to_stream_glob(self.spark, self.path))
        backlog_end = (
            self._end_at_first_start(state_folder) if self.start == LATEST else None
        )
        if backlog_end is None:
            return stream
        micros, msg_id = backlog_end
        arrival = F.col("arrived_at")
        cutoff = F.timestamp_micros(F.lit(micros))
        return stream.filter(
            (arrival > cutoff) | ((arrival == cutoff) & (F.col("msg_id") > msg_id))
        )

    def publish(self, messages: DataFrame) -> None:
        """Append the messages with IDs above the existing maximum and the current timestamp."""
        Folder(self.spark, self.path).create()
        max_id = self.records().agg(F.coalesce(F.max("msg_id"), F.lit(-1))).first()[0]
        metadata_cols = {
            "msg_id": F.monotonically_increasing_id() + (max_id + 1),
            "sent_at": _sent_at(messages),
            "arrived_at": F.current_timestamp(),
        }
        self.add_records(messages.withColumns(metadata_cols))

    def add_records(self, records: DataFrame) -> None:
        """Append records that already have IDs and timestamps."""
        records.select(*MESSAGES.names).write.parquet(self.path, mode="append")

    def _end_at_first_start(self, state_folder: str) -> list[int] | None:
        """Return the latest record's arrival time and ID as of the first subscription."""

        def save_end_position(folder: str) -> None:
            latest = F.max(F.struct(F.unix_micros("arrived_at"), "msg_id"))
            Folder(self.spark, folder).write_json(
                "end.json", self.records().agg(latest).first()[0]
            )

        commit_dir = CommitLog(self.spark, f"{state_folder}/subscription").once(
            save_end_position
        )
        return Folder(self.spark, commit_dir).read_json("end.json")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires the ``spark-sql-kafka-0-10`` package.

    ``start`` applies to a consumer's first run. Later runs resume from its checkpoint. The record
    timestamp becomes ``arrived_at``, so the topic should be configured with ``LogAppendTime``.
    """

    spark: SparkSession
    servers: str
    name: str
    start: str = LATEST
    messages_per_batch: int = DEFAULT_BATCH_MESSAGES
    max_disorder: str | None = None
    client_options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": self.start,
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            "includeHeaders": "true",
            **self._client_options(),
        }

    def sink_options(self) -> dict[str, str]:
        return {"topic": self.name, **self._client_options()}

    def subscribe(self, state_folder: str) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format=KAFKA_FORMAT, **self.source_options())
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish with at-least-once delivery: a retried task resends its partition."""
        micros = F.unix_micros(_sent_at(messages)).cast("string").cast("binary")
        headers = F.array(
            F.struct(F.lit(SENT_AT_HEADER).alias("key"), micros.alias("value"))
        )
        records = messages.select("msg_key", "msg_value", headers).toDF(
            "key", "value", "headers"
        )
        records.write.save(format=KAFKA_FORMAT, mode="append", **self.sink_options())

    def _client_options(self) -> dict[str, str]:
        options = {"bootstrap.servers": self.servers, **self.client_options}
        return {f"kafka.{key}": value for key, value in options.items()}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``schemas.MESSAGES`` schema.

    ``sent_at`` defaults to the arrival time if its header is missing, and is null if the header
    cannot be parsed.
    """
    header = F.get(
        F.filter("headers", lambda header: header["key"] == SENT_AT_HEADER), 0
    )
    header_ts = F.timestamp_micros(header["value"].cast("string").try_cast("bigint"))
    msg_id = F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        msg_id.alias("msg_id"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.when(header.isNull(), F.col("timestamp"))
        .otherwise(header_ts)
        .alias("sent_at"),
        F.col("timestamp").alias("arrived_at"),
    )


def _sent_at(messages: DataFrame) -> Column:
    return F.col("sent_at") if "sent_at" in messages.columns else F.current_timestamp()
