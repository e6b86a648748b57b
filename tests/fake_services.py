"""Fake data sources with the same options and columns as the Kafka and database connectors.

Records are stored in local directories, specified by the option that normally holds the address.
"""

import json
import sys
import time
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key string, value binary>>"
)


class FakeBroker(DataSource):
    @classmethod
    def name(cls):
        return "fake_broker"

    def schema(self):
        return KAFKA_RECORD_SCHEMA

    def writer(self, schema, overwrite):
        assert schema.names == ["key", "value", "headers"] and not overwrite
        return _Writer(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )

    def streamReader(self, schema):
        assert self.options["startingOffsets"] == "earliest"
        assert self.options["includeHeaders"] == "true"
        return _FakeTopicReader(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )


class FakeDatabase(DataSource):
    @classmethod
    def name(cls):
        return "fake_database"

    def writer(self, schema, overwrite):
        return _Writer(self._folder())

    def reader(self, schema):
        return _FakeCollectionReader(self._folder(), schema.names)

    def _folder(self):
        return Path(self.options["connection.uri"], self.options["collection"])


class _Writer(DataSourceWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, rows):
        self.folder.mkdir(parents=True, exist_ok=True)
        payload = json.dumps(
            [row.asDict() for row in rows], default=lambda data: data.decode()
        )
        (self.folder / f"{time.time_ns()}-{uuid.uuid4().hex}").write_text(payload)
        return WriterCommitMessage()


class _FakeTopicReader(DataSourceStreamReader):
    """Stream reader that exposes each written file as a topic partition."""

    def __init__(self, folder):
        self.folder = folder

    def initialOffset(self):
        return {"files": []}

    def latestOffset(self):
        return {"files": sorted(path.name for path in self.folder.iterdir())}

    def partitions(self, start, end):
        files = enumerate(end["files"])
        return [InputPartition(file) for file in files if file[1] not in start["files"]]

    def read(self, partition):
        partition_id, filename = partition.value
        for offset, record in enumerate(
            json.loads((self.folder / filename).read_text())
        ):
            headers = [
                (key, _encode_text(value)) for key, value in record.pop("headers")
            ]
            yield *map(
                _encode_text, record.values()
            ), partition_id, offset, datetime.now(UTC), headers


def _encode_text(text):
    return None if text is None else text.encode()


class _FakeCollectionReader(DataSourceReader):
    """Reader that deduplicates documents by ``_id`` and returns every field as a string."""

    def __init__(self, folder, fields):
        self.folder, self.fields = folder, fields

    def read(self, partition):
        batches = (json.loads(path.read_text()) for path in self.folder.iterdir())
        for document in {
            document["_id"]: document for batch in batches for document in batch
        }.values():
            values = map(document.get, self.fields)
            yield tuple(None if value is None else str(value) for value in values)
