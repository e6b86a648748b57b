"""Resolve the message broker and document database from the Spark session config.

``spark.playmill.kafka.bootstrap.servers`` selects Kafka, and any other ``spark.playmill.kafka.*``
setting is passed to its client. ``spark.playmill.documents.format`` selects a database connector
such as ``mongodb``, and any other ``spark.playmill.documents.*`` setting is a connector option.
A service that is not configured falls back to a folder-backed implementation.
"""

from pyspark.sql import SparkSession

from playmill.sources.documents import Collection, DatabaseCollection, FolderCollection
from playmill.sources.topics import FolderTopic, KafkaTopic, Topic

KAFKA_PREFIX = "spark.playmill.kafka."
DOCUMENTS_PREFIX = "spark.playmill.documents."


class Services:
    """Opens topics and collections by name.

    Folder-backed fallbacks are stored under ``stand_in_folder``. If it is not set, the topic or
    collection name is used as the path.
    """

    def __init__(self, spark: SparkSession, stand_in_folder: str | None = None):
        self._spark = spark
        self._stand_in_folder = stand_in_folder
        self._kafka = _get_settings_with_prefix(spark, KAFKA_PREFIX)
        self._servers = self._kafka.pop("bootstrap.servers", None)
        self._database = _get_settings_with_prefix(spark, DOCUMENTS_PREFIX)
        self._format = self._database.pop("format", None)

    @property
    def broker_kind(self) -> str:
        return "kafka" if self._servers else "folder"

    def topic(self, name: str, **settings) -> Topic:
        """Return a Kafka or folder-backed topic, configured with ``settings`` such as ``start``."""
        if self._servers:
            return KafkaTopic(
                self._spark, self._servers, name, client_options=self._kafka, **settings
            )
        return FolderTopic(self._spark, self._stand_in(name), **settings)

    def collection(self, name: str) -> Collection:
        """Return a database collection or its folder-backed fallback."""
        if self._format:
            options = {**self._database, "collection": name}
            return DatabaseCollection(self._spark, self._format, options)
        return FolderCollection(self._spark, self._stand_in(name))

    def _stand_in(self, name: str) -> str:
        return f"{self._stand_in_folder}/{name}" if self._stand_in_folder else name


def _get_settings_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }
