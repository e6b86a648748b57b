"""Exact deduplication of an append-only document directory using stateful streaming.

State is keyed by text digest, stored in RocksDB on the executors' disks, checkpointed to the shared
directory and never expires. It holds no text, only a count and two locators (file and row): one for
the retained row, with its id, and one for the reference row (``witness``), the first row seen. A row
with a known digest is read back and compared byte for byte with the reference row, so a hash
collision cannot mark different texts as duplicates. Everything runs as Spark SQL.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.llm.frames import (
    doc_id,
    join_skewed_groups,
    scratch_path,
    sha256,
    store,
    text_or_empty,
)
from playmill.operators.lookup import Dimension, attach
from playmill.runtime import default_settings
from playmill.sources.files import to_stream_glob
from playmill.sources.tables import MergeRule, Table
from playmill.streaming.runner import AVAILABLE_NOW, Consumer, Interval, start_consumer

# Each shuffle partition has its own RocksDB, which would otherwise preallocate megabytes of disk.
_STATE_SETTINGS = {"spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


class ExactDeduplicator:
    """Deduplicates the Parquet files (doc_id, text) at ``source``, keeping state in ``state_dir``.

    Files may be added but not modified. When restarted with the same directory, even after a crash,
    it resumes with the unfinished files and counts every row exactly once.

    Texts are duplicates if all their bytes match, regardless of length; null counts as empty. Each
    group retains exactly one row, even if rows are identical: one with the largest id, where null
    sorts lowest. Sharing an id does not make rows duplicates. Other columns are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._digest = digest
        self._folder = state_dir or scratch_path(spark)
        self._schema = spark.read.parquet(source).schema
        self._rows = Table(spark, f"{self._folder}/rows")
        self._groups = Table(spark, f"{self._folder}/groups", MergeRule(["digest"]))

    def start(
        self, interval: Interval = AVAILABLE_NOW, files_per_batch: int | None = None
    ) -> Consumer:
        """Start the stream; the consumer's result is :meth:`decisions`."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        reader = self._spark.readStream.schema(self._schema).options(**options)
        source_df = reader.parquet(to_stream_glob(self._spark, self._source))
        digest = self._digest(text_or_empty()).alias("digest")
        new_rows = source_df.select(doc_id(), digest, _row_locator(source_df))
        first_seen = F.min(F.struct("batch_time", "locator"))["locator"].alias(
            "witness"
        )
        timestamped = new_rows.withColumn("batch_time", F.current_timestamp())
        state = timestamped.groupBy("digest").agg(*_group_aggregates(), first_seen)
        stream = new_rows.unionByName(state, allowMissingColumns=True)
        with default_settings(self._spark, _STATE_SETTINGS):
            return start_consumer(
                stream, self._folder, interval, self._record, self.decisions
            )

    def decisions(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, digest and locator for each processed row."""
        rows = self._rows.read()
        collisions = store(
            rows.filter(F.isnotnull("other_text")).select("digest").distinct()
        )
        collisions = Dimension.measured(collisions, "digest")
        collision_free = attach(self._groups.read(), collisions, how="left_anti")
        collision_free = collision_free.withColumn(
            "other_text", F.lit(None).cast("string")
        )
        regrouped = attach(rows, collisions, how="left_semi").groupBy(
            "digest", "other_text"
        )
        groups = collision_free.unionByName(regrouped.agg(*_group_aggregates()))

        content_key = F.struct("digest", "other_text").alias("content")
        groups = store(groups.select(content_key, "group_size", "keeper"))
        rows = rows.select(content_key, "doc_id", "locator")
        return join_skewed_groups(
            rows, groups, "content", "group_size", "locator"
        ).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("keeper.locator") == F.col("locator")).alias("kept"),
            "content.digest",
            "locator",
        )

    def unique_rows(self) -> DataFrame:
        """Process pending files and return the deduplicated rows with all their columns."""
        source_df = self._files()
        rows = source_df.select(F.struct("*").alias("row"), _row_locator(source_df))
        dropped = store(self.start().wait().filter("NOT kept").select("locator"))
        return attach(
            rows, Dimension.measured(dropped, "locator"), how="left_anti"
        ).select("row.*")

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows and updated groups, saving colliding texts in ``other_text``."""
        batch = store(batch)
        new_rows = batch.filter(F.isnull("group_size")).select(
            "doc_id", "digest", "locator"
        )
        groups = batch.filter(F.isnotnull("group_size"))
        duplicate_groups = groups.filter("group_size > 1").select(
            "digest", "group_size", "witness"
        )
        matches = join_skewed_groups(
            new_rows, duplicate_groups, "digest", "group_size", "locator"
        )
        matches = self._with_text(
            matches.filter("locator != witness").select("digest", "locator")
        )
        references = self._with_text(
            duplicate_groups.withColumnRenamed("witness", "locator")
        )
        references = store(
            references.select("digest", "group_size", F.col("text").alias("known"))
        )
        pairs = join_skewed_groups(
            matches, references, "digest", "group_size", "locator"
        )
        collisions = pairs.filter("text != known").selectExpr(
            "locator", "text AS other_text"
        )
        collisions = Dimension.measured(store(collisions), "locator")

        self._rows.append(attach(new_rows, collisions), batch_id)
        self._groups.append(groups.select("digest", "group_size", "keeper"), batch_id)

    def _with_text(self, rows: DataFrame) -> DataFrame:
        """Look up each row's text by its locator, reading only the referenced files."""
        rows = store(rows)
        paths = [row.file for row in rows.select("locator.file").distinct().collect()]
        source_df = self._files()
        pruned_df = source_df.filter(
            source_df.metadataColumn("_metadata")["file_path"].isin(paths)
        )
        lookup = Dimension.measured(rows, "locator")
        return attach(
            pruned_df.select(_row_locator(source_df), text_or_empty()),
            lookup,
            how="inner",
        )

    def _files(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._source)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate with :class:`ExactDeduplicator`, preserving all columns regardless of name."""
    path = scratch_path(docs.sparkSession)
    safe_names = [
        name if name in ("doc_id", "text") else f"c{i}"
        for i, name in enumerate(docs.columns)
    ]
    store(docs.toDF(*safe_names), path)
    return ExactDeduplicator(docs.sparkSession, path).unique_rows().toDF(*docs.columns)


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    fields = metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    return F.struct(*fields).alias("locator")


def _group_aggregates() -> list[Column]:
    return [
        F.count("*").alias("group_size"),
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
    ]
