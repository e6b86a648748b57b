"""Spark session utilities: configuration, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Jobs and batches repeat many query plans; these settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
MAX_CONCURRENT_ACTIONS = 6
MIN_ROWS_PER_TASK = 100


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and cluster sizing are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="playmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for runs without an explicit output path."""
    return f"{get_shared_dir(spark)}/playmill/{prefix}-{uuid.uuid4().hex}"


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_to_parquet(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet; an alternative to :func:`pin` for fact-table-sized data.

    Files are written to the application's checkpoint directory. Parquet takes a fraction of the
    space and allows column pruning on later reads. Unlike regular checkpoints, Spark does not
    clean these files up, so avoid this in steps that a streaming consumer runs repeatedly.
    """
    spark = frame.sparkSession
    get_shared_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def task_count(spark: SparkSession, num_rows: int, max_rows_per_task: int) -> int:
    """Return a task count that uses the available cores and respects ``max_rows_per_task``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(num_rows / MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, ceil(num_rows / max_rows_per_task))


@contextmanager
def cached(frame: DataFrame, unless: bool = False) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block; lost partitions are recomputed."""
    if not unless:
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Each runs in the caller's job group with ``spark`` as its thread's active session, because
    Spark looks up registered data sources on the active session.
    """

    def run_action(action: Callable[[], Any]) -> Any:
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap per action: a wrapper holds one copy of the job properties, which threads must not share.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few precomputed summary rows."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)
