"""Helpers for building input tables and comparing results."""

import io
import math
import os
import tracemalloc
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import islice
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmill import schemas
from playmill.settings import SEARCH_BLOCK_ROWS, SLICE_ROWS
from playmill.sources.commits import CommitLog

TABLE_SCHEMAS = {
    "plays": schemas.PLAYS,
    "songs": schemas.SONGS,
    "play_lines": schemas.LINES,
    "song_lines": schemas.LINES,
    "play_messages": schemas.MESSAGES,
    "stream_plays": schemas.LOGGED_PLAYS,
    "user_factors": schemas.FACTORS[schemas.USER],
    "song_factors": schemas.FACTORS[schemas.SONG],
}

# Force small tables through the large-data code paths: no broadcast joins, many range partitions,
# multiple search blocks, and sliced training.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    SEARCH_BLOCK_ROWS.name: "12",
    SLICE_ROWS.name: "3",
}

START_TIME = datetime(2025, 3, 7, tzinfo=UTC)


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def generate_uniform_plays(
    spark: SparkSession, users: int, songs: int, plays_per_user: int
) -> DataFrame:
    """Generate the same number of plays per user, with hash-derived song IDs and counts."""
    return spark.range(users * plays_per_user).selectExpr(
        f"id % {users} AS {schemas.USER}",
        f"pmod(xxhash64(id), {songs}) AS {schemas.SONG}",
        f"double(1 + pmod(hash(id), 9)) AS {schemas.COUNT}",
    )


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def capture_task_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Sum the input, shuffle write and result size metrics of the jobs run in the block.

    The yielded counter is keyed by Spark metric name and is only populated after the block exits.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            for name in (
                "inputRecords",
                "shuffleWriteRecords",
                "shuffleWriteBytes",
                "resultSize",
            ):
                metrics[name] += getattr(stage, name)()


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak Python and NumPy memory usage of ``func``, in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable
) -> dict[str, Future]:
    """Call ``func`` with the ``name`` of every selected test that uses the requesting fixture.

    Calls run in a thread pool because query planning dominates the runtime on small tables and
    uses only one core.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in test_items]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first so that floating-point error cannot change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    null_mask = [value is None for value in row]
    return (
        exact_values,
        null_mask,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return _is_close(list(left.items()), list(right.items()))
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and wanted: {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as untruncated text."""
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def vectors_of(rows: DataFrame) -> dict[int, list[float]]:
    return {row[0]: row.features for row in rows.collect()}


def brute_force_top_k(
    users: dict, songs: dict, k: int, excluded_pairs=frozenset()
) -> list[tuple]:
    """Score every user-song pair and return each user's top ``k`` non-excluded songs.

    Rows are (user, rank, song, score), ordered by user and rank.
    """
    song_ids = sorted(songs)
    song_factors = np.array([songs[song] for song in sorted(songs)]).T
    rows = []
    for user in sorted(users):
        scores = sum(
            weight * factor for weight, factor in zip(users[user], song_factors)
        )
        candidates = (
            i
            for i in np.argsort(-scores, kind="stable")
            if (user, song_ids[i]) not in excluded_pairs
        )
        top_k = enumerate(islice(candidates, k), start=1)
        rows += [(user, rank, song_ids[i], float(scores[i])) for rank, i in top_k]
    return rows


def solve_ridge_vectors(
    plays: pd.DataFrame, key: str, fixed_factors: dict, reg_param: float = 0.1
) -> dict:
    """Fit each user or song vector by ridge regression on the other side's ``fixed_factors``."""
    factors = {}
    for entity_id, entity_plays in plays.groupby(key):
        design = np.array(
            [
                fixed_factors[other_id]
                for other_id in entity_plays[schemas.OPPOSITE_KEY[key]]
            ]
        )
        gram = design.T @ design + reg_param * len(entity_plays) * np.eye(
            design.shape[1]
        )
        factors[entity_id] = np.linalg.solve(
            gram, design.T @ entity_plays.listen_count.to_numpy()
        )
    return factors


class SimulatedCrash(Exception):
    """Raised to simulate an application crash partway through an operation."""


@contextmanager
def fail_before_commit(table_name: str, first_number: int = 0) -> Iterator[None]:
    """Make writes to ``table_name`` fail after the files are written but before the commit."""
    original_publish = CommitLog.publish

    def publish_with_crash(commit_log, first, last, write):
        def write_then_crash(output_dir):
            write(output_dir)
            if Path(output_dir).parent.name == table_name and last >= first_number:
                raise SimulatedCrash

        return original_publish(commit_log, first, last, write_then_crash)

    with patch.object(CommitLog, "publish", publish_with_crash):
        yield
