"""Event-time listening sessions that can be updated by arbitrarily late messages.

Event time is bucketed into slots as long as the session gap, so a user's plays within one slot
always belong to the same session. The stream maintains these partial sessions, and each
micro-batch upserts only those it has plays for. Partial sessions within the gap are merged on read.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmill.runtime import new_run_dir
from playmill.schemas import COUNT, SONG, USER
from playmill.sources.inputs import InputTables
from playmill.sources.tables import Table
from playmill.sources.topics import Topic
from playmill.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_INTERVAL,
    Consumer,
    Interval,
    period_start,
    start_upserts,
    read_valid_plays,
)

GAP_SECONDS = 1_800


def start_sessions(
    topic: Topic,
    output: str,
    interval: Interval = DEFAULT_INTERVAL,
    gap_seconds: int = GAP_SECONDS,
) -> Consumer:
    """Maintain per-user listening sessions under ``output``, skipping plays without ``sent_at``."""
    plays = read_valid_plays(topic, output).filter(F.isnotnull("sent_at"))
    partial_sessions = plays.groupBy(
        USER, period_start("sent_at", gap_seconds).alias("slot")
    ).agg(
        F.min("sent_at").alias("first_play"),
        F.max("sent_at").alias("last_play"),
        (F.max(F.unix_micros("sent_at")) + gap_seconds * 1_000_000).alias("open_until"),
        F.count("*").alias("play_rows"),
        F.collect_set(SONG).alias("songs"),
        F.sum(COUNT).alias("listen_sum"),
    )
    return start_upserts(
        partial_sessions, [USER, "slot"], output, interval, _merge_partial_sessions
    )


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the sessions stored under ``output``, including those still open."""
    return _merge_partial_sessions(Table(spark, f"{output}/totals").read())


def _merge_partial_sessions(parts: DataFrame) -> DataFrame:
    """Merge partial sessions; a user has at most one per slot, regardless of play volume."""
    user_window = Window.partitionBy(USER).orderBy("slot")
    is_new_session = F.unix_micros("first_play") > F.lag("open_until").over(user_window)
    parts = parts.withColumn("is_new", is_new_session)
    parts = parts.withColumn("session", F.count_if("is_new").over(user_window))
    exploded_songs = parts.select("*", F.posexplode("songs").alias("place", SONG))
    is_first_song = F.col("place") == 0
    sessions = exploded_songs.groupBy(USER, "session").agg(
        F.min("first_play").alias("session_start"),
        F.max("last_play").alias("session_end"),
        F.sum(F.when(is_first_song, F.col("play_rows"))).alias("play_rows"),
        F.count_distinct(SONG).alias("songs"),
        F.sum(F.when(is_first_song, F.col("listen_sum"))).alias("listen_sum"),
    )
    return sessions.drop("session")


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays, allowing at most 30 minutes between consecutive plays."""
    topic = InputTables(spark, data_dir).topic()
    return start_sessions(topic, new_run_dir(spark, "sessions"), AVAILABLE_NOW).wait()
