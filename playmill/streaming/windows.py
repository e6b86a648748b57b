"""Time-windowed streaming aggregations.

Window state grows without bound unless a watermark evicts it, but a watermark can drop
out-of-order records. Windows on ``arrived_at`` therefore use watermarked aggregations when the
topic guarantees a ``max_disorder``. For other topics, and for windows on ``sent_at``, which late
data can update at any time, each micro-batch appends its partial sums to a table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.functions.lists import collect_ranked_list, unnest
from playmill.functions.measures import sum_or_zero
from playmill.operators.lookup import Dimension, attach
from playmill.operators.ordering import top_k_per_key
from playmill.operators.recommending import DEFAULT_TOP_K
from playmill.operators.statistics import compute_entity_totals
from playmill.runtime import cached, new_run_dir, pin, run_concurrently
from playmill.schemas import COUNT, SONG, SONG_RANK, USER
from playmill.sources.inputs import InputTables
from playmill.sources.tables import MergeRule, Table
from playmill.sources.topics import Topic
from playmill.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_INTERVAL,
    Consumer,
    Interval,
    with_arrival_watermark,
    period_start,
    start_consumer,
    start_incremental_sums,
    start_upserts,
    read_valid_plays,
)

WINDOW_SECONDS = 200
SLIDE_SECONDS = 100
GAUGE_SECONDS = 20
LATE_SECONDS = 600
HOUR_SECONDS = 3_600
BOUNDS = ("window_start", "window_end")


def start_song_windows(
    topic: Topic,
    output: str,
    interval: Interval = DEFAULT_INTERVAL,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> Consumer:
    """Maintain row counts and listen totals per song in sliding arrival-time windows."""
    window = F.window(
        "arrived_at", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    return _start_arrival_windows(topic, SONG, window, output, interval)


def start_user_windows(
    topic: Topic,
    output: str,
    interval: Interval = DEFAULT_INTERVAL,
    window_seconds: int = WINDOW_SECONDS,
) -> Consumer:
    """Maintain row counts and listen totals per user in tumbling arrival-time windows."""
    window = F.window("arrived_at", f"{window_seconds} seconds")
    return _start_arrival_windows(topic, USER, window, output, interval)


def _start_arrival_windows(
    topic: Topic, key: str, window: Column, output: str, interval: Interval
) -> Consumer:
    def compute_totals(plays: DataFrame) -> DataFrame:
        return _with_window_bounds(compute_entity_totals(plays, key, window))

    stream = read_valid_plays(topic, output).select("arrived_at", USER, SONG, COUNT)
    if topic.max_disorder:
        return start_upserts(
            compute_totals(with_arrival_watermark(stream, topic)),
            [*BOUNDS, key],
            output,
            interval,
        )
    return start_incremental_sums(
        stream, compute_totals, [*BOUNDS, key], output, interval
    )


def start_sliding_totals(
    topic: Topic,
    output: str,
    interval: Interval = "1 second",
    window_seconds: int = GAUGE_SECONDS,
) -> Consumer:
    """Maintain row counts and listen totals in ``window_seconds`` windows sliding every second.

    Each micro-batch is pre-aggregated per second, so only those sums, rather than every message,
    are replicated across the overlapping windows.
    """
    window = F.window("second.start", f"{window_seconds} seconds", "1 second")

    def compute_totals(plays: DataFrame) -> DataFrame:
        per_second_totals = plays.groupBy(
            F.window("arrived_at", "1 second").alias("second")
        ).agg(F.count("*").alias("play_rows"), F.sum(COUNT).alias("listen_sum"))
        sum_exprs = (
            F.sum(column).alias(column) for column in ("play_rows", "listen_sum")
        )
        return _with_window_bounds(per_second_totals.groupBy(window).agg(*sum_exprs))

    stream = read_valid_plays(topic, output).select("arrived_at", COUNT)
    return start_incremental_sums(stream, compute_totals, BOUNDS, output, interval)


def _with_window_bounds(totals: DataFrame) -> DataFrame:
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    return totals.select(*bounds, "*").drop("window")


def start_event_time_windows(
    topic: Topic,
    output: str,
    interval: Interval = DEFAULT_INTERVAL,
    window_seconds: int = WINDOW_SECONDS,
    late_seconds: int = LATE_SECONDS,
) -> Consumer:
    """Maintain event-time totals, quarantining late and undated messages in ``output/set_aside``.

    Lateness is measured from each message's own ``sent_at`` and ``arrived_at``. A watermark would
    depend on read order, and one producer with a fast clock would make all the others late.
    """
    sum_columns = ["play_rows", "listen_sum", "late_rows"]
    totals_table = Table(
        topic.spark, f"{output}/totals", MergeRule(BOUNDS, sum_columns)
    )
    quarantine_table = Table(topic.spark, f"{output}/set_aside")
    is_late = (
        F.unix_micros("arrived_at") - F.unix_micros("sent_at")
        > late_seconds * 1_000_000
    )
    reason = F.when(F.isnull("sent_at"), "undated").when(is_late, "late")
    start = period_start("sent_at", window_seconds)
    end = F.timestamp_seconds(F.unix_seconds(start) + window_seconds)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamped_plays = batch_df.filter(F.isnotnull("sent_at"))
        window_totals = timestamped_plays.groupBy(
            start.alias("window_start"), end.alias("window_end")
        ).agg(
            F.count_if(~is_late).alias("play_rows"),
            sum_or_zero(F.when(~is_late, F.col(COUNT))).alias("listen_sum"),
            F.count_if(is_late).alias("late_rows"),
        )
        quarantined_plays = batch_df.withColumn("reason", reason).filter(
            F.isnotnull("reason")
        )
        with cached(batch_df):
            run_concurrently(
                topic.spark,
                lambda: totals_table.append(window_totals, batch_id),
                lambda: quarantine_table.append(quarantined_plays, batch_id),
            )

    return start_consumer(
        read_valid_plays(topic, output),
        output,
        interval,
        write_batch,
        totals_table.read,
    )


def start_hourly_chart(
    topic: Topic,
    output: str,
    interval: Interval = DEFAULT_INTERVAL,
    list_length: int = DEFAULT_TOP_K,
) -> Consumer:
    """Maintain the top songs by listen count for each event-time hour in ``output/charts``.

    A negative count can push a song off a chart, so totals for all songs are stored in
    ``output/totals`` and the hours affected by each micro-batch are re-ranked.
    """
    hour_column = "hour_start"
    totals_table = Table(
        topic.spark, f"{output}/totals", MergeRule([hour_column, SONG], ["popularsong"])
    )
    charts_table = Table(topic.spark, f"{output}/charts", MergeRule([hour_column]))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = pin(
            batch_df.groupBy(hour_column, SONG).agg(F.sum(COUNT).alias("popularsong"))
        )
        affected_hours = batch_totals.select(hour_column).distinct()
        _, (hour_count, earliest_hour) = run_concurrently(
            topic.spark,
            lambda: totals_table.append(batch_totals, batch_id),
            affected_hours.agg(F.count("*"), F.min(F.unix_seconds(hour_column))).first,
        )
        # The lower bound lets the scan skip files for older hours.
        recent_totals = totals_table.read().filter(
            F.col(hour_column) >= F.timestamp_seconds(F.lit(earliest_hour or 0))
        )
        affected_totals = attach(
            recent_totals,
            Dimension.counted(affected_hours, hour_column, hour_count),
            how="left_semi",
        )
        top_songs = top_k_per_key(
            affected_totals,
            hour_column,
            [F.desc("popularsong"), SONG],
            list_length,
            SONG_RANK,
        )
        chart = collect_ranked_list(SONG_RANK, F.struct(SONG, "popularsong")).alias(
            "chart"
        )
        charts_table.append(top_songs.groupBy(hour_column).agg(chart), batch_id)

    timestamped_plays = read_valid_plays(topic, output).filter(F.isnotnull("sent_at"))
    stream = timestamped_plays.select(
        period_start("sent_at", HOUR_SECONDS).alias(hour_column), SONG, COUNT
    )
    return start_consumer(
        stream,
        output,
        interval,
        write_batch,
        lambda: unnest(charts_table.read(), "chart", SONG_RANK),
    )


def stream_sliding_song_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song popularity in 200-second windows sliding every 100 seconds."""
    topic = InputTables(spark, data_dir).topic()
    return start_song_windows(
        topic, new_run_dir(spark, "song-windows"), AVAILABLE_NOW
    ).wait()


def stream_tumbling_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user activity in 200-second tumbling windows."""
    topic = InputTables(spark, data_dir).topic()
    return start_user_windows(
        topic, new_run_dir(spark, "user-windows"), AVAILABLE_NOW
    ).wait()


def stream_sliding_20s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live listening totals in 20-second windows sliding every second."""
    topic = InputTables(spark, data_dir).topic()
    return start_sliding_totals(
        topic, new_run_dir(spark, "gauge"), AVAILABLE_NOW
    ).wait()


def stream_event_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-time totals, quarantining and counting messages over 10 minutes late."""
    topic = InputTables(spark, data_dir).topic()
    return start_event_time_windows(
        topic, new_run_dir(spark, "sent-windows"), AVAILABLE_NOW
    ).wait()


def stream_hourly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's top ten songs by listen count, updating as late messages arrive."""
    topic = InputTables(spark, data_dir).topic()
    return start_hourly_chart(
        topic, new_run_dir(spark, "hourly-chart"), AVAILABLE_NOW
    ).wait()
