"""Running aggregates over the whole stream: totals, the song baseline and heavy-hitter songs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from playmill.operators import baselines
from playmill.operators.statistics import compute_entity_totals
from playmill.runtime import new_run_dir, create_summary_df
from playmill.schemas import COUNT, SONG, USER, build_schema
from playmill.sources.inputs import InputTables
from playmill.sources.tables import MergeRule, Table
from playmill.sources.topics import Topic
from playmill.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_INTERVAL,
    INITIAL_WRITE_NUMBER,
    Consumer,
    Interval,
    start_consumer,
    start_upserts,
    read_valid_plays,
)

HEAVY_SHARE = 0.01
COUNTERS = 1_000
COUNTER_ROWS = build_schema(newsongid=LongType(), estimated_rows=LongType())


def start_song_totals(
    topic: Topic, output: str, interval: Interval = DEFAULT_INTERVAL
) -> Consumer:
    """Maintain row counts and listen totals per song in ``output/totals``."""
    return start_upserts(
        compute_entity_totals(read_valid_plays(topic, output), SONG),
        [SONG],
        output,
        interval,
    )


def start_user_totals(
    topic: Topic, output: str, interval: Interval = DEFAULT_INTERVAL
) -> Consumer:
    """Maintain row counts and listen totals per user in ``output/totals``."""
    return start_upserts(
        compute_entity_totals(read_valid_plays(topic, output), USER),
        [USER],
        output,
        interval,
    )


def start_baseline(
    topic: Topic, plays: DataFrame, output: str, interval: Interval = DEFAULT_INTERVAL
) -> Consumer:
    """Maintain the song baseline over ``plays`` and the stream in ``output/song_baseline``.

    Every play changes the global mean and thus every song's deviation. The table therefore stores
    sums: each micro-batch writes only its own songs, and :func:`read_baseline` divides on read.
    """
    columns = baselines.BASELINE_COLUMNS[SONG]
    merge_rule = MergeRule([SONG], summed=["play_rows", columns.rows, columns.total])
    sums_table = Table(topic.spark, f"{output}/song_baseline", merge_rule)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sums_table.append(baselines.aggregate_plays(batch_df, SONG), batch_id)

    write_batch(plays, INITIAL_WRITE_NUMBER)
    stream = read_valid_plays(topic, output).select(USER, SONG, COUNT)
    return start_consumer(
        stream,
        output,
        interval,
        write_batch,
        lambda: read_baseline(topic.spark, output),
    )


def read_baseline(spark: SparkSession, output: str) -> DataFrame:
    """Compute the song baseline from the sums stored under ``output``."""
    sums = Table(spark, f"{output}/song_baseline").read()
    global_mean = sums.agg(
        F.sum(baselines.BASELINE_COLUMNS[SONG].total) / F.sum("play_rows")
    ).scalar()
    return baselines.compute_deviations(sums, SONG, global_mean)


def start_heavy_songs(
    topic: Topic,
    output: str,
    interval: Interval = DEFAULT_INTERVAL,
    share: float = HEAVY_SHARE,
    counters: int = COUNTERS,
) -> Consumer:
    """Report every song with at least ``share`` of all plays, tracking at most ``counters`` songs.

    Estimates never overcount, and undercount by at most ``1 / (counters + 1)`` of all plays
    (Agarwal et al., "Mergeable Summaries", PODS 2012).
    """
    if share * (counters + 1) <= 1:
        raise ValueError(f"{counters} counters are too few to find a share of {share}")
    summary_table = Table(topic.spark, f"{output}/counters")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not summary_table.has(batch_id):
            song_counts = (
                batch_df.unionByName(summary_table.read())
                if summary_table.exists()
                else batch_df
            )
            summary_table.replace(_prune_heavy_hitters(song_counts, counters), batch_id)

    def read_heavy_hitters() -> DataFrame:
        song_counts = summary_table.read()
        total_rows = song_counts.agg(F.sum("estimated_rows")).scalar()
        songs = song_counts.filter(F.isnotnull(SONG)).withColumn(
            "total_rows", total_rows
        )
        threshold = F.col("total_rows") * (share - 1 / counters)
        return songs.filter(F.col("estimated_rows") >= threshold)

    unit_count = F.lit(1).cast("bigint").alias("estimated_rows")
    stream = read_valid_plays(topic, output).select(SONG, unit_count)
    return start_consumer(stream, output, interval, write_batch, read_heavy_hitters)


def _prune_heavy_hitters(song_counts: DataFrame, counters: int) -> DataFrame:
    """Decrement all song counts until at most ``counters`` remain positive (Misra-Gries).

    The subtracted counts go to a row with a null song ID, so the rows still sum to all plays.
    """
    sums = song_counts.rollup(SONG).agg(
        F.sum("estimated_rows").alias("rows"), (F.grouping(SONG) == 1).alias("is_total")
    )
    songs_and_total = sums.filter(F.col("is_total") | F.isnotnull(SONG))
    top_rows = songs_and_total.orderBy(F.desc("is_total"), F.desc("rows")).take(
        counters + 2
    )
    total_rows = top_rows[0].rows if top_rows else 0
    top_songs = top_rows[1:]
    decrement = top_songs[counters].rows if len(top_songs) > counters else 0
    pruned_counts = {
        song[SONG]: song.rows - decrement for song in top_songs if song.rows > decrement
    }
    pruned_counts[None] = total_rows - sum(pruned_counts.values())
    rows = (
        {SONG: song_id, "estimated_rows": count}
        for song_id, count in pruned_counts.items()
    )
    return create_summary_df(song_counts.sparkSession, rows, COUNTER_ROWS)


def stream_song_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running row counts and listen totals per song."""
    topic = InputTables(spark, data_dir).topic()
    return start_song_totals(
        topic, new_run_dir(spark, "song-totals"), AVAILABLE_NOW
    ).wait()


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running row counts and listen totals per user."""
    topic = InputTables(spark, data_dir).topic()
    return start_user_totals(
        topic, new_run_dir(spark, "user-totals"), AVAILABLE_NOW
    ).wait()


def stream_baseline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the song baseline from historical plays and update it as new plays arrive."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "live-baseline")
    return start_baseline(inputs.topic(), inputs.plays(), output, AVAILABLE_NOW).wait()


def stream_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the songs with at least 1% of streamed plays, using fixed-size state."""
    topic = InputTables(spark, data_dir).topic()
    return start_heavy_songs(
        topic, new_run_dir(spark, "heavy-songs"), AVAILABLE_NOW
    ).wait()
