"""Song popularity, user activity and dataset size statistics computed from plays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.columns import explode_rows
from playmill.functions.measures import sum_or_zero
from playmill.operators.history import (
    HISTORY,
    STREAM,
    has_origin,
    has_ids,
    aggregate_by_entity,
)
from playmill.operators.lookup import Dimension, attach
from playmill.operators.ordering import add_running_sum
from playmill.runtime import pin, run_concurrently
from playmill.schemas import COUNT, OPPOSITE_KEY, ENTITY_TYPE_NAMES, SONG, USER

# Output column names for each grouping key: (row count, total listens).
TOTAL_COLUMNS = {
    SONG: ("usercount", "popularsong"),
    USER: ("songcount", "total_listen_counts"),
}

# 2^12 HyperLogLog registers: at most 4 KB per sketch, with a 1.6% standard error.
SKETCH_BITS = 12
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_entity_totals(plays: DataFrame, key: str, *windows: Column) -> DataFrame:
    """Count rows and sum listens per user or song, optionally grouped by ``windows``.

    Supports both batch and streaming DataFrames.
    """
    count_col, sum_col = TOTAL_COLUMNS[key]
    return plays.groupBy(*windows, key).agg(
        F.count(OPPOSITE_KEY[key]).alias(count_col), F.sum(COUNT).alias(sum_col)
    )


def compute_global_totals(plays: DataFrame) -> DataFrame:
    """Return the row count, total listens and mean listens, treating null counts as zero."""
    row_count = F.count("*")
    listen_sum = sum_or_zero(COUNT)
    mean = F.try_divide(listen_sum, row_count).alias("global_mean")
    return plays.agg(row_count.alias("play_rows"), listen_sum.alias("listen_sum"), mean)


def compute_listen_histogram(plays: DataFrame) -> DataFrame:
    """Count rows, distinct users and distinct songs for each listen count."""
    return plays.groupBy(COUNT).agg(
        F.count(USER).alias("usercount"),
        F.count(SONG).alias("songcount"),
        F.count_distinct(USER).alias("users"),
        F.count_distinct(SONG).alias("songs"),
    )


def compute_song_means(plays: DataFrame) -> DataFrame:
    """Return the row count and unweighted mean listen count for each song."""
    return plays.groupBy(SONG).agg(
        F.count(USER).alias("usercount"), F.avg(COUNT).alias("mean_listen_count")
    )


def listener_sketch(bits: int = SKETCH_BITS) -> Column:
    """Aggregate a group's distinct users into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(USER, bits)


def estimate_distinct_listeners(plays: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct user count for each song."""
    listeners = F.hll_sketch_estimate(listener_sketch())
    by_song = plays.filter(has_ids()).groupBy(SONG)
    return by_song.agg(F.count("*").alias("play_rows"), listeners.alias("listeners"))


def compute_matrix_sizes(plays: DataFrame) -> DataFrame:
    """Return exact distinct counts of users, songs and pairs, per ``origin`` and overall.

    Plays are shuffled only once, deduplicated to (user, song) pairs with a flag for each origin.
    """
    filters = {
        HISTORY: has_origin(HISTORY),
        STREAM: has_origin(STREAM),
        "both": F.lit(True),
    }
    pairs = plays.groupBy(USER, SONG).agg(
        *(F.bool_or(c).alias(o) for o, c in filters.items())
    )
    entities = aggregate_by_entity(
        pairs.withColumn("is_pair", has_ids()),
        *(F.bool_or(origin).alias(origin) for origin in filters),
        *(F.count_if(F.col(o) & F.col("is_pair")).alias(f"{o}_pairs") for o in filters),
    ).dropna(subset="entity_id")

    def agg_sizes(origin: str) -> Column:
        is_user = F.col("side") == ENTITY_TYPE_NAMES[USER]
        return F.struct(
            F.lit(origin).alias("origin"),
            F.count_if(is_user & F.col(origin)).alias("users"),
            F.count_if(~is_user & F.col(origin)).alias("songs"),
            sum_or_zero(F.when(is_user, F.col(f"{origin}_pairs"))).alias("pairs"),
        )

    sizes = entities.agg(F.array(*map(agg_sizes, filters)).alias("sizes")).select(
        F.inline("sizes")
    )
    num_cells = F.col("users").cast("double") * F.col("songs")
    return sizes.withColumn("density", F.try_divide("pairs", num_cells))


def compute_quantiles(plays: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of listen counts, rows per user and rows per song."""
    fractions = [percentile / 100 for percentile in percentiles]

    def summarise(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
        summary = df.agg(
            *(F.count(value).alias(f"n_{name}") for name, value in measures.items()),
            *(
                F.percentile_approx(
                    value.cast("double"), fractions, QUANTILE_ACCURACY
                ).alias(name)
                for name, value in measures.items()
            ),
        )
        rows = (
            {
                "measure": F.lit(name),
                "percentile": F.lit(percentile),
                "n": F.col(f"n_{name}"),
                "estimate": F.col(name)[index],
            }
            for name in measures
            for index, percentile in enumerate(percentiles)
        )
        return summary.select(explode_rows(*rows))

    entities = aggregate_by_entity(plays, F.count("*").alias("play_rows")).dropna(
        subset="entity_id"
    )
    row_counts = {
        f"rows_per_{entity_type}": F.when(
            F.col("side") == entity_type, F.col("play_rows")
        )
        for entity_type in ENTITY_TYPE_NAMES.values()
    }
    return summarise(plays, {COUNT: F.col(COUNT)}).unionByName(
        summarise(entities, row_counts)
    )


def compute_rank_shift(plays: DataFrame) -> DataFrame:
    """Compare each song's listens and rank between history and stream; ties share a rank."""
    count = F.coalesce(COUNT, F.lit(0.0))
    totals = (
        F.sum(F.when(has_origin(o), count)).alias(f"{o}_listens")
        for o in (HISTORY, STREAM)
    )
    songs = pin(plays.dropna(subset=SONG).groupBy(SONG).agg(*totals))
    rank_lookups = run_concurrently(
        plays.sparkSession,
        lambda: _build_rank_lookup(songs, "history_listens", "history_rank"),
        lambda: _build_rank_lookup(songs, "stream_listens", "stream_rank"),
    )
    gain = F.col("history_rank") - F.col("stream_rank")
    ranked = attach(songs, *rank_lookups)
    return ranked.select(
        *songs.columns, "history_rank", "stream_rank", gain.alias("rank_gain")
    )


def _build_rank_lookup(songs: DataFrame, listens_col: str, rank_col: str) -> Dimension:
    """Map each distinct listen total to its rank: 1 plus the number of songs with more listens."""
    histogram = songs.dropna(subset=listens_col).groupBy(listens_col).count()
    cumulative = add_running_sum(
        histogram, [F.desc(listens_col)], "count", "at_or_above"
    )
    rank = F.col("at_or_above") - F.col("count") + 1
    return Dimension.measured(
        cumulative.select(listens_col, rank.alias(rank_col)), listens_col
    )


def aggregate_by_artist(plays: DataFrame) -> DataFrame:
    """Count rows, listens, distinct songs and distinct listeners for each ``artist_name``."""
    return plays.groupBy("artist_name").agg(
        F.count("*").alias("play_rows"),
        F.sum(COUNT).alias("listen_sum"),
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("user_id").alias("listeners"),
    )
