"""Top-k similar songs by cosine similarity of their listener sets.

A user with n songs contributes to n * n co-occurrence counts, so a few heavy users would dominate
the cost. To avoid this skew, they are excluded from pair counting. Each song instead stores a
bitmask of its heavy users, from which their contribution to any count is recovered. Songs that
share only heavy users are ranked by mask and listener count alone, so a few candidates per mask
are sufficient. The result is exact.

Pairs for the remaining users are never materialized as rows either. Songs are assigned to a square
grid, and each line through the grid is a tile: one task that receives the user histories restricted
to its songs. Any two songs share a line, so a tile has the complete count for each of its pairs and
emits only the top k per song.
"""

from functools import partial
from itertools import count
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.kernels.overlaps import (
    COUNTED,
    closest_in_tile,
    split_histories_by_tile,
    assign_songs_to_tiles,
)
from playmill.functions.measures import sum_or_zero
from playmill.operators.history import has_ids
from playmill.operators.lookup import Dimension, attach
from playmill.operators.ordering import (
    rank_first_k_rows,
    add_row_numbers,
    top_k_per_key,
)
from playmill.runtime import default_settings, pin, checkpoint_to_parquet, task_count
from playmill.schemas import COUNT, SONG, SONG_RANK, USER

HEAVY_USERS = 8
# Relative error allowed in per-user song counts. The choice of heavy users only affects performance.
HISTORY_SIZE_ERROR = 0.3
# Approximate upper bound on the sum of listener counts across a tile's songs.
LISTENS_PER_TILE = 32_000_000
# Minimum grid cells per core. There are slightly more tiles than cells.
CELLS_PER_CORE = 1.5
# With many keys, collect_set falls back to sort-based aggregation. Using it up front saves memory.
SORTED_AGGREGATION = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def find_similar_songs(plays: DataFrame, k: int) -> DataFrame:
    """Return each song's top ``k`` neighbors by ``similarity``, breaking ties by lowest id.

    A song's listeners are the distinct users who have played it with a count above 0.
    """
    heard = plays.filter(has_ids() & (F.col(COUNT) > 0)).select(USER, SONG)
    histories, songs = _build_histories_and_songs(heard, _find_heavy_users(heard))
    tile_pairs = _top_k_by_count(histories, songs, k)
    # A pair found only by mask may be undercounted, but only if its tile had k better matches.
    pairs = tile_pairs.unionByName(_top_k_by_mask(songs, k)).repartition("id")
    pairs = pairs.groupBy("id", "listeners", "other_id", "other_listeners")
    pairs = pairs.agg(F.max("shared").alias("shared"))
    order = _similarity_order(F.col("shared"), "other_listeners", "other_id")
    listener_product = F.col("listeners").cast("double") * F.col("other_listeners")
    id_type = plays.schema[SONG].dataType
    return top_k_per_key(pairs, "id", order, k, SONG_RANK).select(
        F.col("id").cast(id_type).alias(SONG),
        SONG_RANK,
        F.col("other_id").cast(id_type).alias("similar_songid"),
        F.col("shared").alias("shared_listeners"),
        (F.col("shared") / F.sqrt(listener_product)).alias("similarity"),
    )


def _find_heavy_users(heard: DataFrame) -> DataFrame:
    """Return the users with the most distinct songs, assigning each a mask ``bit``."""
    history_sizes = heard.groupBy(USER).agg(
        F.approx_count_distinct(SONG, HISTORY_SIZE_ERROR).alias("size")
    )
    heavy_users = rank_first_k_rows(
        history_sizes, [-F.col("size"), USER], HEAVY_USERS, "place"
    )
    return F.broadcast(
        pin(heavy_users.select(USER, F.expr("shiftleft(1, place)").alias("bit")))
    )


def _build_histories_and_songs(
    heard: DataFrame, heavy_users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each non-heavy user's song indices (``numbers``) and the indexed ``song`` structs.

    Songs are indexed first so that a single shuffle can group and deduplicate each user's plays.
    """
    songs = heard.join(heavy_users, USER, "left").groupBy(SONG)
    mask = F.coalesce(F.bit_or("bit"), F.lit(0))
    songs = pin(songs.agg(F.count("*").alias("plays"), mask.alias("mask")))
    songs = add_row_numbers(songs, [F.desc("plays"), SONG], "number")
    songs = songs.withColumn("number", F.col("number").cast("int"))
    index_lookup = Dimension.counted(songs.select(SONG, "number"), SONG, songs.count())

    non_heavy_plays = heard.join(heavy_users, USER, "left_anti")
    if index_lookup.fits_broadcast:
        non_heavy_plays = attach(non_heavy_plays, index_lookup, how="inner")
    else:
        # The join repartitions by song, so sorting by user in that stage would only waste memory.
        non_heavy_plays = attach(
            non_heavy_plays.distinct(), index_lookup, how="inner", source=heard
        ).repartition(USER)
    histories = non_heavy_plays.groupBy(USER).agg(
        F.collect_set("number").alias("numbers")
    )
    with default_settings(heard.sparkSession, SORTED_AGGREGATION):
        histories = checkpoint_to_parquet(histories.drop(USER))

    counts = (
        histories.select(F.explode("numbers").alias("number")).groupBy("number").count()
    )
    listeners = F.coalesce("count", F.lit(0)) + F.bit_count("mask")
    song = F.struct(listeners.alias("listeners"), SONG, "mask", "number")
    return histories, pin(
        songs.join(counts, "number", "left").select(song.alias("song"))
    )


def _top_k_by_count(histories: DataFrame, songs: DataFrame, k: int) -> DataFrame:
    """Return each song's top ``k`` neighbors per tile, among songs co-occurring in ``histories``."""
    total_listens = songs.agg(sum_or_zero("song.listeners")).first()[0]
    num_cores = task_count(songs.sparkSession, total_listens, LISTENS_PER_TILE)
    grid_size = _next_prime(
        ceil(max(total_listens / LISTENS_PER_TILE, sqrt(CELLS_PER_CORE * num_cores)))
    )

    song_type = "struct<listeners bigint, id bigint, mask int, number int>"
    tile_songs = songs.select(F.col("song").cast(song_type))
    tile_songs = tile_songs.mapInArrow(
        partial(assign_songs_to_tiles, side=grid_size), f"tile int, song {song_type}"
    )
    tile_rows = histories.mapInArrow(
        partial(split_histories_by_tile, side=grid_size), "tile int, songs array<int>"
    )
    tile_rows = tile_rows.unionByName(tile_songs, allowMissingColumns=True)
    tiles = tile_rows.repartitionById(grid_size * (grid_size + 1), "tile")
    return tiles.mapInArrow(partial(closest_in_tile, k=k, key="number"), COUNTED)


def _next_prime(lower_bound: int) -> int:
    return next(
        n
        for n in count(max(lower_bound, 2))
        if all(n % divisor for divisor in range(2, n))
    )


def _top_k_by_mask(songs: DataFrame, k: int) -> DataFrame:
    """Return each song's top candidates, counting only heavy users as shared listeners.

    Both broadcasts have at most ``k`` + 1 rows for each of the 2 ** ``HEAVY_USERS`` masks.
    """
    songs = songs.select("song", "song.mask").filter("mask != 0")
    candidates = top_k_per_key(songs, "mask", ["song"], k + 1, "place").selectExpr(
        "song AS other"
    )
    masks = songs.select("mask", F.struct("mask").alias("song")).distinct()
    matches = masks.join(F.broadcast(candidates), _count_shared_heavy_users() > 0)
    order = _similarity_order(
        _count_shared_heavy_users(), "other.listeners", f"other.{SONG}"
    )
    top_matches = top_k_per_key(matches, "mask", order, k + 1, "place")
    pairs = songs.join(F.broadcast(top_matches.select("mask", "other")), "mask").filter(
        "song != other"
    )
    return pairs.select(
        F.col(f"song.{SONG}").alias("id"),
        "song.listeners",
        F.col(f"other.{SONG}").alias("other_id"),
        F.col("other.listeners").alias("other_listeners"),
        _count_shared_heavy_users().alias("shared"),
    )


def _count_shared_heavy_users() -> Column:
    return F.bit_count(F.col("song.mask").bitwiseAND(F.col("other.mask")))


def _similarity_order(shared: Column, listeners: str, song: str) -> list[Column]:
    """Return similarity sort keys, using a single division of integers so rounding preserves ties."""
    return [(shared * shared / F.col(listeners)).desc(), F.col(song)]
