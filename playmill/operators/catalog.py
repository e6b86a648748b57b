"""Song catalog lookups, upserts and reconciliation against the plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.operators.history import merge_status
from playmill.operators.lookup import Dimension, attach
from playmill.operators.numbering import index_by_frequency
from playmill.operators.ordering import first_per_key
from playmill.runtime import pin, checkpoint_to_parquet, run_concurrently
from playmill.schemas import SONG

DETAIL_COLUMNS = ("title", "release_name", "artist_name", "release_year")
CAPTION_COLUMNS = ("title", "artist_name")


def build_song_lookup(songs: DataFrame, key: str, *columns: str) -> Dimension:
    """Build a lookup of ``columns``, deduplicated on ``key`` by keeping the lowest ``mid``."""
    return Dimension.pinned(
        first_per_key(songs, key, ["mid"]).select(key, *columns), key
    )


def get_latest_entries(records: DataFrame) -> DataFrame:
    """Return the latest delivered record for each song, which supersedes any earlier ones."""
    return first_per_key(records, "song_id", [F.desc("line_id")])


def upsert_songs(songs: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert song details, returning one row per song and preserving its ``mid`` and index."""
    details = F.struct(*DETAIL_COLUMNS)
    existing = first_per_key(songs, "song_id", ["mid"]).select(
        "song_id", "mid", SONG, details.alias("stored")
    )
    incoming = get_latest_entries(updates).select(
        "song_id", F.col("mid").alias("delivered_mid"), details.alias("delivered")
    )
    merged_details = F.coalesce("delivered", "stored")
    return existing.join(incoming, "song_id", "full").select(
        "song_id",
        F.coalesce("mid", "delivered_mid").alias("mid"),
        *(merged_details[name].alias(name) for name in DETAIL_COLUMNS),
        SONG,
        merge_status(F.isnotnull("stored"), merged_details == F.col("stored")),
    )


def full_outer_join_entries(
    recommendations: DataFrame, entries: DataFrame
) -> DataFrame:
    """Full outer join recommendations and catalog entries on the song index.

    Spark can neither broadcast a full outer join nor split its skewed keys, and popular songs are
    recommended to most users. The join is therefore rewritten as a left join plus an anti join.
    """
    recommendations, catalog = run_concurrently(
        entries.sparkSession,
        lambda: checkpoint_to_parquet(recommendations),
        lambda: Dimension.pinned(entries, SONG),
    )
    unmatched = attach(
        catalog.rows, Dimension.of_keys(recommendations, SONG), how="left_anti"
    )
    return attach(recommendations, catalog).unionByName(
        unmatched, allowMissingColumns=True
    )


def _aggregate_song_ids(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Summarize play counts, catalog membership and indices per song id in a single aggregation."""
    is_play, song_index = F.col("played"), F.col(SONG)
    combined = plays.select("song_id", SONG, F.lit(True).alias("played")).unionByName(
        songs.select("song_id", SONG, F.lit(False).alias("played"))
    )
    return (
        combined.filter(F.isnotnull("song_id"))
        .groupBy("song_id")
        .agg(
            F.count_if(is_play).alias("play_rows"),
            F.bool_or(~is_play).alias("in_catalog"),
            F.min(F.when(is_play, song_index)).alias("play_number"),
            F.min(F.when(~is_play, song_index)).alias("catalog_number"),
            (F.min(song_index) < F.max(song_index)).alias("numbers_differ"),
        )
    )


def reindex_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Assign a ``song_index`` shared by the plays and the catalog; null for unplayed songs."""
    song_ids = _aggregate_song_ids(plays, songs).select(
        "song_id", "play_rows", "in_catalog"
    )
    song_index = F.when(F.col("play_rows") > 0, F.col("place")).alias("song_index")
    indexed = index_by_frequency(song_ids, "song_id", "place")
    return indexed.select("song_id", "play_rows", song_index, "in_catalog")


def audit_song_indices(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Report whether each song id has a consistent index across the plays and the catalog."""
    status = (
        F.when(F.col("play_rows") == 0, "never_played")
        .when(~F.col("in_catalog"), "not_in_catalog")
        .when(F.isnull("play_number") | F.isnull("catalog_number"), "unnumbered")
        .when(F.col("numbers_differ"), "conflict")
        .otherwise("ok")
    )
    return _aggregate_song_ids(plays, songs).select(
        "song_id", "play_number", "catalog_number", "play_rows", status.alias("verdict")
    )


def repair_song_indices(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Deduplicate catalog entries and assign each the lowest index its song has in the plays.

    If there is none, the entry keeps its current index, unless the plays use it for another song.
    The ``outcome`` is ``kept``, ``numbered``, ``corrected`` or ``withdrawn``.
    """
    id_mappings = pin(plays.select("song_id", SONG).dropna().distinct())
    index_lookup, used_indices = run_concurrently(
        plays.sparkSession,
        lambda: Dimension.pinned(
            id_mappings.groupBy("song_id").agg(F.min(SONG).alias("own")), "song_id"
        ),
        lambda: Dimension.pinned(
            id_mappings.groupBy(SONG).agg(F.count("*").alias("owners")), SONG
        ),
    )
    is_index_in_use = F.isnotnull("owners") & F.isnotnull("song_id")
    repaired_index = F.coalesce("own", F.when(~is_index_in_use, F.col(SONG)))
    outcome = (
        F.when(repaired_index.eqNullSafe(F.col(SONG)), "kept")
        .when(F.isnull(SONG), "numbered")
        .when(repaired_index.isNull(), "withdrawn")
        .otherwise("corrected")
    )
    entries = attach(songs.distinct(), index_lookup, used_indices, source=songs)
    return entries.select(
        "mid",
        "song_id",
        *DETAIL_COLUMNS,
        repaired_index.alias(SONG),
        outcome.alias("outcome"),
    )
