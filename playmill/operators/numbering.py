"""Map string IDs to dense numeric IDs for model training, most frequent first.

Spark ML's ``StringIndexer`` produces the same indices but holds every ID in a single process's
memory; here the mapping stays in a DataFrame.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.operators.lookup import Dimension, attach
from playmill.operators.ordering import add_row_numbers
from playmill.runtime import pin, checkpoint_to_parquet, run_concurrently
from playmill.schemas import DELIVERED_PLAYS, PLAYS, SONG, USER

STRING_ID_COLUMNS = {USER: "user_id", SONG: "song_id"}


def count_ids(plays: DataFrame, string_id_col: str) -> DataFrame:
    """Count the rows for each non-null ID as ``play_rows``."""
    plays_with_id = plays.filter(F.isnotnull(string_id_col))
    return plays_with_id.groupBy(string_id_col).agg(F.count("*").alias("play_rows"))


def index_by_frequency(
    counts: DataFrame, string_id_col: str, output_col: str, start: int = 0
) -> DataFrame:
    """Index IDs by descending ``play_rows``, breaking ties by the ID's byte order."""
    return add_row_numbers(
        counts, [F.desc("play_rows"), string_id_col], output_col, start
    )


def build_id_mapping(plays: DataFrame, key: str) -> Dimension:
    """Map the user or song string IDs in ``plays`` to new numeric IDs starting at 0."""
    string_id_col = STRING_ID_COLUMNS[key]
    mapping = index_by_frequency(count_ids(plays, string_id_col), string_id_col, key)
    return Dimension.measured(mapping.select(string_id_col, key), string_id_col)


def extend_id_mapping(
    plays: DataFrame, key: str, stored: DataFrame, log: DataFrame
) -> Dimension:
    """Map the IDs in ``plays``, reusing stored numeric IDs and assigning new ones after them.

    New IDs also start above those in ``log``, whose users and songs have no string ID yet.
    """
    string_id_col = STRING_ID_COLUMNS[key]
    existing_mapping = stored.groupBy(string_id_col).agg(F.min(key).alias(key))
    ids, (max_id,) = run_concurrently(
        plays.sparkSession,
        lambda: pin(
            count_ids(plays, string_id_col).join(
                existing_mapping, string_id_col, "left"
            )
        ),
        lambda: stored.select(key).unionByName(log.select(key)).agg(F.max(key)).first(),
    )
    next_id = 0 if max_id is None else max_id + 1
    new_mapping = index_by_frequency(
        ids.filter(F.isnull(key)), string_id_col, key, next_id
    )
    mapping = ids.filter(F.isnotnull(key)).unionByName(new_mapping)
    return Dimension.measured(mapping.select(string_id_col, key), string_id_col)


def apply_id_mappings(
    plays: DataFrame, user_mapping: Dimension, song_mapping: Dimension
) -> DataFrame:
    """Convert incoming plays to the play store schema; null string IDs get null numeric IDs."""
    return attach(plays, user_mapping, song_mapping).select(*PLAYS.names)


def backfill_numeric_ids(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Backfill a numeric ID for every stored string ID, joining only the rows missing one."""
    is_unmapped = {
        key: F.isnull(key) & F.isnotnull(string_id_col)
        for key, string_id_col in STRING_ID_COLUMNS.items()
    }
    needs_backfill = is_unmapped[USER] | is_unmapped[SONG]
    unmapped_plays = checkpoint_to_parquet(stored.filter(needs_backfill))

    def build_lookup(key: str) -> Dimension:
        mapping = extend_id_mapping(
            unmapped_plays.filter(is_unmapped[key]), key, stored, log
        )
        return replace(
            mapping, rows=mapping.rows.withColumnRenamed(key, f"found_{key}")
        )

    lookups = run_concurrently(
        stored.sparkSession, lambda: build_lookup(USER), lambda: build_lookup(SONG)
    )
    backfilled = attach(unmapped_plays, *lookups).withColumns(
        {k: F.coalesce(k, f"found_{k}") for k in STRING_ID_COLUMNS}
    )
    return stored.filter(~needs_backfill).unionByName(
        backfilled.select(*stored.columns)
    )


def exclude_stored_plays(plays: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming plays that are not already stored, using null-safe equality.

    The store is first filtered to the incoming row IDs, which avoids shuffling it when those IDs
    can be broadcast.
    """
    play_struct = F.struct(*DELIVERED_PLAYS.names).alias("play")
    candidates = attach(
        stored, Dimension.of_keys(plays, "tid"), how="left_semi"
    ).select(play_struct)
    new_plays = attach(
        plays.select(play_struct),
        Dimension.of_keys(candidates, "play"),
        how="left_anti",
    )
    return new_plays.select("play.*")
