"""Combine, merge and aggregate plays from the listening history and the stream log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.measures import TEST_TENTHS, is_held_out, sum_or_zero
from playmill.schemas import COUNT, PLAYS, ENTITY_TYPE_NAMES, SONG, USER

PLAY_FIELDS = ("tid", USER, SONG, COUNT)
HISTORY = "history"
STREAM = "stream"


def has_ids() -> Column:
    """Return whether a play has non-null numeric user and song IDs."""
    return F.col(USER).isNotNull() & F.col(SONG).isNotNull()


def is_valid_play() -> Column:
    """Return whether a play has the fields required for training: user, song and count."""
    return has_ids() & F.col(COUNT).isNotNull()


def has_origin(origin: str) -> Column:
    """Match :func:`union_history_and_log` rows by origin (``HISTORY`` or ``STREAM``)."""
    return F.col("origin") == origin


def union_history_and_log(history: DataFrame, log: DataFrame) -> DataFrame:
    """Union the history and the log by column name, tagging each row with its ``origin``."""
    return history.select(*PLAY_FIELDS, F.lit(HISTORY).alias("origin")).unionByName(
        log.select(*PLAY_FIELDS, F.lit(STREAM).alias("origin"))
    )


def split(
    plays: DataFrame, test_tenths: int = TEST_TENTHS
) -> tuple[DataFrame, DataFrame]:
    """Split plays into a training set and a held-out test set."""
    held_out = is_held_out(test_tenths)
    return plays.filter(~held_out), plays.filter(held_out)


def aggregate_by_entity(plays: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate per user and per song in one pass, keyed by ``side`` and ``entity_id``."""
    entity_type = F.when(F.grouping(USER) == 0, ENTITY_TYPE_NAMES[USER]).otherwise(
        ENTITY_TYPE_NAMES[SONG]
    )
    grouped = plays.groupingSets([[USER], [SONG]], USER, SONG)
    entity_id = F.coalesce(USER, SONG).alias("entity_id")
    return grouped.agg(entity_type.alias("side"), entity_id, *agg_exprs).drop(
        USER, SONG
    )


def is_entity_type(key: str) -> Column:
    """Match :func:`aggregate_by_entity` rows of the entity type ``key`` (user or song)."""
    return F.col("side") == ENTITY_TYPE_NAMES[key]


def select_entity_type(entities: DataFrame, key: str) -> DataFrame:
    """Select the user or song rows of :func:`aggregate_by_entity`, renaming the ID to ``key``."""
    return (
        entities.filter(is_entity_type(key))
        .drop("side")
        .withColumnRenamed("entity_id", key)
    )


def union_entities(users: DataFrame, songs: DataFrame) -> DataFrame:
    """Union per-user and per-song rows, keyed by ``side`` and ``entity_id``."""

    def to_entity_rows(df: DataFrame, key: str) -> DataFrame:
        labelled = df.select(F.lit(ENTITY_TYPE_NAMES[key]).alias("side"), "*")
        return labelled.withColumnRenamed(key, "entity_id")

    return to_entity_rows(users, USER).unionByName(to_entity_rows(songs, SONG))


def merge_log(history: DataFrame, log: DataFrame) -> DataFrame:
    """Upsert the log into the history, giving one row per (tid, user, song) with its ``outcome``.

    Duplicates within each table resolve to the highest count, and the log takes precedence.
    """
    plays = (
        union_history_and_log(history, log)
        .groupBy("tid", USER, SONG)
        .agg(
            F.bool_or(has_origin(HISTORY)).alias("is_stored"),
            F.bool_or(has_origin(STREAM)).alias("is_logged"),
            F.max(F.when(has_origin(HISTORY), F.col(COUNT))).alias("stored"),
            F.max(F.when(has_origin(STREAM), F.col(COUNT))).alias("logged"),
        )
    )
    merged_count = F.when(F.col("is_logged"), F.col("logged")).otherwise(
        F.col("stored")
    )
    outcome = merge_status(F.col("is_stored"), merged_count.eqNullSafe(F.col("stored")))
    return plays.select("tid", USER, SONG, merged_count.alias(COUNT), outcome)


def merge_status(was_stored: Column, is_unchanged: Column) -> Column:
    """Return a row's merge outcome: ``inserted``, ``kept`` or ``updated``."""
    outcome = (
        F.when(~was_stored, "inserted").when(is_unchanged, "kept").otherwise("updated")
    )
    return outcome.alias("outcome")


def count_quality_issues(plays: DataFrame) -> DataFrame:
    """Return a one-row summary of missing and invalid values, duplicates and row ID conflicts."""
    conditions = {
        "total_rows": F.lit(True),
        "no_user": F.isnull(USER),
        "no_song": F.isnull(SONG),
        "no_count": F.isnull(COUNT),
        "not_positive": F.col(COUNT) <= 0,
        "usable_rows": is_valid_play(),
    }
    distinct_rows = plays.groupBy(*PLAYS.names).agg(F.count("*").alias("copies"))
    counts_by_tid = distinct_rows.groupBy("tid").agg(
        F.count("*").alias("variants"),
        *(
            F.sum(F.when(cond, F.col("copies"))).alias(name)
            for name, cond in conditions.items()
        ),
    )
    return counts_by_tid.agg(
        *(sum_or_zero(name).alias(name) for name in conditions),
        sum_or_zero(F.col("total_rows") - F.col("variants")).alias("copied_rows"),
        F.count_if(F.col("variants") > 1).alias("clashing_tids"),
    )
