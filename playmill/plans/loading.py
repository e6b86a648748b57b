"""Jobs that ingest delivered files and logged plays into the play store and song catalog."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playmill.operators import catalog, history
from playmill.operators.deliveries import PLAYS_CSV_LAYOUT, SONGS_CSV_LAYOUT, Delivery
from playmill.operators.lookup import Dimension, attach
from playmill.operators.numbering import (
    count_ids,
    extend_id_mapping,
    build_id_mapping,
    exclude_stored_plays,
    index_by_frequency,
    apply_id_mappings,
)
from playmill.runtime import new_run_dir, checkpoint_to_parquet, run_concurrently
from playmill.schemas import DELIVERED_SONGS, SONG, SONGS, USER, conform_to_schema
from playmill.sources.csv_files import export_csv, import_csv
from playmill.sources.documents import Collection
from playmill.sources.inputs import InputTables
from playmill.sources.tables import Table, save


def parse_deliveries(play_lines: DataFrame, song_lines: DataFrame) -> list[Delivery]:
    """Parse and materialize both deliveries so that repeated reads do not parse them again."""
    return run_concurrently(
        play_lines.sparkSession,
        Delivery.parse(play_lines, PLAYS_CSV_LAYOUT).pinned,
        Delivery.parse(song_lines, SONGS_CSV_LAYOUT).pinned,
    )


def quarantine(output: str, *deliveries: Delivery) -> DataFrame:
    """Write the deliveries' malformed lines to ``output/rejects``."""
    return save(_union_deliveries(Delivery.rejects, deliveries), f"{output}/rejects")


def save_catalog(songs: Delivery, song_mapping: Dimension, output: str) -> DataFrame:
    """Write the delivered songs to ``output/songs`` with the same numeric IDs as the plays."""
    return save(
        conform_to_schema(attach(songs.records(), song_mapping), SONGS),
        f"{output}/songs",
    )


def run_load_plays(play_lines: DataFrame, output: str) -> DataFrame:
    """Write a new play store to ``output/plays``, with users and songs indexed by frequency."""
    delivery = Delivery.parse(play_lines, PLAYS_CSV_LAYOUT).pinned()
    plays = delivery.records()
    user_mapping, song_mapping, _ = run_concurrently(
        plays.sparkSession,
        lambda: build_id_mapping(plays, USER),
        lambda: build_id_mapping(plays, SONG),
        lambda: quarantine(output, delivery),
    )
    return save(apply_id_mappings(plays, user_mapping, song_mapping), f"{output}/plays")


def run_load_songs(
    song_lines: DataFrame, play_lines: DataFrame, output: str
) -> DataFrame:
    """Write a new catalog to ``output/songs``.

    Numeric song IDs come from the delivered plays. Indexing the catalog independently would
    assign the same ID to different songs in the two tables.
    """
    plays, songs = parse_deliveries(play_lines, song_lines)
    stored_songs, _ = run_concurrently(
        song_lines.sparkSession,
        lambda: save_catalog(songs, build_id_mapping(plays.records(), SONG), output),
        lambda: quarantine(output, plays, songs),
    )
    return stored_songs


def run_append_plays(
    play_lines: DataFrame, play_store: DataFrame, log: DataFrame, output: str
) -> DataFrame:
    """Append a delivery's new plays to ``output/plays`` and return them.

    If the store does not exist, it is initialized from ``play_store``. Existing numeric IDs never
    change and plays that are already stored are skipped, so loading a delivery is idempotent.
    """
    spark = play_lines.sparkSession
    store = Table(spark, f"{output}/plays")
    delivery, stored_plays = run_concurrently(
        spark,
        Delivery.parse(play_lines, PLAYS_CSV_LAYOUT).pinned,
        lambda: store.append(play_store, number=0).read(),
    )
    new_plays, _ = run_concurrently(
        spark,
        lambda: checkpoint_to_parquet(
            exclude_stored_plays(delivery.records(), stored_plays)
        ),
        lambda: quarantine(output, delivery),
    )
    user_mapping, song_mapping = run_concurrently(
        spark,
        lambda: extend_id_mapping(new_plays, USER, stored_plays, log),
        lambda: extend_id_mapping(new_plays, SONG, stored_plays, log),
    )
    return store.append(
        apply_id_mappings(new_plays, user_mapping, song_mapping)
    ).last_appended()


def run_upsert_songs(song_lines: DataFrame, songs: DataFrame, output: str) -> DataFrame:
    """Upsert the delivered songs into the catalog and write it to ``output/songs``."""
    delivery = Delivery.parse(song_lines, SONGS_CSV_LAYOUT).pinned()
    merged, _ = run_concurrently(
        songs.sparkSession,
        lambda: save(
            catalog.upsert_songs(songs, delivery.records()), f"{output}/songs"
        ),
        lambda: quarantine(output, delivery),
    )
    return merged


def run_merge_log(plays: DataFrame, log: DataFrame, output: str) -> DataFrame:
    """Merge the consumer log into the history and write the result to ``output/history``."""
    return save(history.merge_log(plays, log), f"{output}/history")


def run_to_collection(table: DataFrame, collection: Collection) -> None:
    """Overwrite a document collection with the rows of ``table``; reruns are idempotent."""
    collection.replace(table)


def load_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered play files into a new play store with numeric user and song IDs."""
    return run_load_plays(
        InputTables(spark, data_dir).play_lines(), new_run_dir(spark, "load-plays")
    )


def load_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered song files into a new catalog, using the delivered plays' numeric IDs."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "load-songs")
    return run_load_songs(inputs.song_lines(), inputs.play_lines(), output)


def append_play_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the delivery's new plays, keeping numeric user and song IDs stable."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "append-plays")
    return run_append_plays(inputs.play_lines(), inputs.plays(), inputs.log(), output)


def upsert_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the catalog and return one current record per song."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "upsert-songs")
    return run_upsert_songs(inputs.song_lines(), inputs.songs(), output)


def merge_stream_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into the history, deduplicating replayed records."""
    inputs = InputTables(spark, data_dir)
    return run_merge_log(inputs.plays(), inputs.log(), new_run_dir(spark, "merge-log"))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines of both deliveries, each with its rejection reason."""
    return quarantine(
        new_run_dir(spark, "quarantine"), *_load_deliveries(spark, data_dir)
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped, rejected and accepted lines, and duplicate IDs, per delivered file."""
    return _union_deliveries(Delivery.audit, _load_deliveries(spark, data_dir))


def songs_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as CSV files and read them back."""
    export_path = new_run_dir(spark, "song-export")
    export_csv(
        conform_to_schema(InputTables(spark, data_dir).songs(), DELIVERED_SONGS),
        export_path,
    )
    return import_csv(spark, export_path, DELIVERED_SONGS)


def index_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indices to all users, most active first."""
    counts = count_ids(InputTables(spark, data_dir).plays(), "user_id")
    return index_by_frequency(counts, "user_id", "user_index")


def index_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indices to played songs, most played first, and join to the catalog."""
    inputs = InputTables(spark, data_dir)
    return catalog.reindex_songs(inputs.plays(), inputs.songs())


def _load_deliveries(spark: SparkSession, data_dir: str) -> tuple[Delivery, Delivery]:
    inputs = InputTables(spark, data_dir)
    return (
        Delivery.parse(inputs.play_lines(), PLAYS_CSV_LAYOUT),
        Delivery.parse(inputs.song_lines(), SONGS_CSV_LAYOUT),
    )


def _union_deliveries(
    to_df: Callable[[Delivery], DataFrame], deliveries: tuple[Delivery, ...]
) -> DataFrame:
    return reduce(DataFrame.unionByName, map(to_df, deliveries))
