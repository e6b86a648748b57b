"""Integration jobs for document collections and Spark ML scoring applications."""

import logging

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from playmill.functions.lists import unnest
from playmill.functions.measures import dot, is_missing, sum_or_zero
from playmill.operators.factors import FactorModel
from playmill.operators.history import union_entities, union_history_and_log
from playmill.operators.lookup import attach
from playmill.operators.matrix import TrainingSet
from playmill.operators.numbering import build_id_mapping, apply_id_mappings
from playmill.operators.recommending import DEFAULT_NUM_CANDIDATES
from playmill.operators.search import MATCHES, VectorIndex
from playmill.operators.training import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from playmill.plans.loading import parse_deliveries, quarantine
from playmill.plans.producers import run_export
from playmill.plans.training import train_and_publish
from playmill.runtime import new_run_dir, run_concurrently
from playmill.schemas import (
    COUNT,
    FEATURES,
    LOGGED_PLAYS,
    PLAYS,
    PREDICTION,
    SONG,
    SONG_RANK,
    SONGS,
    USER,
    conform_to_schema,
    build_schema,
)
from playmill.sources.commits import CommitLog
from playmill.sources.documents import Collection
from playmill.sources.inputs import InputTables
from playmill.sources.models import (
    read_spark_ml_model,
    find_out_of_range_ids,
    write_spark_ml_model,
)
from playmill.sources.services import Services
from playmill.sources.topics import FolderTopic

LIST_DOCUMENTS = build_schema(
    newuserid=LongType(),
    fitted_rows=LongType(),
    recommendations=ArrayType(
        build_schema(newsongid=LongType(), prediction=DoubleType())
    ),
)
# Error tolerance for a float32 dot product, relative to the product of the vector norms.
SINGLE_PRECISION = 1e-5

logger = logging.getLogger(__name__)


def run_load_and_publish(
    play_lines: DataFrame, song_lines: DataFrame, output: str
) -> DataFrame:
    """Load both deliveries into the ``plays`` and ``songs`` collections and publish the plays.

    Returns per-song counts from the collections and the topic. Each run publishes to a new
    directory under ``output/topic``, which becomes visible only when complete.
    """
    spark = play_lines.sparkSession
    services = Services(spark, stand_in_folder=f"{output}/collections")
    play_collection = services.collection("plays")
    song_collection = services.collection("songs")
    plays, songs = parse_deliveries(play_lines, song_lines)
    user_mapping, song_mapping, _ = run_concurrently(
        spark,
        lambda: build_id_mapping(plays.records(), USER),
        lambda: build_id_mapping(plays.records(), SONG),
        lambda: quarantine(output, plays, songs),
    )
    run_concurrently(
        spark,
        lambda: play_collection.replace(
            apply_id_mappings(plays.records(), user_mapping, song_mapping)
        ),
        lambda: song_collection.replace(
            conform_to_schema(attach(songs.records(), song_mapping), SONGS)
        ),
    )
    stored_plays = play_collection.read(PLAYS)
    topic_path = CommitLog(spark, f"{output}/topic").renew(
        lambda path: run_export(stored_plays, FolderTopic(spark, path))
    )
    return _reconcile_song_counts(
        stored_plays,
        song_collection.read(SONGS),
        FolderTopic(spark, topic_path).records(),
    )


def _reconcile_song_counts(
    plays: DataFrame, songs: DataFrame, messages: DataFrame
) -> DataFrame:
    """Aggregate document and message counts per song for reconciliation.

    Messages identify songs by numeric ID. The join is null-safe because a play without a song
    has neither a string ID nor a numeric ID.
    """
    fields = (
        F.split_part("msg_value", F.lit(","), F.lit(n)).try_cast("double")
        for n in (1, 2, 3)
    )
    published = conform_to_schema(
        messages.select(*fields).toDF(USER, SONG, COUNT), LOGGED_PLAYS[:3]
    )
    published = published.groupBy(F.col(SONG).alias("sent_song")).agg(
        F.count("*").alias("messages"),
        F.count_distinct(USER).alias("listeners"),
        F.sum(COUNT).alias("listen_sum"),
    )
    play_counts = plays.groupBy("song_id", SONG).agg(
        F.count("*").alias("play_documents")
    )
    song_counts = songs.groupBy("song_id", SONG).agg(
        F.count("*").alias("song_documents")
    )
    play_counts = play_counts.join(
        published, F.col(SONG).eqNullSafe(F.col("sent_song")), "left"
    )
    metric_cols = (
        "play_documents",
        "song_documents",
        "messages",
        "listeners",
        "listen_sum",
    )
    grouped = play_counts.unionByName(song_counts, allowMissingColumns=True).groupBy(
        "song_id", SONG
    )
    return grouped.agg(*(sum_or_zero(name).alias(name) for name in metric_cols))


def run_collection_lists(
    plays: DataFrame,
    log: DataFrame,
    collection: Collection,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    candidates: int = DEFAULT_NUM_CANDIDATES,
) -> DataFrame:
    """Train on the history and log, and store one recommendation document per user.

    Publishes the model to ``output/models``. Returns one row per stored recommendation.
    """
    training_set = TrainingSet(union_history_and_log(plays, log), settings.implicit)
    model = train_and_publish(training_set, output, settings)
    user_factors = model.users.with_rows(
        model.users.rows.join(training_set.entities(USER), USER)
    )
    recommendations = VectorIndex(model.songs).search(user_factors, candidates)
    collection.replace(
        recommendations.withColumnRenamed(MATCHES, "recommendations"), USER
    )
    exploded = unnest(collection.read(LIST_DOCUMENTS), "recommendations", SONG_RANK)
    return exploded.select(USER, SONG_RANK, SONG, PREDICTION, "fitted_rows")


def run_export_model(model: FactorModel, log: DataFrame, output: str) -> DataFrame:
    """Export a model for Spark ML's ``ALSModel.load`` and return the re-imported vectors.

    Writes to a new directory under ``output`` and logs its path. It replaces the previous export
    only once Spark ML's predictions on ``log`` match the source model's. If any ID exceeds 32
    bits, nothing is written and only those IDs are returned, with outcome ``too_wide``.
    """
    spark = log.sparkSession
    out_of_range_ids = find_out_of_range_ids(model)
    if not out_of_range_ids.isEmpty():
        logger.error("not exported: the model has ids beyond 32 bits")
        null_vector = F.lit(None).cast("array<float>")
        return out_of_range_ids.withColumns(
            {FEATURES: null_vector, "outcome": F.lit("too_wide")}
        )

    def write_and_validate(path: str) -> None:
        write_spark_ml_model(model, path)
        if mismatch_count := _count_prediction_mismatches(
            model, ALSModel.read().session(spark).load(path), log
        ):
            raise ValueError(
                f"the export in {path} predicts {mismatch_count} plays differently"
            )

    export_path = CommitLog(spark, output).renew(write_and_validate)
    logger.info("exported to %s", export_path)
    imported_model = read_spark_ml_model(spark, export_path)
    vectors = union_entities(imported_model.users.rows, imported_model.songs.rows)
    return vectors.withColumn("outcome", F.lit("exported"))


def _count_prediction_mismatches(
    model: FactorModel, exported_model: ALSModel, plays: DataFrame
) -> int:
    """Count plays where the two models' predictions differ by more than the float32 tolerance.

    IDs beyond 32 bits are skipped: Spark ML rejects them, and an exportable model contains none.
    """
    int_pairs = plays.select(
        *(F.col(key).try_cast("int") for key in (USER, SONG))
    ).dropna()
    user_vec = model.users.column
    song_vec = model.songs.column
    dim = model.users.length
    scored = exported_model.transform(
        attach(int_pairs, model.users.dimension(), model.songs.dimension())
    )
    expected = dot(user_vec, song_vec, dim)
    actual = F.col(PREDICTION)
    tolerance = SINGLE_PRECISION * F.sqrt(
        dot(user_vec, user_vec, dim) * dot(song_vec, song_vec, dim)
    )
    return scored.filter(
        ~F.coalesce(F.abs(expected - actual) <= tolerance, is_missing(actual))
    ).count()


def collection_load_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries into collections, publish the plays, and reconcile counts per song."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "load-collections")
    return run_load_and_publish(inputs.play_lines(), inputs.song_lines(), output)


def collection_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history and log as collections and build a recommendations collection from them."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "collection-lists")
    services = Services(spark, stand_in_folder=f"{output}/collections")
    history, log, recommendations = map(
        services.collection, ("history", "log", "recommendations")
    )
    run_concurrently(
        spark,
        lambda: history.replace(inputs.plays()),
        lambda: log.replace(inputs.log()),
    )
    return run_collection_lists(
        history.read(LOGGED_PLAYS), log.read(LOGGED_PLAYS), recommendations, output
    )


def model_exchange_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored model in Spark ML format and re-import it."""
    inputs = InputTables(spark, data_dir)
    return run_export_model(
        inputs.model(), inputs.log(), new_run_dir(spark, "model-export")
    )
