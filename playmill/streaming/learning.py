"""Streaming consumers that retrain the model and refresh its recommendations."""

import logging
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.functions.lists import unnest
from playmill.operators.factors import FactorModel, Factors, fill_cold_start_predictions
from playmill.operators.history import union_history_and_log
from playmill.operators.matrix import TrainingSet
from playmill.operators.ordering import add_running_sum
from playmill.operators.recommending import (
    DEFAULT_NUM_CANDIDATES,
    DEFAULT_TOP_K,
    recommend_songs_for_users,
)
from playmill.operators.scoring import BatchScorer, FactorLookup
from playmill.operators.search import MATCHES, VectorIndex
from playmill.operators.training import DEFAULT_TRAINING_SETTINGS, TrainingSettings, fit
from playmill.runtime import new_run_dir, pin
from playmill.schemas import FEATURES, PREDICTION, SONG, SONG_RANK, USER
from playmill.sources.inputs import InputTables
from playmill.sources.models import ModelStore
from playmill.sources.tables import MergeRule, Table
from playmill.sources.topics import Topic
from playmill.streaming.consumers import (
    LOG_COLUMNS,
    SCORING_INTERVAL,
    PlayLog,
    earlier_entries,
    start_with_rejects,
)
from playmill.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_INTERVAL,
    INITIAL_WRITE_NUMBER,
    Consumer,
    Interval,
    with_arrival_watermark,
    period_start,
    start_consumer,
    start_upserts,
    read_valid_plays,
)

RETRAIN_EVERY = 10
DAY_SECONDS = 86_400

logger = logging.getLogger(__name__)


def reaches_multiple(
    size: int | Column, rows_added: int | Column, step: int
) -> bool | Column:
    """Check whether growing by ``rows_added`` to ``size`` hit or passed a multiple of ``step``."""
    return size % step < rows_added


def start_retraining(
    topic: Topic,
    plays: DataFrame,
    log: DataFrame,
    output: str,
    interval: Interval = SCORING_INTERVAL,
    retrain_every: int = RETRAIN_EVERY,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    candidates: int = DEFAULT_NUM_CANDIDATES,
) -> Consumer:
    """Append plays to the log and retrain on history plus log every ``retrain_every`` plays.

    Each model is published to ``output/models`` and its recommendations overwrite
    ``output/recommendations``. Both are versioned by the log's row count, so an interrupted
    retraining run resumes at the first incomplete step.
    """
    play_log = PlayLog(topic.spark, output)
    play_log.append(earlier_entries(log), INITIAL_WRITE_NUMBER)
    models = ModelStore(topic.spark, f"{output}/models")
    recs_table = Table(topic.spark, f"{output}/recommendations")

    def retrain(log_rows: int) -> None:
        if recs_table.has(log_rows):
            return
        if log_rows not in models.versions():
            training_set = TrainingSet(
                union_history_and_log(plays, play_log.plays.read()), settings.implicit
            )
            metadata = {"trained_rows": training_set.row_count, **asdict(settings)}
            models.save(fit(training_set, settings), log_rows, **metadata)
        models.make_current(log_rows)
        model = models.load(log_rows)
        trained_rows = models.notes(log_rows)["trained_rows"]
        recs_df = recommend_songs_for_users(model.users, model.songs, candidates)
        output_df = recs_df.withColumn(
            "trained_rows", F.lit(trained_rows).cast("bigint")
        )
        recs_table.replace(output_df, log_rows)

    def write_plays(batch_df: DataFrame, write_number: int) -> None:
        play_log.append(batch_df, write_number)
        log_stats = play_log.size.read().first()
        if reaches_multiple(log_stats.log_rows, log_stats.last_added, retrain_every):
            retrain(log_stats.log_rows)

    def train_final_model() -> None:
        retrain(play_log.size.read().first().log_rows)

    return start_with_rejects(
        topic, output, interval, write_plays, recs_table.read, at_end=train_final_model
    )


def start_retrain_schedule(
    topic: Topic,
    log: DataFrame,
    output: str,
    interval: Interval = DEFAULT_INTERVAL,
    retrain_every: int = RETRAIN_EVERY,
) -> Consumer:
    """Track the log's row count in one-second windows and flag those where retraining is due."""
    plays = with_arrival_watermark(read_valid_plays(topic, output), topic)
    window = F.window("arrived_at", "1 second")
    windowed_df = plays.groupBy(window).agg(F.count("*").alias("batch_rows"))
    counts_df = windowed_df.select(
        F.col("window.start").alias("batch_start"), "batch_rows"
    )

    def add_retrain_schedule(df: DataFrame) -> DataFrame:
        totals_df = add_running_sum(
            df, ["batch_start"], "batch_rows", "stored_rows", log.count()
        )
        is_due = reaches_multiple(
            F.col("stored_rows"), F.col("batch_rows"), retrain_every
        )
        return totals_df.withColumn("retrain_due", is_due)

    return start_upserts(
        counts_df, ["batch_start"], output, interval, add_retrain_schedule
    )


class DailyBatchScorer:
    """Scores the stored ``arrivals`` by day, using a model trained on all preceding days.

    Each day's pending plays are appended in one write to ``scored``, or to ``set_aside`` if the day
    arrived too late to get a model version. The rows include their day and batch number, which
    lets the scorer recover its progress after a restart.
    """

    def __init__(
        self,
        first: FactorModel,
        history_df: DataFrame,
        output: str,
        settings: TrainingSettings,
    ):
        spark = history_df.sparkSession
        self._first = first
        self._past = history_df
        self._settings = settings
        self.arrivals, self.scored, self.set_aside = (
            Table(spark, f"{output}/{name}")
            for name in ("arrivals", "scored", "set_aside")
        )
        self._store = ModelStore(spark, f"{output}/models")
        self._scorer = BatchScorer()
        self._days = [
            self._store.notes(version)["day"] for version in self._store.versions()
        ]
        self._next_batch, self._done = 0, {}
        for table in filter(Table.exists, (self.scored, self.set_aside)):
            self._done |= _get_last_batch_per_day(table.read())

    def score_new(self) -> None:
        """Process all pending arrivals, earliest day first."""
        if not self.arrivals.has(self._next_batch):
            return
        new_df = self.arrivals.read(since=self._next_batch)
        for day, last_batch in sorted(_get_last_batch_per_day(new_df).items()):
            if last_batch > (
                last_processed := self._done.get(day, INITIAL_WRITE_NUMBER)
            ):
                self._score_day(
                    day,
                    new_df.filter(
                        (F.col("day") == day) & (F.col("batch") > last_processed)
                    ),
                )
                self._done[day] = last_batch
        self._next_batch = self.arrivals.next_number

    def finish(self) -> None:
        """Score the remaining arrivals and ensure ``scored`` exists even if there were no plays."""
        self.score_new()
        if not self.scored.exists():
            self._append(self._first, 0, self.arrivals.read())
        self._scorer.release()

    def _score_day(self, day: int, plays: DataFrame) -> None:
        if not self._days or day > self._days[-1]:
            self._store.save(self._model_before(day), len(self._days), day=day)
            self._days.append(day)
        self._store.make_current(len(self._days) - 1)
        if day in self._days:
            version = self._days.index(day)
            self._append(self._store.load(version), version, plays)
        else:
            date = datetime.fromtimestamp(day, UTC).date()
            logger.warning(
                "%s came after a later day; see %s", date, self.set_aside.path
            )
            self.set_aside.append(plays)

    def _model_before(self, day: int) -> FactorModel:
        if not self._days:
            return self._first
        plays = union_history_and_log(
            self._past, self.arrivals.read().filter(F.col("day") < day)
        )
        return fit(TrainingSet(plays, self._settings.implicit), self._settings)

    def _append(self, model: FactorModel, version: int, plays: DataFrame) -> None:
        scored_df = fill_cold_start_predictions(self._scorer.score(model, plays))
        columns = [
            *plays.columns,
            F.lit(version).alias("model_version"),
            "cold",
            PREDICTION,
        ]
        self.scored.append(scored_df.select(*columns))


def _get_last_batch_per_day(plays: DataFrame) -> dict[int, int]:
    return dict(plays.groupBy("day").agg(F.max("batch")).collect())


def start_model_swap(
    topic: Topic,
    model: FactorModel,
    plays: DataFrame,
    log: DataFrame,
    output: str,
    interval: Interval = SCORING_INTERVAL,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> Consumer:
    """Score plays into ``output/scored``, starting with ``model`` and retraining every UTC day.

    Each play records the model version that scored it. With ``AVAILABLE_NOW``, the whole backlog
    is staged before scoring, so batch order does not matter. Otherwise, scoring runs after every
    batch, and plays for a day first seen after a later day go to ``output/set_aside`` with a
    warning.
    """
    scorer = DailyBatchScorer(
        model, union_history_and_log(plays, log), output, settings
    )

    def write_batch(batch_df: DataFrame, write_number: int) -> None:
        arrivals_df = batch_df.withColumn("batch", F.lit(write_number).cast("bigint"))
        scorer.arrivals.append(arrivals_df.sortWithinPartitions("day"), write_number)
        if interval is not AVAILABLE_NOW:
            scorer.score_new()

    def read_result() -> DataFrame:
        return scorer.scored.read().select(
            "msg_id", USER, SONG, "model_version", "cold", PREDICTION
        )

    day = F.unix_seconds(period_start("arrived_at", DAY_SECONDS)).alias("day")
    stream = read_valid_plays(topic, output).select(*LOG_COLUMNS, day)
    return start_consumer(
        stream, output, interval, write_batch, read_result, scorer.finish
    )


def start_user_recommendations(
    topic: Topic,
    model: FactorModel,
    output: str,
    interval: Interval = DEFAULT_INTERVAL,
    list_length: int = DEFAULT_TOP_K,
) -> Consumer:
    """Upsert the top unplayed songs for each user in the stream into ``output/lists``.

    Each user's distinct played songs are kept in keyed streaming state, so a batch recomputes
    recommendations only for its own users. The vector index is built once and reused.
    """
    index = VectorIndex(model.songs)
    user_lookup = FactorLookup(model.users)
    recs_table = Table(topic.spark, f"{output}/lists", MergeRule([USER]))

    def write_batch(updates_df: DataFrame, write_number: int) -> None:
        updates_df = pin(updates_df)
        known_users_df = (
            user_lookup.attach(updates_df.select(USER)).toDF(USER, FEATURES).dropna()
        )
        user_factors = Factors.measured(pin(known_users_df), USER)
        played_df = updates_df.select(USER, F.explode("heard").alias(SONG))
        recs_table.append(
            index.search(user_factors, list_length, played_df), write_number
        )

    def read_result() -> DataFrame:
        return unnest(recs_table.read(), MATCHES, SONG_RANK)

    stream = (
        read_valid_plays(topic, output)
        .groupBy(USER)
        .agg(F.collect_set(SONG).alias("heard"))
    )
    return start_consumer(
        stream, output, interval, write_batch, read_result, user_lookup.release
    )


def retraining_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the stream, retrain on history plus log, and return the last model's recommendations."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "retraining")
    return start_retraining(
        inputs.topic(), inputs.plays(), inputs.log(), output, AVAILABLE_NOW
    ).wait()


def stream_retrain_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's row count and retraining flag for each one-second window with plays."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "retrain-schedule")
    return start_retrain_schedule(
        inputs.topic(), inputs.log(), output, AVAILABLE_NOW
    ).wait()


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed play with the model version for its day."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "model-swap")
    sources = (inputs.model(), inputs.plays(), inputs.log())
    return start_model_swap(inputs.topic(), *sources, output, AVAILABLE_NOW).wait()


def stream_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten songs per user in the stream, excluding songs from their streamed plays."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "fresh-lists")
    return start_user_recommendations(
        inputs.topic(), inputs.model(), output, AVAILABLE_NOW
    ).wait()
