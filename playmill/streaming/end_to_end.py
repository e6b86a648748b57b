"""End-to-end jobs that run the producer and consumers and reconcile sent and stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from playmill.functions.measures import sum_or_zero
from playmill.operators.factors import FactorModel
from playmill.operators.history import (
    HISTORY,
    STREAM,
    has_origin,
    union_history_and_log,
)
from playmill.operators.messages import encode
from playmill.plans.producers import publish_messages
from playmill.runtime import new_run_dir
from playmill.schemas import COUNT, SONG, build_schema
from playmill.sources.commits import CommitLog
from playmill.sources.documents import DOCUMENT_ID
from playmill.sources.files import Folder
from playmill.sources.inputs import InputTables
from playmill.sources.services import Services
from playmill.sources.tables import Table
from playmill.sources.topics import EARLIEST, FolderTopic
from playmill.streaming.consumers import start_ingest, start_scoring
from playmill.streaming.runner import AVAILABLE_NOW


def run_reconciliation(plays: DataFrame, output: str) -> DataFrame:
    """Ingest all plays into a log through a folder topic and reconcile the counts per song.

    The topic is committed atomically, so a rerun does not publish or store duplicates.
    """
    spark = plays.sparkSession
    messages = encode(plays, parenthesised=True)
    topic_dir = CommitLog(spark, f"{output}/topic").once(
        lambda path: publish_messages(messages, FolderTopic(spark, path))
    )
    log = start_ingest(FolderTopic(spark, topic_dir), output, AVAILABLE_NOW).wait()
    sent_count = F.count_if(has_origin(HISTORY))
    stored_count = F.count_if(has_origin(STREAM))
    plays_by_song = union_history_and_log(plays, log).groupBy(SONG)
    return plays_by_song.agg(
        sent_count.alias("sent"),
        stored_count.alias("stored"),
        (sent_count - stored_count).alias("rejected"),
        sum_or_zero(F.when(has_origin(STREAM), F.col(COUNT))).alias("stored_listens"),
    )


def run_live(
    plays: DataFrame,
    messages: DataFrame,
    model: FactorModel,
    log: DataFrame,
    output: str,
    topic_name: str = "plays",
) -> DataFrame:
    """Run the producer and both consumers against the configured broker and database.

    The stored plays and the recorded ``messages`` are published once. Each consumer writes to its
    own collection. The result has one row per consumer with the counts of messages sent,
    documents stored and messages rejected.
    """
    spark = plays.sparkSession
    services = Services(spark, stand_in_folder=f"{output}/services")
    topic = services.topic(topic_name, start=EARLIEST)

    def produce(folder: str) -> None:
        encoded = encode(plays, parenthesised=True)
        report = publish_messages(
            encoded.unionByName(messages.select(*encoded.columns)), topic
        )
        Folder(spark, folder).write_json("sent.json", report.messages)

    sent_count = Folder(
        spark, CommitLog(spark, f"{output}/producer").once(produce)
    ).read_json("sent.json")
    sinks = {name: services.collection(f"{name}_log") for name in ("ingest", "scoring")}
    consumers = [
        start_ingest(topic, f"{output}/ingest", AVAILABLE_NOW, sinks["ingest"]),
        start_scoring(
            topic,
            lambda: model,
            log,
            f"{output}/scoring",
            AVAILABLE_NOW,
            sinks["scoring"],
        ),
    ]
    try:
        for consumer in consumers:
            consumer.wait()
    finally:
        for consumer in consumers:
            consumer.query.stop()

    def summarize_consumer(name: str) -> DataFrame:
        documents = sinks[name].read(build_schema(**{DOCUMENT_ID: LongType()}))
        rejects = Table(spark, f"{output}/{name}/rejects").read()
        return documents.agg(F.count("*").alias("stored")).select(
            F.lit(name).alias("consumer"),
            F.lit(services.broker_kind).alias("broker"),
            F.lit(sinks[name].format).alias("store"),
            F.lit(sent_count).cast("bigint").alias("sent"),
            "stored",
            rejects.agg(F.count("*")).scalar().alias("rejected"),
        )

    return summarize_consumer("ingest").unionByName(summarize_consumer("scoring"))


def produce_consume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the plays sent by the producer with those stored by the consumer, per song."""
    return run_reconciliation(
        InputTables(spark, data_dir).plays(), new_run_dir(spark, "reconcile")
    )


def live_broker_and_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and consumers on the configured broker and database or fallback folders."""
    inputs = InputTables(spark, data_dir)
    output = new_run_dir(spark, "live")
    return run_live(
        inputs.plays(), inputs.messages(), inputs.model(), inputs.log(), output
    )
