"""Command-line interface with one subcommand per job or consumer, plus ``query`` for named queries.

Subcommand options are generated from the function signatures to keep the two in sync. Parameters
listed in ``SOURCES`` take an input location, ``settings`` expands to the training options, and
other options infer their type from the parameter's default.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmill import schemas
from playmill.operators.training import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from playmill.plans import (
    blends,
    exchange,
    loading,
    producers,
    recommendations,
    repairs,
    similarity,
    training,
)
from playmill.queries import named_queries
from playmill.runtime import build_session
from playmill.sources import places
from playmill.sources.services import Services
from playmill.sources.tables import Table, save
from playmill.sources.topics import EARLIEST, LATEST
from playmill.streaming import (
    consumers,
    end_to_end,
    learning,
    monitoring,
    sessions,
    totals,
    windows,
)
from playmill.streaming.runner import AVAILABLE_NOW, Consumer

COMMANDS: dict[str, Callable] = {
    "load-plays": loading.run_load_plays,
    "load-songs": loading.run_load_songs,
    "append-plays": loading.run_append_plays,
    "upsert-songs": loading.run_upsert_songs,
    "merge-log": loading.run_merge_log,
    "to-collection": loading.run_to_collection,
    "load-collections": exchange.run_load_and_publish,
    "collection-lists": exchange.run_collection_lists,
    "export-model": exchange.run_export_model,
    "repair-plays": repairs.run_repair_plays,
    "repair-songs": repairs.run_repair_songs,
    "split": training.run_split,
    "history": training.run_history,
    "delivery-to-lists": training.run_delivery_to_lists,
    "train": training.run_train,
    "retrain": training.run_retrain,
    "refresh": training.run_refresh,
    "tune": training.run_tune,
    "contest": training.run_model_comparison,
    "churn": recommendations.run_churn,
    "fold-in-users": recommendations.run_fold_in_users,
    "fold-in-songs": recommendations.run_fold_in_songs,
    "serving-lists": recommendations.run_serving_lists,
    "similar-songs": similarity.run_similar_songs,
    "final-lists": blends.run_final_lists,
    "song-report": blends.run_song_report,
    "user-lookup": blends.run_user_lookup,
    "export": producers.run_export,
    "replay": producers.run_replay,
    "ingest": consumers.start_ingest,
    "scoring": consumers.start_scoring,
    "rejects": consumers.start_rejects,
    "archive": consumers.start_archive,
    "enrich": consumers.start_enrich,
    "latest-plays": consumers.start_latest_plays,
    "song-totals": totals.start_song_totals,
    "user-totals": totals.start_user_totals,
    "baseline": totals.start_baseline,
    "show-baseline": totals.read_baseline,
    "heavy-songs": totals.start_heavy_songs,
    "song-windows": windows.start_song_windows,
    "user-windows": windows.start_user_windows,
    "gauge": windows.start_sliding_totals,
    "sent-windows": windows.start_event_time_windows,
    "hourly-chart": windows.start_hourly_chart,
    "sessions": sessions.start_sessions,
    "show-sessions": sessions.read_sessions,
    "throughput": monitoring.start_throughput,
    "audience": monitoring.start_audience,
    "drift": monitoring.start_drift,
    "retraining": learning.start_retraining,
    "retrain-schedule": learning.start_retrain_schedule,
    "model-swap": learning.start_model_swap,
    "fresh-lists": learning.start_user_recommendations,
    "reconcile": end_to_end.run_reconciliation,
    "live": end_to_end.run_live,
}


class InputSource(NamedTuple):
    """Defines how to open a job input from the location given on the command line."""

    open: Callable[[SparkSession, str | None], Any]
    help: str
    required: bool = True


def _table(schema: StructType, description: str, required: bool = True) -> InputSource:
    opener = partial(places.open_table, schema=schema)
    return InputSource(opener, f"{description}: {places.TABLE_FORMATS}", required)


SOURCES = {
    "play_store": _table(schemas.PLAYS, "the history with its text ids"),
    "plays": _table(schemas.LOGGED_PLAYS, "the history"),
    "songs": _table(schemas.SONGS, "the catalogue"),
    "log": _table(
        schemas.LOGGED_PLAYS, "the plays logged so far, if any", required=False
    ),
    "messages": _table(schemas.MESSAGES, "recorded messages"),
    "play_lines": InputSource(
        places.open_lines, f"delivered plays: {places.LINES_FORMATS}"
    ),
    "song_lines": InputSource(
        places.open_lines, f"delivered songs: {places.LINES_FORMATS}"
    ),
    "model": InputSource(places.open_model, places.MODEL_FORMATS),
    "new_model": InputSource(places.open_model, places.MODEL_FORMATS),
    "song_vectors": InputSource(
        lambda *args: places.open_model(*args).songs, places.MODEL_FORMATS
    ),
    "current_model": InputSource(
        places.make_model_loader, f"{places.MODEL_FORMATS}; asked before each batch"
    ),
    "table": InputSource(lambda *args: Table(*args).read(), "a table that a job wrote"),
    "collection": InputSource(places.open_collection, "the collection to write to"),
    "mirror": InputSource(
        places.open_collection, "a collection to write to as well", required=False
    ),
}

OPTION_HELP = {
    "candidates": "songs that the model proposes for each user",
    "counters": "songs to remember",
    "factor_choices": "numbers of factors to try",
    "factors": "length of each user's and song's vector",
    "gap_seconds": "silence after which a play starts a new session",
    "implicit": "take counts as confidence rather than as ratings",
    "interval": "time between batches",
    "iterations": "times that both sides are solved",
    "late_seconds": "delay beyond which a message is late",
    "list_length": "entries on a finished list",
    "output": "the folder for the job's tables",
    "regularisation": "weight of the penalty on long vectors",
    "regularisation_choices": "weights of the penalty to try",
    "replay_rows": "plays to send",
    "retrain_every": "logged plays between two trainings",
    "seed": "chooses the vectors that training starts from",
    "share": "part of all plays from which a song is reported",
    "slide_seconds": "time between the starts of two windows",
    "test_tenths": "tenths of the plays to hold out",
    "topic_name": "the topic to send through",
    "user": "the user's number",
    "window_seconds": "length of a window",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="playmill", description="Play count analytics on Spark."
    )
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--show", type=int, metavar="ROWS", help="print so many rows of the result"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    query = subparsers.add_parser("query", parents=[common], help="Run a named query.")
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("--input", required=True, help="a folder of <table>.parquet")
    query.add_argument(
        "--output", help="the table to write; without it, rows are printed"
    )

    show = subparsers.add_parser(
        "show", parents=[common], help="Print a table that a job wrote."
    )
    show.add_argument("table", metavar="PATH")
    superseded = subparsers.add_parser(
        "superseded",
        parents=[common],
        help="Print the paths that a table no longer needs.",
    )
    superseded.add_argument("table", metavar="PATH")
    compact = subparsers.add_parser(
        "compact",
        parents=[common],
        help="Merge the folders of a table whose writer is stopped.",
    )
    compact.add_argument("table", metavar="PATH")

    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler).replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.partition("\n")[0],
            description=description,
        )
        for parameter in inspect.signature(handler).parameters.values():
            if parameter.name != "spark":
                _add_parameter(subparser, parameter)
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if name in SOURCES:
        parser.add_argument(
            _to_flag(name), required=SOURCES[name].required, help=SOURCES[name].help
        )
    elif name == "topic":
        parser.add_argument(
            "--topic", required=True, help="a Kafka topic, or else a folder"
        )
        parser.add_argument(
            "--start", choices=[EARLIEST, LATEST], help="where a first run begins"
        )
        parser.add_argument(
            "--max-disorder", help="such as '10 minutes'; ends old windows' state"
        )
    elif name == "interval":
        _add_setting(parser, name, default)
        parser.add_argument(
            "--catch-up",
            dest=name,
            action="store_const",
            const=AVAILABLE_NOW,
            help="work off what the topic holds, then stop",
        )
    elif name == "settings":
        for setting, value in asdict(default).items():
            _add_setting(parser, setting, value)
    elif default is inspect.Parameter.empty:
        parser.add_argument(
            _to_flag(name),
            required=True,
            type=parameter.annotation,
            help=OPTION_HELP[name],
        )
    else:
        _add_setting(parser, name, default)


def _add_setting(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        kwargs = {"type": type(default)}
    help_text = f"{OPTION_HELP[name]} (default: %(default)s)"
    parser.add_argument(_to_flag(name), default=default, help=help_text, **kwargs)


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _resolve_argument(spark: SparkSession, name: str, options: dict[str, Any]) -> Any:
    if name == "spark":
        return spark
    if name == "settings":
        return TrainingSettings(
            **{field: options[field] for field in asdict(DEFAULT_TRAINING_SETTINGS)}
        )
    if name == "topic":
        overrides = {
            field: options[field]
            for field in ("start", "max_disorder")
            if options[field]
        }
        return Services(spark).topic(options[name], **overrides)
    if name in SOURCES:
        return SOURCES[name].open(spark, options[name])
    return options[name]


def run(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Run a parsed command. For a consumer, record its progress and block until it terminates."""
    if args.command == "query":
        result_df = named_queries()[args.name](spark, args.input)
        return save(result_df, args.output) if args.output else result_df
    if args.command == "show":
        return Table(spark, args.table).read()
    if args.command == "superseded":
        return Table(spark, args.table).superseded()
    if args.command == "compact":
        return Table(spark, args.table).compact().folders()
    handler = COMMANDS[args.command]
    param_names = inspect.signature(handler).parameters
    result = handler(
        **{name: _resolve_argument(spark, name, vars(args)) for name in param_names}
    )
    if isinstance(result, Consumer):
        monitoring.record_progress(spark, result, args.output)
        return result.wait()
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in a new Spark session. Print the result if unsaved or ``--show`` is set."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark_conf = dict(setting.partition("=")[::2] for setting in args.conf)
    result = run(build_session(f"playmill {args.command}", spark_conf), args)
    is_saved = vars(args).get("output") and not args.command.startswith("show")
    if isinstance(result, DataFrame) and (args.show or not is_saved):
        result.show(args.show or 20, truncate=False)
    elif isinstance(result, list):
        for path in result:
            print(path)
