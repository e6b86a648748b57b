"""Encode and decode plays as ``user,song,count,tid`` messages, optionally in one pair of parentheses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.functions.columns import pushdown_barrier
from playmill.functions.numbers import (
    is_exact_integer,
    is_finite,
    is_plain,
    parse_integer,
    parse_number,
    format_shortest_double,
    expand_scientific_notation,
)
from playmill.functions.text import strip_parentheses
from playmill.schemas import COUNT, LOGGED_PLAYS, SONG, USER

FIELDS = LOGGED_PLAYS.names


def encode(plays: DataFrame, parenthesised: bool) -> DataFrame:
    """Serialise each play to ``msg_key`` and ``msg_value``, writing null fields as ``null``.

    Messages are keyed by user, which spreads them across topic partitions and preserves per-user
    ordering.
    """
    field_strings = [
        F.concat(F.col(USER).cast("string"), F.lit(".0")),
        F.concat(F.col(SONG).cast("string"), F.lit(".0")),
        expand_scientific_notation(F.col("count_text")),
        F.col("tid").cast("string"),
    ]
    value = F.concat_ws(
        ",", *(F.coalesce(field, F.lit("null")) for field in field_strings)
    )
    if parenthesised:
        value = F.concat(F.lit("("), value, F.lit(")"))
    return plays.withColumn("count_text", format_shortest_double(F.col(COUNT))).select(
        F.col(USER).cast("string").alias("msg_key"), value.alias("msg_value")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse messages, adding the four play fields and a rejection ``reason`` (null if valid).

    The reason is ``empty``, ``field_count`` or the name of the first field that fails type
    validation. Malformed values never raise. Supports both batch and streaming DataFrames.
    """
    value = F.col("msg_value")
    parsers = {
        USER: parse_number,
        SONG: parse_number,
        COUNT: parse_number,
        "tid": parse_integer,
    }
    parsed_cols = {
        name: parsers[name](F.get("fields", index), plain=F.col("is_plain"))
        for index, name in enumerate(FIELDS)
    }
    validated_cols = {
        USER: F.when(is_exact_integer(F.col(USER)), F.col(USER).try_cast("bigint")),
        SONG: F.when(is_exact_integer(F.col(SONG)), F.col(SONG).try_cast("bigint")),
        COUNT: F.when(is_finite(F.col(COUNT)), F.col(COUNT)),
    }
    reason = F.when(value.isNull() | (value == ""), "empty")
    reason = reason.when(F.array_size("fields") != len(FIELDS), "field_count")
    for name in FIELDS:
        reason = reason.when(F.isnull(name), name)
    return (
        messages.withColumn(
            "fields", F.split(strip_parentheses(value), ",", len(FIELDS) + 1)
        )
        .withColumn("is_plain", is_plain(value))
        .withColumns(parsed_cols)
        .withColumns(validated_cols)
        .select(
            *messages.columns,
            pushdown_barrier(*map(F.col, FIELDS), reason.alias("reason"))
        )
    )


def select_valid_plays(decoded: DataFrame) -> DataFrame:
    """Return the valid plays from :func:`decode`, with their ``msg_id`` and timestamps."""
    return decoded.filter(F.isnull("reason")).drop("msg_key", "msg_value", "reason")


def select_malformed_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw messages rejected by :func:`decode`, each with its ``reason``."""
    return decoded.filter(F.isnotnull("reason")).select(
        "msg_id", "msg_key", "msg_value", "reason"
    )
