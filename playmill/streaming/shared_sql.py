"""Shared CTEs that decode messages for the consumers' DuckDB queries."""

from playmill.plans.shared_sql import parse_integer_sql, parse_number_sql


def period_start(timestamp_column: str, seconds: int) -> str:
    """Return SQL that floors ``timestamp_column`` to a UTC period of length ``seconds``."""
    return f"make_timestamp(floor(epoch_us({timestamp_column}) / {seconds}e6)::BIGINT * {seconds}000000)"


def _is_id(column: str) -> str:
    return f"coalesce({column} = floor({column}) AND abs({column}) < 2 ** 53, false)"


STREAMED = rf"""
split_messages AS (
    SELECT *, string_split(regexp_replace(msg_value, '(?s)^\((.*)\)$', '\1'), ',') AS fields
    FROM play_messages),
decoded AS (
    SELECT *,
        {parse_number_sql("fields[1]")} AS user_number,
        {parse_number_sql("fields[2]")} AS song_number,
        {parse_number_sql("fields[3]")} AS listen_count,
        {parse_integer_sql("fields[4]")} AS tid,
        CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
            WHEN len(fields) <> 4 THEN 'field_count'
            WHEN NOT {_is_id("user_number")} THEN 'newuserid'
            WHEN NOT {_is_id("song_number")} THEN 'newsongid'
            WHEN listen_count IS NULL THEN 'listen_count'
            WHEN tid IS NULL THEN 'tid' END AS reason
    FROM split_messages),
streamed AS (
    SELECT msg_id, user_number::BIGINT AS newuserid, song_number::BIGINT AS newsongid,
        listen_count, tid, sent_at, arrived_at
    FROM decoded WHERE reason IS NULL)"""
