"""DuckDB SQL equivalents of the final tables of :mod:`playmill.streaming.sessions`."""

from playmill.streaming.shared_sql import STREAMED

STREAM_LISTENING_SESSIONS = f"""
WITH {STREAMED},
marked AS (
    SELECT *, sent - lag(sent) OVER (PARTITION BY newuserid ORDER BY sent) > 1800000000 AS is_new
    FROM (SELECT *, epoch_us(sent_at) AS sent FROM streamed WHERE sent_at IS NOT NULL))
SELECT newuserid, make_timestamp(min(sent)) AS session_start,
    make_timestamp(max(sent)) AS session_end, count(*) AS play_rows,
    count(DISTINCT newsongid) AS songs, sum(listen_count) AS listen_sum
FROM (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY newuserid ORDER BY sent) AS number
    FROM marked)
GROUP BY newuserid, number"""
