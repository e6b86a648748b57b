"""DuckDB SQL equivalents of the final tables of :mod:`playmill.streaming.windows`."""

from playmill.streaming.shared_sql import STREAMED, period_start


def _windowed_plays_sql(window_seconds: int, slide_seconds: int) -> str:
    """Return a subquery that repeats each play for every arrival-time window containing it."""
    return f"""(
    SELECT *, {period_start("arrived_at", slide_seconds)} - to_seconds(earlier) AS window_start,
        window_start + to_seconds({window_seconds}) AS window_end
    FROM (SELECT *, unnest(range(0, {window_seconds}, {slide_seconds})) AS earlier FROM streamed))"""


STREAM_SLIDING_SONG_TOTALS = f"""
WITH {STREAMED}
SELECT window_start, window_end, newsongid, count(*) AS usercount, sum(listen_count) AS popularsong
FROM {_windowed_plays_sql(200, 100)} GROUP BY ALL"""

STREAM_TUMBLING_USER_TOTALS = f"""
WITH {STREAMED}
SELECT window_start, window_end, newuserid, count(*) AS songcount,
    sum(listen_count) AS total_listen_counts
FROM {_windowed_plays_sql(200, 200)} GROUP BY ALL"""

STREAM_SLIDING_20S = f"""
WITH {STREAMED}
SELECT window_start, window_end, count(*) AS play_rows, sum(listen_count) AS listen_sum
FROM {_windowed_plays_sql(20, 1)} GROUP BY ALL"""

STREAM_EVENT_TIME_TOTALS = f"""
WITH {STREAMED},
dated AS (
    SELECT *, {period_start("sent_at", 200)} AS window_start,
        epoch_us(arrived_at) - epoch_us(sent_at) > 600000000 AS late
    FROM streamed WHERE sent_at IS NOT NULL)
SELECT window_start, window_start + to_seconds(200) AS window_end,
    count(*) FILTER (NOT late) AS play_rows,
    coalesce(sum(listen_count) FILTER (NOT late), 0) AS listen_sum,
    count(*) FILTER (late) AS late_rows
FROM dated GROUP BY window_start"""

STREAM_HOURLY_CHART = f"""
WITH {STREAMED},
sums AS (
    SELECT {period_start("sent_at", 3600)} AS hour_start, newsongid,
        sum(listen_count) AS popularsong
    FROM streamed WHERE sent_at IS NOT NULL GROUP BY ALL)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY popularsong DESC, newsongid))::INTEGER
        AS song_rank,
    newsongid, popularsong
FROM sums QUALIFY song_rank <= 10"""
