"""DuckDB SQL equivalents of the exact final tables of :mod:`playmill.streaming.totals`."""

from playmill.streaming.shared_sql import STREAMED

STREAM_SONG_TOTALS = f"""
WITH {STREAMED}
SELECT newsongid, count(*) AS usercount, sum(listen_count) AS popularsong
FROM streamed GROUP BY newsongid"""

STREAM_USER_TOTALS = f"""
WITH {STREAMED}
SELECT newuserid, count(*) AS songcount, sum(listen_count) AS total_listen_counts
FROM streamed GROUP BY newuserid"""

STREAM_BASELINE_REFRESH = f"""
WITH {STREAMED},
together AS (
    SELECT newuserid, newsongid, listen_count FROM plays
    UNION ALL
    SELECT newuserid, newsongid, listen_count FROM streamed)
SELECT newsongid, count(newuserid) AS usercount, sum(listen_count) AS songlistensum,
    songlistensum / nullif(usercount, 0) AS songavg,
    songavg - (SELECT sum(listen_count) / count(*) FROM together) AS avgsongdiff
FROM together GROUP BY newsongid"""
