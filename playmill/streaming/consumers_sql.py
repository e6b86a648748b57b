"""DuckDB reference queries for the final tables of :mod:`playmill.streaming.consumers`."""

from playmill.plans.shared_sql import CATALOG_ENTRIES_CTE, scored
from playmill.streaming.shared_sql import STREAMED

_LOG_COLUMNS = "msg_id, newuserid, newsongid, listen_count, tid"

INGEST_CONSUMER_JOB = f"WITH {STREAMED} SELECT {_LOG_COLUMNS} FROM streamed"

SCORING_CONSUMER_JOB = f"""
WITH {STREAMED},
whole_log AS (SELECT {_LOG_COLUMNS} FROM streamed UNION ALL BY NAME SELECT * FROM stream_plays)
SELECT {_LOG_COLUMNS}, coalesce(prediction, 0) AS prediction, no_user OR no_song AS cold,
    count(*) OVER song AS usercount, sum(listen_count) OVER song AS popularsong,
    count(*) OVER listener AS songcount, sum(listen_count) OVER listener AS total_listen_counts
FROM {scored("whole_log")}
WINDOW song AS (PARTITION BY newsongid), listener AS (PARTITION BY newuserid)
QUALIFY msg_id IS NOT NULL"""

STREAM_REJECTS = f"""
WITH {STREAMED}
SELECT msg_id, msg_key, msg_value, reason FROM decoded WHERE reason IS NOT NULL"""

STREAM_ENRICH = f"""
WITH {STREAMED}, {CATALOG_ENTRIES_CTE}
SELECT {_LOG_COLUMNS}, title, release_name, artist_name, release_year
FROM streamed LEFT JOIN entries USING (newsongid)"""

STREAM_UPSERT_PLAYS = f"""
WITH {STREAMED}
SELECT tid, newuserid, newsongid, listen_count, msg_id,
    count(*) OVER (PARTITION BY tid) AS deliveries
FROM streamed
QUALIFY row_number() OVER (PARTITION BY tid ORDER BY arrived_at DESC, msg_id DESC) = 1"""
