"""DuckDB reference queries for the :mod:`playmill.plans.exchange` jobs that do not fit a model."""

from playmill.plans.loading_sql import LOAD_PLAYS_JOB, LOAD_SONGS_JOB

COLLECTION_LOAD_PUBLISH_JOB = f"""
SELECT song_id, newsongid, count(tid) AS play_documents, count(mid) AS song_documents,
    count(tid) AS messages, count(DISTINCT newuserid) AS listeners,
    coalesce(sum(listen_count), 0) AS listen_sum
FROM (FROM ({LOAD_PLAYS_JOB}) UNION ALL BY NAME FROM ({LOAD_SONGS_JOB}))
GROUP BY song_id, newsongid"""

MODEL_EXCHANGE_JOB = """
WITH vectors AS (
    SELECT 'user' AS side, newuserid AS entity_id, features FROM user_factors
    UNION ALL
    SELECT 'song', newsongid, features FROM song_factors),
wide AS (FROM vectors WHERE try_cast(entity_id AS INTEGER) IS NULL)
SELECT *, 'exported' AS outcome FROM vectors WHERE NOT EXISTS (FROM wide)
UNION ALL
SELECT side, entity_id, NULL, 'too_wide' FROM wide"""
