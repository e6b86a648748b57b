"""DuckDB reference SQL for :mod:`playmill.plans.similarity`."""

from playmill.plans.shared_sql import ALL_PLAYS_CTE, IS_VALID_PLAY

SIMILAR_SONGS = f"""
WITH {ALL_PLAYS_CTE},
heard AS (
    SELECT *, count(*) OVER (PARTITION BY newsongid) AS listeners
    FROM (SELECT DISTINCT newuserid, newsongid FROM all_plays WHERE {IS_VALID_PLAY} AND listen_count > 0))
SELECT a.newsongid,
    (row_number() OVER (PARTITION BY a.newsongid
        ORDER BY count(*) * count(*) / b.listeners DESC, b.newsongid))::INTEGER AS song_rank,
    b.newsongid AS similar_songid, count(*) AS shared_listeners,
    count(*) / sqrt(a.listeners * b.listeners) AS similarity
FROM heard a JOIN heard b ON a.newuserid = b.newuserid AND a.newsongid <> b.newsongid
GROUP BY a.newsongid, a.listeners, b.newsongid, b.listeners
QUALIFY song_rank <= 10"""
