"""DuckDB reference queries for the :mod:`playmill.plans.profiles` jobs with exact results."""

from playmill.plans.shared_sql import ALL_PLAYS_CTE, IS_VALID_PLAY

PLAY_QUALITY_PROFILE = f"""
WITH different AS (SELECT DISTINCT * FROM plays)
SELECT count(*) AS total_rows,
    count(*) - count(newuserid) AS no_user,
    count(*) - count(newsongid) AS no_song,
    count(*) - count(listen_count) AS no_count,
    count(*) FILTER (listen_count <= 0) AS not_positive,
    count(*) FILTER ({IS_VALID_PLAY}) AS usable_rows,
    count(*) - (SELECT count(*) FROM different) AS copied_rows,
    (SELECT count(*) FROM (SELECT 1 FROM different GROUP BY tid HAVING count(*) > 1))
        AS clashing_tids
FROM plays"""

SONG_NUMBER_AUDIT = """
WITH played AS (
    SELECT song_id, min(newsongid) AS play_number, count(*) AS n FROM plays GROUP BY song_id),
listed AS (SELECT song_id, min(newsongid) AS catalog_number FROM songs GROUP BY song_id),
ids AS (
    SELECT song_id, count(DISTINCT newsongid) AS numbers
    FROM (SELECT song_id, newsongid FROM plays UNION SELECT song_id, newsongid FROM songs)
    WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT song_id, play_number, catalog_number, coalesce(n, 0) AS play_rows,
    CASE WHEN n IS NULL THEN 'never_played'
        WHEN listed.song_id IS NULL THEN 'not_in_catalog'
        WHEN play_number IS NULL OR catalog_number IS NULL THEN 'unnumbered'
        WHEN numbers > 1 THEN 'conflict'
        ELSE 'ok' END AS verdict
FROM ids LEFT JOIN played USING (song_id) LEFT JOIN listed USING (song_id)"""

PLAY_TOTALS = """
SELECT count(*) AS play_rows, coalesce(sum(listen_count), 0) AS listen_sum,
    listen_sum / nullif(play_rows, 0) AS global_mean
FROM plays"""

DISTINCT_COUNTS = f"""
WITH {ALL_PLAYS_CTE}
SELECT wanted AS origin, count(DISTINCT newuserid) AS users, count(DISTINCT newsongid) AS songs,
    count(DISTINCT (newuserid, newsongid))
        FILTER (newuserid IS NOT NULL AND newsongid IS NOT NULL) AS pairs,
    pairs / nullif(users::DOUBLE * songs, 0) AS density
FROM (VALUES ('history'), ('stream'), ('both')) origins(wanted)
LEFT JOIN all_plays ON wanted IN (all_plays.origin, 'both')
GROUP BY wanted"""

POPULAR_SONGS = """
SELECT newsongid, count(newuserid) AS usercount, sum(listen_count) AS popularsong
FROM stream_plays GROUP BY newsongid"""

USER_ACTIVITY = """
SELECT newuserid, count(newsongid) AS songcount, sum(listen_count) AS total_listen_counts
FROM stream_plays GROUP BY newuserid"""

LISTEN_HISTOGRAM = """
SELECT listen_count, count(newuserid) AS usercount, count(newsongid) AS songcount,
    count(DISTINCT newuserid) AS users, count(DISTINCT newsongid) AS songs
FROM stream_plays GROUP BY listen_count"""

SONG_MEAN = """
SELECT newsongid, count(newuserid) AS usercount, avg(listen_count) AS mean_listen_count
FROM stream_plays GROUP BY newsongid"""

ARTIST_POPULARITY = """
WITH artists AS (
    SELECT song_id, artist_name FROM songs
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY mid) = 1)
SELECT artist_name, count(*) AS play_rows, sum(listen_count) AS listen_sum,
    count(DISTINCT song_id) AS songs, count(DISTINCT user_id) AS listeners
FROM plays LEFT JOIN artists USING (song_id) GROUP BY artist_name"""


def _popularity_rank_sql(table: str, origin: str) -> str:
    return f"""(
    SELECT newsongid, sum(coalesce(listen_count, 0)) AS {origin}_listens,
        rank() OVER (ORDER BY {origin}_listens DESC) AS {origin}_rank
    FROM {table} WHERE newsongid IS NOT NULL GROUP BY newsongid)"""


POPULARITY_SHIFT = f"""
SELECT newsongid, history_listens, stream_listens, history_rank, stream_rank,
    history_rank - stream_rank AS rank_gain
FROM {_popularity_rank_sql("plays", "history")} FULL JOIN {_popularity_rank_sql("stream_plays", "stream")} USING (newsongid)"""
