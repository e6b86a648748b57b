"""DuckDB reference queries for the :mod:`playmill.plans.recommendations` jobs with exact results."""

from playmill.plans.shared_sql import (
    ALL_PLAYS_CTE,
    ALL_SCORES_CTE,
    SONG_RANK_EXPR,
    TOP_TWENTY_CTE,
    scored,
)

SCORE_PLAYS = f"""
SELECT tid, newuserid, newsongid, listen_count, coalesce(prediction, 0) AS prediction,
    CASE WHEN no_user AND no_song THEN 'both' WHEN no_user THEN 'user' WHEN no_song THEN 'song'
        ELSE 'none' END AS missing
FROM {scored("plays")}"""

STORED_MODEL_RMSE = " UNION ALL ".join(
    f"""
SELECT '{origin}' AS origin, count(*) AS scored_rows, count(*) - count(prediction) AS bad_before,
    0::BIGINT AS bad_after,
    sqrt(avg((coalesce(prediction, 0) - listen_count) ** 2)) AS rmse_filled,
    sqrt(avg((prediction - listen_count) ** 2)) AS rmse_known
FROM {scored(table)} WHERE listen_count IS NOT NULL"""
    for origin, table in [("history", "plays"), ("stream", "stream_plays")]
)

TOP_SONGS_PER_USER = f"WITH {TOP_TWENTY_CTE} SELECT * FROM top_twenty"

TOP_USERS_PER_SONG = f"""
WITH {ALL_SCORES_CTE}
SELECT newsongid,
    (row_number() OVER (PARTITION BY newsongid ORDER BY prediction DESC, newuserid))::INTEGER
        AS user_rank,
    newuserid, prediction
FROM all_scores QUALIFY user_rank <= 10"""

ACTIVE_USER_LISTS = f"""
WITH {TOP_TWENTY_CTE},
lists AS (
    SELECT newuserid, list({{'newsongid': newsongid, 'rating': prediction}} ORDER BY song_rank) AS l
    FROM top_twenty GROUP BY newuserid)
SELECT newuserid, coalesce(l, []) AS recommendations
FROM user_factors SEMI JOIN stream_plays USING (newuserid) LEFT JOIN lists USING (newuserid)"""

UNHEARD_RECOMMENDATIONS = f"""
WITH {ALL_SCORES_CTE}, {ALL_PLAYS_CTE}
SELECT newuserid, {SONG_RANK_EXPR} AS song_rank, newsongid, prediction
FROM all_scores ANTI JOIN all_plays USING (newuserid, newsongid) QUALIFY song_rank <= 10"""

FALLBACK_RECOMMENDATIONS = f"""
WITH {TOP_TWENTY_CTE}, {ALL_PLAYS_CTE},
listeners AS (SELECT DISTINCT newuserid FROM all_plays WHERE newuserid IS NOT NULL),
chart AS (
    SELECT newsongid, sum(coalesce(listen_count, 0)) AS score,
        (row_number() OVER (ORDER BY score DESC, newsongid))::INTEGER AS song_rank
    FROM all_plays WHERE newsongid IS NOT NULL GROUP BY newsongid QUALIFY song_rank <= 10)
SELECT newuserid, song_rank, newsongid, prediction AS score, 'model' AS basis
FROM top_twenty SEMI JOIN listeners USING (newuserid) WHERE song_rank <= 10
UNION ALL
SELECT newuserid, song_rank, newsongid, score, 'popular'
FROM (SELECT * FROM listeners ANTI JOIN user_factors USING (newuserid)), chart"""

RANKING_QUALITY = f"""
WITH {TOP_TWENTY_CTE},
liked AS (SELECT DISTINCT newuserid, newsongid FROM stream_plays WHERE listen_count > 0)
SELECT newuserid, count(*) AS relevant, count(song_rank) AS hits, hits / 20 AS precision_at_20,
    hits / relevant AS recall_at_20, coalesce(1 / min(song_rank), 0) AS reciprocal_rank
FROM liked SEMI JOIN user_factors USING (newuserid)
LEFT JOIN top_twenty USING (newuserid, newsongid)
GROUP BY newuserid"""

RECOMMENDATION_EXPOSURE = f"""
WITH {TOP_TWENTY_CTE},
heard AS (SELECT DISTINCT newuserid AS listener, newsongid FROM plays WHERE newuserid IS NOT NULL),
met AS (
    SELECT coalesce(t.newsongid, h.newsongid) AS newsongid, song_rank, listener
    FROM top_twenty t FULL JOIN heard h ON t.newuserid = h.listener AND t.newsongid = h.newsongid)
SELECT newsongid, count(song_rank) AS users, min(song_rank) AS best_rank,
    count(listener) AS listeners, count(listener) FILTER (song_rank IS NOT NULL) AS already_heard
FROM song_factors LEFT JOIN met USING (newsongid) GROUP BY newsongid"""
