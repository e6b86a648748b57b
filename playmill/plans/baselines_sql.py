"""DuckDB reference queries for :mod:`playmill.plans.baselines`."""

from playmill.plans.shared_sql import AVERAGES_CTE, IS_HELD_OUT, IS_VALID_PLAY

SONG_BASELINE = f"""
WITH {AVERAGES_CTE}
SELECT newsongid, usercount, songlistensum, songavg, songavg - mean AS avgsongdiff
FROM song_averages"""

USER_BASELINE = f"""
WITH {AVERAGES_CTE}
SELECT *, useravg - (SELECT mean FROM overall) AS avguserdiff FROM user_averages"""

FIRST_USERS = f"""
SELECT (row_number() OVER (ORDER BY newuserid NULLS FIRST))::INTEGER AS row_no, *
FROM ({USER_BASELINE}) QUALIFY row_no <= 20"""

GLOBAL_BASELINE = f"""
WITH {AVERAGES_CTE}
SELECT tid, newuserid, newsongid, listen_count, songavg - mean AS avgsongdiff,
    useravg - mean AS avguserdiff, avgsongdiff + avguserdiff + mean AS globalbaseline
FROM plays JOIN song_averages USING (newsongid) JOIN user_averages USING (newuserid)"""

BASELINE_RMSE = f"""
WITH training AS (SELECT * FROM plays WHERE {IS_VALID_PLAY} AND NOT {IS_HELD_OUT}),
test AS (
    SELECT *, (SELECT avg(listen_count) FROM training) AS mean
    FROM plays WHERE {IS_VALID_PLAY} AND {IS_HELD_OUT})
SELECT (SELECT count(*) FROM training) AS train_rows, count(*) AS test_rows,
    count(*) FILTER (songavg IS NULL OR useravg IS NULL) AS cold_rows,
    sqrt(avg((coalesce(songavg, mean) + coalesce(useravg, mean) - mean - listen_count) ** 2))
        AS rmse,
    sqrt(avg((mean - listen_count) ** 2)) AS mean_rmse
FROM test
LEFT JOIN (SELECT newsongid, avg(listen_count) songavg FROM training GROUP BY 1) USING (newsongid)
LEFT JOIN (SELECT newuserid, avg(listen_count) useravg FROM training GROUP BY 1) USING (newuserid)
"""

_BIAS_ITERATIONS = ",".join(
    f"""
songs_{iteration} AS MATERIALIZED (
    SELECT newsongid, count(*) AS play_rows, avg(listen_count - mean - bias) AS bias
    FROM usable JOIN users_{iteration - 1} USING (newuserid) GROUP BY newsongid),
users_{iteration} AS MATERIALIZED (
    SELECT newuserid, count(*) AS play_rows, avg(listen_count - mean - bias) AS bias
    FROM usable JOIN songs_{iteration} USING (newsongid) GROUP BY newuserid)"""
    for iteration in range(1, 11)
)

FIT_BIAS_BASELINE = f"""
WITH usable AS MATERIALIZED (SELECT *, avg(listen_count) OVER () AS mean FROM plays WHERE {IS_VALID_PLAY}),
users_0 AS (SELECT DISTINCT newuserid, 0::DOUBLE AS bias FROM usable), {_BIAS_ITERATIONS}
SELECT side, entity_id, play_rows, bias + (SELECT max(mean) FROM usable) AS fitted_level
FROM (
    SELECT 'user' AS side, newuserid AS entity_id, play_rows, bias FROM users_10
    UNION ALL
    SELECT 'song', newsongid, play_rows, bias FROM songs_10)"""
