"""DuckDB reference queries for :mod:`playmill.plans.blends`."""

from playmill.plans.shared_sql import (
    AVERAGES_CTE,
    CATALOG_ENTRIES_CTE,
    IS_HELD_OUT,
    TOP_TWENTY_CTE,
    scored,
)

_BLENDED_CTE = f"""{TOP_TWENTY_CTE}, {AVERAGES_CTE},
blended AS (
    SELECT newuserid, newsongid, prediction, songavg + useravg - mean AS globalbaseline,
        globalbaseline + prediction AS finalpredictions1,
        globalbaseline + (prediction - useravg) AS finalpredictions2
    FROM top_twenty JOIN song_averages USING (newsongid) JOIN user_averages USING (newuserid))"""

_TOP_TEN_CTE = f"""{_BLENDED_CTE},
best_ten AS (
    SELECT *, (row_number() OVER (
        PARTITION BY newuserid ORDER BY finalpredictions2 DESC NULLS LAST, newsongid))::INTEGER
        AS song_rank
    FROM blended QUALIFY song_rank <= 10)"""

BLEND_RECOMMENDATIONS = f"WITH {_BLENDED_CTE} SELECT * FROM blended"

TOP_THREE_PER_USER = f"""
WITH {_BLENDED_CTE}
SELECT newuserid, newsongid, finalpredictions2,
    (rank() OVER (PARTITION BY newuserid ORDER BY finalpredictions2 DESC NULLS LAST))::INTEGER
        AS song_rank
FROM blended QUALIFY song_rank <= 3"""

TOP_TEN_PER_USER = f"""
WITH {_TOP_TEN_CTE}, {CATALOG_ENTRIES_CTE}
SELECT newuserid, song_rank, newsongid, finalpredictions2, title, artist_name
FROM best_ten LEFT JOIN entries USING (newsongid)"""

RECOMMENDED_SONGS_REPORT_JOB = f"""
SELECT DISTINCT mid, newsongid, song_id, title, release_name, artist_name, release_year, users
FROM songs
JOIN (SELECT newsongid, count(*) AS users FROM ({TOP_THREE_PER_USER}) GROUP BY 1) USING (newsongid)
"""

ONE_USER_RECOMMENDATIONS = f"""
WITH {_TOP_TEN_CTE}
SELECT song_rank, newuserid, newsongid, prediction, finalpredictions2
FROM best_ten WHERE newuserid = 299"""

BLEND_GLOBAL_ORDER = f"""
WITH {_BLENDED_CTE}
SELECT newuserid, newsongid, finalpredictions2,
    row_number() OVER (ORDER BY round(finalpredictions2, 6) DESC NULLS LAST, newuserid, newsongid)
        AS row_no
FROM blended"""

RECS_OUTER_METADATA = f"""
WITH {_BLENDED_CTE}
SELECT newsongid, newuserid, finalpredictions2, mid, title, artist_name
FROM blended FULL JOIN (SELECT DISTINCT * FROM songs) USING (newsongid)"""

PLAY_BLEND_OUTER = f"""
WITH {AVERAGES_CTE},
kept AS (
    SELECT * FROM plays QUALIFY row_number() OVER (
        PARTITION BY tid ORDER BY newuserid NULLS LAST, newsongid NULLS LAST) = 1),
estimated AS (
    SELECT tid, songavg + useravg - mean AS globalbaseline
    FROM kept JOIN song_averages USING (newsongid) JOIN user_averages USING (newuserid)),
predicted AS (
    SELECT tid, coalesce(prediction, 0) AS prediction FROM {scored("kept")} WHERE {IS_HELD_OUT})
SELECT tid, globalbaseline, prediction, globalbaseline + prediction AS finalpredictions
FROM estimated FULL JOIN predicted USING (tid)"""

_PREDICTOR_ERRORS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS predictor, count(*) AS scored_rows,
    sqrt(avg(({estimate} - listen_count) ** 2)) AS rmse
FROM known"""
    for name, estimate in [
        ("mean", "mean"),
        ("baseline", "baseline"),
        ("model", "prediction"),
        ("blend1", "baseline + prediction"),
        ("blend2", "baseline + prediction - useravg"),
    ]
)

_KNOWN_PLAYS_CTE = f"""{AVERAGES_CTE},
known AS (
    SELECT *, songavg + useravg - mean AS baseline
    FROM {scored("stream_plays")}
    JOIN song_averages USING (newsongid) JOIN user_averages USING (newuserid)
    WHERE prediction IS NOT NULL AND baseline IS NOT NULL)"""

PREDICTOR_COMPARISON = f"WITH {_KNOWN_PLAYS_CTE} {_PREDICTOR_ERRORS}"

_BUCKET_RMSE_COLUMNS = ", ".join(
    f"sqrt(avg(({name} - listen_count) ** 2) FILTER ({predicate})) AS {name}_rmse{suffix}"
    for suffix, predicate in [("", "true"), ("_known", "NOT cold")]
    for name in ("baseline", "model", "blend")
)

ERROR_BY_HISTORY_SIZE = f"""
WITH {AVERAGES_CTE},
estimates AS (
    SELECT listen_count, songcount, prediction + songavg + useravg IS NULL AS cold,
        coalesce(songavg, o.mean) + coalesce(useravg, o.mean) - o.mean AS baseline,
        coalesce(prediction, 0) AS model, model + coalesce(songavg, o.mean) - o.mean AS blend
    FROM {scored("stream_plays")}
    LEFT JOIN song_averages USING (newsongid) LEFT JOIN user_averages USING (newuserid), overall o)
SELECT if(songcount > 0, 2 ** floor(log2(songcount)), 0)::BIGINT AS history_rows,
    count(*) AS scored_rows, count(*) FILTER (cold) AS cold_rows, {_BUCKET_RMSE_COLUMNS}
FROM estimates GROUP BY history_rows"""
