"""DuckDB reference queries for :mod:`playmill.plans.loading`."""

from playmill.plans.shared_sql import (
    ALL_PLAYS_CTE,
    PLAY_DELIVERY_CTE,
    SONG_DELIVERY_CTE,
)


def _frequency_index_sql(table: str, id_col: str, index_col: str) -> str:
    return f"""(
    SELECT {id_col}, count(*) AS play_rows,
        row_number() OVER (ORDER BY count(*) DESC, {id_col}) - 1 AS {index_col}
    FROM {table} WHERE {id_col} IS NOT NULL GROUP BY {id_col})"""


def _extended_id_mapping_sql(id_col: str, index_col: str) -> str:
    unmapped_sql = f"(SELECT * FROM remaining ANTI JOIN known USING ({id_col}))"
    return f"""(
    WITH known AS (
        SELECT {id_col}, min({index_col}) AS {index_col}
        FROM plays WHERE {index_col} IS NOT NULL GROUP BY {id_col})
    SELECT * FROM known
    UNION ALL
    SELECT {id_col}, place + (SELECT coalesce(max({index_col}) + 1, 0) FROM all_plays)
    FROM {_frequency_index_sql(unmapped_sql, id_col, "place")})"""


_VALIDATED_LINES_CTE = f"""{PLAY_DELIVERY_CTE}, {SONG_DELIVERY_CTE},
judged AS (
    SELECT delivery, line_id, file_name, line_text, verdict, tid AS row_id FROM judged_plays
    UNION ALL
    SELECT delivery, line_id, file_name, line_text, verdict, mid FROM judged_songs)"""

LOAD_PLAYS_JOB = f"""
WITH {PLAY_DELIVERY_CTE}
SELECT tid, user_id, song_id, listen_count, newuserid, newsongid
FROM delivered_plays
LEFT JOIN {_frequency_index_sql("delivered_plays", "user_id", "newuserid")} USING (user_id)
LEFT JOIN {_frequency_index_sql("delivered_plays", "song_id", "newsongid")} USING (song_id)"""

LOAD_SONGS_JOB = f"""
WITH {PLAY_DELIVERY_CTE}, {SONG_DELIVERY_CTE}
SELECT mid, song_id, title, release_name, artist_name, release_year, newsongid
FROM delivered_songs
LEFT JOIN {_frequency_index_sql("delivered_plays", "song_id", "newsongid")} USING (song_id)"""

APPEND_PLAY_DELIVERY = f"""
WITH {PLAY_DELIVERY_CTE}, {ALL_PLAYS_CTE},
remaining AS (
    SELECT * FROM delivered_plays d
    WHERE NOT EXISTS (
        SELECT 1 FROM plays p
        WHERE p.tid = d.tid
            AND p.user_id IS NOT DISTINCT FROM d.user_id
            AND p.song_id IS NOT DISTINCT FROM d.song_id
            AND p.listen_count IS NOT DISTINCT FROM d.listen_count))
SELECT tid, user_id, song_id, listen_count, newuserid, newsongid
FROM remaining
LEFT JOIN {_extended_id_mapping_sql("user_id", "newuserid")} USING (user_id)
LEFT JOIN {_extended_id_mapping_sql("song_id", "newsongid")} USING (song_id)"""

UPSERT_SONG_CATALOG = f"""
WITH {SONG_DELIVERY_CTE},
old AS (
    SELECT * FROM songs WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY mid) = 1),
new AS (
    SELECT * FROM delivered_songs WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY line_id DESC) = 1)
SELECT song_id, coalesce(old.mid, new.mid) AS mid,
    new.title, new.release_name, new.artist_name, new.release_year, old.newsongid,
    CASE WHEN old.mid IS NULL THEN 'inserted'
        WHEN new.title IS DISTINCT FROM old.title
            OR new.release_name IS DISTINCT FROM old.release_name
            OR new.artist_name IS DISTINCT FROM old.artist_name
            OR new.release_year IS DISTINCT FROM old.release_year THEN 'updated'
        ELSE 'kept' END AS outcome
FROM new LEFT JOIN old USING (song_id)
UNION ALL
SELECT song_id, mid, title, release_name, artist_name, release_year, newsongid, 'kept'
FROM old ANTI JOIN new USING (song_id)"""

MERGE_STREAM_INTO_HISTORY = """
WITH old AS (SELECT tid, newuserid, newsongid, max(listen_count) AS n FROM plays GROUP BY ALL),
new AS (SELECT tid, newuserid, newsongid, max(listen_count) AS n FROM stream_plays GROUP BY ALL)
SELECT tid, newuserid, newsongid, coalesce(new.n, old.n) AS listen_count,
    CASE WHEN old.tid IS NULL THEN 'inserted'
        WHEN new.tid IS NOT NULL AND new.n IS DISTINCT FROM old.n THEN 'updated'
        ELSE 'kept' END AS outcome
FROM old FULL JOIN new USING (tid, newuserid, newsongid)"""

CSV_REJECTS = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT delivery, line_id, file_name, line_text, verdict AS reason
FROM judged WHERE verdict NOT IN ('skipped', 'accepted')"""

CSV_LOAD_AUDIT = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT delivery, file_name, count(*) AS line_count,
    count(*) FILTER (verdict = 'skipped') AS skipped,
    count(*) FILTER (verdict NOT IN ('skipped', 'accepted')) AS rejected,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'accepted' AND occurrence > 1) AS repeated_ids
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY delivery, verdict, row_id ORDER BY line_id) AS occurrence
    FROM judged)
GROUP BY delivery, file_name"""

SONGS_CSV_ROUNDTRIP = """
SELECT mid, nullif(song_id, '') AS song_id, nullif(title, '') AS title,
    nullif(release_name, '') AS release_name, nullif(artist_name, '') AS artist_name, release_year
FROM songs"""

INDEX_USERS = f"SELECT * FROM {_frequency_index_sql('plays', 'user_id', 'user_index')}"

INDEX_SONGS = f"""
SELECT song_id, coalesce(play_rows, 0) AS play_rows, song_index,
    listed.song_id IS NOT NULL AS in_catalog
FROM {_frequency_index_sql("plays", "song_id", "song_index")}
FULL JOIN (SELECT DISTINCT song_id FROM songs WHERE song_id IS NOT NULL) listed USING (song_id)"""
