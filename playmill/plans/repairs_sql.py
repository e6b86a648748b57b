"""DuckDB reference queries for :mod:`playmill.plans.repairs`."""


def _backfill_id_mapping_sql(id_col: str, key: str) -> str:
    return f"""(
    SELECT {id_col}, coalesce(stored, highest + row_number() OVER (
        PARTITION BY stored IS NULL ORDER BY play_rows DESC, {id_col})) AS number
    FROM (
        SELECT {id_col}, min({key}) AS stored, count(*) AS play_rows
        FROM plays WHERE {id_col} IS NOT NULL GROUP BY {id_col}),
    (
        SELECT coalesce(max({key}), -1) AS highest
        FROM (SELECT {key} FROM plays UNION ALL SELECT {key} FROM stream_plays)))"""


REPAIR_PLAY_NUMBERS = f"""
SELECT tid, user_id, song_id, listen_count,
    coalesce(newuserid, u.number) AS newuserid, coalesce(newsongid, s.number) AS newsongid
FROM plays
LEFT JOIN {_backfill_id_mapping_sql("user_id", "newuserid")} u USING (user_id)
LEFT JOIN {_backfill_id_mapping_sql("song_id", "newsongid")} s USING (song_id)"""

REPAIR_SONG_NUMBERS = """
WITH repaired AS (
    SELECT DISTINCT s.*, coalesce(
        (SELECT min(newsongid) FROM plays p WHERE p.song_id = s.song_id),
        CASE WHEN NOT EXISTS (
            SELECT 1 FROM plays p WHERE p.newsongid = s.newsongid AND p.song_id <> s.song_id)
        THEN s.newsongid END) AS number
    FROM songs s)
SELECT mid, song_id, title, release_name, artist_name, release_year, number AS newsongid,
    CASE WHEN number IS NOT DISTINCT FROM r.newsongid THEN 'kept'
        WHEN r.newsongid IS NULL THEN 'numbered'
        WHEN number IS NULL THEN 'withdrawn'
        ELSE 'corrected' END AS outcome
FROM repaired r"""
