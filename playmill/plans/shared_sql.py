"""Shared CTEs and SQL fragments for the DuckDB reference queries."""

from playmill.operators.deliveries import PLAYS_CSV_LAYOUT, SONGS_CSV_LAYOUT, CsvLayout

IS_HELD_OUT = "(('0x' || substr(md5(tid::VARCHAR), 1, 4))::INTEGER % 10 >= 8)"
IS_VALID_PLAY = (
    "(newuserid IS NOT NULL AND newsongid IS NOT NULL AND listen_count IS NOT NULL)"
)
DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], s.features::DOUBLE[])"


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses ``expr`` as an integer, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')
        THEN try_cast(trim({expr}) AS {sql_type}) END"""


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite double, yielding null if it is invalid."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(trim({expr}) AS DOUBLE))
        THEN try_cast(trim({expr}) AS DOUBLE) END"""


def scored(table: str) -> str:
    """Return a subquery that adds ``prediction``, ``no_user`` and ``no_song`` to ``table``."""
    return f"""(
    SELECT p.*, {DOT_PRODUCT} AS prediction, u.features IS NULL AS no_user, s.features IS NULL AS no_song
    FROM {table} p
    LEFT JOIN user_factors u ON p.newuserid = u.newuserid
    LEFT JOIN song_factors s ON p.newsongid = s.newsongid)"""


def _validated_lines_sql(table: str, layout: CsvLayout, last_column_expr: str) -> str:
    columns = layout.schema.names
    pattern = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * len(columns))
    unquoted_fields = ", ".join(
        f"""nullif(CASE WHEN starts_with(f.{name}, '"') THEN replace(f.{name}[2:-2], '""', '"')
            ELSE f.{name} END, '') AS {name}"""
        for name in columns
    )
    return f"""
judged_{layout.name} AS (
    SELECT *, '{layout.name}' AS delivery, CASE
        WHEN line_text IN ('', '{layout.header}') THEN 'skipped'
        WHEN NOT regexp_full_match(line_text, '{pattern}') THEN 'layout'
        WHEN {columns[0]} IS NULL THEN 'row_id'
        WHEN last_text IS NOT NULL AND {columns[-1]} IS NULL THEN 'number'
        ELSE 'accepted' END AS verdict
    FROM (
        SELECT * REPLACE ({parse_integer_sql(columns[0])} AS {columns[0]}, {last_column_expr} AS {columns[-1]}),
            {columns[-1]} AS last_text
        FROM (
            SELECT line_id, file_name, line_text, {unquoted_fields}
            FROM (SELECT *, regexp_extract(line_text, '^{pattern}$', {columns}) AS f FROM {table})))),
delivered_{layout.name} AS (
    SELECT line_id, {", ".join(columns)} FROM judged_{layout.name} WHERE verdict = 'accepted')"""


PLAY_DELIVERY_CTE = _validated_lines_sql(
    "play_lines", PLAYS_CSV_LAYOUT, parse_number_sql("listen_count")
)
SONG_DELIVERY_CTE = _validated_lines_sql(
    "song_lines", SONGS_CSV_LAYOUT, parse_integer_sql("release_year", "INTEGER")
)

ALL_PLAYS_CTE = """
all_plays AS (
    SELECT tid, newuserid, newsongid, listen_count, 'history' AS origin FROM plays
    UNION ALL
    SELECT tid, newuserid, newsongid, listen_count, 'stream' FROM stream_plays)"""

AVERAGES_CTE = """
overall AS (SELECT sum(listen_count) / nullif(count(*), 0) AS mean FROM plays),
song_averages AS (
    SELECT newsongid, count(newuserid) AS usercount, sum(listen_count) AS songlistensum,
        songlistensum / nullif(usercount, 0) AS songavg, (SELECT mean FROM overall) AS mean
    FROM plays GROUP BY newsongid),
user_averages AS (
    SELECT newuserid, count(newsongid) AS songcount, sum(listen_count) AS userlistensum,
        userlistensum / nullif(songcount, 0) AS useravg
    FROM plays GROUP BY newuserid)"""

# Deliberately a brute-force cross join for comparison; the library never materializes these rows.
ALL_SCORES_CTE = f"""
all_scores AS (
    SELECT u.newuserid, s.newsongid, {DOT_PRODUCT} AS prediction FROM user_factors u, song_factors s)"""

SONG_RANK_EXPR = "(row_number() OVER (PARTITION BY newuserid ORDER BY prediction DESC, newsongid))::INTEGER"

TOP_TWENTY_CTE = f"""{ALL_SCORES_CTE},
top_twenty AS (
    SELECT newuserid, {SONG_RANK_EXPR} AS song_rank, newsongid, prediction
    FROM all_scores QUALIFY song_rank <= 20)"""

CATALOG_ENTRIES_CTE = """
entries AS (
    SELECT * FROM songs QUALIFY row_number() OVER (PARTITION BY newsongid ORDER BY mid) = 1)"""
