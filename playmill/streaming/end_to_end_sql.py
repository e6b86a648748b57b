"""DuckDB reference query for the reconciliation in :mod:`playmill.streaming.end_to_end`."""

from playmill.plans.shared_sql import IS_VALID_PLAY

PRODUCE_CONSUME_JOB = f"""
SELECT newsongid, count(*) AS sent, count(*) FILTER (arrives) AS "stored",
    count(*) FILTER (NOT arrives) AS rejected,
    coalesce(sum(listen_count) FILTER (arrives), 0) AS stored_listens
FROM (
    SELECT *, {IS_VALID_PLAY} AND greatest(abs(newuserid::DOUBLE), abs(newsongid::DOUBLE)) < 2 ** 53
        AS arrives
    FROM plays)
GROUP BY newsongid"""
