"""The results of :mod:`playmill.plans.producers` in DuckDB SQL.

DuckDB prints very large and very small doubles with an exponent, so these hold for counts
between about 0.0001 and 10^15.
"""

_MESSAGE_VALUE = """concat_ws(',',
    coalesce(newuserid || '.0', 'null'), coalesce(newsongid || '.0', 'null'),
    coalesce(listen_count::VARCHAR, 'null'), tid)"""

EXPORT_PRODUCER_JOB = (
    f"SELECT newuserid::VARCHAR AS msg_key, {_MESSAGE_VALUE} AS msg_value FROM plays"
)

REPLAY_PRODUCER_JOB = f"""
SELECT newuserid::VARCHAR AS msg_key, '(' || {_MESSAGE_VALUE} || ')' AS msg_value
FROM plays
ORDER BY tid, newuserid NULLS LAST, newsongid NULLS LAST, listen_count NULLS LAST
LIMIT 10000"""
