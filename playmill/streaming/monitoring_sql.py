"""DuckDB reference queries for the exact results of :mod:`playmill.streaming.monitoring`."""

from playmill.plans.shared_sql import scored
from playmill.streaming.shared_sql import STREAMED, period_start

STREAM_THROUGHPUT = f"""
WITH {STREAMED},
minutes AS (
    SELECT {period_start("arrived_at", 60)} AS minute_start,
        count(*) AS messages, count(reason) AS rejected
    FROM decoded GROUP BY ALL)
SELECT *, messages / 60 AS per_second,
    coalesce(date_diff('minute', lag(minute_start) OVER (ORDER BY minute_start), minute_start) - 1,
        0) AS silent_minutes
FROM minutes"""

STREAM_MODEL_DRIFT = f"""
WITH {STREAMED}
SELECT {period_start("arrived_at", 3600)} AS hour_start, count(*) AS scored_rows,
    count(*) - count(prediction) AS cold_rows,
    sqrt(avg((coalesce(prediction, 0) - listen_count) ** 2)) AS rmse_filled,
    sqrt(avg((prediction - listen_count) ** 2)) AS rmse_known
FROM {scored("streamed")} GROUP BY hour_start"""
