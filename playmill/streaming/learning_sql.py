"""DuckDB reference queries for :mod:`playmill.streaming.learning` results that need no training."""

from playmill.plans.shared_sql import ALL_SCORES_CTE, SONG_RANK_EXPR
from playmill.streaming.shared_sql import STREAMED, period_start

STREAM_RETRAIN_SCHEDULE = f"""
WITH {STREAMED},
batches AS (
    SELECT {period_start("arrived_at", 1)} AS batch_start, count(*) AS batch_rows
    FROM streamed GROUP BY ALL),
sizes AS (
    SELECT *,
        (sum(batch_rows) OVER (ORDER BY batch_start))::BIGINT + (SELECT count(*) FROM stream_plays)
            AS stored_rows
    FROM batches)
SELECT *, stored_rows // 10 > (stored_rows - batch_rows) // 10 AS retrain_due FROM sizes"""

STREAM_USER_RECOMMENDATIONS = f"""
WITH {STREAMED}, {ALL_SCORES_CTE}
SELECT newuserid, {SONG_RANK_EXPR} AS song_rank, newsongid, prediction
FROM all_scores ANTI JOIN streamed USING (newuserid, newsongid)
WHERE newuserid IN (SELECT newuserid FROM streamed)
QUALIFY song_rank <= 10"""
