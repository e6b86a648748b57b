"""DuckDB reference SQL for the :mod:`playmill.plans.training` queries that do not fit a model."""

from playmill.plans.shared_sql import ALL_PLAYS_CTE, IS_HELD_OUT

TRAIN_TEST_SPLIT = f"""
SELECT tid, newuserid, newsongid, listen_count,
    CASE WHEN {IS_HELD_OUT} THEN 'test' ELSE 'train' END AS side
FROM plays"""

TRAIN_UNION = f"WITH {ALL_PLAYS_CTE} SELECT * FROM all_plays"
