"""Approximate results stay within their documented error bounds."""

import numpy as np
from pyspark.sql import functions as F

from playmill.operators import statistics
from playmill.plans import profiles
from playmill.plans.shared_sql import ALL_PLAYS_CTE
from playmill.schemas import SONG, USER
from tests.support import collect_sorted_rows, run_sql, get_sample_dir


def test_approx_listeners_per_song_are_within_tolerance(spark, odd):
    exact_counts_sql = f"""
        WITH {ALL_PLAYS_CTE}
        SELECT newsongid, count(*), count(DISTINCT newuserid) FROM all_plays
        WHERE newuserid IS NOT NULL AND newsongid IS NOT NULL GROUP BY 1"""
    for folder in (odd, get_sample_dir("sf0.01")):
        actual = np.array(
            sorted(collect_sorted_rows(profiles.approx_song_listeners(spark, folder)))
        )
        expected = np.array(
            sorted(collect_sorted_rows(run_sql(exact_counts_sql, folder)))
        )
        assert (actual[:, :2] == expected[:, :2]).all()
        assert (
            abs(actual[:, 2] - expected[:, 2]) <= np.maximum(0.05 * expected[:, 2], 2)
        ).all()


def test_approx_listeners_are_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    ids = spark.range(2_000_000)
    plays = ids.select(
        (F.col("id") % 500_000).alias(USER), (F.col("id") % 10).alias(SONG)
    )
    estimates = [
        row.listeners for row in statistics.estimate_distinct_listeners(plays).collect()
    ]
    assert np.allclose(estimates, 50_000, rtol=0.05)


def test_approx_quantiles_are_within_rank_error_bound(spark, odd):
    for folder in (odd, get_sample_dir("sf0.1")):
        queries = {
            "listen_count": "SELECT listen_count FROM plays WHERE listen_count IS NOT NULL",
            "rows_per_user": f"SELECT count(*) FROM plays WHERE {USER} IS NOT NULL GROUP BY {USER}",
            "rows_per_song": f"SELECT count(*) FROM plays WHERE {SONG} IS NOT NULL GROUP BY {SONG}",
        }
        values = {
            name: np.sort(run_sql(sql, folder)[0]) for name, sql in queries.items()
        }
        rows = collect_sorted_rows(profiles.approx_play_quantiles(spark, folder))
        assert {row[:2] for row in rows} == {
            (m, p) for m in queries for p in (25, 50, 75, 90, 99)
        }
        for measure, percentile, n, estimate in rows:
            min_rank = np.searchsorted(values[measure], estimate, "left") + 1
            max_rank = np.searchsorted(values[measure], estimate, "right")
            tolerance = 0.001 * n + 1
            assert n == len(values[measure]) and min_rank <= max_rank
            assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance
