"""Jobs that write to collections store each document exactly once across crashes and reruns."""

import numpy as np
import pytest

from playmill.plans import exchange, exchange_sql
from playmill.plans.shared_sql import ALL_PLAYS_CTE, IS_VALID_PLAY
from playmill.schemas import LOGGED_PLAYS, SONG, USER
from playmill.sources.inputs import InputTables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    run_sql,
    fail_before_commit,
    vectors_of,
)


def test_load_and_publish_retry_creates_no_duplicates(spark, odd, output):
    lines = InputTables(spark, odd).play_lines(), InputTables(spark, odd).song_lines()
    with fail_before_commit("topic"), pytest.raises(SimulatedCrash):
        exchange.run_load_and_publish(*lines, output)
    expected = run_sql(exchange_sql.COLLECTION_LOAD_PUBLISH_JOB, odd)
    assert_same_rows(exchange.run_load_and_publish(*lines, output), expected)


def test_collection_recommendations_fit_observed_plays(spark, sample):
    recommendations = exchange.collection_recommendation_job(spark, sample).toPandas()
    plays = run_sql(
        f"WITH {ALL_PLAYS_CTE} FROM all_plays WHERE {IS_VALID_PLAY}", sample
    ).to_pandas()
    assert (
        dict(zip(recommendations[USER], recommendations.fitted_rows))
        == plays[USER].value_counts().to_dict()
    )
    matched_plays = plays.merge(recommendations, on=[USER, SONG])
    rmse = np.sqrt(
        np.mean((matched_plays.prediction - matched_plays.listen_count) ** 2)
    )
    assert rmse < 0.8 * matched_plays.listen_count.std()
