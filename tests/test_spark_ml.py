"""Tests for importing and exporting Spark ML models, and for result parity with Spark ML."""

from pathlib import Path

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel

from playmill import cli
from playmill.functions.lists import unnest
from playmill.operators.evaluation import compute_error_metrics
from playmill.operators.factors import fill_cold_start_predictions
from playmill.operators.history import is_valid_play, split
from playmill.operators.matrix import TrainingSet
from playmill.operators.recommending import (
    recommend_songs_for_users,
    recommend_users_for_songs,
)
from playmill.operators.training import TrainingSettings, fit
from playmill.plans.exchange import run_export_model
from playmill.schemas import COUNT, PREDICTION, SONG, USER
from playmill.sources.inputs import InputTables
from playmill.sources.models import read_spark_ml_model, write_spark_ml_model
from playmill.sources.places import open_model
from tests.support import collect_sorted_rows

# Spark ML multiplies in single precision.
TOLERANCE = 1e-4


@pytest.fixture(scope="module")
def sets(spark, sample):
    return split(InputTables(spark, sample).plays().filter(is_valid_play()))


@pytest.fixture(scope="module")
def theirs(sets):
    estimator = ALS(
        userCol=USER, itemCol=SONG, ratingCol=COUNT, maxIter=5, regParam=0.1, seed=3
    )
    return estimator.setNumBlocks(2).fit(sets[0])


@pytest.fixture(scope="module")
def path(theirs, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("saved") / "model")
    theirs.save(model_dir)
    return model_dir


@pytest.fixture(scope="module")
def ours(spark, path):
    return read_spark_ml_model(spark, path)


def assert_same_scores(actual, expected):
    assert sorted(collect_sorted_rows(actual)) == [
        (*keys, pytest.approx(score, abs=TOLERANCE))
        for *keys, score in sorted(collect_sorted_rows(expected))
    ]


def test_predictions_and_rmse_match_spark_ml(sets, theirs, ours):
    actual = fill_cold_start_predictions(ours.score(sets[1]))
    expected = theirs.transform(sets[1]).fillna(0)
    assert not actual.filter("cold").isEmpty()
    assert_same_scores(
        actual.select(USER, SONG, PREDICTION), expected.select(USER, SONG, PREDICTION)
    )
    rmse = RegressionEvaluator(labelCol=COUNT, metricName="rmse").evaluate(expected)
    assert compute_error_metrics(actual).first().rmse_filled == pytest.approx(
        rmse, abs=TOLERANCE
    )


def test_recommend_songs_for_users_matches_spark_ml(theirs, ours):
    expected = unnest(theirs.recommendForAllUsers(20), "recommendations", "rank")
    assert_same_scores(recommend_songs_for_users(ours.users, ours.songs, 20), expected)


def test_recommend_users_for_songs_matches_spark_ml(theirs, ours):
    expected = unnest(theirs.recommendForAllItems(10), "recommendations", "rank")
    assert_same_scores(recommend_users_for_songs(ours.songs, ours.users, 10), expected)


def test_cli_accepts_spark_ml_model_path(spark, sample, path):
    command = f"user-lookup --model {path} --plays {sample}/plays.parquet --user 299"
    assert cli.run(spark, cli.build_parser().parse_args(command.split())).count() == 10


def test_spark_ml_predicts_and_recommends_from_exported_model(spark, sets, output):
    model = fit(TrainingSet(sets[0]), TrainingSettings(iterations=1))
    write_spark_ml_model(model, output)
    loaded = ALSModel.load(output)
    actual = loaded.transform(sets[1]).fillna(0)
    expected = fill_cold_start_predictions(model.score(sets[1]))
    assert_same_scores(
        actual.select(USER, SONG, PREDICTION), expected.select(USER, SONG, PREDICTION)
    )
    assert loaded.recommendForAllUsers(1).count() == model.users.max_rows


def test_export_overwrites_previous_export_and_is_loadable(spark, sample, ours, output):
    inputs = InputTables(spark, sample)
    for model in (inputs.model(), ours):
        run_export_model(model, inputs.log(), output)
    assert collect_sorted_rows(
        open_model(spark, output).songs.rows
    ) == collect_sorted_rows(ours.songs.rows)


def test_export_rejects_ids_exceeding_32_bits(spark, odd, output):
    inputs = InputTables(spark, odd)
    with pytest.raises(ValueError, match="32-bit"):
        write_spark_ml_model(inputs.model(), output)
    report = run_export_model(inputs.model(), inputs.log(), output)
    assert {row.outcome for row in report.collect()} == {"too_wide"}
    assert not Path(output).exists()
