"""Tests for shuffle volume during model retraining and champion/challenger evaluation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from playmill.functions.kernels import parcels
from playmill.operators.factors import FactorModel, Factors, score_with_models
from playmill.operators.matrix import TrainingSet
from playmill.schemas import COUNT, FEATURES, SONG, USER
from playmill.settings import BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    make_dataframe,
    capture_task_metrics,
    generate_uniform_plays,
    session_settings,
)

NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES.name: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_hashed_model(spark, num_users: int, num_songs: int, rank: int) -> FactorModel:
    features = F.array(
        *((F.hash("id", F.lit(i)) / 2**31).cast("float") for i in range(rank))
    )

    def make_factors(key: str, count: int) -> Factors:
        factors_df = spark.range(count).select(
            F.col("id").alias(key), features.alias(FEATURES)
        )
        return Factors(factors_df, key, count, rank)

    return FactorModel(make_factors(USER, num_users), make_factors(SONG, num_songs))


def test_training_set_profiling_does_not_shuffle_plays(spark):
    with capture_task_metrics(spark) as metrics:
        plays = TrainingSet(
            generate_uniform_plays(spark, 1_000, 1_000, plays_per_user=100).coalesce(2)
        )
    assert (plays.row_count, plays.sizes) == (100_000, {USER: 1_000, SONG: 1_000})
    assert metrics["shuffleWriteRecords"] < plays.row_count / 10


def test_repeated_plays_are_aggregated_before_and_after_shuffle(monkeypatch):
    monkeypatch.setattr(parcels, "CELLS_PER_PART", 100)
    ones = np.ones(300, np.int64)
    cells = {
        "partner": np.arange(300) % 3 // 2,
        "play_rows": ones,
        "listen_sum": ones / 2,
    }
    plays = pa.table({"part": ones, "id": ones, "is_whole": ones > 0, **cells})
    packed = pa.Table.from_batches(parcels.pack_cells(plays.to_batches(100)))
    assert packed["count"].to_pylist() == [2, 2, 2]
    (slices,) = parcels.unpack_slices(
        parcels.pack_slices(packed, blocks=1).to_batches()
    )
    expected = {"partner": [0, 1], "play_rows": [200, 100], "listen_sum": [100.0, 50.0]}
    assert slices.select(list(expected)).to_pylist() == [expected]


def test_multi_model_scoring_matches_individual_scoring(spark, any_size):
    models = {
        "short": make_hashed_model(spark, 2, 4, 2),
        "long": make_hashed_model(spark, 4, 2, 3),
    }
    rows = [
        (user, song, 1.0) for user in (None, 0, 0, 3, 9) for song in (None, 1, 3, 9)
    ]
    plays = make_dataframe(spark, rows, f"{USER} long, {SONG} long, {COUNT} double")
    scored = score_with_models(models, plays)
    for name, model in models.items():
        model_scores = scored.filter(F.col("model") == name).drop("model")
        assert_same_rows(model_scores, model.score(plays).select(model_scores.columns))


def test_plays_are_shuffled_once_per_join_key_for_all_models(spark):
    models = {name: make_hashed_model(spark, 1_000, 200, 2) for name in ("old", "new")}
    with session_settings(spark, NO_BROADCAST_SETTINGS), capture_task_metrics(
        spark
    ) as metrics:
        scored = score_with_models(
            models, generate_uniform_plays(spark, 1_000, 200, plays_per_user=50)
        )
        assert len(scored.toArrow()) == 2 * 50_000
    assert metrics["shuffleWriteRecords"] < 2.2 * 50_000


def test_scoring_shuffles_less_than_one_vector_per_play(spark):
    num_users = 10_000
    num_songs = 200
    plays_per_user = 5
    rank = 20
    with session_settings(spark, NO_BROADCAST_SETTINGS), capture_task_metrics(
        spark
    ) as metrics:
        model = make_hashed_model(spark, num_users, num_songs, rank)
        model.score(
            generate_uniform_plays(spark, num_users, num_songs, plays_per_user)
        ).toArrow()
    assert metrics["shuffleWriteBytes"] < num_users * plays_per_user * rank * 4
