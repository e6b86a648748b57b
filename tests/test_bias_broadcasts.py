"""Bias fitting avoids broadcasting the biases of the larger side (users or songs)."""

from playmill.operators.baselines import fit_biases
from playmill.operators.matrix import CellMatrix, TrainingSet
from playmill.schemas import SONG, USER
from playmill.settings import BROADCAST_BYTES
from tests.support import assert_same_rows, generate_uniform_plays, session_settings
from tests.test_plans import get_plan_operators


def test_each_iteration_broadcasts_only_the_smaller_side(spark, monkeypatch):
    plays = TrainingSet(
        generate_uniform_plays(spark, users=500, songs=300, plays_per_user=4)
    )
    expected = fit_biases(plays, 2)
    joins = set()
    original_joined = CellMatrix.joined

    def record_join_strategy(matrix, fixed):
        joined_df = original_joined(matrix, fixed)
        joins.add(
            (
                fixed.key,
                next(name for name in get_plan_operators(joined_df) if "Join" in name),
            )
        )
        return joined_df

    monkeypatch.setattr(CellMatrix, "joined", record_join_strategy)
    with session_settings(spark, {BROADCAST_BYTES.name: "20000"}):
        assert_same_rows(fit_biases(plays, 2), expected)
    assert joins == {(USER, "SortMergeJoin"), (SONG, "BroadcastHashJoin")}
