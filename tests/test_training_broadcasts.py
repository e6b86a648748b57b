"""Test that the total bytes broadcast across all training steps stay within the limit."""

from playmill.operators.matrix import TrainingSet
from playmill.operators.training import TrainingSettings, fit
from playmill.settings import BROADCAST_BYTES
from tests.support import generate_uniform_plays, session_settings


def test_broadcast_limit_is_cumulative_across_training_steps(spark, monkeypatch):
    training_set = TrainingSet(
        generate_uniform_plays(spark, users=1_000, songs=20, plays_per_user=2)
    )
    max_bytes = 130_000
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(table):
        broadcast_sizes.append(table.nbytes)
        return original_broadcast(table)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    with session_settings(spark, {BROADCAST_BYTES.name: str(max_bytes)}):
        assert fit(training_set, TrainingSettings(iterations=3)).fits_broadcast
    assert 0 < sum(broadcast_sizes) <= max_bytes
