"""Data read per micro-batch must not grow with model size or the output of earlier batches."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from playmill.operators.scoring import BatchScorer
from playmill.schemas import LOGGED_PLAYS, MESSAGES, SONG, USER
from playmill.sources.inputs import InputTables
from playmill.sources.tables import Table
from playmill.streaming.learning import start_user_recommendations
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_dataframe,
    write_tables,
)

NUM_BATCHES = 30
EDGE_CASE_PLAYS = [
    (1, 7, 2.0, 0),
    (1, 7, 2.0, 0),
    (None, 7, -1.0, 1),
    (1, None, None, None),
]


def write_model(folder, weight):
    """Write a model with fixed IDs and file names, so that models differ only by ``weight``."""
    songs = [(song, [float(song)]) for song in range(100)]
    return write_tables(
        folder, user_factors=[(1, [weight]), (2, [weight])], song_factors=songs
    )


def test_cached_model_matches_join_scoring_without_rereading_files(
    spark, tmp_path, any_size
):
    model = InputTables(spark, write_model(tmp_path, 1.0)).model()
    scorer = BatchScorer()
    pairs = [
        (1, 5),
        (1, 5),
        (2, 0),
        (3, 5),
        (1, 100),
        (None, 5),
        (1, None),
        (-(2**63), 2**63 - 1),
    ]
    batch_df = make_dataframe(spark, [(*pair, 1.0, 0) for pair in pairs], LOGGED_PLAYS)
    expected = model.score(batch_df).toArrow()
    for _ in range(2):
        assert_same_rows(
            scorer.score(model, batch_df).select(expected.schema.names), expected
        )
        write_model(tmp_path, np.nan)
    scorer.release()
