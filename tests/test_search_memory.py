"""Tests for per-core Python worker memory usage during vector search."""

import numpy as np
import pyarrow as pa

from playmill.functions.kernels.arrays import to_list_array
from playmill.functions.kernels.cones import normalize_rows
from playmill.functions.kernels.products import TargetBlock
from playmill.operators import search
from playmill.runtime import pin
from playmill.schemas import SONG, USER
from playmill.settings import SEARCH_BLOCK_ROWS
from tests.support import measure_peak_memory, get_physical_plan, session_settings
from tests.test_search import generate_vectors, factors


def test_target_block_is_built_without_full_float64_copies():
    vectors = normalize_rows(
        np.random.default_rng(0).normal(size=(100_000, 20))
    ).astype(np.float32)
    targets = pa.table(
        {"song": np.arange(len(vectors)), "features": to_list_array(vectors)}
    )
    assert (
        measure_peak_memory(lambda: TargetBlock(targets, "song", ["song"]))
        < 4 * vectors.nbytes
    )


def test_search_stages_use_at_most_one_python_worker_per_core(spark, monkeypatch):
    rng, plans = np.random.default_rng(0), []
    users, songs = (
        factors(spark, generate_vectors(rng, 40, "plain"), key) for key in (USER, SONG)
    )
    with session_settings(spark, {SEARCH_BLOCK_ROWS.name: "25"}):
        index = search.VectorIndex(songs)

    def spy_pin(df):
        plans.append(get_physical_plan(df))
        return pin(df)

    monkeypatch.setattr(search, "pin", spy_pin)
    index.search(users, 3)
    assert plans and not any(
        "MapInArrow" in plan and "ArrowEvalPython" in plan for plan in plans
    )
