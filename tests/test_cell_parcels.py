"""Matrix cells are packed for the shuffle to their blocks and unpacked losslessly."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmill.functions.kernels import parcels
from playmill.operators.matrix import TrainingSet
from playmill.operators.training import TrainingSettings, fit
from tests.support import (
    capture_task_metrics,
    measure_peak_memory,
    generate_uniform_plays,
)

LIST_COLUMNS = ("partner", "play_rows", "listen_sum")


def make_cells_table(ids: np.ndarray, listen_sums: np.ndarray, parts: int) -> pa.Table:
    partners = np.arange(len(ids)) * 2**33 - 5
    cell_columns = dict(zip(LIST_COLUMNS, (partners, partners % 3 + 1, listen_sums)))
    return pa.table(
        {"part": ids % parts, "id": ids, "is_whole": ids != 7, **cell_columns}
    )


def test_fit_does_not_shuffle_one_record_per_play(spark):
    plays = TrainingSet(
        generate_uniform_plays(spark, users=5_000, songs=1_000, plays_per_user=20)
    )
    with capture_task_metrics(spark) as metrics:
        fit(plays, TrainingSettings(iterations=1))
    assert metrics["shuffleWriteRecords"] < plays.row_count / 10
    assert metrics["shuffleWriteBytes"] < 16 * plays.row_count


def test_packing_round_trip_preserves_cells_in_one_slice_per_id(monkeypatch):
    monkeypatch.setattr(parcels, "CELLS_PER_PART", 100)
    monkeypatch.setattr(parcels, "CELLS_PER_BATCH", 70)
    rng = np.random.default_rng(0)
    keys = [-(2**63), -4, 0, 3, 7, 8, 2**40, 2**63 - 4, 2**63 - 1]
    listen_sums = rng.choice([0.0, -2.5, 0.1, 1e308, 5e-324], 500)
    cells = make_cells_table(rng.choice(keys, 500), listen_sums, parts=4)
    packed, slices = pa.Table.from_batches(parcels.pack_cells(cells.to_batches(30))), []
    for part in pc.unique(packed["part"]):
        packed_slices = parcels.pack_slices(
            packed.filter(pc.equal(packed["part"], part)), blocks=2
        )
        slices += pa.Table.from_batches(
            parcels.unpack_slices(packed_slices.to_batches())
        ).to_pylist()

    assert sorted((s["id"], s["block"]) for s in slices) == [
        (key, key % 2) for key in keys
    ]
    actual = [
        (s["id"], s["is_whole"], *cell)
        for s in slices
        for cell in zip(*map(s.get, LIST_COLUMNS))
    ]
    assert sorted(actual) == sorted(
        zip(*cells.drop_columns("part").to_pydict().values())
    )


def test_pack_cells_does_not_buffer_entire_input(monkeypatch):
    monkeypatch.setattr(parcels, "CELLS_PER_PART", 10_000)
    cells = make_cells_table(np.arange(400_000) % 999, np.ones(400_000), parts=8)
    peak_bytes = measure_peak_memory(
        lambda: sum(map(len, parcels.pack_cells(cells.to_batches(1_000))))
    )
    assert peak_bytes < cells.nbytes / 8
