from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmill.operators.factors import FactorModel
from playmill.schemas import FACTORS, SONG, USER
from playmill.sources import tables
from playmill.sources.inputs import InputTables
from playmill.sources.models import ModelStore
from playmill.sources.tables import MergeRule, Table
from tests.support import (
    SimulatedCrash,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    fail_before_commit,
)


def numbers(spark, *values):
    return make_dataframe(spark, [(value,) for value in values], "value bigint")


def make_model(spark, weight):
    return FactorModel.measured(
        *(make_dataframe(spark, [(1, [weight])], FACTORS[k]) for k in (USER, SONG))
    )


def test_replace_and_append(spark, output):
    Table(spark, output).append(numbers(spark, 1)).append(numbers(spark, 2))
    snapshot = Table(spark, output).read()
    Table(spark, output).replace(numbers(spark, 3)).append(numbers(spark, 4))
    assert collect_sorted_rows(Table(spark, output).read()) == [(3,), (4,)]
    assert collect_sorted_rows(snapshot) == [(1,), (2,)]


def test_append_with_same_commit_number_is_idempotent(spark, output):
    for value in (1, 2):
        Table(spark, output).append(numbers(spark, value), number=5)
    assert collect_sorted_rows(Table(spark, output).read()) == [(1,)]


def test_uncommitted_writes_are_not_visible(spark, output):
    Table(spark, output).replace(numbers(spark, 1))
    with pytest.raises(PySparkException):
        failing_df = spark.range(9).select(
            F.raise_error(F.lit("lost")).cast("bigint").alias("value")
        )
        Table(spark, output).replace(failing_df)
    with fail_before_commit("output"), pytest.raises(SimulatedCrash):
        Table(spark, output).replace(numbers(spark, 2))
    assert collect_sorted_rows(Table(spark, output).read()) == [(1,)]


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


@pytest.mark.parametrize("large_bytes", [tables.LARGE_FOLDER_BYTES, 1])
def test_upsert_accumulates_sums_and_overwrites_other_columns(
    spark, output, any_size, monkeypatch, large_bytes
):
    monkeypatch.setattr(tables, "LARGE_FOLDER_BYTES", large_bytes)
    table = Table(spark, output, MergeRule(["key"], summed=["total"]))
    schema = "key int, total double, label string"
    table.append(
        make_dataframe(
            spark, [(1, 1.0, "old"), (2, None, "kept"), (None, 1.0, "a")], schema
        )
    )
    table.append(make_dataframe(spark, [(1, 2.0, None), (None, None, "b")], schema))
    actual = set(collect_sorted_rows(Table(spark, output).read()))
    assert actual == {(1, 3.0, None), (2, None, "kept"), (None, 1.0, "b")}


def test_large_folder_is_reaggregated_only_for_changed_keys(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "LARGE_FOLDER_BYTES", 1)
    table = Table(spark, output, MergeRule(["id"], summed=["total"]))
    for ids in (spark.range(1000), spark.range(998, 1001), spark.range(1000, 1002)):
        table.append(ids.withColumn("total", F.lit(1).cast("bigint")))
    merge_input_counts = []
    original_apply = MergeRule.apply

    def spy_apply(rule, df):
        merge_input_counts.append(df.count())
        return original_apply(rule, df)

    monkeypatch.setattr(MergeRule, "apply", spy_apply)
    actual = Table(spark, output).read()
    assert dict(collect_sorted_rows(actual)) == {
        key: 1 + (998 <= key <= 1000) for key in range(1002)
    }
    assert merge_input_counts == [7]
    assert "SortMergeJoin" not in get_physical_plan(actual)


@pytest.mark.parametrize("rule", [None, MergeRule(["key"], summed=["total"])])
def test_repeated_appends_trigger_compaction(spark, output, monkeypatch, rule):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 3)
    rows = [(i % 2, 1, i) for i in range(14)]
    for row in rows:
        Table(spark, output, rule).append(
            make_dataframe(spark, [row], "key int, total bigint, last int")
        )
    table = Table(spark, output)
    assert len(table.folders()) == 4
    assert sorted(collect_sorted_rows(table.read())) == (
        [(0, 7, 12), (1, 7, 13)] if rule else sorted(rows)
    )


def test_superseded_paths_include_only_replaced_writes(spark, output):
    table = Table(spark, output)
    (first_dir,) = table.append(numbers(spark, 1)).folders()
    assert table.superseded() == []
    table.replace(numbers(spark, 2)).append(numbers(spark, 3))
    with fail_before_commit("output"), pytest.raises(SimulatedCrash):
        table.append(numbers(spark, 4))
    assert table.superseded() == [
        first_dir,
        f"{output}/_commits/{Path(first_dir).name}",
    ]
    assert all(Path(path).exists() for path in table.superseded())


def test_model_versions_stay_loadable_and_can_be_rolled_back(spark, output):
    store = ModelStore(spark, output)
    for weight in (1.0, 2.0):
        store.publish(make_model(spark, weight), weight=weight)
    assert (store.versions(), store.notes()) == ([0, 1], {"weight": 2.0})
    store.make_current(0)
    assert collect_sorted_rows(ModelStore(spark, output).load().users.rows) == [
        (1, [1.0])
    ]
    assert collect_sorted_rows(store.load(1).songs.rows) == [(1, [2.0])]
    with pytest.raises(FileNotFoundError):
        store.make_current(2)
    with pytest.raises(ValueError, match="already has"):
        store.save(make_model(spark, 3.0), 1)


@pytest.mark.parametrize("step", ["versions", "current"])
def test_interrupted_publish_keeps_previous_model_current(spark, output, step):
    ModelStore(spark, output).publish(make_model(spark, 1.0))
    with fail_before_commit(step), pytest.raises(SimulatedCrash):
        ModelStore(spark, output).publish(make_model(spark, 2.0))
    assert collect_sorted_rows(ModelStore(spark, output).load().users.rows) == [
        (1, [1.0])
    ]


def test_model_save_load_round_trip(spark, odd, output):
    model = InputTables(spark, odd).model()
    loaded = ModelStore(spark, output).publish(model)
    for expected, actual in [(model.users, loaded.users), (model.songs, loaded.songs)]:
        assert collect_sorted_rows(actual.rows) == collect_sorted_rows(expected.rows)
        assert (actual.max_rows, actual.length) == (expected.rows.count(), 10)


def test_large_folders_require_explicit_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr(tables, "LARGE_FOLDER_BYTES", 1)
    for value in (1, 2, 3):
        Table(spark, output, MergeRule([], summed=["value"])).append(
            numbers(spark, value)
        )
    assert len(Table(spark, output).folders()) == 3
    assert len(Table(spark, output).compact().folders()) == 1
    Table(spark, output, MergeRule([], summed=["value"])).append(
        numbers(spark, 4), number=3
    )
    assert collect_sorted_rows(Table(spark, output).read()) == [(10,)]
