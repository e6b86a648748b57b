"""Tests for batch job outputs and rerun behavior."""

import logging

import pyarrow.parquet as pq
import pytest

from playmill.operators import catalog
from playmill.plans import (
    blends,
    loading,
    loading_sql,
    producers,
    recommendations,
    repairs,
    training,
)
from playmill.schemas import SONGS
from playmill.sources.inputs import InputTables, read_table
from playmill.sources.tables import Table
from playmill.sources.topics import FolderTopic
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def inputs(spark, odd):
    return InputTables(spark, odd)


def test_load_jobs_are_idempotent(spark, inputs, odd, output):
    for _ in range(2):
        plays = loading.run_load_plays(inputs.play_lines(), output)
        songs = loading.run_load_songs(inputs.song_lines(), inputs.play_lines(), output)
    assert_same_rows(plays, run_sql(loading_sql.LOAD_PLAYS_JOB, odd))
    assert_same_rows(songs, run_sql(loading_sql.LOAD_SONGS_JOB, odd))
    rejects = Table(spark, f"{output}/rejects").read()
    assert_same_rows(rejects, run_sql(loading_sql.CSV_REJECTS, odd))


def test_append_preserves_existing_rows_and_is_idempotent(spark, inputs, odd, output):
    sources = (inputs.play_lines(), inputs.plays(), inputs.log())
    appended = loading.run_append_plays(*sources, output)
    assert_same_rows(appended, run_sql(loading_sql.APPEND_PLAY_DELIVERY, odd))
    assert loading.run_append_plays(*sources, output).isEmpty()
    assert_same_rows(
        Table(spark, f"{output}/plays").read(), inputs.plays().unionByName(appended)
    )


def test_song_upsert_is_idempotent(spark, inputs, output):
    first = loading.run_upsert_songs(inputs.song_lines(), inputs.songs(), output)
    stored = read_table(spark, f"{output}/songs", SONGS)
    second = loading.run_upsert_songs(inputs.song_lines(), stored, output)
    assert {row.outcome for row in first.collect()} == {"inserted", "updated", "kept"}
    assert {row.outcome for row in second.collect()} == {"kept"}
    assert_same_rows(second.drop("outcome"), first.drop("outcome"))


def test_log_merge_is_idempotent(inputs, output):
    first = loading.run_merge_log(inputs.plays(), inputs.log(), output)
    second = loading.run_merge_log(first, inputs.log(), output)
    assert {row.outcome for row in first.collect()} == {"inserted", "updated", "kept"}
    assert {row.outcome for row in second.collect()} == {"kept"}
    assert_same_rows(second.drop("outcome"), first.drop("outcome"))


def test_play_and_catalog_song_indices_match_after_repairs(inputs, output):
    plays = repairs.run_repair_plays(inputs.plays(), inputs.log(), output)
    songs = repairs.run_repair_songs(inputs.songs(), plays, output).drop("outcome")
    audit = catalog.audit_song_indices(plays, songs)
    matched_rows = audit.filter(
        ~audit.verdict.isin("never_played", "not_in_catalog")
    ).collect()
    assert matched_rows and all(row.verdict != "unnumbered" for row in matched_rows)
    assert all(row.play_number == row.catalog_number for row in matched_rows)
    rerun_result = repairs.run_repair_songs(songs, plays, output)
    assert {row.outcome for row in rerun_result.collect()} == {"kept"}


def test_train_and_test_partitions_can_be_read_independently(spark, inputs, output):
    split_df = training.run_split(inputs.plays(), output)
    (folder,) = Table(spark, f"{output}/split").folders()
    for side in ("train", "test"):
        partition_df = spark.read.parquet(f"{folder}/side={side}")
        assert_same_rows(
            partition_df, split_df.filter(split_df.side == side).drop("side")
        )


def test_rerun_overwrites_previous_recommendations(inputs, output):
    model = inputs.model()
    plays = inputs.plays()
    songs = inputs.songs()
    for top_k in (5, 2):
        serving = recommendations.run_serving_lists(
            model, inputs.log(), f"{output}/a", top_k
        )
        final = blends.run_final_lists(model, plays, songs, f"{output}/b", 20, top_k)
    assert {len(row.recommendations) for row in serving.collect()} == {2}
    assert {row.song_rank for row in final.collect()} == {1, 2}


def test_song_report_also_writes_top_three_per_user(spark, inputs, odd, output):
    blends.run_song_report(inputs.model(), inputs.plays(), inputs.songs(), output)
    written = Table(spark, f"{output}/top_three").read()
    assert_same_rows(written, blends.top_three_per_user(spark, odd))


def test_ordered_export_is_sorted_by_row_number_across_files(spark, odd, as_if_large):
    files = sorted(blends.blend_global_order(spark, odd).inputFiles())
    row_numbers = [
        number for file in files for number in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_unknown_user_has_no_recommendations(spark, odd):
    assert blends.one_user_recommendations(spark, odd, user=123_456).isEmpty()


def test_producers_report_message_count_and_throughput(spark, inputs, output, caplog):
    topic = FolderTopic(spark, output)
    plays = inputs.plays()
    with caplog.at_level(logging.INFO, "playmill"):
        exported = producers.run_export(plays, topic)
        replayed = producers.run_replay(plays, topic, 7)
    assert (exported.messages, replayed.messages) == (plays.count(), 7)
    assert replayed.per_second == pytest.approx(7 / replayed.seconds)
    assert "sent 7 messages" in caplog.text
    assert (
        len(set(collect_sorted_rows(topic.records().select("msg_id"))))
        == plays.count() + 7
    )


def test_job_fails_on_missing_column(spark, inputs, tmp_path):
    inputs.plays().drop("listen_count").write.parquet(str(tmp_path / "plays.parquet"))
    with pytest.raises(ValueError, match="missing columns.*listen_count"):
        training.historical_recommendation_job(spark, str(tmp_path))
