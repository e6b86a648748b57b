from pathlib import Path

import pytest

from playmill import cli
from playmill.plans import profiles_sql
from playmill.queries import named_queries
from playmill.sources.models import ModelStore
from playmill.sources.tables import Table
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def run(spark):
    return lambda command: cli.run(
        spark, cli.build_parser().parse_args(command.split())
    )


@pytest.mark.parametrize(
    "command", ["query", "show", "superseded", "compact", *cli.COMMANDS]
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([command, "--help"])
    assert f"playmill {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "interval"),
    [
        (["ingest"], "60 seconds"),
        (["ingest", "--interval", "5 seconds"], "5 seconds"),
        (["ingest", "--catch-up"], None),
        (["scoring", "--current-model", "m", "--log", "l"], "1 second"),
    ],
)
def test_batch_intervals(arguments, interval):
    options = cli.build_parser().parse_args(
        [*arguments, "--topic", "t", "--output", "o"]
    )
    assert options.interval == interval


def test_every_named_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, query in named_queries().items():
        assert query.__doc__ and f"`{name}`" in readme


def test_named_query_writes_result_to_table(spark, run, sample, output):
    run(f"query popular_songs --input {sample} --output {output}")
    assert_same_rows(
        Table(spark, output).read(), run_sql(profiles_sql.POPULAR_SONGS, sample)
    )


def test_catalog_exported_to_collection_can_be_used_as_input(spark, run, odd, output):
    common_args = f"--song-lines {odd}/song_lines.parquet --output {output}"
    from_parquet = run(f"upsert-songs --songs {odd}/songs.parquet {common_args}")
    run(f"to-collection --table {output}/songs --collection {output}/documents")
    from_collection = run(
        f"upsert-songs --songs collection:{output}/documents {common_args}"
    )
    assert_same_rows(from_collection.drop("outcome"), from_parquet.drop("outcome"))
    assert len(run(f"superseded {output}/songs")) == 2


def test_end_to_end_from_csv_to_stream_scoring(spark, run, tmp_path, output):
    plays = [f"{u}{s},u{u},s{s},{u + s}" for u in (1, 2) for s in (1, 2, 3)]
    # Synthetic test data; the last line is intentionally malformed.
    lines = ["tid,user_id,song_id,listen_count", *plays, "?"]
    (tmp_path / "plays.csv").write_text("\n".join(lines))

    run(f"load-plays --play-lines {tmp_path}/plays.csv --output {output}")
    run(
        f"train --plays {output}/plays --output {output} --factors 2 --regularisation 0.001"
    )
    sent = run(f"replay --plays {output}/plays --topic {output}/topic --replay-rows 4")
    scored = run(
        f"scoring --topic {output}/topic --current-model {output}/models --catch-up"
        f" --output {output}/consumer --mirror {output}/documents"
    )
    model_arg = f"--model {output}/models"
    top_song = run(
        f"user-lookup {model_arg} --plays {output}/plays --user 0 --list-length 1"
    )
    recommendations = run(
        f"serving-lists {model_arg} --log collection:{output}/documents --output {output}"
    )
    rejects = run(f"show {output}/rejects")
    progress = run(f"show {output}/consumer/progress")

    assert collect_sorted_rows(rejects) == [("plays", 7, "plays.csv", "?", "layout")]
    assert ModelStore(spark, f"{output}/models").load().users.length == 2
    assert sent.messages == progress.first().input_rows == 4
    assert sorted(row.tid for row in scored.collect()) == [11, 12, 13, 21]
    assert all(abs(row.prediction - row.listen_count) < 0.3 for row in scored.collect())
    assert collect_sorted_rows(top_song.select("newsongid")) == [(2,)]
    assert recommendations.count() == 2
