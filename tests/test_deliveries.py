import csv
import io
import random

import pytest

from playmill.operators.deliveries import PLAYS_CSV_LAYOUT, SONGS_CSV_LAYOUT, Delivery
from playmill.schemas import DELIVERED_SONGS, LINES
from playmill.sources.csv_files import export_csv, import_csv, read_lines
from tests.support import make_dataframe, collect_sorted_rows, session_settings

SPECIAL_CHARACTERS = ['"', '""', ",", "\\", " ", "\t", "#", "'", "a", "é", "\U0001f3b5"]


def parse(spark, texts, layout=PLAYS_CSV_LAYOUT):
    lines = [(line_id, "file.csv", text) for line_id, text in enumerate(texts)]
    return Delivery.parse(make_dataframe(spark, lines, LINES), layout)


def generate_special_character_songs(characters):
    rng = random.Random(2)

    def make_text():
        return "".join(rng.choices(characters, k=rng.randrange(5))) or None

    years = [None, 0, -1]
    return [
        (mid, make_text(), make_text(), make_text(), make_text(), rng.choice(years))
        for mid in range(2_000)
    ]


def test_parse_assigns_validation_status_to_each_line(spark):
    # Synthetic test data with intentionally malformed lines.
    expected = {
        "": "skipped",
        PLAYS_CSV_LAYOUT.header: "skipped",
        PLAYS_CSV_LAYOUT.header + " ": "row_id",
        "1,u,s,2,": "layout",
        '1,"u,s,2': "layout",
        '1,"u" ,s,2': "layout",
        '1,""",s,2': "layout",
        "x,u,s": "layout",
        '"",u,s,x': "row_id",
        "1,u,s,x": "number",
        "1,u,s, ": "number",
        '1,u"v,s\\,': "accepted",
        '"1", "u",s,"2"': "accepted",
        '1,"' + 'a"",' * 100_000 + '",s,2': "accepted",
    }
    lines = parse(spark, expected).lines
    assert dict(lines.select("line_text", "verdict").collect()) == expected


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parses_standard_csv_writer_output(spark, quoting):
    songs = generate_special_character_songs(SPECIAL_CHARACTERS)
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(songs)
    records = parse(spark, buffer.getvalue().split("\r\n"), SONGS_CSV_LAYOUT).records()
    assert set(collect_sorted_rows(records.drop("line_id"))) == set(songs)


def test_csv_round_trip_preserves_rows(spark, output):
    songs = generate_special_character_songs(
        [*SPECIAL_CHARACTERS, "\n", "\r", "\r\n", "\ufeff", "\0", "null", "\\N"]
    )
    export_csv(make_dataframe(spark, songs, DELIVERED_SONGS).repartition(5), output)
    actual = collect_sorted_rows(import_csv(spark, output, DELIVERED_SONGS))
    assert (set(actual), len(actual)) == (set(songs), len(songs))


@pytest.mark.parametrize("split_bytes", ["1000", "1000000"])
def test_line_ids_follow_file_order_for_any_split_size(spark, tmp_path, split_bytes):
    files = {
        name: [f"{name} line {i}" if i % 7 else "" for i in range(300)]
        for name in "bac"
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(
            ("\r\n" if name == "b" else "\n").join(lines).encode()
        )
    ordered_lines = [(name, line) for name in sorted(files) for line in files[name]]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = sorted(collect_sorted_rows(read_lines(spark, str(tmp_path))))
    assert actual == [(line_id, *line) for line_id, line in enumerate(ordered_lines)]
