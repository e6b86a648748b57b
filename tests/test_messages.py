import random
import struct
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from playmill.functions.numbers import is_plain, parse_integer, parse_number
from playmill.operators.messages import FIELDS, decode, encode, select_valid_plays
from playmill.schemas import LOGGED_PLAYS
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows


def decode_values(spark, values):
    rows = decode(
        make_dataframe(spark, [(value,) for value in values], "msg_value string")
    ).collect()
    return {row.msg_value: row for row in rows}


def test_both_formats_decode_to_same_play(spark):
    values = ["299.0,417.0,3.0,52", "(299.0,417.0,3.0,52)", "( 2.99E2 ,+417,3., 052 )"]
    rows = decode_values(spark, values)
    assert {row[1:] for row in rows.values()} == {(299, 417, 3.0, 52, None)}


def test_decode_reports_first_validation_error(spark):
    # Synthetic, deliberately malformed messages.
    reasons = {
        None: "empty",
        "": "empty",
        " ": "field_count",
        "()": "field_count",
        "1,2,3,4,": "field_count",
        "x,x,x": "field_count",
        "(1,2,3,4": "newuserid",
        "((1,2,3,4))": "newuserid",
        "1.5,x,x,x": "newuserid",
        "1,9007199254740992,3,4": "newsongid",
        "1,2,1e309,4": "listen_count",
        "1,2,Infinity,4": "listen_count",
        "1,2,0x1p3,4": "listen_count",
        "1,2,3,4)": "tid",
        "1,2,3,4\n": "tid",
        "1,2,3,9223372036854775808": "tid",
        "1,2,3," + "9" * 200_000 + "x": "tid",
    }
    assert {
        value: row.reason for value, row in decode_values(spark, reasons).items()
    } == reasons


@pytest.mark.parametrize("parse", [parse_number, parse_integer])
def test_plain_text_fast_path_matches_validated_parse(spark, parse):
    # Synthetic input: every short string over these characters. Few are valid numbers.
    texts = [
        ("".join(chars),)
        for size in range(6)
        for chars in product("+-07.eE(d\t", repeat=size)
    ]
    text_col = F.col("text")
    is_mismatch = ~parse(text_col).eqNullSafe(parse(text_col, plain=is_plain(text_col)))
    assert (
        collect_sorted_rows(
            make_dataframe(spark, texts, "text string")
            .repartition(8)
            .filter(is_mismatch)
        )
        == []
    )


def test_encode_preserves_null_field_positions(spark):
    plays = make_dataframe(
        spark, [(None, 417, None, 52), (2**62 + 1, None, 2.5, -1)], LOGGED_PLAYS
    )
    assert set(collect_sorted_rows(encode(plays, parenthesised=True))) == {
        (None, "(null,417.0,null,52)"),
        ("4611686018427387905", "(4611686018427387905.0,null,2.5,-1)"),
    }


def test_counts_are_encoded_as_shortest_plain_decimals(spark):
    counts = [
        0.0,
        -0.0,
        3.0,
        -2.5,
        0.1,
        0.001,
        0.0002,
        1.5e-10,
        1e7,
        12345678.9,
        0.1 + 0.2,
        1 / 3,
    ]
    counts += [2e23, 1e23, -(2.0**60), 1e300, 123456789012345.0, 9999999.999999998]
    plays = make_dataframe(
        spark, [(1, 2, count, tid) for tid, count in enumerate(counts)], LOGGED_PLAYS
    )
    fields = [
        row.msg_value.split(",") for row in encode(plays, parenthesised=False).collect()
    ]
    decimals = [format(Decimal(repr(count)), "f") for count in counts]
    assert {int(tid): count for _, _, count, tid in fields} == {
        tid: text if "." in text else f"{text}.0" for tid, text in enumerate(decimals)
    }


def test_encode_decode_round_trip(spark):
    rng = random.Random(1)
    doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3_000)]
    randrange = rng.randrange
    rows = [
        (
            randrange(1 - 2**53, 2**53),
            randrange(10**9),
            count,
            randrange(-(2**63), 2**63),
        )
        for count in [*doubles, 5e-324]
        if abs(count) < float("inf")
    ]
    messages = encode(make_dataframe(spark, rows, LOGGED_PLAYS), parenthesised=True)
    assert sorted(
        collect_sorted_rows(select_valid_plays(decode(messages)).select(*FIELDS))
    ) == sorted(rows)


def test_filters_do_not_reparse_messages(spark, sample):
    plays = select_valid_plays(
        decode(spark.read.parquet(f"{sample}/play_messages.parquet"))
    )
    plan = get_physical_plan(plays.filter("newuserid > 0 AND listen_count > 0"))
    # Expect one regex for the whole message and one per field, with no duplicates.
    assert (plan.count("split("), plan.count("RLIKE")) == (1, 1 + len(FIELDS))
