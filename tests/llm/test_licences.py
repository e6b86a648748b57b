import textwrap
from collections import Counter

from playmill.llm.licence_texts import FULL_TEXTS, MIT, RIGHTS_RESERVED
from playmill.llm.licences import known_licences, read_licences, scan_licences
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    count_row_occurrences,
)
from tests.support import make_dataframe

BSD_TEXT = FULL_TEXTS["BSD-3-Clause"][0]


def test_matches_licence_variants_but_not_modified_terms(spark, any_size):
    mit_comment = textwrap.indent(textwrap.fill(MIT.upper(), 37), " * ")
    mpl_header = textwrap.fill(FULL_TEXTS["MPL-2.0"][0], 50)
    spdx_header = "// SPDX-License-Identifier: GPL-2.0\nAll rights reserved"
    # The copyright holders are fictional.
    cases = [
        (f"MIT License\r\n\r\nCopyright (c) 2031 Ann Onymous\r\n{MIT}", ["MIT"], True),
        (f"/* © Nobody & Co\n{mit_comment}\n */", ["MIT"], True),
        (
            MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
            ["MIT"],
            True,
        ),
        (
            f"Copyright 1999 Nobody\nAll rights reserved.\n{BSD_TEXT}",
            ["BSD-3-Clause"],
            True,
        ),
        (
            BSD_TEXT.replace("holder", "owner").replace("1.", "(a)"),
            ["BSD-3-Clause"],
            True,
        ),
        (MIT.replace("free of charge", "for a fee"), [], False),
        (
            f"{generate_text(1, 9)}\n\n{mpl_header}\n\n{generate_text(2, 9)}",
            ["MPL-2.0"],
            False,
        ),
        (
            f"{generate_text(1, 30_000)}\nLicenced under CC BY-NC 4.0.",
            ["CC-BY-NC-4.0"],
            False,
        ),
        (spdx_header, ["GPL-2.0", RIGHTS_RESERVED], False),
        ("This is not released under the MIT License.", [], False),
        ("Copyright 2020 Nobody", [], False),
    ]
    actual = scan_licences(
        documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    actual = [(row.licences, row.is_licence_text) for row in sorted(actual.collect())]
    assert actual == [case[1:] for case in cases]


def test_each_known_text_matches_only_its_own_licence(spark):
    licences = known_licences(spark).collect()
    actual = scan_licences(
        documents(spark, [(i, row.text) for i, row in enumerate(licences)])
    )
    assert [row.licences for row in sorted(actual.collect())] == [
        [row.licence] for row in licences
    ]


def test_reads_licence_texts_from_directory(spark, tmp_path):
    terms = f"{generate_text(1, 900)}\n\n{generate_text(2, 900)}"
    (tmp_path / "Long-1.0+.txt").write_text(f"Copyright (C) <year> <name>\n{terms}")
    (tmp_path / "Short").write_text(generate_text(3, 20))
    licences = known_licences(spark).union(read_licences(spark, str(tmp_path)))
    texts = [
        textwrap.fill(terms.upper(), 60),
        generate_text(3, 20),
        MIT,
        generate_text(1, 900),
    ]
    actual = sorted(
        scan_licences(documents(spark, list(enumerate(texts))), licences).collect()
    )
    assert [row.licence for row in actual] == ["Long-1.0+", "Short", "MIT", None]


def test_handles_edge_case_rows_and_custom_licences(spark):
    rows = make_edge_case_documents()
    shared_text = rows[3][1]
    licence_rows = [
        ("b", shared_text),
        ("a", shared_text),
        ("a", shared_text),
        ("c", None),
        ("d", "!"),
        (None, "one"),
    ]
    licences = make_dataframe(spark, licence_rows, "licence string, text string")
    actual = scan_licences(documents(spark, rows), licences)
    expected = (
        (doc_id, "a" if (text or "").lower() == shared_text else None)
        for doc_id, text, _ in rows
    )
    assert count_row_occurrences(actual, "doc_id", "licence") == Counter(expected)
