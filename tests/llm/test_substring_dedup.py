from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmill.llm.bwt import find_repeated_windows
from playmill.llm.frames import store
from playmill.llm.substring_dedup import WINDOWS_PER_CHUNK, remove_repeated_substrings
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.support import capture_task_metrics


def get_sliding_windows(content, window):
    return [
        content[start : start + window] for start in range(len(content) - window + 1)
    ]


def brute_force_substring_dedup(rows, window):
    contents = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        ngram for content in contents for ngram in get_sliding_windows(content, window)
    )
    for row, content in zip(rows, contents):
        removed_mask = np.zeros(len(content), dtype=bool)
        for start, ngram in enumerate(get_sliding_windows(content, window)):
            if counts[ngram] > 1:
                removed_mask[start : start + window] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        retained_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        yield row[0], len(content), tuple(map(tuple, spans.tolist())), retained_bytes


def assert_matches_brute_force(spark, rows, window, **limits):
    result = remove_repeated_substrings(
        documents(spark, rows), window, **limits
    ).collect()
    actual = Counter(
        (*row[:2], tuple(map(tuple, row.spans)), row.kept) for row in result
    )
    assert actual == Counter(brute_force_substring_dedup(rows, window))


@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=9, max_size=16), min_size=1, max_size=20
    )
)
@settings(deadline=None, max_examples=60)
@pytest.mark.parametrize("window", [1, 7, 41, 80, 86])
def test_merged_bwt_finds_exactly_the_repeated_windows(window, phrase_indices):
    phrases = [b"a" * 10, b"ab" * 5 + b"\x00", b"\xff\x00" * 6]
    texts = [b"".join(phrases[i] for i in indices) for indices in phrase_indices]
    data = b"".join(texts)
    ngrams = [
        ngram
        for text in texts
        for ngram in [*get_sliding_windows(text, window), *[None] * (window - 1)]
    ]
    counts = Counter(filter(None, ngrams))
    lengths = np.array([len(text) for text in texts])
    is_repeated, is_first = find_repeated_windows(
        np.frombuffer(data, np.uint8), lengths, window
    )
    assert is_repeated.tolist() == [counts[ngram] > 1 for ngram in ngrams]
    assert sorted(ngrams[start] for start in np.flatnonzero(is_first)) == sorted(counts)


def test_handles_duplicates_shared_passages_periodic_text_and_edge_cases(spark):
    passage = generate_text(20, 200)
    long_text = make_edge_case_documents()[-2][1]
    texts = [
        f"<{passage[:399]}>",
        f"[{passage[:399]}]",
        f"<{passage[500:900]}>",
        f"[{passage[500:900]}]",
        "x" * 400,
        "y" * 401,
        "é字" * 30_000,
        f"{generate_text(21, 90)}|{generate_text(22, 20)}/{generate_text(21, 90)}",
        long_text[WINDOWS_PER_CHUNK - 350 : WINDOWS_PER_CHUNK + 450],
        *(apply_random_edits(generate_text(23, 900), seed, 8) for seed in range(6)),
    ]
    assert_matches_brute_force(
        spark, [*make_edge_case_documents(), *enumerate(texts, start=100)], 400
    )


def test_handles_passage_too_frequent_for_single_merge(spark, as_if_large):
    passage = generate_text(30, 40)
    texts = [
        f"{generate_text(i // 2, 9)} {passage[i % 7 :]} {generate_text(-i // 3, 9)}"
        for i in range(150)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 80, runs_per_merge=16)


def test_unique_texts_are_not_shuffled(spark):
    # Use synthetic random hex digits so that shuffle compression cannot shrink the texts.
    texts = [np.random.default_rng(seed).bytes(10_000).hex() for seed in range(100)]
    docs_df = store(documents(spark, list(enumerate([*texts, texts[0]]))))
    with capture_task_metrics(spark) as metrics:
        retained_bytes = dict(
            remove_repeated_substrings(docs_df).select("doc_id", "kept").collect()
        )
    assert retained_bytes == dict(enumerate([b"", *map(str.encode, texts[1:]), b""]))
    assert metrics["shuffleWriteBytes"] < sum(map(len, texts))


def test_handles_single_byte_windows(spark):
    assert_matches_brute_force(spark, [(1, "abc"), (2, "cde"), (3, "e"), (4, "ffg")], 1)
