import os
import zlib
from collections import Counter
from functools import cache
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmill.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from playmill.llm.packing import tokenize_and_split, pack_pieces, assemble_sequences
from playmill.llm.queries import TOKENIZER_FILE, build_packing_manifest
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    count_row_occurrences,
)
from tests.support import make_dataframe

CAPACITY = 30
LENGTHS = st.lists(st.integers(1, CAPACITY), max_size=10)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def histogram(lengths):
    return np.bincount(np.array(lengths, dtype=int), minlength=CAPACITY + 1)


def get_bin_loads(patterns):
    pattern_loads = [
        [sum(a * b for a, b in pattern.contents)] * pattern.bins for pattern in patterns
    ]
    return sorted(sum(pattern_loads, []))


@cache
def brute_force_min_bins(lengths, rooms=()):
    if not lengths:
        return len(rooms)
    choices = [
        (free_space, rooms[:i] + rooms[i + 1 :]) for i, free_space in enumerate(rooms)
    ]
    return min(
        brute_force_min_bins(
            lengths[:-1], tuple(sorted([free_space - lengths[-1], *other_bins]))
        )
        for free_space, other_bins in [*choices, (CAPACITY, rooms)]
        if free_space >= lengths[-1]
    )


@given(LENGTHS)
@settings(deadline=None, max_examples=400)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(histogram(lengths))
    remainder = tuple(np.repeat(np.arange(CAPACITY + 1), remaining_counts))
    assert len(get_bin_loads(fixed_patterns)) + brute_force_min_bins(
        remainder
    ) == brute_force_min_bins(tuple(sorted(lengths)))
    assert sum(get_bin_loads(fixed_patterns)) + sum(remainder) == sum(lengths)
    assert all(load <= CAPACITY for load in get_bin_loads(fixed_patterns))


@given(LENGTHS, st.integers(1, 9))
@settings(deadline=None)
def test_bulk_best_fit_matches_per_item_best_fit(lengths, copies):
    expected_loads = []
    for length in sorted(lengths * copies, reverse=True):
        best_load = max(
            (load for load in expected_loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            expected_loads.remove(best_load)
        expected_loads.append(best_load + length)
    assert get_bin_loads(best_fit_decreasing(histogram(lengths * copies))) == sorted(
        expected_loads
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    counts = np.r_[
        0, np.random.default_rng(0).integers(10**10, size=4096) // np.arange(1, 4097)
    ]
    patterns = plan_bins(counts)
    assert len(patterns) < 4 * 4096
    assert (
        sum(pattern.bins for pattern in patterns)
        < 1.005 * (counts @ np.arange(4097)) / 4096
    )


def test_packed_pieces_match_tokenizer_output_and_do_not_overlap(spark, any_size):
    rows = [
        *make_edge_case_documents(),
        *((100 + i, generate_text(i, 23 * i)) for i in range(70)),
    ]
    rows.append((9, "It's e \u0301 e\u0301 ΟΔΟΣ 'll\x1c\x85x  12,5%"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected[
                doc_id, piece_index, piece_index * 4096, len(piece), zlib.crc32(piece)
            ] += 1

    manifest_df = build_packing_manifest(documents(spark, rows))
    assert (
        count_row_occurrences(
            manifest_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    placements = sorted(
        count_row_occurrences(manifest_df, "sequence_id", "offset", "length").elements()
    )
    for _, pieces in groupby(placements, key=lambda placement: placement[0]):
        _, offsets, lengths = zip(*pieces)
        assert [*offsets, sum(lengths)] == [0, *np.cumsum(lengths)]
        assert sum(lengths) <= 4096
    assert placements[-1][0] <= sum(placement[2] for placement in placements) / 4096 + 2


def test_sequences_decode_to_original_documents(spark):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    eos_token_id = 50256
    texts = [generate_text(i, i) + "\n " for i in range(20)]
    pieces_df = tokenize_and_split(
        documents(spark, list(enumerate(texts))), tokenizer_path, eos_token_id, 128
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    decoded_texts = {}
    for row in assemble_sequences(pack_pieces(pieces_df, 128)).collect():
        for doc_id, token_ids in zip(row.doc_ids, np.split(row.ids, row.offsets[1:])):
            decoded_texts[doc_id] = tokenizer.decode(token_ids[:-1].tolist())
    assert decoded_texts == dict(enumerate(texts))


def test_per_word_tokenization_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_and_split(
            documents(spark, []), get_tokenizer_path("byte_bpe_50k.json"), 0, 8, True
        )


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = make_dataframe(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 8)
