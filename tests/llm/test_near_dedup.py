from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from playmill.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from playmill.llm.superminhash import compute_signatures
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    get_component_ids,
    count_row_occurrences,
    tokenize,
)


def brute_force_near_dedup(rows, width, threshold_percent):
    shingle_sets = []
    for words in (tokenize(row[1]) for row in rows):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    ids = [row[0] for row in rows]
    return Counter(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for doc_id, shingles, component_id in zip(
            ids, shingle_sets, get_component_ids(ids, edges)
        )
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_components_match_brute_force(spark, as_if_large, width, percent):
    base_text = generate_text(10, 100)
    passage = generate_text(11, 80)
    texts = [apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(150)]
    texts += [
        f"{passage} {generate_text(100 + seed, 6 + seed % 9)}" for seed in range(60)
    ]
    texts.append(generate_text(12, 200))
    for seed in range(30):
        texts.append(apply_random_edits(texts[-1], seed, 3))
    rows = [
        *make_edge_case_documents(),
        *((1000 - i, text) for i, text in enumerate(texts)),
    ]
    settings = SimilaritySettings(width, percent / 100, block_shingles=40_000)
    actual = count_row_occurrences(
        find_near_duplicates(documents(spark, rows), settings)
    )
    assert actual == brute_force_near_dedup(rows, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [words[:100], words[:85], words[100:], words[100:184]]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    result_df = find_near_duplicates(
        documents(spark, rows), SimilaritySettings(1, 0.85)
    )
    assert set(count_row_occurrences(result_df, "doc_id", "component_id")) == {
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    }


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = documents(spark, make_edge_case_documents())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert count_row_occurrences(deduped_df, "doc_id", "digest") == Counter(
        (doc_id, "digest") for doc_id in (1, 2, 3, 4, None, 6, 6, 8, -(2**63))
    )


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    trials, slots = 3000, 120
    elements = (
        np.random.default_rng(0).integers(2**63, size=(trials, 30)).astype(np.uint64)
    )
    sizes = np.full(trials, 20)
    left, right = (
        compute_signatures(part.ravel(), sizes, slots)
        for part in (elements[:, :20], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.005)
    assert estimates.var() < 0.7 * (1 / 3) * (2 / 3) / slots


def test_union_signature_is_elementwise_minimum_despite_early_stopping():
    elements = np.random.default_rng(1).integers(2**63, size=500).astype(np.uint64)
    singleton_signatures = compute_signatures(elements, np.ones(500, dtype=int), 48)
    assert (np.sort(singleton_signatures >> np.uint64(32)) == np.arange(48)).all()
    assert (
        compute_signatures(elements, np.array([500]), 48)
        == singleton_signatures.min(axis=0)
    ).all()
