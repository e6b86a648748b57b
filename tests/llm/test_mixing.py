from collections import Counter
from dataclasses import replace

import pytest

from playmill.llm.mixing import (
    MixSettings,
    cycling_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    count_row_occurrences,
    tokenize,
)
from tests.support import get_physical_plan

MIX = MixSettings(cycling_weights(3, 1, 2), share=1.5)
SOURCES = ["hot"] * 6 + ["Z", "a", "é", None]
ROWS = [(i, generate_text(i, i * 7 % 90), SOURCES[i % 10]) for i in range(2000)]
EDGE_CASE_ROWS = [*make_edge_case_documents(), (9, "", "no words")]


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


@pytest.mark.parametrize("rows", [ROWS, EDGE_CASE_ROWS], ids=["hot", "odd"])
def test_each_source_is_within_one_document_of_target(spark, as_if_large, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    plan = plan_mix(documents(spark, rows), MIX)
    assert count_row_occurrences(plan, "doc_id", "size") == Counter(
        (r[0], len(tokenize(r[1]))) for r in rows
    )
    assert "Python" not in get_physical_plan(plan)
    plan = plan.collect()
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            abs(row.copies - target / max(sizes[source], 1)) < 1 for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    plan = count_row_occurrences(plan_mix(documents(spark, ROWS), MIX))
    assert (
        count_row_occurrences(plan_mix(documents(spark, ROWS[::-1], partitions=7), MIX))
        == plan
    )
    assert (
        count_row_occurrences(plan_mix(documents(spark, ROWS), replace(MIX, seed=1)))
        != plan
    )


def test_mixed_corpus_matches_plan_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS + make_edge_case_documents())
    mix_settings = MixSettings(
        named_weights({"hot": 1, "Z": 2, "b": 1}), share=0.4, max_repeats=3
    )
    planned_copies = Counter()
    for row in plan_mix(docs_df, mix_settings).collect():
        planned_copies[row.doc_id, row.source, "size"] += row.copies
    mixed_df = mix_documents(docs_df, mix_settings)
    assert mixed_df.columns == docs_df.columns
    assert (
        count_row_occurrences(mixed_df, "doc_id", "source", "size") == +planned_copies
    )
    assert {source for _, source, _ in +planned_copies} == {"hot", "Z", "b"}
