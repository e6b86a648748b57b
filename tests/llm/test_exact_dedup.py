from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playmill.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.llm.support import documents, make_edge_case_documents, count_row_occurrences
from tests.support import get_physical_plan, fail_before_commit

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    decisions = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        decisions.update(
            (doc_id, ids[0], len(ids), not rank) for rank, doc_id in enumerate(ids)
        )
    return decisions


def append_documents(spark, path, rows):
    documents(spark, rows, partitions=1).write.parquet(path, mode="append")


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path, as_if_large):
    source = str(tmp_path / "with space")
    rows = make_edge_case_documents()
    append_documents(spark, source, rows[::2])
    append_documents(spark, source, rows[1::2])
    weak_hash_dedup = ExactDeduplicator(
        spark, source, digest=lambda text: F.length(text) % 2
    )
    assert count_row_occurrences(
        weak_hash_dedup.start(files_per_batch=1).wait(), *DECISION_COLUMNS
    ) == brute_force_exact_dedup(rows)


def test_recovers_state_after_crash_and_deduplicates_new_files(spark, tmp_path, output):
    source = str(tmp_path / "source")
    rows = make_edge_case_documents()
    append_documents(spark, source, rows[::2])
    first_run = ExactDeduplicator(spark, source, output).start()
    assert count_row_occurrences(
        first_run.wait(), *DECISION_COLUMNS
    ) == brute_force_exact_dedup(rows[::2])
    assert (
        "rocksdbPutCount"
        in first_run.query.lastProgress.stateOperators[0].customMetrics
    )

    append_documents(spark, source, rows[1::2])
    with fail_before_commit("groups"), pytest.raises(StreamingQueryException):
        ExactDeduplicator(spark, source, output).start().wait()
    decisions = ExactDeduplicator(spark, source, output).start().wait()
    assert count_row_occurrences(
        decisions, *DECISION_COLUMNS
    ) == brute_force_exact_dedup(rows)
    assert "Python" not in get_physical_plan(decisions)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_documents())
    deduplicated = drop_exact_duplicates(docs)
    expected = brute_force_exact_dedup(make_edge_case_documents()).elements()
    assert deduplicated.columns == docs.columns
    assert count_row_occurrences(deduplicated, "doc_id", "locator") == Counter(
        (row[0], "locator") for row in expected if row[3]
    )
