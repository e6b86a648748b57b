"""Test the named queries and the corpus pipeline on sample, edge-case and empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playmill.llm import queries, queries_sql
from playmill.llm.frames import store
from playmill.queries import discover_queries
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    run_sql,
    count_row_occurrences,
)
from tests.support import assert_same_rows, get_sample_dir, run_concurrently

QUERIES = discover_queries(queries) | {"pipeline": corpus_pipeline.run}
STATEMENTS = {
    "exact_dedup": (queries_sql.EXACT_DEDUP, "documents"),
    "language_model_scores": (queries_sql.BASE_SCORES, "documents"),
    "substring_dedup": (queries_sql.REMOVED_BYTES, "documents"),
    "minhash_near_dedup": (queries_sql.NEAR_DEDUP, "documents"),
    "url_verdicts": (queries_sql.URL_VERDICTS, "pages"),
}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return run_concurrently(
        request, lambda name: QUERIES[name](spark, sample).toArrow()
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for table_name in ("documents", "embeddings", "labels", "pages"):
        empty_table = pq.read_schema(f"{sample}/{table_name}.parquet").empty_table()
        pq.write_table(empty_table, data_dir / f"{table_name}.parquet")
    return run_concurrently(
        request, lambda name: QUERIES[name](spark, str(data_dir)).collect()
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(on_sample, sample, name):
    statement, table_name = STATEMENTS[name]
    expected = run_sql(statement, sample, table_name)
    assert_same_rows(on_sample[name].result().select(expected.schema.names), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(on_empty, name):
    assert on_empty[name].result() == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_each_pipeline_stage_transforms_its_input(spark, scale):
    data_dir = get_sample_dir(scale)
    docs_df = queries.read(spark, data_dir, "documents")
    edge_case_df = documents(spark, make_edge_case_documents()).withColumn(
        "doc_id", F.col("doc_id") % 1000 - 5000
    )
    stage_dfs = [docs_df.unionByName(edge_case_df, allowMissingColumns=True)]
    for _, stage in corpus_pipeline.pack_documents:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], data_dir)))
    *corpus_dfs, packed_df = stage_dfs
    assert all(df.columns == corpus_dfs[0].columns for df in corpus_dfs)
    raw, filtered, exact_deduped, near_deduped, mixed = (
        count_row_occurrences(df, "doc_id", "text") for df in corpus_dfs
    )

    labels = dict(
        queries.read(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    dropped_counts = Counter(labels.get(doc_id) for doc_id, _ in raw - filtered)
    label_counts = Counter(labels.values())
    assert (
        dropped_counts[1] > 0.75 * label_counts[1]
        and dropped_counts[0] < 0.02 * label_counts[0]
    )
    assert near_deduped < exact_deduped < filtered < raw
    assert sorted(t or "" for _, t in exact_deduped.elements()) == sorted(
        {t or "" for _, t in filtered}
    )
    assert mixed.keys() <= near_deduped.keys() and set(mixed.values()) == {1, 2}
    assert count_row_occurrences(
        packed_df.filter("piece = 0"), "doc_id"
    ) == count_row_occurrences(corpus_dfs[-1], "doc_id")
