import random
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from playmill.llm.language_model import ModelSettings, score_documents
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize,
)
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows

END_TOKEN = " "


def brute_force_scores(rows, is_held_out, settings):
    tokenized_docs = [[END_TOKEN, *tokenize(row[1]), END_TOKEN] for row in rows]
    ngram_counts = Counter()
    context_counts = Counter()
    for tokens in (
        doc for doc, row in zip(tokenized_docs, rows) if not is_held_out(row[0])
    ):
        for end in range(1, len(tokens)):
            for start in range(max(end - settings.order + 1, 0), end + 1):
                ngram_counts[tuple(tokens[start : end + 1])] += 1
                context_counts[tuple(tokens[start:end])] += 1
    smoothed_total = context_counts[()] + settings.added * (
        sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + settings.added) / smoothed_total
        pseudocount = settings.prior * compute_probability(ngram[1:])
        return (ngram_counts[ngram] + pseudocount) / (
            context_counts[ngram[:-1]] + settings.prior
        )

    for row, tokens in zip(rows, tokenized_docs):
        end_offsets = range(2, len(tokens) + 1)
        ngrams = [
            tuple(tokens[max(end - settings.order, 0) : end]) for end in end_offsets
        ]
        yield (
            row[0],
            is_held_out(row[0]),
            len(ngrams),
            sum(ngram_counts[ngram[-1:]] > 0 for ngram in ngrams),
            context_counts[()],
            sum(log10(compute_probability(ngram[-1:])) for ngram in ngrams),
            sum(log10(compute_probability(ngram)) for ngram in ngrams),
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_scores_match_brute_force(spark, order):
    rows = [
        *make_edge_case_documents(),
        *((100 + i, generate_text(i, i * 3, vocabulary=6)) for i in range(60)),
    ]
    settings = ModelSettings(order, prior=2.5, block_bytes=900, shard_ngrams=5000)
    actual = score_documents(documents(spark, rows), F.col("doc_id") % 3 == 0, settings)
    expected = brute_force_scores(
        rows, lambda doc_id: doc_id is None or doc_id % 3 == 0, settings
    )
    assert_same_rows(actual, make_dataframe(spark, list(expected), actual.schema))


def test_relayed_shard_requests_do_not_change_scores(spark):
    rows = [
        (i, f"of the {generate_text(i, 12, vocabulary=400)} {'the ' * 40}")
        for i in range(14)
    ]
    settings = ModelSettings(order=2, block_bytes=1, shard_ngrams=10, shard_requests=3)
    actual = score_documents(documents(spark, rows), F.col("doc_id") % 3 == 0, settings)
    expected = brute_force_scores(rows, lambda doc_id: doc_id % 3 == 0, settings)
    assert_same_rows(actual, make_dataframe(spark, list(expected), actual.schema))


def test_fluent_held_out_text_scores_higher_than_shuffled_text(spark):
    words = generate_text(0, 50).split()
    rows = [(i, " ".join(words)) for i in range(1, 200)]
    rows.append((0, " ".join(random.Random(0).sample(words, 50))))
    scores = score_documents(documents(spark, rows), F.col("doc_id") < 2).filter(
        "held_out"
    )
    shuffled, fluent = sorted(scores.collect())
    assert shuffled.base_score == pytest.approx(fluent.base_score)
    assert shuffled.score < fluent.base_score < fluent.score


def test_scores_are_zero_without_training_rows(spark):
    scores = score_documents(
        documents(spark, [(1, "some words"), (2, None)]), F.lit(True)
    )
    assert collect_sorted_rows(scores) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
