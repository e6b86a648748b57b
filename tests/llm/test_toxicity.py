import random

import pytest

from playmill.llm.queries import read, train_toxicity_model, toxicity_scores
from playmill.llm.toxicity import drop_toxic, toxicity_probability, train_toxicity
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    count_row_occurrences,
)
from tests.support import make_dataframe, get_sample_dir

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults used only for testing.
INSULTS = ["Gromblat", "snivvick", "plonkhead!", "drazzle,"]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    return f"{generate_text(seed, 60)} {rng.choice(INSULTS)} {generate_text(-seed, 9)} {rng.choice(INSULTS)}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i % 4 == 0)) for i in range(100, 700)]
    rows = [
        (i, generate_toxic_text(i) if is_toxic else generate_text(i, 10 + i % 150))
        for i, is_toxic in labels
    ]
    rows += [(100, "gromblat" + "t" * 500_000), (101, "ha" * 500_000)]
    labels_df = make_dataframe(
        spark,
        [*labels, *labels[:9], (None, 1), (4, None), (1, 0), (999, 1)],
        LABELS_SCHEMA,
    )
    return train_toxicity(
        documents(spark, rows + make_edge_case_documents()),
        labels_df,
        texts_per_label=200,
    )


def test_drops_toxic_rows_and_leaves_edge_case_rows_unchanged(spark, model):
    text_with_toxic_suffix = f"{generate_text(5, 3000)} {' '.join(INSULTS).upper()}"
    toxic_rows = [
        (50, generate_toxic_text(1)),
        (50, generate_toxic_text(1)),
        (None, generate_toxic_text(2)),
        (51, text_with_toxic_suffix),
    ]
    filtered_df = drop_toxic(
        documents(spark, make_edge_case_documents() + toxic_rows), model
    )
    assert count_row_occurrences(filtered_df) == count_row_occurrences(
        documents(spark, make_edge_case_documents())
    )


def test_very_long_words_do_not_inflate_model_size(model):
    assert len(model.dictionaries.toxic) + len(model.dictionaries.ordinary) < 200_000


def test_null_and_empty_text_have_same_score(spark, model):
    scores = (
        documents(spark, [(1, None), (2, "")])
        .select(toxicity_probability(spark, model))
        .collect()
    )
    assert scores[0] == scores[1]
    assert 0 < scores[0][0] < 0.5


def test_model_trained_without_labels_drops_no_rows(spark):
    docs_df = documents(spark, [(1, generate_toxic_text(1)), (2, None)])
    assert (
        drop_toxic(
            docs_df, train_toxicity(docs_df, make_dataframe(spark, [], LABELS_SCHEMA))
        ).count()
        == 2
    )


def test_model_trained_on_small_sample_generalizes_to_unseen_corpus(spark):
    sample_model = train_toxicity_model(spark, get_sample_dir("sf0.01"))
    data_dir = get_sample_dir("sf0.1")
    train_df = read(spark, get_sample_dir("sf0.01"), "documents")
    test_df = read(spark, data_dir, "documents").join(train_df, "text", "left_anti")
    test_df = test_df.join(read(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = count_row_occurrences(
        test_df.select("toxic", toxicity_probability(spark, sample_model) >= 0.5)
    )
    assert confusion_matrix[1, True] > 0.8 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] < 0.01 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )


def test_accuracy_on_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.1")
    scores_df = toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = count_row_occurrences(
        scores_df.join(read(spark, data_dir, "labels"), "doc_id"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
