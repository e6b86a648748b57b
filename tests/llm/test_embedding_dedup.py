from collections import Counter

import numpy as np
import pytest

from playmill.functions.kernels.cones import normalize_rows
from playmill.llm.embedding_dedup import IndexSettings, link_embeddings
from playmill.llm.quantisation import fit_quantiser, learn_rotation
from tests.llm.support import (
    get_component_ids,
    count_row_occurrences,
    with_conflicting_columns,
)
from tests.support import make_dataframe

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def embeddings(spark, rows):
    return with_conflicting_columns(make_dataframe(spark, rows, EMBEDDINGS_SCHEMA))


def make_similar_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicate_pairs(vectors, labels):
    unit_vectors = normalize_rows(vectors.astype(np.float32).astype(np.float64))
    is_duplicate = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return np.argwhere(np.triu(is_duplicate, 1))


@pytest.mark.parametrize("tightness", [0.97, 0.992])
def test_dense_cluster_split_across_tiles_matches_brute_force(
    spark, as_if_large, tightness
):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(200, 32)))
    cluster = make_similar_vectors(np.tile(base_vectors[0], (150, 1)), tightness, rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            cluster[:20],
            make_similar_vectors(base_vectors[1:40], 0.925, rng),
        ]
    )
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    index_settings = IndexSettings(recall=1 - 1e-9, block_rows=30)

    edges = brute_force_duplicate_pairs(vectors, labels)
    degrees = np.bincount(edges.ravel(), minlength=len(rows))
    component_ids = get_component_ids(list(range(len(rows))), edges)
    expected = Counter(
        (i, degrees[i], root, i == root) for i, root in enumerate(component_ids)
    )
    assert (
        count_row_occurrences(
            link_embeddings(embeddings(spark, rows), index=index_settings)
        )
        == expected
    )


def test_recalls_pairs_just_above_cosine_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(1500, 64)) + 0.5)
    vectors = np.vstack([base_vectors, make_similar_vectors(base_vectors, 0.9305, rng)])
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    result = link_embeddings(
        embeddings(spark, rows), index=IndexSettings(sample_rows=500)
    )
    actual = np.array([row.n_links for row in sorted(result.collect())])
    expected = np.bincount(
        brute_force_duplicate_pairs(vectors, np.zeros(len(rows))).ravel()
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


def test_handles_edge_case_rows(spark):
    nan = float("nan")
    inf = float("inf")
    valid = [1.0, 2.0, 0.0]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, 2.0, None],
        [1.0, 2.0, nan],
        [1.0, 2.0, -inf],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(30, valid, None), (31, valid, None), (32, valid, 2), (33, valid[:2], 1)]
    expected = Counter((row[0], 0, row[0], True) for row in rows)
    rows += [(5, valid, 1), (5, valid, 1), (None, valid, 1), (7, [2.0, 4.0, 0.1], 1)]
    expected.update(
        [(5, 3, 5, True), (5, 3, 5, True), (None, 3, 5, False), (7, 3, 5, False)]
    )
    assert count_row_occurrences(link_embeddings(embeddings(spark, rows))) == expected


def test_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(16), abs=1e-9)
    assert np.abs(points @ rotation).sum() > 1.2 * np.abs(points).sum()


def test_hash_bits_are_balanced_for_vectors_with_nonzero_mean():
    vectors = np.random.default_rng(4).normal(size=(3000, 32)) + 0.4
    keys = fit_quantiser(vectors, 0.93, 12, 0.99, seed=0).keys(vectors)
    bit_frequencies = (keys[:, :, None] >> np.arange(12) & 1).mean(axis=0)
    assert bit_frequencies == pytest.approx(
        np.full_like(bit_frequencies, 0.5), abs=0.05
    )
