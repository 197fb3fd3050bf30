"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np

from marketpanel.llm.embedding_dedup import IndexConfig, mark_embedding_duplicates
from marketpanel.llm.quantizer import Quantizer, l2_normalise
from tests.llm.corpora import min_component_ids
from tests.llm.results import count_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_vector_clusters(n_clusters, cluster_size):
    """Generate vector clusters whose pairwise cosine similarities straddle 0.98."""
    rng = np.random.default_rng(n_clusters)
    centroids = np.repeat(rng.normal(size=(n_clusters, 64)), cluster_size, axis=0)
    noisy = l2_normalise(centroids) + rng.normal(size=centroids.shape) * 0.0175
    return (noisy * rng.uniform(0.1, 10, (len(noisy), 1))).astype(np.float32)


def brute_force_dedup(vectors, labels):
    unit_vectors = l2_normalise(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = min_component_ids(
        list(range(len(unit_vectors))), zip(*np.nonzero(adjacency))
    )
    return [
        (n, int(adjacency[n].sum()), min_id, n == min_id)
        for n, min_id in enumerate(components)
    ]


def as_rows(vectors, labels):
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


def test_full_probing_is_exact_when_cluster_spans_many_tiles(documents):
    vectors = np.concatenate(
        [
            make_vector_clusters(60, 8),
            make_vector_clusters(1, 200),
            make_vector_clusters(2, 1).repeat(30, axis=0),
        ]
    )
    labels = np.arange(len(vectors)) % 5 // 4
    index = IndexConfig(sample_rows=100, probe_reach=1, tile_rows=40)
    marked_df = mark_embedding_duplicates(
        documents(as_rows(vectors, labels), EMBEDDINGS_SCHEMA), index=index
    )
    assert count_rows(marked_df, *RESULT_COLUMNS) == Counter(
        brute_force_dedup(vectors, labels)
    )


def test_default_index_has_high_recall_near_threshold(documents):
    vectors = make_vector_clusters(2000, 2)
    labels = np.zeros(len(vectors), int)
    marked_df = mark_embedding_duplicates(
        documents(as_rows(vectors, labels), EMBEDDINGS_SCHEMA)
    )
    actual = dict(marked_df.select("vec_id", "n_links").collect())
    expected = {
        vec_id: n_links for vec_id, n_links, *_ in brute_force_dedup(vectors, labels)
    }
    assert all(actual[vec_id] <= n_links for vec_id, n_links in expected.items())
    assert sum(actual.values()) >= 0.99 * sum(expected.values()) > 1000


def test_handles_edge_case_vectors_labels_and_ids(documents):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, start=100)
    ]
    rows += [(120, [1.0, 0.0], None), (121, [1.0, 0.0], None), (122, [1.0, 0.0], 2)]
    rows += [(123, [1.0, 0.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [1e30, 1.0], 1),
        (3, [1e-30, 0.0], 1),
    ]
    rows += [(None, [0.0, 1.0], 1), (8, [1.0] * 500, 1), (9, [2.0] * 500, 1)]
    linked = [(5, 3, 3, False), (5, 3, 3, False), (None, 3, 3, False), (3, 3, 3, True)]
    linked += [(None, 0, None, True), (8, 1, 8, True), (9, 1, 8, False)]
    marked_df = mark_embedding_duplicates(documents(rows, EMBEDDINGS_SCHEMA))
    assert count_rows(marked_df, *RESULT_COLUMNS) == Counter(singletons + linked)


def test_handles_empty_input(documents):
    assert mark_embedding_duplicates(documents([], EMBEDDINGS_SCHEMA)).collect() == []


def test_quantized_distances_stay_within_error_bound_and_prune_candidates():
    vectors = list(make_vector_clusters(1500, 1))
    quantizer = Quantizer.fit(vectors, 1)
    points = quantizer.points(vectors)
    _, codes, errors = quantizer.encode(points)
    approx_distances = np.sqrt(
        quantizer.coded_distances(codes, points[:50], 0).clip(min=0)
    )
    exact_distances = np.linalg.norm(points[:, None] - points[:50], axis=2)
    assert (np.abs(approx_distances - exact_distances) <= errors[:, None] + 1e-6).all()
    assert (approx_distances <= 0.2 + errors[:, None]).mean() < 0.01
