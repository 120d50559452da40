"""Tests that compare embedding clusters with brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.llm.embedding_dedup import cluster_by_embedding
from slipgauge.llm.embedding_recall import compute_link_recall
from slipgauge.llm.queries import near_duplicate_embeddings
from tests.llm.corpus import (
    run_corpus_sql,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df


def make_embeddings(spark, rows):
    return create_df(spark, "vec_id long, embedding array<double>", rows)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, root == vec_id)
        for vec_id, root in components.items()
    ]


def test_links_are_counted_once_with_duplicates_and_skewed_cell(spark, at_any_size):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(400, 32))
    dense_cluster = random_vectors[0] + rng.normal(scale=0.3, size=(900, 32))
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                dense_cluster,
                np.tile(dense_cluster[0], (300, 1)),
                3 * random_vectors[:50],
            ]
        )
    )
    result_df = cluster_by_embedding(
        make_embeddings(spark, enumerate(vectors.tolist())),
        cells=3,
        probes=2,
        iterations=1,
    )
    assert_rows_equal(result_df, brute_force_groups(vectors))


def test_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(6000, 64)))
    noise = rng.normal(size=(6000, 64))
    orthogonal = l2_normalize(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    cosines = np.where(np.arange(6000) < 5000, 0.900001, 0.899999)[:, None]
    vectors = np.vstack(
        [originals, cosines * originals + np.sqrt(1 - cosines**2) * orthogonal]
    )
    duplicates = (
        cluster_by_embedding(make_embeddings(spark, enumerate(vectors.tolist())))
        .filter("NOT kept")
        .collect()
    )
    assert all(
        row.component_id == row.vec_id - 6000 < 5000 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) / 5000 >= 0.98


def test_link_recall_reflects_links_missed_by_single_probe(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 8)), 4, axis=0) + rng.normal(
        scale=0.2, size=(400, 8)
    )
    embeddings_df = make_embeddings(
        spark,
        [
            *enumerate(vectors.tolist()),
            (500, None),
            (505, [1.0]),
            (510, [1.0]),
            (None, [1.0]),
        ],
    )
    clusters_df = cluster_by_embedding(embeddings_df, probes=1, iterations=1)
    found_links = sum(
        row.n_links for row in clusters_df.filter("vec_id % 5 = 0").collect()
    )
    true_links = 2 + sum(
        n_links for _, n_links, _, _ in brute_force_groups(vectors)[::5]
    )
    assert found_links < true_links
    recall_df = compute_link_recall(
        embeddings_df, clusters_df, F.col("vec_id") % 5 == 0, broadcast_bytes=3000
    )
    assert_rows_equal(
        recall_df, [(82, found_links, true_links, found_links / true_links)]
    )


def test_handles_edge_case_vectors_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
    ]
    rows += [
        (22, [5e-324, 5e-324]),
        (23, [-1.0, -1.0]),
        (30, [1.0] * 5000),
        (31, [2.0] * 5000),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(14), None, 23]]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_rows_equal(
        cluster_by_embedding(
            with_conflicting_columns(make_embeddings(spark, rows), "kept", "cells")
        ),
        expected,
    )


def test_handles_no_valid_vectors_and_rejects_invalid_threshold(spark):
    assert_rows_equal(cluster_by_embedding(make_embeddings(spark, [])), [])
    assert_rows_equal(
        cluster_by_embedding(make_embeddings(spark, [(1, None)])), [(1, 0, 1, True)]
    )
    with pytest.raises(ParameterError):
        cluster_by_embedding(make_embeddings(spark, []), threshold=0)


def test_sample_embedding_clusters_match_brute_force(spark, sample_source):
    vectors = run_corpus_sql(
        sample_source, "SELECT embedding FROM embeddings ORDER BY vec_id"
    )["embedding"].to_pylist()
    assert_rows_equal(
        near_duplicate_embeddings(spark, sample_source),
        brute_force_groups(np.array(vectors)),
    )
