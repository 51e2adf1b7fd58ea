from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfloom.llm import embeddings, queries
from shelfloom.llm.binary_codes import CodeBook, learn_rotation, l2_normalize
from shelfloom.llm.embeddings import cluster_embeddings
from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpora import frame
from tests.llm.linked import brute_force_components

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
COLUMNS = "vec_id", "n_links", "component_id"


def brute_force(vectors):
    unit_vectors = l2_normalize(vectors)
    return brute_force_components(
        list(range(len(vectors))), unit_vectors @ unit_vectors.T >= 0.95
    )


@pytest.mark.parametrize("offset", [0, 1], ids=["centred", "off centre"])
def test_high_recall_and_no_false_positives_near_threshold(spark, offset):
    rng = np.random.default_rng(1)
    scales = np.linspace(0.3, 1.7, 64)
    originals = l2_normalize(rng.standard_normal((1_000, 64)) * scales + offset)
    noise = rng.standard_normal((1_000, 64)) * scales
    orthogonal = l2_normalize(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    cosines = np.where(np.arange(1_000) < 800, 0.9501, 0.9499)[:, None]
    vectors = np.vstack(
        [originals, 3 * (cosines * originals + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    clusters_df = cluster_embeddings(
        frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    actual_links, expected_links = (
        np.array(rows)[:, 1]
        for rows in (collect_sorted_values(clusters_df, *COLUMNS), brute_force(vectors))
    )
    assert (
        np.all(actual_links <= expected_links)
        and actual_links.sum() >= 0.97 * expected_links.sum()
    )


@pytest.mark.parametrize(("beyond_core", "recall"), [(0, 0.99), (50, 0.9999)])
def test_tiled_skewed_group_counts_each_link_once(
    spark, as_if_large, monkeypatch, beyond_core, recall
):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(2)
    background = rng.standard_normal((300, 32))
    core = background[0] + 0.03 * rng.standard_normal((160, 32))
    non_core = core[:beyond_core] + 0.2 * np.linalg.norm(background[0]) * l2_normalize(
        background[1:2]
    )
    vectors = rng.permutation(np.vstack([background, background[:20], core, non_core]))
    clusters_df = cluster_embeddings(
        frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA),
        recall=recall,
        sample_size=200,
    )
    assert collect_sorted_values(clusters_df, *COLUMNS) == brute_force(vectors)


def test_invalid_vectors_are_singletons_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (22, [1.0, -1.0]),
        (22, [1.0, -1.0]),
    ]
    higher_dim_rows = [
        (23, [1.0, 1.0, 0.0]),
        (24, [1.0] * 50_000),
        (25, [2.0] * 50_000),
    ]
    clusters_df = cluster_embeddings(
        frame(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, *higher_dim_rows],
            VECTOR_SCHEMA,
        )
    )
    expected = [(20, 2, 20), (21, 2, 20), (None, 2, 20), (22, 1, 22), (22, 1, 22)]
    expected += [(23, 0, 23), (24, 1, 24), (25, 1, 24)]
    expected += [(vec_id, 0, vec_id) for vec_id in range(len(invalid_vectors))]
    assert Counter(collect_sorted_values(clusters_df, *COLUMNS, "kept")) == Counter(
        (*row, row[0] == row[2]) for row in expected
    )


def test_learned_rotation_improves_quantization_and_bits_are_balanced():
    rng = np.random.default_rng(3)
    points = rng.standard_normal((2_000, 16)) * np.geomspace(0.05, 2, 16)
    assert (
        np.abs(points @ learn_rotation(points, rng)).sum() > 1.3 * np.abs(points).sum()
    )
    sample = l2_normalize(points + 0.5)
    codes = CodeBook.fit(sample, 10**9, 0.95, 0.99, seed=0).encode(sample)
    assert (
        np.abs(np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) - 0.5).max()
        < 0.1
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(cluster_embeddings(frame(spark, [], VECTOR_SCHEMA))) == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_values(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    expected = brute_force(np.array([vector for _, vector in rows]))
    assert (
        collect_sorted_values(queries.embedding_dedup(spark, sample_dir), *COLUMNS)
        == expected
    )
