"""Test embedding near-deduplication against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from innclime.llm import embedding_dedup
from innclime.llm.batches import map_groups
from innclime.llm.cross_polytope import CrossPolytope, hadamard_transform, sketch_radius
from innclime.llm.embedding_dedup import find_near_duplicates
from tests.llm.brute_force import connected_components
from tests.llm.corpus import sort_rows

SCHEMA = "vec_id bigint, embedding array<double>, bucket string, checksum string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "extra", None) for row in rows], SCHEMA)


def adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(1).normal(size=(4200, 64, 2))
    ).Q.T
    cosines = np.resize([0.9001, 0.8999], 4200)
    vectors = np.hstack(
        (base, 3 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal))
    ).T
    result = (
        find_near_duplicates(table(spark, enumerate(vectors.tolist())))
        .toArrow()
        .sort_by("vec_id")
    )
    actual = result["n_links"].to_numpy()
    expected = np.tile(cosines >= 0.9, 2)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()


@pytest.mark.usefixtures("as_if_large", "small_batches")
def test_dense_cluster_link_counts_are_exact_across_split_buckets_and_hash_tables(
    spark,
):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=48) + rng.normal(size=(150, 48)) * 0.36
    vectors = np.vstack((cluster, cluster[[3] * 20], rng.normal(size=(50, 48))))
    links = adjacency_matrix(vectors)
    components = connected_components(
        [*range(len(vectors))], np.argwhere(links).tolist()
    )
    expected = [
        (i, int(links[i].sum()), root_id, i == root_id)
        for i, root_id in components.items()
    ]
    df = table(spark, enumerate(vectors.tolist()))
    result = find_near_duplicates(df, recall=1 - 1e-9, vectors_per_lane=20)
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_vectors_without_candidates_are_not_shuffled_to_buckets(spark, monkeypatch):
    shuffled_ids = set()

    def spy_map_groups(df, *args):
        if "embedding" in df.columns:
            shuffled_ids.update(row.vec_id for row in df.select("vec_id").collect())
        return map_groups(df, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", spy_map_groups)
    vectors = np.random.default_rng(3).normal(size=(1000, 300))
    vectors[1] = vectors[0] + vectors[1] / 10
    result = find_near_duplicates(table(spark, enumerate(vectors.tolist())))
    assert [tuple(row) for row in result.filter("not kept").collect()] == [
        (1, 1, 0, False)
    ]
    assert shuffled_ids == {0, 1}


@pytest.mark.parametrize("dimension, width", [(2, 64), (8, 64), (64, 64), (384, 512)])
def test_sketch_false_negative_rate_is_within_bound(dimension, width):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(4).normal(size=(5000, dimension, 2))
    ).Q.T
    family = CrossPolytope(width, 1, 1, 1)
    padding = ((0, 0), (0, width - dimension))
    pairs = base, 0.9 * base + np.sqrt(1 - 0.9**2) * orthogonal
    a, b = (family.sketches(np.pad(vectors.T, padding)) for vectors in pairs)
    assert (
        np.bitwise_count(a ^ b).sum(axis=1) > sketch_radius(0.9, 0.001)
    ).mean() <= 0.001


def test_buckets_for_hash_table_subset_match_full_computation():
    family = CrossPolytope(64, 2, 7, 4)
    vectors = np.random.default_rng(5).normal(size=(900, 64))
    assert np.array_equal(
        family.buckets(vectors, slice(4, 8)), family.buckets(vectors)[:, 4:]
    )


def test_invalid_or_mismatched_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    unmatched = [*enumerate([*invalid, [1.0, 2.0, 0.0]], 10)]
    duplicates = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e300, 2e300]),
        (3, [1e-300, 2e-300]),
    ]
    result = find_near_duplicates(
        table(spark, [*duplicates, *unmatched, (None, [1.0, 2.0])])
    )
    expected = [(i, 3, 1, i == 1) for i, _ in duplicates] + [
        (i, 0, i, True) for i, _ in unmatched
    ]
    assert sort_rows(result.collect()) == sort_rows([*expected, (None, 0, None, True)])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.array_equal(hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)))
