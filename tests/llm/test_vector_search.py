import math
from collections import Counter

import numpy as np
import pytest

from harvestry.llm.binary_codes import learn_index, learn_rotation
from harvestry.llm.cones import ConeIndex
from harvestry.llm.embedding_dedup import embedding_near_duplicates
from harvestry.llm.top_k import SegmentSearch, exact_top_k, segment_statistics
from harvestry.llm.vectors import l2_normalize_rows
from tests.llm.corpora import (
    index_by_id,
    find_connected_components,
    with_conflicting_columns,
)

INVALID_VECTORS = [None, [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def table(spark, vectors, element_type="double"):
    rows = list(enumerate(vectors))
    rows += [*rows[:2], *((None, vector) for _, vector in rows[:1])]
    rows = spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    return with_conflicting_columns(rows)


def brute_force_similar_pairs(vectors: np.ndarray) -> list[tuple[int, int]]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(zip(*np.nonzero(np.triu(normalized @ normalized.T >= 0.95, 1))))


@pytest.mark.parametrize("offset", [0, 1.5])
def test_recall_near_threshold_against_brute_force(spark, offset):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((900, 64)) + offset
    noise = 0.31 * math.hypot(1, offset) * rng.standard_normal((900, 64))
    vectors = np.vstack([originals, originals + noise])
    edges = brute_force_similar_pairs(vectors)
    degrees = Counter(node for edge in edges for node in edge)
    rows_by_id = index_by_id(
        embedding_near_duplicates(table(spark, vectors.tolist()), sample_size=500)
    )
    assert 400 < len(edges) < 850
    assert all(row.n_links <= degrees[vec_id] for vec_id, row in rows_by_id.items())
    assert sum(row.n_links for row in rows_by_id.values()) >= 0.97 * degrees.total()


def test_deduplication_handles_dense_clusters_exact_duplicates_and_invalid_vectors(
    spark,
):
    rng = np.random.default_rng(2)
    originals = rng.standard_normal((150, 24))
    # A cluster with a dense core and outer points that match only part of it.
    cluster = originals[0] + np.repeat(
        [[0.02], [0.17]], [70, 30], 0
    ) * rng.standard_normal((100, 24))
    vectors = np.vstack(
        [originals, cluster, [originals[1]] * 40, 3 * originals[1:3], np.eye(24)[:1]]
    )
    edges = brute_force_similar_pairs(np.vstack([vectors, np.eye(24)[:1]]))
    rows = [
        *vectors.tolist(),
        [1e300],
        [],
        [0.0] * 24,
        [0.0] * 24,
        *INVALID_VECTORS,
        *INVALID_VECTORS,
    ]
    degrees = Counter(node for edge in edges for node in edge)
    labels = find_connected_components(range(len(rows)), edges)
    rows_by_id = index_by_id(
        embedding_near_duplicates(table(spark, rows), recall=0.999999, slice_size=16)
    )
    assert rows_by_id == {
        i: (i, degrees[i], root, i == root) for i, root in labels.items()
    }


def test_vectors_in_same_cone_meet_similarity_threshold():
    rng = np.random.default_rng(6)
    normalized = l2_normalize_rows(
        np.eye(3)[rng.integers(0, 2, 900)] + rng.normal(0, 0.1, (900, 3))
    )
    cone_ids = ConeIndex(normalized[:200], 0.95).of(normalized)
    assert 0.5 < (cone_ids > 0).mean() < 1
    assert (normalized @ normalized.T)[
        (cone_ids[:, None] == cone_ids) & (cone_ids > 0)
    ].min() >= 0.95


def test_rotation_reduces_quantization_error_and_bits_are_balanced():
    rng = np.random.default_rng(3)
    points = rng.standard_normal((2000, 16)) * 0.7 ** np.arange(16)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16))).Q
    assert np.allclose(rotation @ rotation.T, np.eye(16), atol=1e-4)
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()
    normalized = l2_normalize_rows(points + 2)
    assert (
        np.abs(
            learn_index(normalized, 2000, 0.95, 0.99, 0).bits(normalized).mean(0) - 0.5
        ).max()
        < 0.15
    )


def brute_force_top_k(vectors, k, metric):
    valid_vectors = {
        i: vector for i, vector in enumerate(vectors) if vector not in INVALID_VECTORS
    }
    sign = -1 if metric == "inner_product" else 1

    def score(a, b):
        pairs = zip([*a, *[0] * len(b)], [*b, *[0] * len(a)])
        raw_score = sum(x * y if sign < 0 else (x - y) ** 2 for x, y in pairs)
        return max(1 - 2**63, min(raw_score, 2**63 - 1))

    for query_id in (i for i in valid_vectors if i % 5 == 0):
        scores = sorted(
            (sign * score(valid_vectors[query_id], v), i)
            for i, v in valid_vectors.items()
        )
        neighbors = [
            (i, sign * signed_score) for signed_score, i in scores if i != query_id
        ]
        yield from (
            (query_id, rank, *neighbor)
            for rank, neighbor in enumerate(neighbors[:k], 1)
        )


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_top_k_matches_brute_force_across_blocks(spark, metric):
    vectors = np.random.default_rng(4).integers(-2, 3, (200, 11)).tolist()
    vectors += [vectors[5]] * 10 + [
        [2**40 + 1] * 11,
        [2**40] * 11,
        None,
        [1, None],
        [7],
        [],
    ]
    df = table(spark, vectors, "long")
    block_sizes = {"query_block": 20, "candidate_block": 60}
    result = exact_top_k(
        df.filter("vec_id % 5 = 0"),
        df,
        4,
        metric=metric,
        exclude_self=True,
        **block_sizes,
    )
    assert sorted(result.collect()) == list(brute_force_top_k(vectors, 4, metric))


def test_top_k_with_fewer_than_k_candidates(spark):
    df = table(spark, [[0.5, 2.0], [-1.0, 0.125], *INVALID_VECTORS])
    result = exact_top_k(df.filter("vec_id != 1"), df, 5).collect()
    assert sorted(result) == [(0, 1, 0, 4.25), (0, 2, 1, -0.25)]


def test_finer_segments_prune_more_candidates_without_false_negatives():
    walks = np.random.default_rng(5).standard_normal((500, 64)).cumsum(axis=1)
    scores = -((walks[:20, None] - walks) ** 2).sum(axis=2)
    thresholds = np.sort(scores)[:, -5]
    retention_rates = []
    for widths in ((32,), (32, 8), (32, 8, 2)):
        stats = [segment_statistics(walks[:20], width) for width in widths]
        candidate_mask = SegmentSearch(5, "squared_distance", False, widths).survivors(
            stats, walks, thresholds
        )
        assert candidate_mask[scores >= thresholds[:, None]].all()
        retention_rates.append(candidate_mask.mean())
    assert 0.2 > retention_rates[0] > retention_rates[1] > retention_rates[2]


def test_handles_empty_and_single_vector_inputs(spark):
    empty_df = table(spark, [])
    single_df = table(spark, [[2.0]])
    assert embedding_near_duplicates(empty_df).collect() == []
    assert embedding_near_duplicates(single_df).collect() == [(0, 0, 0, True)]
    assert (
        exact_top_k(empty_df, single_df, 3).collect()
        == exact_top_k(single_df, empty_df, 3).collect()
        == []
    )
