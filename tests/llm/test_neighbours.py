import math

import numpy as np
import pytest

from starsift.llm import neighbours
from starsift.llm.dimension_scan import (
    column_blocks,
    pruning_thresholds,
    scan_candidates,
    l2_normalize,
)
from starsift.llm.neighbours import build_index, search, tune_probes
from starsift.llm.queries import nearest_embeddings
from starsift.plans.sizing import literal_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, read_input_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=5):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        results += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def make_clustered_vectors(count, dimensions):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((30, dimensions))
    return centroids[np.arange(count) % 30] + 0.4 * rng.standard_normal(
        (count, dimensions)
    )


def test_first_block_prunes_most_candidates_and_scan_keeps_high_recall():
    vectors = make_clustered_vectors(3000, 96)
    rotation, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((96, 96)))
    blocks = column_blocks(vectors, rotation, 16)
    thresholds = pruning_thresholds(96, 16, 0.001)
    distances = 2 - 2 * l2_normalize(vectors[:100]) @ l2_normalize(vectors).T
    radii = np.sort(distances)[:, 10]
    query_blocks = [block[:100] for block in blocks]
    assert (
        len(scan_candidates(blocks[:1], query_blocks[:1], radii, thresholds[:1])[0])
        < 0.05 * distances.size
    )
    query_idx, row_idx = scan_candidates(blocks, query_blocks, radii, thresholds)
    assert (distances[query_idx, row_idx] <= radii[query_idx] + 1e-3).all()
    assert (distances[query_idx, row_idx] <= radii[query_idx]).sum() >= 0.99 * 1100


def test_pruning_error_rate_matches_significance_level():
    squares = l2_normalize(np.random.default_rng(3).standard_normal((50_000, 40))) ** 2
    for dims_read, threshold in zip(
        (16, 32), pruning_thresholds(40, 16, 0.02), strict=False
    ):
        assert (squares[:, :dims_read].sum(axis=1) > threshold).mean() == pytest.approx(
            0.02, abs=0.004
        )


def test_clustered_data_needs_few_probes_and_ties_are_broken_by_id(spark):
    matrix = make_clustered_vectors(3000, 40)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = literal_table(spark, vectors.items(), SCHEMA)
    index = build_index(vectors_df, sample_rows=1000)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    shard_sizes = [
        n_bytes // 8
        for (n_bytes,) in collect_rows(index.shards.selectExpr("length(ids)"))
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 200
    probes = tune_probes(index, queries_df, 5)
    assert probes < index.lists.count() / 4

    actual = collect_rows(search(index, queries_df, 5, probes))
    expected = brute_force_knn(vectors, range(0, 3000, 50))
    assert recall(actual, expected) >= 0.95
    assert_rows_equal(
        [r for r in actual if r[0] % 3 == 0], [r for r in expected if r[0] % 3 == 0]
    )


@pytest.mark.parametrize("tile_values", [400, 4000])
def test_probing_all_lists_is_exact_regardless_of_tile_size(
    spark, monkeypatch, tile_values
):
    monkeypatch.setattr(neighbours, "_TILE_VALUES", tile_values)
    monkeypatch.setattr(neighbours, "_SHARD_VALUES", 100)
    monkeypatch.setattr(neighbours, "_LEAST_PARTS", 1)
    matrix = make_clustered_vectors(900, 12)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = literal_table(spark, vectors.items(), SCHEMA)
    index = build_index(vectors_df)
    assert 1 < len(set(index.bundle_of)) < len(index.bundle_of)
    result_df = search(
        index, vectors_df.filter("vec_id % 10 = 0"), probes=len(index.bundle_of)
    )
    assert_rows_equal(result_df, brute_force_knn(vectors, range(0, 900, 10)))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [2.0, 2.0], 7: [-1.0, 0.0], 50: [0.5, 0.5]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (7, [3.0, 0.0]),
        (None, [1.0, 0.0]),
        (9, [0.0, 1e300]),
    ]
    rows += [(100 + 50 * n, vector) for n, vector in enumerate(invalid_vectors)]
    vectors_df = with_conflicting_columns(
        literal_table(spark, rows, SCHEMA), "id", "vector", "score"
    )
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"))
    assert_rows_equal(
        result_df, brute_force_knn(valid_vectors | {9: [0.0, 1.0]}, [0, 50])
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = literal_table(spark, [], SCHEMA)
    assert_rows_equal(search(build_index(empty_df), empty_df), [])


def test_recall_and_exact_scores_on_sample_data(spark, small_dir):
    vectors = {row[0]: row[1] for row in read_input_rows(small_dir, "embeddings")}
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    actual = sorted(collect_rows(nearest_embeddings(spark, small_dir)))
    assert [row[:2] for row in actual] == [
        (q, n) for q in sorted(query_ids) for n in range(1, 6)
    ]
    assert recall(actual, brute_force_knn(vectors, query_ids)) >= 0.9
    exact_scores = {
        row[::2]: row[3] for row in brute_force_knn(vectors, query_ids, len(vectors))
    }
    assert all(
        abs(score - exact_scores[q, neighbour_id]) < 1e-14
        for q, _, neighbour_id, score in actual
    )
