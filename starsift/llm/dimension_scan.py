"""Adaptive dimension scan over a shard of vectors (Gao and Long, 2023).

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows
a Beta(d / 2, (D - d) / 2) distribution. After each block of dimensions, the scan therefore tests
the hypothesis that a candidate is within the query's radius, and prunes it if its partial distance
is too large. Most candidates are pruned before all their dimensions are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import concat_ranges
from starsift.plans.tasks import register_pickle_by_value

# Exceeds the float32 rounding error of a squared distance between unit vectors.
_DISTANCE_TOLERANCE = 1e-4
_MAX_VALUES_PER_BATCH = 1 << 21
_SEEDS_PER_NEIGHBOUR = 4


class Shard(NamedTuple):
    """Vectors sorted by id, stored both in their original form and as rotated column blocks."""

    ids: np.ndarray
    vectors: np.ndarray
    blocks: list[np.ndarray]

    def take(self, indices: np.ndarray) -> Shard:
        """Return the rows at the given indices, which must be in ascending order."""
        return Shard(
            self.ids[indices],
            self.vectors[indices],
            [block[indices] for block in self.blocks],
        )


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to near unit length by a power of two, which is exact and avoids overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length."""
    vectors = rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rowwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine similarity. Identical pairs give bitwise-identical results."""
    left, right = rescale(left), rescale(right)
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )


def column_block_offsets(dimensions: int, block_width: int) -> list[int]:
    """Return the start offset of each column block, followed by the end offset of the last."""
    return [*range(0, dimensions, block_width), dimensions]


def column_blocks(
    vectors: np.ndarray, rotation: np.ndarray, block_width: int
) -> list[np.ndarray]:
    """Normalize and rotate the vectors, then split them into contiguous column blocks."""
    rotated = (l2_normalize(vectors) @ rotation).astype(np.float32)
    offsets = column_block_offsets(len(rotation), block_width)
    return [
        np.ascontiguousarray(rotated[:, start:stop])
        for start, stop in pairwise(offsets)
    ]


def pruning_thresholds(
    dimensions: int, block_width: int, significance: float
) -> list[float]:
    """Return each block's cumulative distance fraction at the given significance level."""
    grid = np.linspace(0, 1, 20001)[1:-1]
    thresholds = []
    for dims_read in column_block_offsets(dimensions, block_width)[1:-1]:
        dims_remaining = dimensions - dims_read
        log_density = (dims_read / 2 - 1) * np.log(grid) + (
            dims_remaining / 2 - 1
        ) * np.log1p(-grid)
        cdf = np.cumsum(np.exp(log_density - log_density.max()))
        upper_tail = grid[cdf > (1 - significance) * cdf[-1]]
        thresholds.append(float(upper_tail[1]) if len(upper_tail) > 1 else 1.0)
    return [*thresholds, 1.0]


def scan_candidates(
    blocks: list[np.ndarray],
    query_blocks: list[np.ndarray],
    radii: np.ndarray,
    thresholds: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) index pairs that survive pruning. Radii are squared distances."""
    partial_distances = _pairwise_squared_distances(query_blocks[0], blocks[0])
    query_idx, row_idx = np.nonzero(
        partial_distances <= radii[:, None] * thresholds[0] + _DISTANCE_TOLERANCE
    )
    distances = partial_distances[query_idx, row_idx]
    for block, query_block, threshold in zip(
        blocks[1:], query_blocks[1:], thresholds[1:], strict=True
    ):
        distances += _squared_distances(query_block[query_idx], block[row_idx])
        keep_mask = distances <= radii[query_idx] * threshold + _DISTANCE_TOLERANCE
        query_idx = query_idx[keep_mask]
        row_idx = row_idx[keep_mask]
        distances = distances[keep_mask]
    return query_idx, row_idx


def nearest_in_shards(
    probes: Iterable[tuple[Shard, np.ndarray]],
    queries: Shard,
    radii: np.ndarray,
    thresholds: list[float],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query id, vector id and exact cosine for up to ``k`` rows within each query's radius.

    ``probes`` pairs each shard with the indices of the queries that search it. Once a query has
    ``k`` neighbours, the distance to the farthest becomes its radius for the remaining shards.
    """
    ids = np.zeros((len(radii), k), np.int64)
    scores = np.full((len(radii), k), -np.inf)
    for shard, probe_idx in probes:
        shard_queries = queries.take(probe_idx)
        search_radii = np.minimum(radii[probe_idx], 2 - 2 * scores[probe_idx, -1])
        query_ids, new_ids, new_scores = _nearest_in_shard(
            shard, shard_queries, search_radii, thresholds, k
        )
        query_idx = np.append(
            np.arange(len(probe_idx)).repeat(k),
            shard_queries.ids.searchsorted(query_ids),
        )
        candidate_ids = np.append(ids[probe_idx], new_ids)
        candidate_scores = np.append(scores[probe_idx], new_scores)
        top_k = top_k_per_query(query_idx, candidate_ids, candidate_scores, k).reshape(
            -1, k
        )
        ids[probe_idx], scores[probe_idx] = (
            candidate_ids[top_k],
            candidate_scores[top_k],
        )
    found = scores > -np.inf
    return queries.ids.repeat(found.sum(axis=1)), ids[found], scores[found]


def _nearest_in_shard(
    shard: Shard, queries: Shard, radii: np.ndarray, thresholds: list[float], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shard = _drop_excess_duplicates(shard, k + 1)
    results = []
    batch_size = max(1, _MAX_VALUES_PER_BATCH // shard.vectors.size)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(radii), batch_size)
    ):
        query_blocks = [block[batch] for block in queries.blocks]
        query_idx, row_idx = scan_candidates(
            shard.blocks,
            query_blocks,
            _initialize_radii(radii[batch], shard, query_blocks, k + 1),
            thresholds,
        )
        not_self = queries.ids[batch][query_idx] != shard.ids[row_idx]
        query_idx = query_idx[not_self]
        row_idx = row_idx[not_self]
        scores = rowwise_cosine(
            queries.vectors[batch][query_idx], shard.vectors[row_idx]
        )
        top_k = top_k_per_query(query_idx, shard.ids[row_idx], scores, k)
        results.append(
            (
                queries.ids[batch][query_idx[top_k]],
                shard.ids[row_idx[top_k]],
                scores[top_k],
            )
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def top_k_per_query(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` scores per query, breaking ties by smaller id."""
    return np.lexsort((ids, -scores, query_idx))[
        concat_ranges(0, np.bincount(query_idx)) < k
    ]


def _initialize_radii(
    radii: np.ndarray, shard: Shard, query_blocks: list[np.ndarray], min_rows: int
) -> np.ndarray:
    """Bound infinite radii to cover ``min_rows`` seed rows, chosen by first-block distance."""
    n_seeds = _SEEDS_PER_NEIGHBOUR * min_rows
    if len(shard.ids) <= n_seeds or radii.max() < math.inf:
        return radii
    seed_idx = np.argpartition(
        _pairwise_squared_distances(query_blocks[0], shard.blocks[0]), n_seeds, axis=1
    )[:, :n_seeds]
    block_pairs = zip(query_blocks, shard.blocks, strict=True)
    full_distances = sum(
        _squared_distances(query_block[:, None], block[seed_idx])
        for query_block, block in block_pairs
    )
    return np.minimum(radii, np.sort(full_distances, axis=1)[:, min_rows - 1])


def _drop_excess_duplicates(shard: Shard, max_copies: int) -> Shard:
    """Keep the first ``max_copies`` of each vector; the rest always lose the tie-break on id."""
    row_bytes = (
        np.ascontiguousarray(shard.vectors).view(f"V{shard.vectors[0].nbytes}").ravel()
    )
    _, inverse, counts = np.unique(row_bytes, return_inverse=True, return_counts=True)
    keep_idx = np.sort(
        np.argsort(inverse, kind="stable")[concat_ranges(0, counts) < max_copies]
    )
    return shard.take(keep_idx)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = left - right
    return np.einsum("...d,...d->...", difference, difference)


def _pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


register_pickle_by_value(__name__)
