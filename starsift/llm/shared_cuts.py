"""Align two tokenizations of the same bytes by divide and conquer on their shared boundaries.

A tokenization is represented by its *bounds*: the ascending start offsets of its tokens, followed
by the end offset of the last token. An interval between two shared boundaries is split recursively
at a shared boundary near its midpoint. An interval with no interior shared boundary is a leaf and
forms an alignment group. The recursion runs breadth-first, so that all intervals at the same depth
are searched together.
"""

from __future__ import annotations

import numpy as np

from starsift.llm.arrays import lengths_to_segment_ids, concat_ranges
from starsift.plans.tasks import register_pickle_by_value

_NONE = -1


def find_groups(
    a_bounds: np.ndarray,
    b_bounds: np.ndarray,
    a_text_offsets: np.ndarray,
    b_text_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token indices in A and B where each alignment group starts and the last one ends.

    ``a_text_offsets`` and ``b_text_offsets`` delimit whole texts in the same way and define the
    initial intervals.
    """
    a_to_b = np.full(len(a_bounds), _NONE)
    a_to_b[a_text_offsets] = b_text_offsets
    low = a_text_offsets[:-1]
    high = a_text_offsets[1:]
    while len(low):
        has_interior = (high - low > 1) & (a_to_b[high] - a_to_b[low] > 1)
        low, high = low[has_interior], high[has_interior]
        a_splits, b_splits = _find_shared_split_points(a_bounds, b_bounds, low, high)
        is_split = a_splits != _NONE
        low = low[is_split]
        middle = a_splits[is_split]
        high = high[is_split]
        a_to_b[middle] = b_splits[is_split]
        low = np.column_stack([low, middle]).ravel()
        high = np.column_stack([middle, high]).ravel()
    a_groups = np.flatnonzero(a_to_b != _NONE)
    return a_groups, a_to_b[a_groups]


def find_links(
    a_bounds: np.ndarray,
    b_bounds: np.ndarray,
    a_groups: np.ndarray,
    b_groups: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in A and B of all token pairs with overlapping byte ranges, in order.

    Within a group, each interior boundary of A falls inside a token of B, so the A tokens on both
    sides of the boundary overlap that token.
    """
    is_interior = np.ones(len(a_bounds), bool)
    b_starts = np.empty(len(a_bounds), np.int64)
    is_interior[a_groups], b_starts[a_groups] = False, b_groups
    b_starts[is_interior] = np.searchsorted(b_bounds, a_bounds[is_interior]) - 1
    link_counts = np.diff(b_starts) + is_interior[1:]
    return lengths_to_segment_ids(link_counts), concat_ranges(
        b_starts[:-1], link_counts
    )


def _find_shared_split_points(
    a_bounds: np.ndarray, b_bounds: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each interval of A, find the interior boundary nearest its midpoint that is also in B.

    Boundaries are probed from the midpoint outwards and looked up in B by binary search. The number
    of probes doubles each round, so a long interval with no shared boundary takes few rounds.
    """
    a_splits = np.full(len(low), _NONE)
    b_splits = np.full(len(low), _NONE)
    pending, n_probed = np.arange(len(low)), 0
    while len(pending):
        steps = np.arange(n_probed, 2 * n_probed + 1)
        deltas = np.where(steps % 2, (steps + 1) // 2, -(steps // 2))
        probes = np.clip((low + high) // 2 + deltas[:, None], low + 1, high - 1)
        targets = a_bounds[probes]
        b_indices = np.searchsorted(b_bounds, targets)
        is_shared = b_bounds[b_indices] == targets

        has_hit = is_shared.any(axis=0)
        n_probed = 2 * n_probed + 1
        hits = np.flatnonzero(has_hit)
        nearest = is_shared[:, hits].argmax(axis=0) if len(steps) > 1 else 0
        a_splits[pending[hits]], b_splits[pending[hits]] = (
            probes[nearest, hits],
            b_indices[nearest, hits],
        )
        remaining = np.flatnonzero(~has_hit & (high - low - 1 > n_probed))
        pending = pending[remaining]
        low = low[remaining]
        high = high[remaining]
    return a_splits, b_splits


register_pickle_by_value(__name__)
