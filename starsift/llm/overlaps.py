"""Link rows by Jaccard similarity within one tile of a blocked sparse matrix product."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import (
    slices_by_size,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from starsift.plans.tasks import register_pickle_by_value

# Columns that contribute to more than 1 in this many output cells are multiplied as dense panels.
_DENSE_COLUMN_DIVISOR = 256
_PANEL_COLUMNS = 512
_MAX_PRODUCTS_PER_BATCH = 1 << 20
_ROW_METADATA_COLUMNS = ("part", "size", "shared", "copies")
_NO_CLUSTER = -1


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the ``label``, component ``root`` and ``links`` count of each linked row in a tile.

    The root is the minimum label in the row's connected component within the tile.

    A row's ``columns`` hold its symmetric difference from a reference row shared by the tile. Two
    rows differ wherever exactly one of them differs from the reference, so the product of these
    much sparser rows still gives their exact overlap. Pairs that share an ``earlier`` block are
    handled by that block, and pairs in the same cluster (``circle``) have already been counted.
    """
    labels = pa.Table.from_struct_array(tile["label"])
    tile = tile.take(
        pc.sort_indices(labels, [(name, "ascending") for name in labels.column_names])
    )
    part, size, shared, copies = (
        tile[name].to_numpy() for name in _ROW_METADATA_COLUMNS
    )
    left, right = (
        np.flatnonzero(part == tile[side][0].as_py()) for side in ("low", "high")
    )

    min_size = np.minimum.outer(size[left], size[right])
    max_size = np.maximum.outer(size[left], size[right])
    is_candidate = min_size * threshold.denominator >= max_size * threshold.numerator
    cluster_ids = tile["circle"].fill_null(_NO_CLUSTER).to_numpy()
    is_candidate &= (cluster_ids[left, None] != cluster_ids[right]) | (
        cluster_ids[right] == _NO_CLUSTER
    )
    is_candidate &= sparse_product(tile["earlier"], left, right) == 0
    if tile["low"][0] == tile["high"][0]:
        is_candidate = np.triu(is_candidate, 1)
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    is_candidate = is_candidate[np.ix_(left_mask, right_mask)]

    left_idx, right_idx = np.nonzero(is_candidate)
    src, dst = left[left_idx], right[right_idx]
    overlap_adjustment = shared - pc.list_value_length(tile["columns"]).to_numpy()
    overlap = (overlap_adjustment[src] + overlap_adjustment[dst]) // 2
    overlap += sparse_product(tile["columns"], left, right)[is_candidate]
    is_match = (
        overlap * threshold.denominator
        >= (size[src] + size[dst] - overlap) * threshold.numerator
    )
    src, dst = np.append(src[is_match], dst[is_match]), np.append(
        dst[is_match], src[is_match]
    )

    link_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    roots = tile["label"].take(_component_roots(src, dst, len(tile)))
    return pa.table(
        {"label": tile["label"], "root": roots, "links": link_counts}
    ).filter(link_counts > 0)


def sparse_product(
    matrix: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the columns shared by each pair of ``left`` and ``right`` rows of a binary matrix.

    ``matrix`` lists the nonzero columns of each row. Sparse columns are accumulated by incrementing
    each output cell they contribute to.
    """
    selected_rows = matrix.take(np.append(left, right))
    rows = lengths_to_segment_ids(pc.list_value_length(selected_rows).to_numpy())
    unique_columns, columns = np.unique(
        pc.list_flatten(selected_rows).to_numpy(), return_inverse=True
    )
    is_left = rows < len(left)
    lhs = _CscMatrix(rows[is_left], columns[is_left], len(left), len(unique_columns))
    rhs = _CscMatrix(
        rows[~is_left] - len(left), columns[~is_left], len(right), len(unique_columns)
    )

    product = np.zeros((len(left), len(right)), np.int64)
    pair_counts = lhs.counts * rhs.counts
    is_dense = pair_counts * _DENSE_COLUMN_DIVISOR > product.size
    dense_cols = np.flatnonzero(is_dense)
    sparse_cols = np.flatnonzero(~is_dense & (pair_counts > 0))
    for start in range(0, len(dense_cols), _PANEL_COLUMNS):
        panel_cols = dense_cols[start : start + _PANEL_COLUMNS]
        product += (lhs.panel(panel_cols) @ rhs.panel(panel_cols).T).astype(np.int64)
    for batch in slices_by_size(pair_counts[sparse_cols], _MAX_PRODUCTS_PER_BATCH):
        entry_cols = np.repeat(sparse_cols[batch], lhs.counts[sparse_cols[batch]])
        cells = np.repeat(
            lhs.rows_in(sparse_cols[batch]), rhs.counts[entry_cols]
        ) * len(right) + rhs.rows_in(entry_cols)
        product += np.bincount(cells, minlength=product.size).reshape(product.shape)
    return product


class _CscMatrix:
    """A binary matrix in compressed sparse column (CSC) format."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, num_rows: int, num_columns: int
    ) -> None:
        self.counts = np.bincount(columns, minlength=num_columns)
        self._rows, self._starts = rows[np.argsort(columns)], lengths_to_offsets(
            self.counts
        )
        self._height = num_rows

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.counts[columns])]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((self._height, len(columns)), np.float32)
        panel[self.rows_in(columns), lengths_to_segment_ids(self.counts[columns])] = 1
        return panel


def _component_roots(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, roots[sources], roots[targets])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


register_pickle_by_value(__name__)
