"""Word shingles as 64-bit hashes, forming the rows of the document-by-n-gram incidence matrix."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_strings,
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
)
from starsift.plans.tasks import register_pickle_by_value

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def shingle_sets(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text.

    A text with fewer than ``shingle_size`` words produces a single shingle of all its words. A text
    with no words produces none.
    """
    hashes, counts = _word_hashes(*flatten_strings(texts))
    # Zero-pad after each text so that a short text still fills one complete shingle.
    starts = lengths_to_offsets(counts + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for step in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + len(rolling_hashes)]

    sizes = np.maximum(counts - shingle_size + 1, counts > 0)
    shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], sizes)])
    for start, stop in pairwise(lengths_to_offsets(sizes).tolist()):
        shingles[start:stop].sort()
    text_indices = lengths_to_segment_ids(sizes)
    distinct = run_start_mask(shingles, text_indices)
    return shingles[distinct], np.bincount(text_indices[distinct], minlength=len(sizes))


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, lowercase A-Z, and return word hashes and per-text word counts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    windows = sliding_uint64(np.frombuffer(data.tobytes().lower(), np.uint8))

    def hash_chunk(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        value = mix64(windows[positions] & _PREFIX_BYTE_MASKS[remaining.clip(max=8)])
        return mix64(value + remaining.view(np.uint64))

    hashes = hash_chunk(starts, lengths)
    extra_chunks = (lengths - 1) // 8
    word_idx = lengths_to_segment_ids(extra_chunks)
    chunk_offset = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunk(starts[word_idx] + chunk_offset, lengths[word_idx] - chunk_offset),
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


register_pickle_by_value(__name__)
