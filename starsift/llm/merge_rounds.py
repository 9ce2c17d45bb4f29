"""Vectorized BPE merging that processes all words in a batch in rounds.

The symbols of all words are concatenated into one array. In each round, a segmented minimum finds
each word's best-ranked pair (the leftmost on ties), and those pairs are merged simultaneously. The
array is then compacted by removing absorbed symbols and words with no mergeable pairs left.

A word needs one round per merge, so very long words are split into overlapping windows. The result
is still exact, because the first merge across the boundary of two tokens would also occur if those
two were encoded in isolation. A token sequence is therefore a word's encoding if every adjacent
pair is the encoding of its own text, so two windows can be spliced at any token they share.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from starsift.llm.arrays import lengths_to_offsets, concat_ranges
from starsift.plans.tasks import register_pickle_by_value

WINDOW = 96
# Sentinel for a position whose symbol has been merged into the preceding token.
ABSORBED = -1
_NO_PAIR = -1
_WORST_RANK = np.iinfo(np.int32).max


class MergeRounds:
    """Apply BPE ``merges``, given as rows of (left symbol, right symbol, merged symbol, rank)."""

    def __init__(self, merges: np.ndarray, window: int = WINDOW) -> None:
        left, right, self._merged, ranks = merges.T
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)
        # Shift ranks into the high bits so the low bits can hold a position as a tiebreaker.
        self._ranks = np.append(ranks, _WORST_RANK).astype(np.int64) << 32
        self._stride = window // 2

    def __call__(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge the words delimited by ``offsets``. Tokens keep their first symbol's position."""
        lengths = np.diff(offsets)
        tokens = np.empty_like(symbols)
        is_long = lengths > 2 * self._stride
        short_word_mask = np.repeat(~is_long, lengths)
        tokens[short_word_mask] = self._merge_words(
            symbols[short_word_mask], lengths[~is_long]
        )

        spans = [slice(*offsets[i : i + 2]) for i in np.flatnonzero(is_long)]
        windows = (
            symbols[span][part]
            for span in spans
            for part in self._windows(symbols[span])
        )
        cache = self._merge_windows(list({window.tobytes() for window in windows}))
        for span in spans:
            tokens[span] = self._splice(symbols[span], cache)
        return tokens

    def _merge_words(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        tokens, symbols, positions = (
            symbols.copy(),
            symbols.copy(),
            np.arange(len(symbols)),
        )
        # For each symbol, the index of the merge rule that joins it to the next symbol in its word.
        pairs = self._find(symbols, np.roll(symbols, -1))
        pairs[np.cumsum(lengths) - 1] = _NO_PAIR
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            keys = self._ranks[pairs] | np.arange(len(pairs))
            best = np.minimum.reduceat(keys, offsets[:-1]) & 0xFFFFFFFF
            can_merge = pairs[best] != _NO_PAIR
            idx = best[can_merge]
            starts = offsets[:-1][can_merge]
            stops = offsets[1:][can_merge]

            tokens[positions[idx]] = symbols[idx] = self._merged[pairs[idx]]
            tokens[positions[idx + 1]] = ABSORBED
            pairs[idx] = _NO_PAIR
            prev_idx = idx[idx > starts] - 1
            inner_idx = idx[idx + 2 < stops]
            pairs[prev_idx] = self._find(symbols[prev_idx], symbols[prev_idx + 1])
            pairs[inner_idx] = self._find(symbols[inner_idx], symbols[inner_idx + 2])

            lengths = stops - starts - 1
            keep_idx = concat_ranges(starts, lengths)
            keep_idx += keep_idx > np.repeat(idx, lengths)
            symbols = symbols[keep_idx]
            pairs = pairs[keep_idx]
            positions = positions[keep_idx]
        return tokens

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _windows(self, word: np.ndarray) -> list[slice]:
        starts = range(0, len(word) - self._stride, self._stride)
        return [slice(start, start + 2 * self._stride) for start in starts]

    def _merge_windows(self, windows: Sequence[bytes]) -> dict[bytes, np.ndarray]:
        symbols = np.frombuffer(b"".join(windows), np.int32)
        lengths = np.array(
            [len(window) // symbols.itemsize for window in windows], np.int64
        )
        tokens = self._merge_words(symbols, lengths)
        encodings = (
            tokens[start:stop] for start, stop in pairwise(lengths_to_offsets(lengths))
        )
        return dict(zip(windows, encodings, strict=True))

    def _splice(self, word: np.ndarray, cache: dict[bytes, np.ndarray]) -> np.ndarray:
        """Encode a long word by splicing each window onto the prefix encoded so far.

        If a window shares no token with the prefix, as in a run of one repeated character, it is
        re-encoded from the start of an earlier token. Such windows tend to recur, so their
        encodings are memoized in ``cache``.
        """
        tokens = np.full_like(word, ABSORBED)
        token_starts = []
        for window in self._windows(word):
            start = window.start
            stop = window.stop
            steps_back = 1
            while True:
                if (cache_key := word[start:stop].tobytes()) not in cache:
                    cache |= self._merge_windows([cache_key])
                encoded = cache[cache_key]
                matches = np.flatnonzero(
                    (encoded == tokens[start:stop]) & (encoded != ABSORBED)
                )
                if start == 0 or len(matches):
                    break
                start = token_starts[
                    max(bisect_left(token_starts, start) - steps_back, 0)
                ]
                steps_back *= 2
            splice_pos = start + matches[0] if start else 0
            tokens[splice_pos:stop] = encoded[splice_pos - start :]
            new_starts = splice_pos + np.flatnonzero(
                tokens[splice_pos:stop] != ABSORBED
            )
            token_starts[bisect_left(token_starts, splice_pos) :] = new_starts.tolist()
        return tokens


register_pickle_by_value(__name__)
