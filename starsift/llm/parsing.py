"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on the parse.

A trigger is a fixed-length string selected by a rolling hash. A phrase spans from one trigger to
the end of the next, so it has no interior trigger, and no phrase suffix longer than a trigger is a
prefix of another. Two corpus suffixes can therefore be compared by the remainders of their first
phrases, with ties broken by the parse that follows.

Triggers are closed syncmers (Edgar, 2021): their minimum rolling hash is at the first or last
position. This depends only on the trigger's content, as the parsing requires, and bounds the gap
between consecutive triggers. Every window of the requested length therefore contains the trigger
that closes its first phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, run_start_mask, mix64
from starsift.plans.tasks import register_pickle_by_value

ROLLING_BYTES = 8
_STRETCH = 1 << 18
_LEADING_BYTES = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(8)], np.uint64
)


class Phrases(NamedTuple):
    """Phrase occurrences, with positions given as offsets into the concatenated texts."""

    text: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray
    trigger: np.ndarray
    trigger_hash: np.ndarray


def trigger_length(window: int) -> int:
    """Return the maximum trigger length for which no phrase is longer than ``window``."""
    return (window + ROLLING_BYTES) // 2


def parse_phrases(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Phrases]:
    """Yield the phrases in which a full window starts, one chunk of the input at a time.

    Every window of every text starts in exactly one phrase, before its closing ``trigger``.
    """
    trigger_len = trigger_length(window)
    for chunk_start in range(0, len(data) - window + 1, _STRETCH):
        chunk = data[chunk_start : chunk_start + _STRETCH + window - 1]
        words = sliding_uint64(chunk)
        triggers = _find_triggers(words[:-ROLLING_BYTES], trigger_len)
        closing_triggers = chunk_start + triggers[triggers > 0]
        text_idx = np.searchsorted(offsets, closing_triggers) - 1
        first_window = np.maximum(
            np.append(chunk_start, closing_triggers[:-1]), offsets[text_idx]
        )
        last_window = np.minimum(
            closing_triggers.clip(max=chunk_start + _STRETCH) - 1,
            offsets[text_idx + 1] - window,
        )
        has_window = first_window <= last_window
        hashes = hash_strings(
            words, closing_triggers[has_window] - chunk_start, trigger_len
        )
        yield Phrases(
            text_idx[has_window],
            first_window[has_window],
            last_window[has_window],
            closing_triggers[has_window],
            hashes,
        )


def hash_strings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute 64-bit hashes of fixed-length strings. ``length`` must be at least eight bytes."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = mix64(hashes + GOLDEN_RATIO_64 ^ words[starts + offset])
    return hashes


def _find_triggers(words: np.ndarray, length: int) -> np.ndarray:
    """Find trigger positions using a base-256 Karp-Rabin hash, mixed by one multiplication."""
    hashes = (words * GOLDEN_RATIO_64 >> 32).astype(np.uint32)
    span = length - ROLLING_BYTES + 1
    rolling_min, covered = hashes, 1
    while covered < span:
        step = min(covered, span - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    return np.flatnonzero(
        (rolling_min == hashes[: len(rolling_min)])
        | (rolling_min == hashes[span - 1 :])
    )


class SuffixOrder:
    """Sorts the suffixes that start in a set of phrase occurrences by their first ``window`` bytes.

    Each occurrence spans two consecutive ``offsets``. It holds the phrase, with ``lead`` bytes
    before the closing trigger, followed by as much of the subsequent text as its windows cover.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, lead: np.ndarray, window: int
    ):
        self._octets = sliding_uint64(data)
        self._window = window
        self._starts = offsets[:-1]
        self._lengths = lead + trigger_length(window)

        # Deduplicate phrases: the dictionary points to one occurrence of each distinct phrase.
        phrase_ranks = _rank_strings(self._octets, self._starts, self._lengths)
        _, first_occurrences, phrase_ids = np.unique(
            phrase_ranks, return_index=True, return_inverse=True
        )
        self._in_dictionary = self._starts[first_occurrences][phrase_ids]

        # Build the suffix array of the parse, as ranks, and its longest common prefix (LCP) array.
        tail_starts = self._starts + self._lengths
        tail_lengths = offsets[1:] - tail_starts
        tail_ranks = _rank_strings(self._octets, tail_starts, tail_lengths)
        _, order, self._parse_rank = np.unique(
            tail_ranks, return_index=True, return_inverse=True
        )
        self._common = _adjacent_lcp(data, tail_starts[order], tail_lengths[order])

    def sort(
        self, occurrence: np.ndarray, offset: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order of the suffixes starting ``offset`` bytes into each ``occurrence``.

        Also return a mask, in sorted order, of suffixes whose first window differs from that of
        the previous suffix.
        """
        positions, first_idx, inverse = np.unique(
            self._in_dictionary[occurrence] + offset,
            return_index=True,
            return_inverse=True,
        )
        phrase_suffix_lengths = self._lengths[occurrence] - offset
        dictionary_rank = _rank_strings(
            self._octets, positions, phrase_suffix_lengths[first_idx]
        )[inverse]
        parse_rank = self._parse_rank[occurrence]
        order = np.argsort(dictionary_rank * len(self._starts) + parse_rank)

        is_run_start = run_start_mask(dictionary_rank[order])
        parse_rank = parse_rank[order]
        unresolved = np.flatnonzero(~is_run_start & run_start_mask(parse_rank))
        lcp = _range_minima(
            self._common, parse_rank[unresolved - 1], parse_rank[unresolved]
        )
        is_run_start[unresolved] = (
            phrase_suffix_lengths[order[unresolved]] + lcp < self._window
        )
        return order, is_run_start


def _rank_strings(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Rank each string by the number of smaller strings, breaking ties seven bytes per pass."""
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    while len(tied):
        remaining = lengths[tied] - depth
        sort_keys = (
            words[starts[tied] + depth].byteswap()
            & _LEADING_BYTES[remaining.clip(max=7)]
        )
        sort_keys |= remaining.clip(max=8).astype(np.uint64)
        order = np.lexsort((sort_keys, ranks[tied]))
        tied, positions = tied[order], np.arange(len(tied))
        is_old_start = run_start_mask(ranks[tied])
        is_new_start = run_start_mask(ranks[tied], sort_keys[order])
        ranks[tied] += np.maximum.accumulate(
            positions * is_new_start
        ) - np.maximum.accumulate(positions * is_old_start)
        depth += 7
        tied = tied[
            ~(is_new_start & np.append(is_new_start[1:], True))
            & (lengths[tied] > depth)
        ]
    return ranks


def _adjacent_lcp(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length, in bytes, of each pair of adjacent strings."""
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    lcp = np.zeros(len(min_lengths), np.int64)
    matching = np.arange(len(min_lengths))
    for depth in range(min_lengths.max(initial=0)):
        matching = matching[min_lengths[matching] > depth]
        matching = matching[
            data[starts[matching] + depth] == data[starts[matching + 1] + depth]
        ]
        lcp[matching] += 1
    return lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return ``min(values[start:stop])`` for each non-empty range, using sparse-table doubling."""
    minima, span = np.zeros(len(starts), np.int64), 1
    while (span_fits := stops - starts >= span).any():
        minima[span_fits] = np.minimum(
            values[starts[span_fits]], values[stops[span_fits] - span]
        )
        values = np.minimum(values[:-span], values[span:])
        span = 2 * span
    return minima


register_pickle_by_value(__name__)
