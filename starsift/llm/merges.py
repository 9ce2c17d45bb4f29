"""Two BPE merge implementations for independent fragments. Both return concatenated token IDs."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import tokenizers

from starsift.llm.arrays import slices_by_size
from starsift.plans.tasks import register_pickle_by_value

# Vectorized merging is quadratic in the fragment length, so longer fragments use a heap.
_MAX_VECTORIZED_LENGTH = 64
_NONE = -1


class RankedMerges:
    """Vectorized BPE for short fragments. Each round merges every fragment's best-ranked pair."""

    def __init__(self, vocabulary: dict) -> None:
        left, right, self._merged = vocabulary["merges"].T
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)
        self._byte_ids = vocabulary["byte_ids"]
        self._rank_of: dict[int, int] = {}

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        # Write each fragment's token IDs at its byte offset, then drop unused slots at the end.
        token_ids = np.full(len(data), _NONE, np.int32)
        for fragment in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            span = slice(*offsets[fragment : fragment + 2])
            token_ids[span] = self._merge_long(symbols[span].tolist())

        max_width = min(lengths.max(initial=0), _MAX_VECTORIZED_LENGTH)
        starts = np.zeros(0, np.int64)
        rows = np.zeros((0, max_width), np.int32)
        ranks = rows.view(np.uint32)
        for width in range(max_width, 0, -1):
            new_starts = offsets[:-1][lengths == width]
            new_rows = symbols[new_starts[:, None] + np.arange(width)]
            new_ranks = np.full(new_rows.shape, _NONE, np.int32).view(np.uint32)
            new_ranks[:, :-1] = self._rank(new_rows[:, :-1], new_rows[:, 1:])
            starts = np.concatenate([starts, new_starts])
            rows = np.concatenate([rows, new_rows])
            ranks = np.concatenate([ranks, new_ranks])

            best = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(best)), best] < len(self._merged)
            token_ids[starts[~can_merge, None] + np.arange(width)] = rows[~can_merge]
            starts = starts[can_merge]
            rows, ranks = self._merge_once(
                rows[can_merge], ranks[can_merge], best[can_merge]
            )
        return token_ids[token_ids != _NONE]

    def _merge_once(self, rows: np.ndarray, ranks: np.ndarray, best: np.ndarray):
        """Merge the pair at index ``best`` in each row and re-rank the two adjacent pairs."""
        num_rows, width = len(rows), rows.shape[1] - 1
        keep_mask = np.arange(width + 1) != best[:, None] + 1
        symbols = rows[keep_mask]
        ranks = ranks[keep_mask]
        idx = np.arange(num_rows) * width + best
        symbols[idx] = self._merged[ranks[idx]]
        ranks.view(np.int32)[idx] = _NONE
        changed = np.concatenate([idx[best > 0] - 1, idx[best < width - 1]])
        ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return symbols.reshape(num_rows, width), ranks.reshape(num_rows, width)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge rule."""
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        self._rank_of = self._rank_of or {
            pair: rank for rank, pair in enumerate(self._pairs)
        }
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def rank_at(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == end:
                return None
            return self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = sorted((rank, i) for i in range(end) if (rank := rank_at(i)) is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), _NONE
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed in (prev_pos[pos], pos):
                if (rank := rank_at(changed)) is not None:
                    heapq.heappush(heap, (rank, changed))
        return symbols


class LibraryMerges:
    """Delegate merging to the BPE model from the ``tokenizers`` library."""

    def __init__(self, vocabulary: dict) -> None:
        self._spelling = vocabulary["spelling"]
        self._tokenizer = tokenizers.Tokenizer.from_str(vocabulary["model"])
        self._tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.CharDelimiterSplit(
            " "
        )

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        ids: list[int] = []
        for chunk in slices_by_size(np.diff(offsets), 1 << 14):
            start = offsets[chunk.start]
            stop = offsets[chunk.stop]
            chars = np.insert(
                self._spelling[data[start:stop]], offsets[chunk] - start, ord(" ")
            )
            text = chars.tobytes().decode("utf-16-le")
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        return np.array(ids, np.int32)


register_pickle_by_value(__name__)
