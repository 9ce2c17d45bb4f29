"""Find text boundaries that no byte-level BPE token can span.

Every merge produces a vocabulary token. Two bytes that are not adjacent in any token are therefore
never merged, regardless of context, and the text can be split between them. The pre-tokenizer and
special tokens force additional boundaries. These depend on context, so they are computed on the
unsplit text.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import tokenizers

from starsift.plans.tasks import register_pickle_by_value

# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One example per pre-tokenizer character class (letter, digit, other). Whitespace is the fourth.
_KIND_EXAMPLES = "a0!"
_SPACE_KIND = len(_KIND_EXAMPLES)
_UNKNOWN_KIND = 255


class BoundaryFinder:
    """Finds the guaranteed token boundaries for a vocabulary."""

    def __init__(self, vocabulary: dict) -> None:
        self._forced = ~vocabulary["joinable"].ravel()
        specials_longest_first = sorted(vocabulary["specials"], key=len, reverse=True)
        self._special = re.compile(
            b"|".join(map(re.escape, specials_longest_first)) or b"(?!)"
        )
        self._kinds = np.full(0x110000, _UNKNOWN_KIND, np.uint8)
        self._learn_kinds(np.arange(128))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted boundary offsets in concatenated UTF-8 texts, including ``offsets``."""
        special_spans = self._find_specials(data, offsets)
        is_segment_end = np.zeros(len(data) + 3, bool)
        is_segment_end[offsets] = True
        is_segment_end[[offset for span in special_spans for offset in span]] = True
        is_boundary = self._word_cuts(data, is_segment_end)
        is_boundary[1:-1] |= self._forced[data[:-1].astype(np.uint16) << 8 | data[1:]]
        for start, stop in special_spans:
            is_boundary[start + 1 : stop] = False
        return np.flatnonzero(is_boundary)

    def _find_specials(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._special.search(data.data):
            return []
        matches_per_text = (
            self._special.finditer(data.data, *span) for span in pairwise(offsets)
        )
        return [match.span() for matches in matches_per_text for match in matches]

    def _word_cuts(self, data: np.ndarray, is_segment_end: np.ndarray) -> np.ndarray:
        """Return a mask of boundaries between runs of letters, digits, whitespace and symbols."""
        char_classes = self._kinds_of(data)
        is_boundary = is_segment_end[: len(data) + 1].copy()
        is_whitespace = char_classes == _SPACE_KIND
        is_space = data == ord(" ")
        is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~is_space[:-1]

        # Split off the last character of a whitespace run that precedes a word. If that character
        # is a space, it becomes the word's prefix.
        last_whitespace = (
            np.flatnonzero(
                is_whitespace[:-2]
                & is_whitespace[1:-1]
                & ~is_whitespace[2:]
                & ~is_segment_end[2 : len(data)]
            )
            + 1
        )
        while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[~is_segment_end[starts + offset]]
                starts = starts[data[starts + offset] == letter]
            is_boundary[starts + 1] = False
            is_boundary[starts + 1 + len(suffix)] = True
        return is_boundary

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = self._kinds[data]
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self._learn_kinds(
            np.unique(code_points[self._kinds[code_points] == _UNKNOWN_KIND])
        )
        char_classes[non_ascii_indices] = self._kinds[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return char_classes

    def _learn_kinds(self, code_points: np.ndarray) -> None:
        """Classify and cache code points.

        Uses ``tokenizers`` because its Unicode version may differ from Python's.
        """
        pre_tokenize = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False
        ).pre_tokenize_str
        for code_point in code_points.tolist():
            class_matches = [
                len(pre_tokenize(example + chr(code_point))) == 1
                for example in _KIND_EXAMPLES
            ]
            self._kinds[code_point] = [*class_matches, True].index(True)


register_pickle_by_value(__name__)
