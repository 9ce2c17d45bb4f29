"""Compute exact token counts for corpus budgeting without materializing the token ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from starsift.llm.arrays import slices_by_size
from starsift.llm.batches import sanitized_text, with_batch_results
from starsift.llm.tables import read_tokenizer
from starsift.plans.tasks import register_pickle_by_value

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
# Characters of context on each side used to validate a split point.
_CUT_CONTEXT_CHARS = 48


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    batch_bytes: int = 1 << 20,
    piece_chars: int = 8192,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, excluding BOS and EOS tokens.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. Texts are
    encoded in batches of ``batch_bytes``, and only their lengths are returned to Spark. A text
    longer than ``piece_chars`` is split at points that cannot change its tokenization, or encoded
    whole if there are none.

    Null or empty texts have zero tokens. Duplicate rows are preserved, empty input gives empty
    output, and existing ``n_bytes`` and ``n_tokens`` columns are replaced.
    """
    load = (
        _load_json_tokenizer
        if tokenizer_file.endswith(".json")
        else _load_sentencepiece_tokenizer
    )
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def init_task():
        counter = _TokenCounter(*load(content.value), batch_bytes, piece_chars)
        return lambda texts: (pc.binary_length(texts), counter.count(texts.to_pylist()))

    schema = "n_bytes bigint, n_tokens bigint"
    return with_batch_results(docs, sanitized_text(), schema, init_task, batch_bytes)


@dataclass(frozen=True)
class _TokenCounter:
    encode: Callable[[list[str]], list[list[int]]]
    never_joined: Callable[[str], bool]
    batch_bytes: int
    piece_chars: int

    def count(self, texts: list[str]) -> np.ndarray:
        parts = [
            (row, *part)
            for row, text in enumerate(texts)
            for part in self._pieces(text)
        ]
        rows, signs, pieces = zip(*parts, strict=True)
        batches = slices_by_size(
            [len(piece.encode()) for piece in pieces], self.batch_bytes
        )
        lengths = [
            len(ids) for batch in batches for ids in self.encode(list(pieces[batch]))
        ]
        return np.bincount(rows, np.multiply(signs, lengths)).astype(np.int64)

    def _pieces(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield ``(sign, piece)`` pairs whose signed token counts sum to the text's token count.

        Tokenizers treat the start of a text specially, so each piece after the first overlaps the
        previous one by one character. The token count of that character alone is then subtracted.
        """
        start, split = 0, self.piece_chars
        while split < len(text):
            if self._is_safe(text, split):
                yield 1, text[start:split]
                yield -1, text[split - 1]
                start, split = split - 1, split + self.piece_chars
            else:
                split += 1
        yield 1, text[start:]

    def _is_safe(self, text: str, split: int) -> bool:
        """Return whether neither a token nor normalization can cross the split point."""
        prev_char = text[split - 1]
        if prev_char.isspace() or not self.never_joined(text[split - 1 : split + 1]):
            return False
        left = text[max(0, split - _CUT_CONTEXT_CHARS) : split]
        right = text[split : split + _CUT_CONTEXT_CHARS]
        full_ids, left_ids, right_ids, overlap_ids = self.encode(
            [left + right, left, prev_char + right, prev_char]
        )
        return full_ids == left_ids + right_ids[len(overlap_ids) :]


def _load_sentencepiece_tokenizer(content: bytes) -> tuple[Callable, Callable]:
    """Load a SentencePiece model and return its encode function and a split-point predicate.

    A token cannot span two characters that are not adjacent in any vocabulary piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    vocab_bigrams = {
        first + second for piece in pieces for first, second in pairwise(piece)
    }
    return (
        lambda texts: model.encode(texts, num_threads=1),
        lambda pair: pair.replace(" ", _SPACE_MARKER) not in vocab_bigrams,
    )


def _load_json_tokenizer(content: bytes) -> tuple[Callable, Callable]:
    """Load a ``tokenizers`` model and return its encode function and a split-point predicate.

    A token cannot span the end of a word, provided that the pre-tokenizer splits on words.
    """
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    splits_words = (
        model.pre_tokenizer and len(model.pre_tokenizer.pre_tokenize_str("a b")) > 1
    )
    return (
        lambda texts: [
            model.encode(text, add_special_tokens=False).ids for text in texts
        ],
        lambda pair: bool(splits_words) and pair[0].isalnum() and pair[1] == " ",
    )


register_pickle_by_value(__name__)
