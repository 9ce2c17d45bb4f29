"""Vectorised SentencePiece BPE encoding and decoding.

Texts are split into words at boundaries that no piece can span. Each distinct word in a batch is
encoded once (see :mod:`starsift.llm.merge_rounds`), and a text's ids are the concatenation of its
words' ids. The output matches the ``sentencepiece`` library without BOS and EOS ids.
"""

from __future__ import annotations

import re
import sys
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from starsift.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_strings,
    concat_segments,
    lengths_to_offsets,
    flatten_lists,
)
from starsift.llm.batches import cache_per_worker, sanitized_text, with_batch_results
from starsift.llm.merge_rounds import ABSORBED, WINDOW, MergeRounds
from starsift.llm.piece_model import SPACE_MARKER, PieceModel, read_piece_model
from starsift.plans.tasks import register_pickle_by_value

# Size limit for a codec's cached words. New words are not cached if they would exceed it.
_CACHE_BYTES = 2 << 20
_BATCH_BYTES = 2 << 20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_file: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full, adding the piece ``ids`` and their count ``n_tokens``.

    With ``round_trip``, the ids are also decoded into ``decoded``; U+2581 in the input decodes to a
    space. Control piece strings are treated as plain text. Null or empty text produces no ids, and
    runtime is linear in text length, even for a single long word. Duplicate rows are preserved,
    empty input gives empty output, and existing columns with the output names are overwritten.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, PieceCodec, read_piece_model(model_file)
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = get_codec().encode(texts)
        columns = [to_list_array(ids, offsets), np.diff(offsets)]
        return [*columns, get_codec().decode(ids, offsets)] if round_trip else columns

    schema = "ids array<int>, n_tokens bigint" + (
        ", decoded string" if round_trip else ""
    )
    return with_batch_results(
        docs, sanitized_text(), schema, lambda: encode, _BATCH_BYTES
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded``, overwriting any existing column with that name.

    Null or empty arrays and control ids decode to an empty string. Null and out-of-vocabulary ids
    are treated as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    Duplicate rows are preserved, and empty input gives empty output.
    """
    get_codec = cache_per_worker(
        df.sparkSession, PieceCodec, read_piece_model(model_file)
    )

    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(*flatten_lists(ids, if_null=-1))

    ids = coalesce(col("ids").cast("array<bigint>"), array())
    return df.withColumn("decoded", arrow_udf(decode, "string")(ids))


class PieceCodec:
    """Encodes and decodes batches of texts, using a flat id array delimited by ``offsets``."""

    def __init__(self, model: PieceModel, window: int = WINDOW) -> None:
        self.model = model
        self._size = len(model.spellings)
        self._merge = MergeRounds(model.merges, window)
        self._symbols = np.arange(sys.maxunicode + 1, dtype=np.int32) + self._size
        self._symbols[list(model.characters)] = list(model.characters.values())
        self._separate = (~model.joinable & _is_utf8_start_byte(np.arange(256))).ravel()
        self._known_words = self._known_ids = pa.array([], pa.binary())
        # The table's second half decodes a text's first piece, without the space added by encoding.
        has_leading_space = (
            np.array(pc.starts_with(model.spellings, " ")) & model.is_text
        )
        trimmed = pc.binary_replace_slice(model.spellings, 0, 1, b"")
        first_piece_bytes = pc.if_else(
            has_leading_space & model.adds_blank, trimmed, model.spellings
        )
        self._spellings = pa.concat_arrays([model.spellings, first_piece_bytes])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid, non-null texts and return the flat ids and per-text offsets."""
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        if self.model.adds_blank:
            texts = add_leading_space(texts)
        data, offsets = flatten_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separate[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        id_bytes, id_byte_offsets = flatten_strings(
            self._look_up(to_binary_array(data, word_offsets))
        )
        ids = id_bytes.view(np.int32)
        offsets = (
            id_byte_offsets[np.searchsorted(word_offsets, offsets)] // ids.itemsize
        )
        return (
            (ids, offsets)
            if len(self.model.byte_ids)
            else self._fuse_unknown(ids, offsets)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by ``offsets`` into a string."""
        ids = np.where((ids >= 0) & (ids < self._size), ids, self.model.unknown_id)
        is_byte = self.model.is_byte[ids]
        is_control = ~(
            is_byte | self.model.is_text[ids] | (ids == self.model.unknown_id)
        )
        non_control_idx = np.append(np.flatnonzero(~is_control), len(ids))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        ids[first_idx[first_idx < offsets[1:]]] += self._size
        piece_bytes = self._spellings.take(ids)
        # A control piece terminates a run of byte pieces even though it decodes to nothing.
        if (is_control[:-1] & is_byte[1:]).any():
            return _decode_byte_runs(piece_bytes, is_byte, offsets)
        try:
            return concat_segments(piece_bytes, offsets).cast(pa.string())
        except pa.ArrowInvalid:
            return _decode_byte_runs(piece_bytes, is_byte, offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the ids of each word, encoding only the distinct words that are not cached."""
        num_cached = len(self._known_words)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._known_words, words]))
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(dict_array.dictionary[num_cached:])]
        )
        if dict_array.dictionary.nbytes <= _CACHE_BYTES:
            self._known_words, self._known_ids = dict_array.dictionary, ids
        return ids.take(dict_array.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_strings(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_starts = np.flatnonzero(_is_utf8_start_byte(data))
        tokens = self._merge(
            self._symbols[code_points], np.searchsorted(char_starts, offsets)
        )

        # Store each id at the first byte it covers, leaving room for byte-fallback pieces.
        ids_by_byte = np.full(len(data), ABSORBED, np.int32)
        is_unknown = tokens >= self._size
        ids_by_byte[char_starts] = np.where(is_unknown, self.model.unknown_id, tokens)
        if len(self.model.byte_ids):
            is_fallback = np.repeat(is_unknown, np.diff(char_starts, append=len(data)))
            ids_by_byte[is_fallback] = self.model.byte_ids[data[is_fallback]]
        token_starts = np.flatnonzero(ids_by_byte != ABSORBED)
        return to_binary_array(
            ids_by_byte[token_starts], np.searchsorted(token_starts, offsets)
        )

    def _fuse_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids within each text into a single unknown piece."""
        is_known = ids != self.model.unknown_id
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = is_known[1:] | is_known[:-1]
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]


def add_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text."""
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data >> 6 != 0b10


def _decode_byte_runs(
    piece_bytes: pa.Array, is_byte: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    pieces, texts = piece_bytes.to_pylist(), []
    for start, stop in pairwise(offsets):
        runs = groupby(range(start, stop), is_byte.__getitem__)
        run_bytes = (b"".join(pieces[idx] for idx in run) for _, run in runs)
        escaped = "".join(run.decode(errors="surrogateescape") for run in run_bytes)
        texts.append(_ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", escaped))
    return pa.array(texts, pa.string())


register_pickle_by_value(__name__)
