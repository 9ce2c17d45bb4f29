"""Load a SentencePiece BPE model into lookup tables for encoding and decoding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.llm.tables import read_tokenizer
from starsift.plans.tasks import register_pickle_by_value

# The marker that SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


class PieceModel(NamedTuple):
    """Broadcastable lookup tables. All of them use a literal space instead of the space marker.

    A *symbol* is a piece id. For an out-of-vocabulary character, it is the vocabulary size plus
    the character's code point.

    * ``spellings``: the bytes that each id decodes to
    * ``is_text`` and ``is_byte``: masks of the normal pieces and the byte-fallback pieces
    * ``characters``: a mapping from code point to id for single-character pieces
    * ``merges``: left symbol, right symbol, merged id and rank; equal scores share a rank
    * ``joinable``: whether each byte pair occurs within any piece
    * ``byte_ids``: the id of each byte; empty if unknown characters map to ``unknown_id``
    """

    spellings: pa.Array
    is_text: np.ndarray
    is_byte: np.ndarray
    characters: dict[int, int]
    merges: np.ndarray
    joinable: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    adds_blank: bool


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE ``.model`` file with identity normalization. Raise ``ValueError`` for other models."""
    # Import lazily: this module requires protobuf, which the other operators do not need.
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    proto = ModelProto.FromString(read_tokenizer(path))
    piece_type = ModelProto.SentencePiece
    if not _is_plain_bpe(proto):
        raise ValueError(f"{path} is not a plain SentencePiece BPE model")

    def decode_piece(entry) -> bytes:
        if entry.type == piece_type.NORMAL:
            return entry.piece.replace(SPACE_MARKER, " ").encode()
        if entry.type == piece_type.BYTE:
            return bytes([int(entry.piece[1:-1], 16)])
        return (
            proto.trainer_spec.unk_surface.encode()
            if entry.type == piece_type.UNKNOWN
            else b""
        )

    piece_bytes = [decode_piece(entry) for entry in proto.pieces]
    types = np.array([entry.type for entry in proto.pieces])
    is_text = types == piece_type.NORMAL
    is_byte = types == piece_type.BYTE
    vocab = {
        piece_bytes[piece_id].decode(): piece_id
        for piece_id in np.flatnonzero(is_text).tolist()
    }
    _, ranks = np.unique([-entry.score for entry in proto.pieces], return_inverse=True)
    return PieceModel(
        spellings=pa.array(piece_bytes, pa.binary()),
        is_text=is_text,
        is_byte=is_byte,
        characters={
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        },
        merges=_derive_merges(vocab, ranks),
        joinable=_joinable_pairs(vocab),
        byte_ids=np.array(
            sorted(np.flatnonzero(is_byte), key=piece_bytes.__getitem__), np.int32
        ),
        unknown_id=int(np.argmax(types == piece_type.UNKNOWN)),
        adds_blank=proto.normalizer_spec.add_dummy_prefix,
    )


def _derive_merges(vocab: dict[str, int], ranks: np.ndarray) -> np.ndarray:
    """Derive the merge rules, which the file omits: two symbols merge if they form a piece."""
    symbols = {char: len(ranks) + ord(char) for char in set("".join(vocab))} | vocab
    splits = [
        (symbols[piece[:split_idx]], symbols[piece[split_idx:]], piece_id)
        for piece, piece_id in vocab.items()
        for split_idx in range(1, len(piece))
        if piece[:split_idx] in symbols and piece[split_idx:] in symbols
    ]
    merges = np.array(splits, np.int32).reshape(-1, 3)
    return np.column_stack([merges, ranks[merges[:, 2]]]).astype(np.int32)


def _joinable_pairs(vocab: dict[str, int]) -> np.ndarray:
    # 0xFF never occurs in UTF-8, so byte pairs containing this separator are never looked up.
    data = np.frombuffer(b"\xff".join(piece.encode() for piece in vocab), np.uint8)
    joinable = np.zeros((256, 256), bool)
    joinable[data[:-1], data[1:]] = True
    return joinable


def _is_plain_bpe(proto) -> bool:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_type = proto.SentencePiece
    return (
        trainer.model_type == trainer.BPE
        and not trainer.treat_whitespace_as_suffix
        and normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces
        and not normalizer.precompiled_charsmap
        and not proto.denormalizer_spec.precompiled_charsmap
        and not any(
            entry.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for entry in proto.pieces
        )
    )


register_pickle_by_value(__name__)
