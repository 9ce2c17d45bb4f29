"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import flatten_strings
from starsift.llm.tables import read_tokenizer

# Byte-level BPE maps these bytes to the same code point, and all others to U+0100 onwards.
_PRINTABLE_BYTES = np.r_[0x21:0x7F, 0xA1:0xAD, 0xAE:0x100]
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def read_vocabulary(path: str) -> dict:
    """Return the lookup tables for encoding and decoding, as plain values that can be broadcast.

    * ``tokens``: the token bytes, indexed by token id
    * ``byte_ids``: the token id of each single byte
    * ``merges``: left id, right id and merged id, in priority order
    * ``specials``: the id of each special token, which is matched wherever it occurs
    * ``joinable``: for each byte pair, whether it occurs inside any token
    * ``spelling``: the byte-to-Unicode mapping
    * ``model``: the tokenizer's model section as JSON
    """
    config = json.loads(read_tokenizer(path))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    byte_to_unicode = np.arange(256, dtype=np.uint16)
    unprintable = np.setdiff1d(byte_to_unicode, _PRINTABLE_BYTES)
    byte_to_unicode[unprintable] = 256 + np.arange(len(unprintable))
    to_byte = {
        code_point: byte for byte, code_point in enumerate(byte_to_unicode.tolist())
    }

    vocab = config["model"]["vocab"]
    special_tokens = {
        added["content"].encode(): added["id"] for added in config["added_tokens"]
    }
    id_to_token = {
        idx: token.translate(to_byte).encode("latin-1") for token, idx in vocab.items()
    }
    id_to_token |= {idx: token for token, idx in special_tokens.items()}
    tokens = pa.array(
        [id_to_token.get(idx, b"") for idx in range(max(id_to_token) + 1)]
    )
    pairs = (
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in config["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return {
        "tokens": tokens,
        "byte_ids": np.array(
            [vocab[chr(code_point)] for code_point in byte_to_unicode], np.int32
        ),
        "merges": np.array(merges, np.int32).reshape(-1, 3),
        "specials": special_tokens,
        "joinable": _joinable_pairs(tokens),
        "spelling": byte_to_unicode,
        "model": json.dumps({"model": config["model"]}),
    }


def _joinable_pairs(tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten_strings(tokens)
    inner_indices = np.setdiff1d(np.arange(len(data)), offsets)
    joinable = np.zeros((256, 256), bool)
    joinable[data[inner_indices - 1], data[inner_indices]] = True
    return joinable


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        model.get("type", "BPE") == "BPE"
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
            for token in config["added_tokens"]
        )
    )
