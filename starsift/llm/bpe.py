"""Byte-level BPE encoding by forced-boundary splitting, and decoding.

Texts are split at boundaries that no token can span (see :mod:`starsift.llm.boundaries`). The
fragments are independent, so each distinct one is encoded once and their token ids are concatenated
per text. The output matches the ``tokenizers`` library without added special tokens.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from starsift.llm.arrays import to_binary_array, flatten_strings, lengths_to_offsets
from starsift.llm.batches import sanitized_text, with_batch_results
from starsift.llm.boundaries import BoundaryFinder
from starsift.llm.merges import RankedMerges
from starsift.llm.vocabulary import read_vocabulary
from starsift.plans.tasks import register_pickle_by_value

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 3 << 20
# An encoder stops caching new fragments once its cached fragments reach this size.
_CACHE_BYTES = 4 << 20


def encode_texts(
    docs: DataFrame, tokenizer_file: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full ``text``, adding the token ``ids`` and their count ``n_tokens``.

    With ``round_trip``, the ids are also decoded into ``decoded``. Special token strings in a text
    are encoded as those tokens. Null or empty texts produce no ids. Duplicate rows are preserved,
    empty input gives empty output, and existing columns with the output names are replaced.
    """
    get_encoder = make_encoder_getter(docs.sparkSession, tokenizer_file)

    def init_task():
        encoder = get_encoder()

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts)
            columns = [ids, pc.divide(pc.binary_length(ids), ID_TYPE.itemsize)]
            return [*columns, _decode(encoder.tokens, ids)] if round_trip else columns

        return encode_batch

    schema = "ids binary, n_tokens bigint" + (", decoded string" if round_trip else "")
    return with_batch_results(docs, sanitized_text(), schema, init_task, BATCH_BYTES)


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded``, replacing any existing column of that name.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokens = df.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file)["tokens"]
    )

    def init_task():
        return lambda ids: [_decode(tokens.value, ids)]

    return with_batch_results(
        df, coalesce("ids", lit(b"")), "decoded string", init_task
    )


def make_encoder_getter(
    spark: SparkSession, tokenizer_file: str, merges: type = RankedMerges
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get their Python worker's singleton encoder.

    Workers reuse broadcast values across tasks. Caching the encoder inside the broadcast value lets
    later tasks skip re-encoding common fragments. This affects only performance, never the ids.
    """
    broadcast = spark.sparkContext.broadcast(
        {"vocabulary": read_vocabulary(tokenizer_file)}
    )

    def get_encoder() -> Encoder:
        cache = broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(cache["vocabulary"], merges)
        return cache["encoder"]

    return get_encoder


class Encoder:
    """Batch BPE encoder that caches the first fragments it sees, up to a size limit."""

    def __init__(self, vocabulary: dict, merges: type = RankedMerges) -> None:
        self._boundaries = BoundaryFinder(vocabulary)
        self._merge = merges(vocabulary)
        self.tokens = vocabulary["tokens"]
        self._token_bytes = pc.binary_length(self.tokens).to_numpy()
        special_tokens = vocabulary["specials"]
        self._fragments = pa.array(list(special_tokens), pa.binary())
        special_ids = np.array(list(special_tokens.values()), ID_TYPE)
        self._ids = to_binary_array(special_ids, np.arange(len(special_tokens) + 1))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must be valid UTF-8 and non-null."""
        data, offsets = flatten_strings(texts)
        boundaries = self._boundaries.find(data, offsets)
        n_cached = len(self._fragments)
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self._fragments, to_binary_array(data, boundaries)])
        )
        ids = pa.concat_arrays(
            [self._ids, self._encode_fragments(dict_array.dictionary[n_cached:])]
        )
        if dict_array.dictionary.nbytes <= _CACHE_BYTES:
            self._fragments, self._ids = dict_array.dictionary, ids
        return _concatenate(
            ids.take(dict_array.indices[n_cached:]),
            np.searchsorted(boundaries, offsets),
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        data, offsets = flatten_strings(fragments)
        ids = self._merge(data, offsets)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _decode(tokens: pa.Array, ids: pa.Array) -> pa.Array:
    data, offsets = flatten_strings(ids)
    tokens_with_unknown = pa.concat_arrays([tokens, pa.array([b""])])
    decoded_tokens = tokens_with_unknown.take(
        np.minimum(data.view(ID_TYPE), len(tokens))
    )
    texts = _concatenate(decoded_tokens, offsets // ID_TYPE.itemsize)
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def _concatenate(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive ``offsets``."""
    data, part_offsets = flatten_strings(parts)
    return to_binary_array(data, part_offsets[offsets])


register_pickle_by_value(__name__)
