"""Token alignment between two tokenizers, for cross-vocabulary distillation.

A is a byte-level BPE tokenizer and B is a SentencePiece model. Their shared token boundaries split
a text into *groups* (see :mod:`starsift.llm.shared_cuts`). A *link* is a pair of A and B tokens
whose byte ranges overlap. A group with ``m`` A tokens and ``n`` B tokens has ``m + n - 1`` links.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    try_validate_utf8,
    zeroifnull,
)

from starsift.llm.arrays import (
    to_list_array,
    flatten_strings,
    concat_segments,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from starsift.llm.batches import cache_per_worker, with_batch_results
from starsift.llm.bpe import Encoder
from starsift.llm.piece_model import PieceModel, read_piece_model
from starsift.llm.pieces import PieceCodec, add_leading_space
from starsift.llm.shared_cuts import find_groups, find_links
from starsift.llm.vocabulary import read_vocabulary
from starsift.plans.scratch import materialize
from starsift.plans.tasks import register_pickle_by_value

LINK_COLUMNS = ("link_a", "link_b", "link_times")
# Maximum number of id pairs whose counts are broadcast.
MAX_COMMON_PAIRS = 1 << 20
_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "link_a array<int>, link_b array<int>, link_times array<int>"
)
# Delimiter after an id in ``groups``: within a side, end of side A, end of group, end of text.
_SEPARATORS = (",", "|", ";", "")


def align_texts(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Encode the full ``text`` with both tokenizers and add alignment columns, without a shuffle.

    * ``n_a``, ``n_b``, ``n_groups`` and ``n_links``: token, group and link counts
    * ``groups``: the A and B token ids of each group, formatted as ``a1,a2|b1;a3|b2,b3``
    * ``link_a``, ``link_b`` and ``link_times``: the distinct linked id pairs and their counts

    If B prepends a space to the text, it is also prepended for A. Special tokens are treated as
    plain text. A text yields no tokens if it is null or empty, or if either encoding fails to
    round-trip to the original bytes, as with U+2581 or invalid UTF-8. Duplicate rows are preserved,
    empty input gives an empty result, and existing columns with the output names are overwritten.
    """
    vocabulary = read_vocabulary(tokenizer_file) | {"specials": {}, "model": None}
    model = read_piece_model(model_file)
    get_aligner = cache_per_worker(docs.sparkSession, _Aligner, vocabulary, model)
    text = coalesce(try_validate_utf8("text"), lit(""))
    return with_batch_results(docs, text, _SCHEMA, get_aligner)


def count_links(aligned: DataFrame) -> DataFrame:
    """Build the translation table: the count of ``documents`` linking each ``a_id`` and ``b_id``.

    ``is_best`` flags the pairs with the highest count for each ``a_id``, including ties. Every row
    counts as a document, including duplicates. Empty input gives an empty result.
    """
    pairs = aligned.select(posexplode("link_a").alias("index", "a_id"), "link_b")
    counts = pairs.groupBy("a_id", expr("link_b[index]").alias("b_id")).agg(
        count("*").alias("documents")
    )
    # Each window partition is bounded by the size of B's vocabulary.
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    return counts.withColumn("is_best", col("documents") == max_documents)


def score_links(aligned: DataFrame, common_pairs: int = MAX_COMMON_PAIRS) -> DataFrame:
    """Replace each row's link columns with two scores based on corpus-wide link frequency.

    ``n_best`` counts the links flagged ``is_best`` by :func:`count_links`, and ``count_sum`` sums
    ``documents`` over all links. Both are 0 for rows without links and overwrite existing columns
    of the same name. All rows are kept, regardless of id. The input is materialized once, so drop
    wide columns first.

    Pairs that exceed ``1 / common_pairs`` of the total count are broadcast, and there can be at
    most ``common_pairs`` of them. Only the remaining links are shuffled, which avoids hot keys.
    """
    row_id_col = f"_{uuid.uuid4().hex}"
    indexed = aligned.drop("n_best", "count_sum").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    materialized = materialize(indexed)
    counts = materialize(
        count_links(materialized).select(
            _pair_key("a_id", "b_id"), "documents", "is_best"
        )
    )
    total = counts.agg(zeroifnull(F.sum("documents"))).first()[0]
    is_common = col("documents") > total // common_pairs

    links = materialized.select(
        row_id_col, posexplode_outer("link_a").alias("index", "a_id"), *LINK_COLUMNS
    )
    links = links.select(
        row_id_col,
        _pair_key("a_id", "link_b[index]"),
        expr("link_times[index]").alias("times"),
    )
    best_count = expr("sum(if(is_best, times, 0))")
    weighted_sum = expr("zeroifnull(sum(times * documents))")
    # Pre-aggregate each row's common links under a per-row sentinel key that matches no rare pair.
    rare_pair_key = expr(
        f"if(documents IS NULL AND pair IS NOT NULL, pair, -1 - {row_id_col}) AS pair"
    )
    partial_scores = (
        links.join(broadcast(counts.filter(is_common)), "pair", "left")
        .groupBy(row_id_col, rare_pair_key)
        .agg(
            F.sum("times").alias("times"),
            best_count.alias("best"),
            weighted_sum.alias("weight"),
        )
    )
    scores = (
        partial_scores.join(counts.filter(~is_common).hint("merge"), "pair", "left")
        .groupBy(row_id_col)
        .agg(
            (F.sum("best") + best_count).alias("n_best"),
            (F.sum("weight") + weighted_sum).alias("count_sum"),
        )
    )
    return (
        materialized.drop(*LINK_COLUMNS)
        .join(scores.hint("merge"), row_id_col)
        .drop(row_id_col)
    )


def _pair_key(a_id: str, b_id: str) -> Column:
    return expr(f"shiftleft(bigint({a_id}), 32) | {b_id} AS pair")


class _TokenBatch(NamedTuple):
    """One tokenizer's batch output: token ``ids``, byte ``lengths`` and offsets of ``texts``."""

    ids: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    def only(self, text_mask: np.ndarray) -> _TokenBatch:
        """Keep the tokens of texts selected by ``text_mask``. The other texts become empty."""
        token_counts = np.diff(self.texts)
        token_mask = np.repeat(text_mask, token_counts)
        return _TokenBatch(
            self.ids[token_mask],
            self.lengths[token_mask],
            lengths_to_offsets(token_counts * text_mask),
        )


class _Aligner:
    """Computes the :func:`align_texts` output columns for a batch of texts."""

    def __init__(self, vocabulary: dict, model: PieceModel) -> None:
        self._a = Encoder(vocabulary)
        self._b = PieceCodec(model)
        self._size = max(len(vocabulary["tokens"]), len(model.spellings))
        id_strings = [
            f"{token_id}{sep}" for sep in _SEPARATORS for token_id in range(self._size)
        ]
        self._numerals = pa.array(id_strings)

    def __call__(self, texts: pa.Array) -> list:
        a, b = self._encode(texts)
        byte_offsets = lengths_to_offsets(a.lengths), lengths_to_offsets(b.lengths)
        a_groups, b_groups = find_groups(*byte_offsets, a.texts, b.texts)
        a_indices, b_indices = find_links(*byte_offsets, a_groups, b_groups)
        n_groups, n_links = (
            np.diff(np.searchsorted(indices, a.texts))
            for indices in (a_groups, a_indices)
        )
        groups = self._spell_groups(a, b, a_groups, b_groups)
        links = self._distinct_links(a.ids[a_indices], b.ids[b_indices], n_links)
        return [np.diff(a.texts), np.diff(b.texts), n_groups, n_links, groups, *links]

    def _encode(self, texts: pa.Array) -> list[_TokenBatch]:
        prefixed = add_leading_space(texts) if self._b.model.adds_blank else texts
        id_bytes, byte_offsets = flatten_strings(self._a.encode(prefixed))
        a_ids = id_bytes.view(np.int32)
        encodings = [
            (self._a.tokens, a_ids, byte_offsets // a_ids.itemsize),
            (self._b.model.spellings, *self._b.encode(texts)),
        ]
        batches, is_lossless = [], np.ones(len(texts), bool)
        for id_to_bytes, ids, offsets in encodings:
            token_bytes = id_to_bytes.take(ids)
            is_lossless &= np.array(
                pc.equal(
                    concat_segments(token_bytes, offsets), prefixed.cast(pa.binary())
                )
            )
            batches.append(
                _TokenBatch(ids, pc.binary_length(token_bytes).to_numpy(), offsets)
            )
        return (
            batches
            if is_lossless.all()
            else [batch.only(is_lossless) for batch in batches]
        )

    def _spell_groups(
        self, a: _TokenBatch, b: _TokenBatch, a_groups: np.ndarray, b_groups: np.ndarray
    ) -> pa.Array:
        a_codes, b_codes = a.ids.copy(), b.ids.copy()
        text_ends = b.texts[1:][np.diff(b.texts) > 0]
        a_codes[a_groups[1:] - 1] += self._size * _SEPARATORS.index("|")
        b_codes[b_groups[1:] - 1] += self._size * _SEPARATORS.index(";")
        b_codes[text_ends - 1] = b.ids[text_ends - 1] + self._size * _SEPARATORS.index(
            ""
        )

        group_sizes = np.column_stack([np.diff(a_groups), np.diff(b_groups)])
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        codes = np.empty(len(is_a), np.int32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes
        return concat_segments(self._numerals.take(codes), a.texts + b.texts).view(
            pa.string()
        )

    def _distinct_links(
        self, a_ids: np.ndarray, b_ids: np.ndarray, n_links: np.ndarray
    ) -> list[pa.Array]:
        bits = self._size.bit_length()
        keys = np.sort(
            (lengths_to_segment_ids(n_links) << bits | a_ids) << bits | b_ids
        )
        run_starts = np.flatnonzero(run_start_mask(keys))
        unique_keys = keys[run_starts]
        counts = np.diff(run_starts, append=len(keys))
        mask = (1 << bits) - 1
        offsets = np.searchsorted(unique_keys, np.arange(len(n_links) + 1) << 2 * bits)
        columns = (unique_keys >> bits & mask, unique_keys & mask, counts)
        return [to_list_array(column.astype(np.int32), offsets) for column in columns]


register_pickle_by_value(__name__)
