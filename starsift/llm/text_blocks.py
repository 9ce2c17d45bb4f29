"""Partition a corpus into evenly sized blocks and count their keys across the whole corpus.

Most shingles or substrings in a corpus occur once and cannot be part of a duplicate. To find the
repeated ones without shuffling a row per key, each block sends its distinct keys, packed into four
bytes each, to the buckets that own them, and receives replies only for repeated keys. A key that
appears in every document costs one entry per block.

The numbers of blocks and buckets both grow with the corpus, so an all-to-all exchange eventually
stops scaling. Keys are then routed over multiple hops, through intermediate nodes that partially
aggregate the counts and relay the replies back. The fan-in and fan-out of every node are bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    expr,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    unhex,
    when,
    xxhash64,
)

from starsift.llm.arrays import (
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
    run_start_mask,
    sum_by_key,
)
from starsift.llm.tables import materialize_stage
from starsift.plans.joins import lookup_join
from starsift.plans.tasks import register_pickle_by_value

BLOCK_BYTES = 4 << 20
# Maximum messages a node sends or receives. One hop handles 4 GB of text, three handle 4 PB.
MAX_FAN = 1024
_MESSAGES = "sender bigint, receiver bigint, buckets binary, sizes binary, keys binary, counts binary"


class TextBlocks:
    """Rows of ``block``, ``doc_id``, ``text_hash`` and binary ``text`` (empty for null texts).

    Texts are shuffled only once, regardless of how many steps in a query read the blocks.
    Duplicate texts are distributed across blocks like any other rows.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        self.total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        cores = docs.sparkSession.sparkContext.defaultParallelism
        self._count = max(cores, math.ceil(self.total_bytes / block_bytes))
        rows = docs.select(
            col("doc_id").cast("bigint"),
            xxhash64("text").alias("text_hash"),
            coalesce("text", lit("")).cast("binary").alias("text"),
        )
        partition_hash = xxhash64("doc_id", "text_hash", spark_partition_id())
        self._placed = rows.withColumn("block", pmod(partition_hash, self._count))
        self._rows = self._placed.repartition("block")

    def blank_later_copies(self, min_bytes: int) -> None:
        """Blank each text of at least ``min_bytes`` that duplicates a row with a smaller id.

        Adds a ``blanked`` column with the number of bytes removed from each row. Texts are compared
        by SHA-256, and each block receives only the keys of its own rows to blank.
        """
        row_key = xxhash64("doc_id", "text_hash")
        digest = unhex(sha2("text", 256))
        eligible = self._placed.where(length("text") >= min_bytes)
        digests = materialize_stage(
            eligible.select(
                "block", "doc_id", row_key.alias("row"), digest.alias("sha")
            )
        )
        digest_stats = digests.groupBy("sha").agg(
            F.min("doc_id").alias("least"), F.count("*").alias("n")
        )
        duplicates = lookup_join(
            digests, materialize_stage(digest_stats.where("n > 1")), "sha", "inner"
        )
        to_blank = (
            duplicates.where("doc_id > least").groupBy("block").agg(collect_set("row"))
        )
        to_blank = materialize_stage(to_blank.toDF("block", "later"))
        joined = self._rows.join(to_blank.hint("merge"), "block", "left")
        should_blank = array_contains("later", row_key)
        self._rows = joined.withColumns(
            {
                "blanked": when(should_blank, length("text"))
                .otherwise(0)
                .cast("bigint"),
                "text": when(should_blank, lit(b"")).otherwise(col("text")),
            }
        ).drop("later")

    def with_rows(self, other: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup the blocks with ``other`` on ``block`` and apply ``func`` to each group."""
        cogrouped = self._rows.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(func, schema)

    def with_key_counts(
        self,
        extract_keys: Callable[[pa.Table], Iterable[np.ndarray]],
        func: Callable[[pa.Table, Callable[[np.ndarray], np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count 64-bit keys across all blocks, then apply ``func`` to each block.

        The second argument to ``func`` looks up the corpus-wide counts of the block's keys. Counts
        are consistent across blocks and are never underestimated. They are overestimated only for
        the rare keys that collide on both their bucket and their low four bytes.
        """
        route = _ShuffleRoute.of(self._count, (self._count + 1) // 2)

        def count_block_keys(block: pa.Table) -> pa.Table:
            partials = [
                np.unique(route.shorten(chunk), return_counts=True)
                for chunk in extract_keys(block)
            ]
            keys, counts = partials[0] if partials else np.zeros((2, 0), np.int64)
            if len(partials) > 1:
                keys, counts = sum_by_key(
                    *map(np.concatenate, zip(*partials, strict=True))
                )
            return route.send(block["block"][0].as_py() * route.buckets, keys, counts)

        def apply_with_counts(block: pa.Table, replies: pa.Table) -> pa.Table:
            lookup_totals = _make_totals_lookup(replies)
            return func(block, lambda keys: lookup_totals(route.shorten(keys)))

        replies = _exchange(
            self._rows.groupBy("block").applyInArrow(count_block_keys, _MESSAGES), route
        )
        block_replies = replies.withColumn("block", expr(f"sender div {route.buckets}"))
        return self.with_rows(block_replies, apply_with_counts, schema)


class _ShuffleRoute(NamedTuple):
    """Routing of keys to their ``buckets`` over the remaining ``hops``, with fan-out ``fan``.

    A node handles a group of blocks and a contiguous range of buckets. Its id is
    ``group * buckets`` plus its first bucket. Each hop merges ``fan`` groups and splits the bucket
    range ``fan`` ways.
    """

    buckets: int
    hops: int
    fan: int

    @classmethod
    def of(cls, blocks: int, buckets: int) -> _ShuffleRoute:
        """Build the route with the fewest hops within :data:`MAX_FAN`, then the lowest fan-out."""
        hops = next(hops for hops in count(1) if MAX_FAN**hops >= blocks)
        return cls(buckets, hops, next(fan for fan in count(1) if fan**hops >= blocks))

    def shorten(self, keys: np.ndarray) -> np.ndarray:
        """Replace the high 32 bits of each key with its bucket, keeping the low 32 bits."""
        return ((keys >> 32) * self.buckets >> 32 << 32 | keys & 0xFFFFFFFF).view(
            np.int64
        )

    def send(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build the messages that forward a node's sorted, shortened keys to the next hop."""
        range_size = self.fan ** (self.hops - 1)
        receivers = (
            sender // self.buckets // self.fan * self.buckets
            + (keys >> 32) // range_size * range_size
        )
        starts = np.flatnonzero(run_start_mask(receivers))
        senders = np.full(len(starts), sender)
        offsets = np.append(starts, len(keys))
        return _pack_messages(senders, receivers[starts], keys, counts, offsets)


def _exchange(messages: DataFrame, route: _ShuffleRoute) -> DataFrame:
    """Reply to each message with its keys that repeat in the corpus and their total counts."""
    if route.hops == 1:
        return messages.groupBy("receiver").applyInArrow(_count_and_reply, _MESSAGES)
    next_route = route._replace(hops=route.hops - 1)

    def combine_and_forward(inbox: pa.Table) -> pa.Table:
        return next_route.send(
            inbox["receiver"][0].as_py(), *sum_by_key(*_unpack_messages(inbox)[:2])
        )

    def relay_replies(inbox: pa.Table, replies: pa.Table) -> pa.Table:
        keys, _, offsets = _unpack_messages(inbox)
        return _build_replies(inbox, keys, _make_totals_lookup(replies)(keys), offsets)

    inboxes = messages.repartition("receiver").groupBy("receiver")
    replies = _exchange(
        inboxes.applyInArrow(combine_and_forward, _MESSAGES), next_route
    )
    return inboxes.cogroup(replies.groupBy("sender")).applyInArrow(
        relay_replies, _MESSAGES
    )


def _count_and_reply(inbox: pa.Table) -> pa.Table:
    keys, counts, offsets = _unpack_messages(inbox)
    codes, _ = pd.factorize(keys)
    return _build_replies(inbox, keys, np.bincount(codes, counts)[codes], offsets)


def _build_replies(
    inbox: pa.Table, keys: np.ndarray, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    repeated = totals > 1
    reply_offsets = lengths_to_offsets(repeated)[offsets]
    replies = _pack_messages(
        inbox["sender"],
        inbox["receiver"],
        keys[repeated],
        totals[repeated],
        reply_offsets,
    )
    return replies.filter(np.diff(reply_offsets) > 0)


def _make_totals_lookup(replies: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Return a lookup from shortened keys to total counts, defaulting to 1 for absent keys."""
    repeated_keys, totals, _ = _unpack_messages(replies)
    index, totals = pd.Index(repeated_keys), np.append(totals, 1)
    return lambda keys: totals[index.get_indexer(keys)]


def _pack_messages(
    senders: Sequence,
    receivers: Sequence,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    """Pack keys into messages split at ``offsets``, run-length encoding the bucket ids."""
    is_run_start = run_start_mask(keys >> 32)
    is_run_start[offsets[offsets < len(keys)]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_offsets = np.searchsorted(run_starts, offsets)
    return pa.table(
        {
            "sender": senders,
            "receiver": receivers,
            "buckets": to_binary_array(
                (keys[run_starts] >> 32).astype(np.uint32), run_offsets
            ),
            "sizes": to_binary_array(
                np.diff(run_starts, append=len(keys)).astype(np.uint32), run_offsets
            ),
            "keys": to_binary_array(keys.astype(np.uint32), offsets),
            "counts": to_binary_array(
                counts.clip(max=0xFFFFFFFF).astype(np.uint32), offsets
            ),
        }
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack messages into shortened keys, counts and per-message offsets."""
    columns = [
        flatten_strings(messages[name])
        for name in ("buckets", "sizes", "keys", "counts")
    ]
    buckets, sizes, keys, counts = (data.view(np.uint32) for data, _ in columns)
    return (
        np.repeat(buckets.astype(np.int64) << 32, sizes) | keys,
        counts,
        columns[-1][1] // 4,
    )


register_pickle_by_value(__name__)
