"""Exact substring deduplication using the suffix order of a prefix-free parse.

Identical windows are adjacent in suffix order, and their first phrases end with the same trigger
(see :mod:`starsift.llm.parsing`), so the order can be built in independent shards:

1. Parse each block of texts and count triggers across the corpus. Phrases with a unique trigger
   cannot start a repeat and are dropped.
2. Shuffle the remaining phrases by trigger, each with up to one window of the parse that follows
   it. Records with the same phrase and following parse are deduplicated, keeping the earliest.
3. In each task, combine the suffix arrays of the dictionary and the parse. In each run of
   identical windows, mark all but the earliest as repeats.
4. Shuffle the repeated spans back to their blocks, then merge and remove them.

To handle skew, phrases whose trigger is too frequent for one task (flagged ``crowded``) are
partitioned by content, and the suffixes of the distinct phrases by their first window. Hashes are
only used for partitioning; equality is checked on the bytes. A later duplicate of an entire text
is a single repeat and contains no first occurrence, so it is not parsed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from starsift.llm.arrays import (
    to_binary_array,
    to_list_array,
    slices_by_size,
    flatten_strings,
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from starsift.llm.parsing import ROLLING_BYTES, SuffixOrder, hash_strings, parse_phrases
from starsift.llm.text_blocks import BLOCK_BYTES, TextBlocks
from starsift.plans.tasks import register_pickle_by_value

# A record is one occurrence of a phrase, from the start of its first window to the end of its last.
# A record with null ``content`` is a span already identified as a repeat.
_NUMBERS = ("key", "doc_id", "text_hash", "block", "row", "start", "stop", "lead")
_RECORDS = (
    ", ".join(f"{name} bigint" for name in _NUMBERS)
    + ", crowded boolean, content binary"
)
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_NUMBERS, pa.int64()),
        "crowded": pa.bool_(),
        "content": pa.binary(),
    }
)
_RESULT = (
    "doc_id bigint, blanked bigint, n_bytes bigint, "
    "spans array<struct<start: bigint, stop: bigint>>, kept binary"
)
_CORPUS_ORDER = [
    (name, "ascending") for name in ("doc_id", "text_hash", "block", "row", "start")
]
# A trigger is skewed when its count exceeds a quarter of the average number of phrases per
# partition. That threshold is clamped to these bounds.
_CROWDED_BOUNDS = (1 << 10, 1 << 17)
_RECORDS_AT_ONCE = 1 << 14
_SUFFIXES_AT_ONCE = 1 << 18


def remove_repeats(
    docs: DataFrame, window: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes for each
    row. Texts are treated as UTF-8 bytes, so ``kept`` may contain partial characters. Substrings
    never cross documents and are matched against the original input, including overlapping ones.

    Occurrences are ordered by document id, then by start offset. Null ids sort last and tied ids
    are ordered by text hash; among duplicate rows, one is treated as the first. Null text is
    treated as empty, empty input gives empty output, and only ``doc_id`` and ``text`` are read.
    """
    if window < 2 * ROLLING_BYTES:
        raise ValueError(f"the window must have at least {2 * ROLLING_BYTES} bytes")
    blocks = TextBlocks(docs, block_bytes)
    blocks.blank_later_copies(window)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Parsing yields about four phrases per ``window`` bytes of text.
    skew_threshold = int(
        np.clip(blocks.total_bytes / window / num_partitions, *_CROWDED_BOUNDS)
    )

    records = blocks.with_key_counts(
        lambda block: (
            phrases.trigger_hash
            for phrases in parse_phrases(*flatten_strings(block["text"]), window)
        ),
        lambda block, lookup_counts: _recurring_phrases(
            _sort_block(block), lookup_counts, window, skew_threshold
        ),
        _RECORDS,
    )
    # The first pass explodes skewed phrases into individual suffixes; the second pass sorts them.
    for _ in range(2):
        by_key = records.repartition("key").sortWithinPartitions("key")
        records = by_key.mapInArrow(
            lambda batches: _find_repeats_in_shard(batches, window), _RECORDS
        )
    spans = records.select("block", "row", "start", "stop")
    deduplicated = blocks.with_rows(
        spans,
        lambda block, repeats: _remove_spans(_sort_block(block), repeats),
        _RESULT,
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes + blanked AS n_bytes",
        "if(blanked > 0, array(struct(0L AS start, blanked AS stop)), spans) AS spans",
        "kept",
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that its row indices are stable across reads."""
    return block.sort_by(_CORPUS_ORDER[:2])


def _recurring_phrases(
    block: pa.Table, lookup_counts: Callable, window: int, skew_threshold: int
) -> pa.Table:
    """Return records for a block's phrases whose trigger occurs more than once in the corpus."""
    data, offsets = flatten_strings(block["text"])
    earliest_tables = [_RECORD_SCHEMA.empty_table()]
    span_tables = []
    for phrases in parse_phrases(data, offsets, window):
        trigger_counts = lookup_counts(phrases.trigger_hash)
        row, first, last, trigger, key = (
            column[trigger_counts > 1] for column in phrases
        )
        records = {
            **{
                name: block[name].take(row) for name in ("doc_id", "text_hash", "block")
            },
            "key": key.view(np.int64),
            "row": row,
            "start": first - offsets[row],
            "stop": last + window - offsets[row],
            "lead": trigger - first,
            "crowded": trigger_counts[trigger_counts > 1] > skew_threshold,
            "content": _substrings(data, first, last + window - first),
        }
        earliest, repeats = _split_duplicates(pa.table(records, _RECORD_SCHEMA))
        earliest_tables.append(earliest)
        span_tables.append(repeats)
    earliest, repeats = _split_duplicates(pa.concat_tables(earliest_tables))

    data, offsets = flatten_strings(earliest["content"])
    uint64_view = sliding_uint64(data)
    skewed_idx = np.flatnonzero(earliest["crowded"])
    keys = earliest["key"].to_numpy().copy()
    prefix_hash = hash_strings(uint64_view, offsets[skewed_idx], window)
    keys[skewed_idx] = prefix_hash + 2 * hash_strings(
        uint64_view, offsets[skewed_idx + 1] - window, window
    )
    return pa.concat_tables(
        [_replace_columns(earliest, key=keys), repeats, *span_tables]
    )


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats in key-sorted batches, buffering only the distinct records of a few keys."""
    buffered = _RECORD_SCHEMA.empty_table()
    for batch in batches:
        yield batch.filter(batch["content"].is_null())
        incoming = pa.table(batch.filter(batch["content"].is_valid())).cast(
            _RECORD_SCHEMA
        )
        buffered = pa.concat_tables([buffered, incoming])
        if len(buffered) >= _RECORDS_AT_ONCE:
            buffered, repeats = _split_duplicates(buffered)
            keys = buffered["key"].to_numpy()
            last_key_start = np.searchsorted(keys, keys[-1])
            yield from repeats.to_batches()
            yield from _find_repeats_for_keys(buffered[:last_key_start], window)
            buffered = buffered[last_key_start:]
    buffered, repeats = _split_duplicates(buffered)
    yield from repeats.to_batches()
    yield from _find_repeats_for_keys(buffered, window)


def _find_repeats_for_keys(records: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the repeats in complete, deduplicated key groups; explode skewed records instead."""
    skewed = records.filter(records["crowded"])
    for chunk in slices_by_size(_window_counts(skewed, window), _RECORDS_AT_ONCE):
        yield from _explode_windows(skewed[chunk], window).to_batches()

    records = records.filter(pc.invert(records["crowded"]))
    run_starts = run_start_mask(records["key"].to_numpy())
    records = records.filter(~(run_starts & np.roll(run_starts, -1)))
    if len(records):
        yield from _repeated_windows(records, window).to_batches()


def _repeated_windows(records: pa.Table, window: int) -> pa.Table:
    """Return spans for all but the earliest window in each run of identical sorted windows."""
    lead = records["lead"].to_numpy()
    counts = _window_counts(records, window)
    suffixes = SuffixOrder(*flatten_strings(records["content"]), lead, window)
    base_rank = _corpus_ranks(records) * window
    start = records["start"].to_numpy()

    # Identical windows have the same distance to their trigger, so sort a few distances at a time.
    step = max(1, int(lead.max() * _SUFFIXES_AT_ONCE // (2 * counts.sum())))
    spans = []
    for min_distance in range(1, lead.max() + 1, step):
        min_offset = (lead - min_distance - step + 1).clip(0, counts)
        chunk_counts = (lead - min_distance + 1).clip(0, counts) - min_offset
        record_idx = lengths_to_segment_ids(chunk_counts)
        window_offset = concat_ranges(min_offset, chunk_counts)
        order, run_starts = suffixes.sort(record_idx, window_offset)
        ranks = (base_rank[record_idx] + window_offset)[order]
        min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(run_starts))
        duplicate_idx = np.sort(order[ranks > min_ranks[np.cumsum(run_starts) - 1]])
        starts = start[record_idx[duplicate_idx]] + window_offset[duplicate_idx]
        spans.append(
            _build_span_records(
                records, record_idx[duplicate_idx], starts, starts + window
            )
        )
    return pa.concat_tables(spans)


def _explode_windows(records: pa.Table, window: int) -> pa.Table:
    """Explode records into one record per window, keyed by the hash of the whole window."""
    counts = _window_counts(records, window)
    record_idx = lengths_to_segment_ids(counts)
    window_offset = concat_ranges(0, counts)
    data, offsets = flatten_strings(records["content"])
    start = records["start"].to_numpy()[record_idx] + window_offset
    return _replace_columns(
        records.drop_columns("content").take(record_idx),
        key=hash_strings(
            sliding_uint64(data), offsets[record_idx] + window_offset, window
        ).view(np.int64),
        start=start,
        stop=start + window,
        lead=records["lead"].to_numpy()[record_idx] - window_offset,
        crowded=np.zeros(len(record_idx), bool),
        content=_substrings(
            data, offsets[record_idx] + window_offset, np.full(len(record_idx), window)
        ),
    )


def _split_duplicates(records: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Deduplicate by content, returning the earliest records and the duplicates as spans."""
    content_ids = pc.dictionary_encode(
        records["content"].combine_chunks()
    ).indices.to_numpy()
    ranks = _corpus_ranks(records)
    min_ranks = np.full(len(records), len(records))
    np.minimum.at(min_ranks, content_ids, ranks)
    is_earliest = ranks == min_ranks[content_ids]
    duplicate_idx = np.flatnonzero(~is_earliest)[np.argsort(ranks[~is_earliest])]
    start, stop = (
        records[name].to_numpy()[duplicate_idx] for name in ("start", "stop")
    )
    return records.filter(is_earliest), _build_span_records(
        records, duplicate_idx, start, stop
    )


def _build_span_records(
    records: pa.Table, indices: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.Table:
    """Build span records for the given byte ranges, merging consecutive overlapping or adjacent ones."""
    block, row = (records[name].to_numpy()[indices] for name in ("block", "row"))
    run_starts = run_start_mask(block, row)
    run_starts[1:] |= (start[1:] > stop[:-1]) | (start[1:] < start[:-1])
    run_starts = np.flatnonzero(run_starts)
    spans = {
        "key": (block[run_starts] << 32) + row[run_starts],
        "block": block[run_starts],
        "row": row[run_starts],
        "start": start[run_starts],
        "stop": np.maximum.reduceat(stop, run_starts),
    }
    null_columns = {
        field.name: pa.nulls(len(run_starts), field.type) for field in _RECORD_SCHEMA
    }
    return pa.table(null_columns | spans, _RECORD_SCHEMA)


def _remove_spans(block: pa.Table, repeats: pa.Table) -> pa.Table:
    """Merge the repeated spans in a block's texts and keep the bytes outside them."""
    data, offsets = flatten_strings(block["text"])
    repeats = repeats.sort_by([("row", "ascending"), ("start", "ascending")])
    row = repeats["row"].to_numpy()
    start, stop = (
        offsets[row] + repeats[name].to_numpy() for name in ("start", "stop")
    )
    run_starts = run_start_mask(row)
    run_starts[1:] |= start[1:] > np.maximum.accumulate(stop)[:-1]
    row, start, stop = (
        row[run_starts],
        start[run_starts],
        np.maximum.reduceat(stop, np.flatnonzero(run_starts)),
    )

    segment_lengths = np.diff(
        np.column_stack([start, stop]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    spans = pa.record_batch(
        {"start": start - offsets[row], "stop": stop - offsets[row]}
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "blanked": block["blanked"],
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(spans.to_struct_array(), span_offsets),
            "kept": to_binary_array(
                kept_bytes, offsets - lengths_to_offsets(stop - start)[span_offsets]
            ),
        }
    )


def _corpus_ranks(records: pa.Table) -> np.ndarray:
    ranks = np.zeros(len(records), np.int64)
    ranks[pc.sort_indices(records.combine_chunks(), _CORPUS_ORDER)] = np.arange(
        len(records)
    )
    return ranks


def _window_counts(records: pa.Table, window: int) -> np.ndarray:
    return records["stop"].to_numpy() - records["start"].to_numpy() - window + 1


def _substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract short, possibly overlapping slices of ``data`` as a binary array."""
    if not len(starts):
        return pa.array([], pa.binary())
    min_start = starts.min()
    max_length = lengths.max()
    padded = np.pad(data[min_start : starts.max() + max_length], (0, max_length))
    rows = sliding_window_view(padded, max_length)[starts - min_start]
    return to_binary_array(
        rows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _replace_columns(records: pa.Table, **columns) -> pa.Table:
    existing_columns = dict(zip(records.column_names, records.columns, strict=True))
    return pa.table(existing_columns | columns, _RECORD_SCHEMA)


register_pickle_by_value(__name__)
