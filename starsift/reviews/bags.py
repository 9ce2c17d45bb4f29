"""Summing counts whose keys are nearly all different, such as those of products' words.

An aggregate would hash, shuffle and hash again every single row. Here the rows of a group travel
as *bags*: one record with the group's key, an array of items and an array of their counts ``n``.
That pays most if a group's rows lie together, and the sums are the same if they do not. Null is a
key or an item like any other. Beside a chunk, a task holds only the distinct items of one group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, expr, inline, isnotnull, zeroifnull

from starsift.functions.text import words
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of counts that a task aggregates at a time.
CHUNK_COUNTS = 1 << 18


def aggregate_bags(
    rows: DataFrame, by: Sequence[str], item_col: str, partitions: int
) -> DataFrame:
    """Return each group's ascending items and their summed ``n``, with partitions sorted by group."""
    counts = rows.select(*by, item_col, zeroifnull("n").cast("bigint").alias("n"))
    schema = counts.select(
        *by, array(item_col).alias(item_col), array("n").alias("n")
    ).schema
    return _repartition_and_sort(
        counts.mapInArrow(_pack_bags, schema), by, partitions
    ).mapInArrow(_merge, schema)


def build_word_bags(
    reviews: DataFrame, by: Sequence[str], partitions: int
) -> DataFrame:
    """Build a bag of words per group, shuffling whole texts rather than individual tokens."""
    texts = _repartition_and_sort(
        reviews.filter(isnotnull("text")).select(*by, "text"), by, partitions
    )
    tokens = texts.select(*by, words("text").alias("word"))
    schema = tokens.withColumn("n", expr("array(1L)")).schema
    return tokens.mapInArrow(
        lambda batches: _merge(map(_add_unit_counts, batches)), schema
    )


def explode_bags(bags: DataFrame) -> DataFrame:
    """Explode bags into one row per group and item, with its count ``n``."""
    *by, item_col, count_col = bags.columns
    return bags.select(*by, inline(arrays_zip(item_col, count_col)))


def _repartition_and_sort(
    rows: DataFrame, by: Sequence[str], partitions: int
) -> DataFrame:
    return rows.repartition(partitions, *by).sortWithinPartitions(*by)


def _add_unit_counts(tokens: pa.RecordBatch) -> pa.RecordBatch:
    offsets = tokens["word"].offsets
    ones = np.ones(offsets[-1].as_py(), np.int64)
    return tokens.append_column("n", pa.ListArray.from_arrays(offsets, ones))


def _pack_bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _coalesce_batches((batch, len(batch)) for batch in batches):
        *keys, items, counts = chunk.columns
        yield pa.record_batch(
            _sum_counts_by_key(keys, np.arange(len(chunk)), items, counts),
            chunk.schema.names,
        )


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge bags sorted by key. A chunk's last group may continue, so it is carried over."""
    carryover: list[pa.RecordBatch] = []
    for chunk in _coalesce_batches(
        sized_slice for batch in batches for sized_slice in _pieces(batch)
    ):
        *keys, items, counts = _concat_batches([*carryover, chunk]).columns
        parent_indices = np.repeat(np.arange(len(items)), items.value_lengths())
        columns = _sum_counts_by_key(
            keys, parent_indices, items.flatten(), counts.flatten()
        )
        bags = pa.record_batch(columns, schema=chunk.schema)
        if len(bags) > 1:
            yield bags[:-1]
        carryover = [bags[-1:]]
    yield from carryover


def _pieces(bags: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield roughly chunk-sized slices of whole bags, each with its number of counts."""
    offsets = bags["n"].offsets.to_numpy()
    starts = np.flatnonzero(np.diff(offsets[:-1] // CHUNK_COUNTS, prepend=-1))
    for start, end in pairwise([*starts, len(bags)]):
        yield bags[start:end], int(offsets[end] - offsets[start])


def _coalesce_batches(
    sized_batches: Iterable[tuple[pa.RecordBatch, int]],
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_size = [], 0
    for batch, size in sized_batches:
        if size:
            buffer.append(batch)
            buffered_size += size
        if buffered_size >= CHUNK_COUNTS:
            yield _concat_batches(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    columns = zip(*(batch.columns for batch in batches), strict=True)
    return pa.record_batch(
        [pa.concat_arrays(arrays) for arrays in columns], batches[0].schema.names
    )


def _sum_counts_by_key(
    keys: Sequence[pa.Array],
    parent_indices: np.ndarray,
    items: pa.Array,
    counts: pa.Array,
) -> list[pa.Array]:
    """Sum the counts into one bag per key, in order of first appearance, and return the columns.

    ``parent_indices`` maps each item to its row in ``keys``.
    """
    group_ids, _ = _factorize(keys[0])
    for key in keys[1:]:
        group_ids, _ = _factorize(pa.array(group_ids * len(key) + _factorize(key)[0]))
    item_codes, distinct_items = _factorize(items)
    item_ranks = np.argsort(
        pc.array_sort_indices(distinct_items, null_placement="at_start")
    )
    composite_keys = (
        group_ids[parent_indices] * len(distinct_items) + item_ranks[item_codes]
    )
    sort_order = np.argsort(composite_keys)
    run_starts = np.flatnonzero(np.diff(composite_keys[sort_order], prepend=-1))
    sums = np.add.reduceat(counts.to_numpy()[sort_order], run_starts)

    first_indices = sort_order[run_starts]
    offsets = np.flatnonzero(
        np.diff(group_ids[parent_indices[first_indices]], prepend=-1, append=-1)
    )
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (items.take(first_indices), sums)
    )
    return [
        *(key.take(parent_indices[first_indices[offsets[:-1]]]) for key in keys),
        *list_arrays,
    ]


def _factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's integer code, and the distinct values in order of first appearance."""
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
