"""Sorting, row numbering and top-N selection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    monotonically_increasing_id,
    rank,
    row_number,
    shiftright,
)

from starsift.functions.vectors import array_from_exprs
from starsift.plans.scratch import materialize, materialize_if_large
from starsift.plans.sizing import fits_broadcast
from starsift.plans.skew import as_list

SortOrder = Sequence[Column | str]
# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_INDEX_BITS = 33


def parse_sort_keys(order_by: SortOrder) -> list[Column]:
    """Convert column names to nulls-last sort expressions; ``-name`` sorts descending."""

    def parse_key(key: Column | str) -> Column:
        if isinstance(key, Column):
            return key
        return desc_nulls_last(key[1:]) if key.startswith("-") else asc_nulls_last(key)

    return [parse_key(key) for key in order_by]


def sort_rows(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort by the given keys, using the syntax of :func:`parse_sort_keys`."""
    return df.orderBy(parse_sort_keys(order_by))


def top_n_rows(
    df: DataFrame, order_by: SortOrder, n: int = 6, position_col: str | None = None
) -> DataFrame:
    """Return the first ``n`` rows in a total order, optionally numbered from 1.

    Ties beyond the limit are dropped.
    """
    top_df = sort_rows(df, order_by).limit(n)
    return (
        add_row_number_small(top_df, order_by, position_col) if position_col else top_df
    )


def top_n_per_group(
    df: DataFrame,
    by: str | Sequence[str],
    weight: Column | str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return each group's top ``n`` rows by ``weight``, with their rank in ``rank_col``.

    Ties are kept and null weights are dropped. Spark applies the rank limit within each task before
    the shuffle, so a very large group is never sent to a single partition in full.
    """
    window = Window.partitionBy(as_list(by)).orderBy(desc(weight))
    ranked_df = df.filter(isnotnull(weight)).withColumn(rank_col, rank().over(window))
    return ranked_df.filter(col(rank_col) <= n)


def add_row_number_small(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based ``int`` row number to a DataFrame that is usually small, such as chart data.

    Uses an unpartitioned window if the DataFrame is known to be small enough to broadcast, and
    falls back to :func:`add_row_number_distributed` otherwise.
    """
    df = materialize_if_large(df)
    if not fits_broadcast(df):
        return add_row_number_distributed(df, order_by, output_col).withColumn(
            output_col, col(output_col).cast("int")
        )
    return df.withColumn(
        output_col, row_number().over(Window.orderBy(parse_sort_keys(order_by)))
    )


def rank_categories(df: DataFrame, label_col: str, value_col: str) -> DataFrame:
    """Return each label's mean value and its ``position`` on a chart axis, lowest mean first."""
    return add_row_number_small(
        df.groupBy(label_col).agg(avg(value_col).alias(value_col)),
        [value_col, label_col],
    )


def add_row_number_distributed(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number to a DataFrame of any size, without a single-partition window.

    Rows are numbered within each range partition of a distributed sort. The result is materialized
    to fix the partition boundaries, and the per-partition row counts give the offsets.
    """
    indexed_df = materialize(
        sort_rows(df, order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _INDEX_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_counts = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    offsets = array_from_exprs(
        f"{offset}L" for offset in accumulate(ordered_counts, initial=1)
    )
    return indexed_df.withColumn(
        output_col, offsets[partition_id] + col(output_col) % (1 << _INDEX_BITS)
    )
