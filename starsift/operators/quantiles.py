"""Exact quantiles and order statistics without sorting.

Spark's ``percentile`` collects every distinct value in one task. Here, each pass is an ordinary
aggregation that buckets the values into a bounded number of intervals. The next pass refines only
the intervals that contain a target rank, until each one holds a single value. Star ratings take
one pass, and a billion distinct ids take about four.

The input has the columns ``series`` (int), ``value`` (double) and ``n`` (the value's frequency).
All series are processed in the same passes. Null and NaN values are ignored.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    signum,
    try_divide,
)

from starsift.plans.sizing import literal_table

QUARTILES = (0.25, 0.5, 0.75)
# Maximum number of intervals that a refinement pass counts and collects to the driver.
INTERVALS_PER_PASS = 1 << 15
_INTERVALS_PER_DOUBLING = 8


class _Interval(NamedTuple):
    low: float
    high: float
    n: int
    rows: int


class _SearchState(NamedTuple):
    """The interval that contains a target value, and the value's zero-based rank within it."""

    interval: _Interval
    rank: int


def exact_quantiles(
    df: DataFrame, probabilities: Sequence[float]
) -> dict[int, list[float]]:
    """Return the quantiles of each non-empty series, interpolated at ``(count - 1) * p``."""
    return values_at_positions(
        df, lambda count: [(count - 1) * p for p in probabilities]
    )


def column_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float]:
    """Return the exact quantiles of a column, or an empty list if it has no values."""
    values_df = df.selectExpr("0 AS series", f"double(`{column}`) AS value", "1L AS n")
    return exact_quantiles(values_df, probabilities).get(0, [])


def quantiles_from_counts(
    counts: Mapping[float, int], probabilities: Sequence[float]
) -> list[float]:
    """Compute exact quantiles locally from a small mapping of values to counts."""
    intervals = [_Interval(value, value, n, 1) for value, n in sorted(counts.items())]
    positions = (
        [(sum(counts.values()) - 1) * p for p in probabilities] if counts else []
    )
    return [
        _interpolate(lambda rank: _locate_rank(intervals, rank), pos)
        for pos in positions
    ]


def coarse_bucket_keys(value: Column) -> list[Column]:
    """Return grouping keys that map any number to one of a bounded set of log-scale buckets."""
    return [signum(value), floor(log2(F.abs(value)) * _INTERVALS_PER_DOUBLING)]


def values_at_positions(
    df: DataFrame, get_positions: Callable[[int], Sequence[float]]
) -> dict[int, list[float]]:
    """Return each series' values at the zero-based sorted positions ``get_positions(count)``.

    Fractional positions are linearly interpolated between the two adjacent values.
    """
    df = df.filter("NOT isnan(value) AND value IS NOT NULL")
    coarse = _count_intervals(df, "series", *coarse_bucket_keys(col("value")))
    targets = {
        series: get_positions(sum(i.n for i in intervals))
        for series, intervals in coarse.items()
    }
    searches = {
        (series, rank): _locate_rank(coarse[series], rank)
        for series, positions in targets.items()
        for pos in positions
        for rank in (math.floor(pos), math.ceil(pos))
    }
    while any(
        search.interval.low < search.interval.high for search in searches.values()
    ):
        searches = _refine_searches(df, searches)

    def interpolate(series: int, pos: float) -> float:
        return _interpolate(lambda rank: searches[series, rank], pos)

    return {
        series: [interpolate(series, pos) for pos in positions]
        for series, positions in targets.items()
    }


def _interpolate(get_search: Callable[[int], _SearchState], pos: float) -> float:
    lower, upper = (
        get_search(round_fn(pos)).interval.low for round_fn in (math.floor, math.ceil)
    )
    return lower if lower == upper else lower + (upper - lower) * (pos % 1)


def _refine_searches(
    df: DataFrame, searches: dict[tuple[int, int], _SearchState]
) -> dict[tuple[int, int], _SearchState]:
    """Split unresolved intervals in one pass: by value if few rows remain, else into buckets."""
    unresolved = {
        (series, search.interval)
        for (series, _), search in searches.items()
        if search.interval.low < search.interval.high
    }
    interval_ids = {key: idx for idx, key in enumerate(unresolved)}
    bounds_df = literal_table(
        df.sparkSession,
        [
            (series, idx, low, high)
            for (series, (low, high, *_)), idx in interval_ids.items()
        ],
        "series int, number int, low double, high double",
    )
    in_range_df = df.join(broadcast(bounds_df), "series").filter(
        "value BETWEEN low AND high"
    )
    if sum(interval.rows for _, interval in unresolved) <= INTERVALS_PER_PASS:
        refined = _count_intervals(in_range_df, "number", col("value"))
    else:
        fraction = try_divide(
            _finite_half("value") - _finite_half("low"),
            _finite_half("high") - _finite_half("low"),
        )
        num_buckets = max(INTERVALS_PER_PASS // len(interval_ids), 16)
        # Put the maximum in its own bucket so that every pass makes progress.
        refined = _count_intervals(
            in_range_df, "number", floor(fraction * num_buckets), expr("value = high")
        )

    def narrow_search(series: int, search: _SearchState) -> _SearchState:
        idx = interval_ids.get((series, search.interval))
        return search if idx is None else _locate_rank(refined[idx], search.rank)

    return {key: narrow_search(key[0], search) for key, search in searches.items()}


def _finite_half(name: str) -> Column:
    """Clamp a column to the finite range and halve it, so that differences cannot overflow."""
    max_float = sys.float_info.max
    return greatest(least(name, lit(max_float)), lit(-max_float)) / 2


def _count_intervals(
    df: DataFrame, group_col: str, *bucket_keys: Column
) -> dict[int, list[_Interval]]:
    """Return each group's non-empty intervals in ascending order, bucketed by ``bucket_keys``."""
    counts_df = df.groupBy(group_col, *bucket_keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("n").alias("n"),
        F.count("*").alias("rows"),
    )
    table = counts_df.select(group_col, *_Interval._fields).toArrow()
    intervals = defaultdict(list)
    for key, *interval in sorted(zip(*table.to_pydict().values(), strict=True)):
        intervals[key].append(_Interval(*interval))
    return intervals


def _locate_rank(intervals: Sequence[_Interval], rank: int) -> _SearchState:
    for interval in intervals:
        if 0 <= rank < interval.n:
            return _SearchState(interval, rank)
        rank -= interval.n
    raise ValueError("position outside the series")
