"""Histograms as DataFrames with the columns ``bin``, ``center`` and ``n``.

Bin ``k`` is centred on ``k * width`` and closed on the right; the lowest bin is also closed on the
left. Empty bins between the lowest and the highest are included. Nulls are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit

from starsift.plans.scratch import materialize

# Round value / width to this many decimals, so values very close to a bin edge snap to it.
EDGE_DECIMALS = 9
_BINS_PER_TASK = 1 << 20


def histogram_by_width(df: DataFrame, column: str, width: float = 1.0) -> DataFrame:
    """Compute a histogram with the given bin width."""
    if width <= 0:
        raise ValueError("width must be positive")
    value_counts, low, high = _count_values(df, col(column))
    return _fill_bins(value_counts, low, high, width)


def histogram_by_bins(
    df: DataFrame, column: str, bins: int, log10: bool = False
) -> DataFrame:
    """Compute a histogram with bin width ``range / (bins - 1)``, or one bin for constant data.

    With ``log10``, bins and their centres are on a log scale and non-positive values are ignored.
    """
    if bins < 2:
        raise ValueError("a histogram needs at least two bins")
    value_counts, low, high = _count_values(
        df, F.log10(column) if log10 else col(column)
    )
    if low == high:
        return value_counts.selectExpr("0L AS bin", "x AS center", "n")
    return _fill_bins(value_counts, low, high, (high - low) / (bins - 1))


def _count_values(df: DataFrame, value_col: Column) -> tuple[DataFrame, float, float]:
    """Return the count of each distinct non-null value, plus the minimum and maximum value."""
    non_null_df = df.select(value_col.cast("double").alias("x")).filter("x IS NOT NULL")
    value_counts = materialize(non_null_df.groupBy("x").agg(count("*").alias("n")))
    low, high = value_counts.agg(F.min("x"), F.max("x")).first()
    return value_counts, low or 0.0, high or 0.0


def _fill_bins(
    value_counts: DataFrame, low: float, high: float, width: float
) -> DataFrame:
    first_bin = math.floor(round(low / width, EDGE_DECIMALS) + 0.5)
    last_bin = max(first_bin, math.ceil(round(high / width, EDGE_DECIMALS) - 0.5))
    nearest_bin = ceil(F.round(col("x") / width, EDGE_DECIMALS) - 0.5)
    binned_df = value_counts.select(
        greatest(nearest_bin, lit(first_bin)).alias("bin"), "n"
    )
    num_partitions = (last_bin - first_bin) // _BINS_PER_TASK + 1
    zeros_df = value_counts.sparkSession.range(
        first_bin, last_bin, 1, num_partitions
    ).selectExpr("id AS bin", "0L AS n")
    bin_counts = (
        binned_df.unionByName(zeros_df).groupBy("bin").agg(F.sum("n").alias("n"))
    )
    return bin_counts.select("bin", (col("bin") * float(width)).alias("center"), "n")
