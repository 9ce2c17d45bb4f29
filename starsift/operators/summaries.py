"""Column profiling and grouped count and mean aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from starsift.operators.quantiles import QUARTILES, exact_quantiles
from starsift.operators.ranking import sort_rows
from starsift.plans.scratch import materialize
from starsift.plans.sizing import literal_table
from starsift.plans.skew import as_list

STATISTICS = ["minimum", "q1", "median", "mean", "q3", "maximum"]
# Approximate quartiles have a relative rank error of at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 5000
# HyperLogLog sketches use 2 ** 14 registers, for a standard error below 1%.
SKETCH_BITS = 14


def row_weight(weight: str | None) -> Column:
    """Return the ``weight`` column, or a constant 1 for unweighted rows."""
    return col(weight) if weight else lit(1).cast("bigint")


def summarize_columns(
    df: DataFrame, columns: Sequence[str] | None = None, weight: str | None = None
) -> DataFrame:
    """Return one row per column with ``n``, ``n_missing``, min, max, mean and exact quartiles.

    The statistics ignore nulls and are null for non-numeric columns. The input is scanned once;
    the quartiles are then computed from the materialized value counts.
    """
    columns = list(columns or df.columns)
    is_numeric = [_is_numeric(df, name) for name in columns]
    value_array = array(*(_as_number(df, name) for name in columns))
    counts_df = materialize(
        df.select(
            posexplode(value_array).alias("series", "value"),
            row_weight(weight).alias("n"),
        )
        .groupBy("series", "value")
        .agg(F.sum("n").alias("n"))
    )
    quartiles = exact_quantiles(counts_df, QUARTILES)
    quartiles_df = literal_table(
        df.sparkSession,
        [
            (i, name, is_numeric[i], *quartiles.get(i, [None] * 3))
            for i, name in enumerate(columns)
        ],
        "series int, column_name string, is_numeric boolean, q1 double, median double, q3 double",
    )
    stats_df = counts_df.groupBy("series").agg(
        F.sum("n").alias("n"),
        expr("sum(n) FILTER (WHERE value IS NULL)").alias("n_missing"),
        F.min("value").alias("minimum"),
        expr("sum(value * n) / sum(n) FILTER (WHERE value IS NOT NULL)").alias("mean"),
        F.max("value").alias("maximum"),
    )
    return _format_summary(quartiles_df.join(stats_df, "series", "left"))


def approx_summarize_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Like :func:`summarize_columns`, but with approximate quartiles, one pass and no shuffle."""

    def profile_column(name: str) -> Column:
        value = _as_number(df, name)
        quartiles = percentile_approx(value, list(QUARTILES), QUARTILE_ACCURACY)
        return struct(
            lit(name).alias("column_name"),
            lit(_is_numeric(df, name)).alias("is_numeric"),
            count("*").alias("n"),
            count_if(value.isNull()).alias("n_missing"),
            F.min(value).alias("minimum"),
            *(
                quartiles[i].alias(label)
                for i, label in enumerate(["q1", "median", "q3"])
            ),
            avg(value).alias("mean"),
            F.max(value).alias("maximum"),
        )

    profiles_df = df.agg(
        array(*map(profile_column, columns or df.columns)).alias("profiles")
    )
    return _format_summary(profiles_df.select(inline("profiles")))


def distinct_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one row of exact distinct counts, counting null as a value.

    ``columns`` maps each output column name to the input column to count.
    """
    count_exprs = [
        (count_distinct(column) + (count("*") > count(column)).cast("int")).alias(
            output_col
        )
        for output_col, column in columns.items()
    ]
    return df.agg(*count_exprs)


def estimate_distinct(column: Column | str) -> Column:
    """Return a HyperLogLog distinct-count aggregate. It is nearly exact at low cardinality."""
    return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))


def value_counts(
    df: DataFrame,
    by: str | Sequence[str],
    weight: str | None = None,
    sort: bool = False,
) -> DataFrame:
    """Return the row count ``n`` per value, including null, most frequent first if ``sort``."""
    counts_df = df.groupBy(as_list(by)).agg(F.sum(row_weight(weight)).alias("n"))
    return sort_rows(counts_df, ["-n", *as_list(by)]) if sort else counts_df


def count_and_sum(df: DataFrame, by: str | Sequence[str], value_col: str) -> DataFrame:
    """Return the count ``n`` and sum ``total`` per group. Unlike means, these can be rolled up."""
    return df.groupBy(as_list(by)).agg(
        count(value_col).alias("n"), F.sum(value_col).alias("total")
    )


def roll_up_means(
    totals_df: DataFrame, by: str | Sequence[str], output_col: str
) -> DataFrame:
    """Roll up :func:`count_and_sum` output to a count ``n`` and mean ``output_col`` per group."""
    return totals_df.groupBy(as_list(by)).agg(
        zeroifnull(F.sum("n")).alias("n"),
        try_divide(F.sum("total"), F.sum("n")).alias(output_col),
    )


def group_mean(df: DataFrame, by: str | Sequence[str], value_col: str) -> DataFrame:
    """Return the count ``n`` and the mean ``avg_<value_col>`` of a column per group."""
    mean = avg(value_col).alias(f"avg_{value_col}")
    return df.groupBy(as_list(by)).agg(count(value_col).alias("n"), mean)


def pivot_counts(
    df: DataFrame,
    by: str | Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Pivot ``pivot_col`` into one count column per listed value, with 0 for missing values."""
    count_exprs = [
        F.sum(when(col(pivot_col) == value, row_weight(weight)).otherwise(0)).alias(
            value
        )
        for value in values
    ]
    return df.groupBy(as_list(by)).agg(*count_exprs)


def count_out_of_range(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    low: float,
    high: float,
    weight: str | None = None,
) -> DataFrame:
    """Count rows with ``column`` outside ``[low, high]``, per group, value and ``side``."""
    side = when(col(column) > high, "high").when(col(column) < low, "low")
    out_of_range_df = df.withColumn("side", side).filter(isnotnull("side"))
    return value_counts(out_of_range_df, [*by, column, "side"], weight)


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _as_number(df: DataFrame, name: str) -> Column:
    """Cast a numeric column to double. Map other columns to 0.0, preserving only their nulls."""
    column = col(name)
    return (
        column.cast("double")
        if _is_numeric(df, name)
        else when(column.isNotNull(), 0.0)
    )


def _format_summary(stats_df: DataFrame) -> DataFrame:
    return stats_df.selectExpr(
        "column_name",
        "zeroifnull(n) AS n",
        "zeroifnull(n_missing) AS n_missing",
        *(f"if(is_numeric, {name}, NULL) AS {name}" for name in STATISTICS),
    )
