"""Fit one penalised spline per group, for any number of groups of any size.

Each group gets its own knots and penalty, and the same curve as running ``spline_trend`` on it
alone, but all groups share the same few passes. A group's points are never collected in one place:
a range-partitioned sort finds the knots, an aggregation reduces the points to one row per knot
interval, and the executors solve each spline from those rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct
from pyspark.sql.types import StructType

from starsift.operators.ranking import add_row_number_distributed
from starsift.operators.smoothing import POINT_AGGREGATES
from starsift.operators.spline_solver import LinearTrend, solve_spline
from starsift.operators.splines import (
    DEFAULT_NUM_KNOTS,
    LINEAR_TREND_AGGREGATES,
    DEFAULT_PENALTIES,
    validate_spline_params,
    curve_columns,
    aggregate_interval_sums,
)
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize, retain, temporary_tables
from starsift.plans.skew import as_list
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_CURVE_SCHEMA = (
    "point int, x double, fitted double, se double, penalty double, edf double"
)
_GROUP_AGGREGATES = (
    "min(rank) AS first_rank",
    "count(*) AS places",
    "sum(n) AS points",
    "min(x) AS low",
    "max(x) AS high",
)


@temporary_tables()
def spline_trends_by_group(
    df: DataFrame,
    x: str,
    y: str,
    by: str | Sequence[str],
    points: int = 80,
    level: float = 0.95,
    knots: int = DEFAULT_NUM_KNOTS,
    penalties: Sequence[float] = DEFAULT_PENALTIES,
) -> DataFrame:
    """Fit a spline per group, returning the ``by`` columns and then the ``spline_trend`` columns.

    Null is a valid group key. Rows missing ``x`` or ``y`` are dropped, and a group with no rows
    left is omitted. If a group has fewer distinct ``x`` than knots, all its curve columns except
    ``point`` and ``x`` are null.
    """
    validate_spline_params(knots, penalties)
    group_key = struct(*(col(f"`{name}`") for name in as_list(by))).alias("series")
    points_df = df.select(
        group_key, expr(f"double(`{x}`) AS x"), expr(f"double(`{y}`) AS y")
    )
    agg_df = points_df.dropna().groupBy("series", "x").agg(*map(expr, POINT_AGGREGATES))
    ranked_df = add_row_number_distributed(materialize(agg_df), ["series", "x"], "rank")
    groups_df = materialize(
        ranked_df.groupBy("series").agg(
            *map(expr, (*_GROUP_AGGREGATES, *LINEAR_TREND_AGGREGATES))
        )
    )
    groups_df = materialize(
        groups_df.join(
            _compute_group_knots(ranked_df, groups_df, knots), "first_rank", "left"
        )
    )

    knots_df = groups_df.filter("knots IS NOT NULL").select(
        "series", "knots", *LinearTrend._fields
    )
    sums_df = aggregate_interval_sums(
        lookup_join(ranked_df, knots_df, "series", "inner"), knots, "series"
    )
    intervals = collect_list(struct("interval", "sums", "scatter")).alias("intervals")
    inputs_df = groups_df.join(
        sums_df.groupBy("series").agg(intervals).hint("merge"), "series", "left"
    )

    def fit_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, group in enumerate(batch.drop_columns("series").to_pylist()):
                series = batch["series"].take(np.full(points, row_index))
                yield pa.record_batch(
                    {"series": series, **_fit_group_curve(group, points, penalties)}
                )

    schema = StructType(
        [inputs_df.schema["series"], *StructType.fromDDL(_CURVE_SCHEMA)]
    )
    curves_df = retain(materialize(inputs_df.mapInArrow(fit_curves, schema)))
    return curves_df.select("series.*", *curve_columns(level))


def _compute_group_knots(
    ranked_df: DataFrame, groups_df: DataFrame, knots: int
) -> DataFrame:
    """Return each group's ``knots`` keyed by ``first_rank``, interpolating between adjacent ranks."""
    num_intervals = knots - 1
    target_ranks_df = (
        groups_df.filter(col("places") >= knots)
        .withColumn(
            "step",
            expr(f"explode(sequence(0L, (places - 1) * {num_intervals}, places - 1))"),
        )
        .withColumn("below", expr(f"first_rank + step div {num_intervals}"))
        .withColumn(
            "rank",
            expr(f"explode(sequence(below, below + int(step % {num_intervals} > 0)))"),
        )
        .select("rank", "first_rank", "step")
    )
    matched_df = lookup_join(ranked_df, materialize(target_ranks_df), "rank", "inner")
    knot = expr(
        f"min(x) + (max(x) - min(x)) * (step % {num_intervals}) / {num_intervals} AS knot"
    )
    grouped = matched_df.groupBy("first_rank", "step").agg(knot).groupBy("first_rank")
    return grouped.agg(sort_array(collect_list("knot")).alias("knots")).hint("merge")


def _fit_group_curve(group: dict, points: int, penalties: Sequence[float]) -> dict:
    """Fit one group's spline and return its curve as a dict of column arrays."""
    grid = np.linspace(group["low"], group["high"], points)
    columns = {"point": np.arange(1, points + 1, dtype=np.int32), "x": grid}
    fit_arrays = [pa.nulls(points, pa.float64())] * 4
    if group["knots"]:
        trend = LinearTrend(*(group[name] for name in LinearTrend._fields))
        intervals = (tuple(interval.values()) for interval in group["intervals"])
        fit = solve_spline(
            np.array(group["knots"]), intervals, group["points"], trend, penalties
        )
        fit_arrays = [
            *fit.at(grid),
            *(np.full(points, value) for value in fit.best[:2]),
        ]
    return columns | dict(
        zip(("fitted", "se", "penalty", "edf"), fit_arrays, strict=True)
    )
