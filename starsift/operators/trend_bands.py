"""Confidence bands for local quadratic (LOESS) trends (Cleveland and Devlin, 1988).

A local fit is a weighted sum of all ``y``. Let ``L`` be the smoother matrix, which holds the
weights of the fits at the observed ``x``, and ``M = (I - L)(I - L)'``. The residual variance is
estimated as ``RSS / trace(M)``, with ``trace(M)^2 / trace(MM)`` degrees of freedom.

``L`` is never materialized or shuffled: eight kernel parameters define each row. The residuals and
``trace(M)`` are aggregates over these rows. ``trace(MM)`` is the sum of the squared entries of
``M`` and is computed tile by tile, with each task rebuilding only the two row blocks it needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from starsift.functions.distributions import student_t_critical_value
from starsift.operators.smoothing import ScatterData, confidence_bounds
from starsift.plans.scratch import materialize, temporary_tables
from starsift.plans.sizing import literal_table
from starsift.plans.tasks import (
    matrix_to_list_array,
    list_array_to_matrix,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Enough bins for every four-digit year. The binned data takes under 1 MB per task.
BINS = 1 << 14
BLOCK_ROWS = 512
# Maximum number of weights that a task holds in memory at once.
_CHUNK_WEIGHTS = 1 << 19
# Below this trace the curve interpolates every point, so residual variance cannot be estimated.
_LEAST_TRACE = 1e-9
_FITS = (
    "point int, x double, n bigint, y double, scatter double, "
    "fitted double, own_weight double, squared_weights double, kernel array<double>"
)


class _LoessData(NamedTuple):
    """Sorted distinct ``x``, their counts ``n`` and mean ``y``, and the neighbourhood size."""

    x: np.ndarray
    n: np.ndarray
    y: np.ndarray
    neighbours: int


@temporary_tables()
def loess_trend_with_band(
    df: DataFrame,
    x: str,
    y: str,
    span: float = 0.75,
    points: int = 80,
    level: float = 0.95,
    block_rows: int = BLOCK_ROWS,
    bins: int = BINS,
) -> DataFrame:
    """Return the ``loess_trend`` curve with ``se``, ``df``, and ``lower`` and ``upper`` bounds.

    The ``df`` (degrees of freedom) column is null if any data point has no fit, or if the curve
    interpolates every point. The other three are null wherever ``fitted`` or ``df`` is null.

    The exact computation is cubic in the number of distinct ``x``, so ``x`` is discretized into
    ``bins`` bins (see :meth:`ScatterData.binned`). Every row still contributes, and the cost is
    linear in the row count. The band is exact when there are no more distinct values than bins, as
    with ages or years. Otherwise its error is proportional to the bin width.
    """
    spark = df.sparkSession
    scatter = ScatterData.of(df, x, y).binned(bins)
    neighbours = scatter.neighbours(span)
    residual_variance = None
    dof = None
    curve = [
        (point, grid_x, None, None)
        for point, grid_x in enumerate(scatter.grid(points), 1)
    ]
    if neighbours:
        columns = scatter.rows.select("x", "n", "y").toArrow().sort_by("x").columns
        shared = spark.sparkContext.broadcast((*map(np.array, columns), neighbours))
        blocks = math.ceil(scatter.distinct / block_rows)
        eval_points_df = scatter.grid_table(points).unionByName(
            scatter.rows, allowMissingColumns=True
        )
        fits_df = materialize(
            _compute_local_fits(eval_points_df.repartition(blocks), shared)
        )
        curve = (
            fits_df.filter("point > 0")
            .select("point", "x", "fitted", "squared_weights")
            .collect()
        )
        residual_variance, dof = _estimate_residual_variance(
            fits_df.filter("n > 0"), shared, blocks
        )
        shared.destroy()

    curve_df = literal_table(
        spark, sorted(curve), "point int, x double, fitted double, gain double"
    )
    se = sqrt(col("gain") * lit(residual_variance)).alias("se")
    curve_df = curve_df.select(
        "point", "x", "fitted", se, lit(dof).cast("double").alias("df")
    )
    return curve_df.select(
        "*", *confidence_bounds(dof and student_t_critical_value(level, dof))
    )


def _compute_local_fits(eval_points_df: DataFrame, shared: Broadcast) -> DataFrame:
    """Compute the local fit and weight statistics at each ``x``; null where no fit exists."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = _LoessData(*shared.value)
        step = max(_CHUNK_WEIGHTS // len(data.x), 1)
        for chunk in (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        ):
            eval_x = chunk["x"].to_numpy()[:, None]
            with np.errstate(all="ignore"):
                kernels = _compute_kernel_params(eval_x, data)
                weights, self_weight = (
                    _weights(kernels, data.x),
                    _weights(kernels, eval_x)[:, 0],
                )
            fit_stats = {
                "fitted": weights @ (data.n * (data.y - data.y[0])) + data.y[0],
                "own_weight": self_weight,
                "squared_weights": weights**2 @ data.n,
            }
            for name, values in fit_stats.items():
                chunk = chunk.append_column(
                    name, pa.array(values, mask=~np.isfinite(values))
                )
            yield chunk.append_column("kernel", matrix_to_list_array(kernels))

    return eval_points_df.mapInArrow(fit_batches, _FITS)


def _estimate_residual_variance(
    fits_df: DataFrame, shared: Broadcast, blocks: int
) -> tuple[float, float] | tuple[None, None]:
    """Return the residual variance and its degrees of freedom, or ``(None, None)`` if undefined."""
    num_unfitted, num_duplicates, rss, trace = fits_df.selectExpr(
        "count_if(fitted IS NULL)",
        "sum(n - 1)",
        "sum(scatter + n * pow(y - fitted, 2))",
        "sum(n * (1 - 2 * own_weight + squared_weights))",
    ).first()
    if num_unfitted or trace < _LEAST_TRACE:
        return None, None

    def reduce_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            {"squares": [_tile_sum_of_squares(tile, _LoessData(*shared.value))]}
        )

    tiles = (
        fits_df.select("n", "kernel", pmod(xxhash64("x"), blocks).alias("block"))
        .withColumn("partner", explode(sequence(lit(0), lit(blocks - 1))))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        # Fix the partition count: the data is small but CPU-heavy, so AQE must not coalesce it.
        .repartition(blocks, "low", "high")
        .groupBy("low", "high")
    )
    sum_squares = (
        tiles.applyInArrow(reduce_tile, "squares double")
        .agg(F.sum("squares"))
        .first()[0]
    )
    # Points with the same x get identical weights, so each duplicate adds an eigenvalue of 1 to M.
    return rss / trace, trace**2 / (sum_squares + num_duplicates)


def _compute_kernel_params(eval_x: np.ndarray, data: _LoessData) -> np.ndarray:
    """Compute the :func:`_weights` parameters for each evaluation point; NaN where no fit exists.

    Orthogonal polynomials keep the fit accurate when its data is clustered far from that point.
    """
    # The nearest neighbours are contiguous in sorted order, so search over all sliding windows.
    cum_counts = np.cumsum(data.n)
    window_ends = np.append(data.x, np.inf)[
        np.searchsorted(cum_counts, cum_counts - data.n + data.neighbours)
    ]
    distances = np.abs(data.x - eval_x)
    bandwidth = np.maximum(distances, np.abs(window_ends - eval_x)).min(
        axis=1, keepdims=True
    )
    bandwidth[(distances < bandwidth).sum(axis=1) < 3] = np.nan

    def weighted_sum(values: np.ndarray | float) -> np.ndarray:
        return (kernel_weights * values).sum(axis=1, keepdims=True)

    offsets = (data.x - eval_x) / bandwidth
    kernel_weights = data.n * _tricube(offsets)
    center = weighted_sum(offsets) / weighted_sum(1)
    linear = offsets - center
    skew = weighted_sum(linear**3) / weighted_sum(linear**2)
    variance = weighted_sum(linear**2) / weighted_sum(1)
    quadratic = (linear - skew) * linear - variance
    basis_at_eval_x = (1, -center, (center + skew) * center - variance)
    polynomials = zip(basis_at_eval_x, (1, linear, quadratic), strict=True)
    coefficients = (
        value / weighted_sum(polynomial**2) for value, polynomial in polynomials
    )
    return np.hstack([eval_x, bandwidth, center, skew, variance, *coefficients])


def _weights(kernels: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the weight of a single observation at each ``x`` in each local fit."""
    eval_x, bandwidth, center, skew, variance, c0, c1, c2 = kernels.T[..., None]
    offsets = (x - eval_x) / bandwidth
    linear = offsets - center
    return _tricube(offsets) * (
        c0 + c1 * linear + c2 * ((linear - skew) * linear - variance)
    )


def _tricube(offsets: np.ndarray) -> np.ndarray:
    base = np.maximum(1 - np.abs(offsets * offsets * offsets), 0)
    return base * base * base


def _tile_sum_of_squares(tile: pa.Table, data: _LoessData) -> float:
    """Sum the squared entries of a tile of ``M``. Off-diagonal tiles count twice, by symmetry."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    block_ids = tile["block"].to_numpy()
    sqrt_n = np.sqrt(tile["n"].to_numpy())[:, None]
    kernels = list_array_to_matrix(tile["kernel"], len(tile["kernel"][0]))
    product = 0.0
    step = max(_CHUNK_WEIGHTS // len(tile), 1)
    for chunk in (slice(start, start + step) for start in range(0, len(data.x), step)):
        smoother = sqrt_n * _weights(kernels, data.x[chunk]) * np.sqrt(data.n[chunk])
        residual = (kernels[:, :1] == data.x[chunk]) - smoother
        product += residual[block_ids == low] @ residual[block_ids == high].T
    return float(np.sum(product**2)) * (1 if low == high else 2)
