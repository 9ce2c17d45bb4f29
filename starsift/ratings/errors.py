"""Prediction error metrics that account for missing predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if


def squared_errors(
    df: DataFrame,
    label_col: str = "rating",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate row count ``n``, null error count ``n_missing`` and ``squared_error`` per group.

    ``squared_error`` sums over the non-null errors. All three are additive across batches.
    """
    error = col(label_col) - col(prediction_col)
    return df.groupBy(*by).agg(
        count("*").alias("n"),
        count_if(error.isNull()).alias("n_missing"),
        F.sum(error * error).alias("squared_error"),
    )


def rmse(
    df: DataFrame,
    label_col: str = "rating",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the root mean squared error per group, with ``scored_rows`` and ``n_missing``.

    ``rmse`` is null if any row lacks a prediction. A plain average would skip such rows and
    overstate the model's accuracy.
    """
    return squared_errors(df, label_col, prediction_col, by).selectExpr(
        *by,
        "n AS scored_rows",
        "n_missing",
        "if(n_missing = 0, sqrt(try_divide(squared_error, n)), NULL) AS rmse",
    )
