"""Expanding-window backtest: refit the bias model at the start of each year and score that year.

As in :mod:`starsift.ratings.tuning`, the folds share their passes over the ratings. Each effect is
an array with one element per fold, and each element aggregates only ratings from earlier years.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from starsift.functions.vectors import double_literal, array_from_exprs
from starsift.operators.columns import append_rows
from starsift.operators.summaries import count_and_sum
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize
from starsift.plans.sizing import literal_table
from starsift.plans.skew import hot_keys_by_column
from starsift.ratings.bias import DEFAULT_PENALTY, MOVIE_USER_KEYS, sum_per_key
from starsift.ratings.catalogue import with_rating_year
from starsift.ratings.sets import drop_null_ratings

YEARS_PER_PASS = 24
_RESULT_SCHEMA = (
    "rating_year int, fitted_rows bigint, scored_rows bigint, n_missing bigint, "
    "mean_rmse double, movie_rmse double, movie_user_rmse double"
)


class _BacktestFold(NamedTuple):
    """A test ``year``, with the count and mean of all ratings from earlier years."""

    year: int
    rows: int
    mu: float


def backtest_by_year(ratings: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Compute the RMSE of three models for each UTC year after the first, training on prior years.

    The models are the global mean, mean + movie effects, and mean + movie + user effects. Effects
    for unseen movies or users default to 0, and ``n_missing`` counts the affected ratings.
    """
    dated_ratings = with_rating_year(
        drop_null_ratings(ratings).filter("rated_at IS NOT NULL")
    )
    folds, train_count, train_sum = [], 0, 0.0
    for year, year_count, year_sum in sorted(
        count_and_sum(dated_ratings, "rating_year", "rating").collect()
    ):
        if train_count:
            folds.append(_BacktestFold(year, train_count, train_sum / train_count))
        train_count = train_count + year_count
        train_sum = train_sum + year_sum
    results = [
        _score_folds(dated_ratings, batch, penalty)
        for batch in batched(folds, YEARS_PER_PASS)
    ]
    return append_rows(
        literal_table(ratings.sparkSession, [], _RESULT_SCHEMA), *results
    )


def _score_folds(
    ratings: DataFrame, folds: Sequence[_BacktestFold], penalty: float
) -> DataFrame:
    df = ratings.filter(col("rating_year") <= folds[-1].year)
    hot_keys = hot_keys_by_column(ratings, MOVIE_USER_KEYS)
    residuals = [f"rating - {double_literal(fold.mu)}" for fold in folds]
    for key in MOVIE_USER_KEYS:
        sum_exprs = [
            f"if(rating_year < {fold.year}, {expr}, NULL)"
            for fold, residual in zip(folds, residuals, strict=True)
            for expr in (residual, "1D")
        ]
        effects = array_from_exprs(
            f"sums[{i}] / (sums[{i + 1}] + {double_literal(penalty)})"
            for i in range(0, len(sum_exprs), 2)
        )
        effects_df = sum_per_key(df, key, sum_exprs, hot_keys[key]).select(
            key, effects.alias(f"by_{key}")
        )
        df = lookup_join(df, materialize(effects_df), key, hot=hot_keys[key])
        residuals = [
            f"{residual} - by_{key}[{fold_idx}]"
            for fold_idx, residual in enumerate(residuals)
        ]

    folds_df = literal_table(
        ratings.sparkSession,
        [(fold_idx, *fold) for fold_idx, fold in enumerate(folds)],
        "slot int, rating_year int, fitted_rows bigint, mu double",
    )
    errors = df.join(broadcast(folds_df), "rating_year").selectExpr(
        "rating_year",
        "fitted_rows",
        "rating - mu AS error",
        "by_movie_id[slot] AS b_i",
        "by_user_id[slot] AS b_u",
    )
    return errors.groupBy("rating_year", "fitted_rows").agg(
        count("*").alias("scored_rows"),
        F.expr("count_if(b_i IS NULL OR b_u IS NULL) AS n_missing"),
        F.expr("sqrt(avg(pow(error, 2))) AS mean_rmse"),
        F.expr("sqrt(avg(pow(error - nvl(b_i, 0), 2))) AS movie_rmse"),
        F.expr(
            "sqrt(avg(pow(error - nvl(b_i, 0) - nvl(b_u, 0), 2))) AS movie_user_rmse"
        ),
    )
