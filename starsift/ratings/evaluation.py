"""Offline evaluation of top-N recommendations against held-out ratings."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    element_at,
    expr,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from starsift.operators.columns import append_rows
from starsift.plans.concurrency import run_concurrently
from starsift.plans.scratch import materialize
from starsift.ratings.recommend import select_top_unseen
from starsift.ratings.sets import RATING_KEYS, drop_null_ratings

MIN_LIKED_RATING = 4


def evaluate_rankings(
    rankings: Mapping[str, DataFrame],
    train: DataFrame,
    test: DataFrame,
    n: int = 10,
    min_liked_rating: float = MIN_LIKED_RATING,
) -> DataFrame:
    """Return one row of :func:`compute_ranking_metrics` per ``method`` in ``rankings``.

    Each ranking orders the movies in ``train``. A user likes a movie if they rated it at least
    ``min_liked_rating`` in ``test`` and did not rate it in ``train``. Every user with a liked movie
    is recommended the top ``n`` movies they have not rated. As with any repaired holdout, every
    movie in ``test`` must also appear in ``train``.
    """
    seen = drop_null_ratings(train).selectExpr(*RATING_KEYS, "true AS seen")
    positives = test.filter(col("rating") >= min_liked_rating).selectExpr(
        *RATING_KEYS, "false AS seen"
    )
    pairs = (
        append_rows(seen, positives)
        .groupBy(*RATING_KEYS)
        .agg(bool_or("seen").alias("seen"))
    )
    pairs = materialize(pairs)
    users = pairs.groupBy("user_id").agg(
        expr("count_if(seen) AS n"), expr("count_if(NOT seen) AS liked")
    )
    users = materialize(users.filter("liked > 0"))

    def evaluate_method(method: str) -> DataFrame:
        recommendations = select_top_unseen(
            rankings[method], users, pairs.filter("seen"), n
        )
        metrics = compute_ranking_metrics(recommendations, pairs.filter("NOT seen"), n)
        return metrics.select(lit(method).alias("method"), "*")

    tasks = [partial(evaluate_method, method) for method in rankings]
    return append_rows(*run_concurrently(train.sparkSession, tasks))


def compute_ranking_metrics(
    recommendations: DataFrame, liked: DataFrame, n: int
) -> DataFrame:
    """Score top-``n`` recommendations against the ``liked`` user-movie pairs, returning one row.

    ``users`` counts users with a liked movie, ``hits`` the liked recommendations and ``movies`` the
    distinct recommended movies. ``precision`` is ``hits / (users * n)``. ``recall`` and ``ndcg``
    are averaged over users; NDCG discounts each hit by the logarithm of its 1-based ``position``
    and is 1 for an ideal ranking. All three ratios are null if there are no users. Neither input
    may contain duplicate pairs.
    """
    recommendations = materialize(recommendations.select(*RATING_KEYS, "position"))
    user_metrics = (
        liked.select(*RATING_KEYS)
        .join(recommendations.hint("merge"), list(RATING_KEYS), "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("liked"),
            count("position").alias("hits"),
            expr("zeroifnull(sum(1 / log2(position + 1))) AS gain"),
        )
    )
    ideal_dcgs = lit(list(accumulate(1 / math.log2(index + 2) for index in range(n))))
    ideal_dcg = element_at(ideal_dcgs, least("liked", lit(n)).cast("int"))
    totals = user_metrics.agg(
        count("*").alias("users"),
        zeroifnull(F.sum("hits")).alias("hits"),
        avg(col("hits") / col("liked")).alias("recall"),
        avg(col("gain") / ideal_dcg).alias("ndcg"),
    )
    movie_count = (
        recommendations.agg(count_distinct("movie_id")).scalar().alias("movies")
    )
    precision = try_divide("hits", col("users") * n).alias("precision")
    return totals.select("users", "hits", movie_count, precision, "recall", "ndcg")
