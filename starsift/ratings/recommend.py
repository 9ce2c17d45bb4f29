"""Top-N recommendations from a bias model, per genre and per user (excluding rated movies)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    row_number,
    split,
)

from starsift.operators.ranking import add_row_number_distributed, top_n_per_group
from starsift.operators.summaries import value_counts
from starsift.plans.joins import lookup_join
from starsift.plans.skew import HotKeys
from starsift.ratings.bias import BiasModel
from starsift.ratings.catalogue import GENRE_SEPARATOR
from starsift.ratings.exploration import TIE_DECIMALS
from starsift.ratings.sets import drop_null_ratings

# The ranking is searched in pages of this many ranks, which bounds the array size in any row.
PAGE_SIZE = 4096


def best_per_genre(model: BiasModel, movies: DataFrame, n: int = 10) -> DataFrame:
    """Return each genre's top ``n`` movies, with ties, by mean plus regularised movie effect."""
    genres = array_distinct(
        array_remove(split("genres", re.escape(GENRE_SEPARATOR)), "")
    )
    candidates = (
        model.effects["movie_id"]
        .join(movies, "movie_id")
        .select(
            explode(genres).alias("genre"),
            "movie_id",
            "title",
            "n",
            (model.mean + col("effect")).alias("adjusted_rating"),
        )
    )
    score = F.round("adjusted_rating", TIE_DECIMALS)
    return top_n_per_group(candidates, "genre", score, n, "movie_rank")


def rank_movies_by_bias(model: BiasModel) -> DataFrame:
    """Rank the model's movies by descending ``effect`` into ``place``, breaking ties by ID."""
    order_by = [F.round("effect", TIE_DECIMALS).desc(), "movie_id"]
    return add_row_number_distributed(
        model.effects["movie_id"].drop("n"), order_by, "place"
    )


def rank_movies_by_popularity(ratings: DataFrame) -> DataFrame:
    """Rank rated movies by descending rating count into ``place``, breaking ties by ID."""
    counts = value_counts(drop_null_ratings(ratings), "movie_id")
    return add_row_number_distributed(counts, ["-n", "movie_id"], "place").drop("n")


def recommend_unseen(
    model: BiasModel, ratings: DataFrame, n: int = 10, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Recommend each user's top ``n`` unrated movies.

    ``model`` must be a movie and user bias model fitted on ``ratings``.
    """
    users = model.effects["user_id"].withColumnRenamed("effect", "user_effect")
    recommendations = select_top_unseen(
        rank_movies_by_bias(model), users, drop_null_ratings(ratings), n, page_size
    )
    prediction = (model.mean + col("effect") + col("user_effect")).alias("prediction")
    return recommendations.select("user_id", "position", "movie_id", prediction)


def select_top_unseen(
    ranking: DataFrame,
    users: DataFrame,
    seen: DataFrame,
    n: int = 10,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Select the top ``n`` rows of ``ranking`` for each user, excluding their ``seen`` movies.

    All users share one ranking, so a user with ``m`` ratings (column ``n`` of ``users``) must have
    ``n`` unseen movies within the first ``m + n`` ranks. Only those ranks are searched, which gives
    an exact result without a cross join of users and movies. ``position`` is 1-based.
    """
    users = users.withColumn("last_place", least(col("n") + n, lit(ranking.count())))
    seen_pairs = seen.select("user_id", "movie_id")
    seen_ranks = lookup_join(
        seen_pairs, ranking.select("movie_id", "place"), "movie_id", "inner"
    )

    unseen_ranks = _first_unseen_ranks_per_page(users, seen_ranks, n, page_size)
    position = row_number().over(Window.partitionBy("user_id").orderBy("place"))
    top_ranks = unseen_ranks.withColumn("position", position).filter(
        col("position") <= n
    )
    hot_ranks = HotKeys(top_ranks, "place", known=col("place") <= page_size)
    return lookup_join(top_ranks, ranking, "place", "inner", hot=hot_ranks).drop(
        "last_place"
    )


def _first_unseen_ranks_per_page(
    users: DataFrame, seen_ranks: DataFrame, n: int, page_size: int
) -> DataFrame:
    """Return the first ``n`` unseen ranks per user and page, up to the user's ``last_place``."""
    seen_per_page = (
        seen_ranks.withColumn("page", expr(f"(place - 1) div {page_size}"))
        .groupBy("user_id", "page")
        .agg(collect_set("place").alias("taken"))
    )
    pages = (
        users.withColumn(
            "page", expr(f"explode(sequence(0, (last_place - 1) div {page_size}))")
        )
        .join(seen_per_page, ["user_id", "page"], "left")
        .withColumn("first", col("page") * page_size + 1)
        .withColumn("taken", expr("coalesce(taken, array())"))
    )
    last_rank_expr = (
        f"least(first + {page_size} - 1, first + size(taken) + {n} - 1, last_place)"
    )
    unseen_expr = (
        f"slice(array_except(sequence(first, {last_rank_expr}), taken), 1, {n})"
    )
    return pages.selectExpr(*users.columns, f"explode({unseen_expr}) AS place")
