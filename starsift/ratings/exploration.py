"""Summary tables for exploratory analysis of ratings.

Nearly all of them start from per-movie or per-user aggregates. Partial aggregation reduces even the
most popular movie to one row per task, so the downstream catalogue join and genre explode process
one row per movie and avoid skew.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, format_string, lit

from starsift.operators.columns import append_rows
from starsift.operators.histograms import histogram_by_bins
from starsift.operators.ranking import add_row_number_small, add_row_number_distributed
from starsift.operators.smoothing import loess_trend
from starsift.operators.spline_groups import spline_trends_by_group
from starsift.operators.splines import spline_trend
from starsift.operators.summaries import (
    STATISTICS,
    distinct_counts,
    estimate_distinct,
    group_mean,
    roll_up_means,
    summarize_columns,
    count_and_sum,
    value_counts,
)
from starsift.operators.trend_bands import loess_trend_with_band
from starsift.plans.concurrency import run_concurrently
from starsift.ratings.catalogue import (
    ENRICHED_COLUMNS,
    join_movies,
    explode_genres,
    with_rating_year,
)
from starsift.ratings.sets import drop_null_ratings

POPULARITY_BINS = 100
# Bin count for the confidence band over users' mean ratings; each bin is under 0.01 stars wide.
USER_BAND_BINS = 1024
_DAY_SECONDS = 86_400
_YEAR_DAYS = 365.2425
_EPOCH_YEAR = 1970
# Means and effects that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 9


def aggregate_movie_totals(ratings: DataFrame, *by: str) -> DataFrame:
    """Aggregate the rating count ``n`` and sum ``total`` per movie and ``by`` columns."""
    return count_and_sum(drop_null_ratings(ratings), ["movie_id", *by], "rating")


def user_means(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count ``n`` and ``avg_rating``."""
    return group_mean(drop_null_ratings(ratings), "user_id", "rating")


def profile_columns(ratings: DataFrame, movie_counts: DataFrame) -> DataFrame:
    """Compute exact statistics for every column of the enriched table without building it.

    Movie columns are profiled from ``movie_counts``: movie attributes with their rating count ``n``.
    """
    rating_columns = ["user_id", "rating", "rating_year"]
    movie_columns = [name for name in ENRICHED_COLUMNS if name not in rating_columns]
    tasks = [
        partial(summarize_columns, with_rating_year(ratings), rating_columns),
        partial(summarize_columns, movie_counts, movie_columns, weight="n"),
    ]
    return append_rows(*run_concurrently(ratings.sparkSession, tasks))


def count_distinct_keys(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the distinct users, movies and genre combinations in the ratings, returning one row."""
    user_count = ratings.agg(count_distinct("user_id")).scalar()
    rated_movies = (
        ratings.select("movie_id").distinct().join(movies, "movie_id", "left")
    )
    counts = distinct_counts(
        rated_movies, {"unique_movies": "movie_id", "unique_genres": "genres"}
    )
    return counts.select(user_count.alias("unique_users"), "*")


def estimate_distinct_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each genre's rating count ``n`` and approximate distinct user and movie counts."""
    return (
        explode_genres(join_movies(drop_null_ratings(ratings), movies, "genres"))
        .groupBy("genre")
        .agg(
            count("*").alias("n"),
            estimate_distinct("user_id").alias("unique_users"),
            estimate_distinct("movie_id").alias("unique_movies"),
        )
    )


def genre_means(movie_tallies: DataFrame, *by: str) -> DataFrame:
    """Return the rating count and mean per genre and ``by`` columns.

    A rating counts towards each of its movie's genres.
    """
    return roll_up_means(explode_genres(movie_tallies), [*by, "genre"], "avg_rating")


def rank_genres(movie_tallies: DataFrame) -> DataFrame:
    """Rank :func:`genre_means` by descending rating count and by ascending mean rating."""
    ranked_by_count = add_row_number_small(
        genre_means(movie_tallies), ["-n", "genre"], "count_position"
    )
    rating_order = [F.round("avg_rating", TIE_DECIMALS), "genre"]
    return add_row_number_small(ranked_by_count, rating_order, "rating_position")


def fit_genre_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Fit a spline of rating against rating date for each genre, with a 95% confidence band.

    ``x`` is the date as a fractional year. Every rating with a timestamp is one data point in each
    of its movie's genres.
    """
    year = floor(col("rated_at") / _DAY_SECONDS) / _YEAR_DAYS + _EPOCH_YEAR
    ratings_with_year = drop_null_ratings(ratings).select(
        "movie_id", "rating", year.alias("year")
    )
    genre_ratings = explode_genres(join_movies(ratings_with_year, movies, "genres"))
    return spline_trends_by_group(genre_ratings, "year", "rating", "genre")


def mean_rating_by_age(movie_tallies: DataFrame) -> DataFrame:
    """Return the rating count and mean per ``movie_age``."""
    return roll_up_means(movie_tallies, "movie_age", "avg_rating")


def fit_age_trend(movie_tallies: DataFrame) -> DataFrame:
    """Fit a LOESS curve of mean rating against movie age, with one data point per age."""
    return loess_trend(mean_rating_by_age(movie_tallies), "movie_age", "avg_rating")


def fit_age_trend_with_band(movie_tallies: DataFrame) -> DataFrame:
    """Fit the :func:`fit_age_trend` curve with its standard error and 95% confidence band."""
    return loess_trend_with_band(
        mean_rating_by_age(movie_tallies), "movie_age", "avg_rating"
    )


def title_popularity_histogram(movie_tallies: DataFrame) -> DataFrame:
    """Build a log-scale histogram of ratings per title. Movies that share a title count as one."""
    title_counts = value_counts(movie_tallies, "title", weight="n")
    histogram = histogram_by_bins(title_counts, "n", POPULARITY_BINS, log10=True)
    return histogram.withColumnRenamed("n", "titles")


def rank_users(users: DataFrame) -> DataFrame:
    """Add a ``position`` to the output of :func:`user_means`, by descending rating count."""
    return add_row_number_distributed(users, ["-n", "user_id"])


def summarize_users(users: DataFrame) -> DataFrame:
    """Compute summary statistics for the ID, rating count and mean from :func:`user_means`."""
    return summarize_columns(users).select(
        "column_name", col("n").alias("users"), *STATISTICS
    )


def user_activity_histogram(users: DataFrame) -> DataFrame:
    """Build a log-scale histogram of ratings per user."""
    histogram = histogram_by_bins(users, "n", POPULARITY_BINS, log10=True)
    return histogram.withColumnRenamed("n", "users")


def fit_user_trend(users: DataFrame) -> DataFrame:
    """Fit a LOESS curve of user ID against mean rating, to see if newer users rate differently."""
    return loess_trend(users, "avg_rating", "user_id")


def fit_user_trend_with_band(users: DataFrame) -> DataFrame:
    """Fit the :func:`fit_user_trend` curve on finely binned means, with a 95% confidence band."""
    return loess_trend_with_band(users, "avg_rating", "user_id", bins=USER_BAND_BINS)


def fit_user_spline(users: DataFrame) -> DataFrame:
    """Fit a spline of user ID against mean rating, with a 95% confidence band.

    The smoothing parameter is selected automatically from the data.
    """
    return spline_trend(users, "avg_rating", "user_id")


def build_overview(
    level_totals: DataFrame, movie_tallies: DataFrame, users: DataFrame
) -> DataFrame:
    """Build a summary table keyed by ``section`` and ``label``.

    It covers the overall total, distinct key counts, and ratings by level, movie age and genre.
    """

    def build_section(name: str, label: Column, means: DataFrame) -> DataFrame:
        return means.select(
            lit(name).alias("section"),
            label.cast("string").alias("label"),
            "n",
            "avg_rating",
        )

    def build_distinct_section(df: DataFrame, **columns: str) -> DataFrame:
        counts = distinct_counts(df, columns).unpivot([], list(columns), "label", "n")
        return build_section(
            "distinct", col("label"), counts.withColumn("avg_rating", lit(None))
        )

    levels = level_totals.withColumn("level", format_string("%.1f", "rating"))
    return append_rows(
        build_section(
            "total", lit("ratings"), roll_up_means(level_totals, [], "avg_rating")
        ),
        build_section(
            "level", col("level"), roll_up_means(levels, "level", "avg_rating")
        ),
        build_section("movie_age", col("movie_age"), mean_rating_by_age(movie_tallies)),
        build_section("genre", col("genre"), genre_means(movie_tallies)),
        build_distinct_section(users, users="user_id"),
        build_distinct_section(movie_tallies, movies="movie_id", genres="genres"),
    )
