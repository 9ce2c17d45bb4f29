"""Streaming jobs for ratings.

No job sets a watermark, so late ratings are never dropped. The only state is the stored sums, which
each micro-batch updates incrementally, so the cost of a batch is proportional to its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import epoch_month
from starsift.operators.summaries import roll_up_means
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize
from starsift.plans.sizing import literal_table
from starsift.ratings.bias import DEFAULT_PENALTY, BiasModel, mean_from_totals
from starsift.ratings.catalogue import (
    ENRICHED_COLUMNS,
    Catalogue,
    explode_genres,
    with_rating_year,
)
from starsift.ratings.errors import squared_errors
from starsift.ratings.exploration import TIE_DECIMALS, aggregate_movie_totals
from starsift.sources.changes import ChangeLog, sum_by
from starsift.sources.lines import bad_rating_lines, parse_ratings
from starsift.sources.store import VersionedStore
from starsift.streaming.sinks import write_changes, write_stream

_INGESTED_SCHEMA = (
    "line_id bigint, user_id bigint, movie_id bigint, rating double, title string, genres string, "
    "rating_year int, movie_year int, movie_age int"
)


def ingest_rating_lines(
    lines: DataFrame,
    catalogue: Catalogue,
    store: VersionedStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich and append valid lines to ``ratings``, and quarantine the rest in ``bad_lines``."""

    def build_tables(batch_df: DataFrame) -> dict[str, DataFrame]:
        enriched = catalogue.enrich(parse_ratings(batch_df))
        return {
            "ratings": enriched.select("line_id", *ENRICHED_COLUMNS),
            "bad_lines": bad_rating_lines(batch_df),
        }

    return write_stream(lines, store, build_tables, interval, replace=False)


def read_ingested_ratings(store: VersionedStore) -> DataFrame:
    """Read all ratings written by :func:`ingest_rating_lines`; empty before the first commit."""
    if store.is_empty():
        return literal_table(store.spark, [], _INGESTED_SCHEMA)
    return store.read_appended("ratings")


def track_movie_effects(
    ratings: DataFrame, store: VersionedStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain each movie's rating count and sum. Each batch writes only its own deltas."""
    return write_changes(
        ratings, _movie_stats_log(store), aggregate_movie_totals, interval
    )


def read_movie_effects(
    store: VersionedStore, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute movie effects on read, since each rating shifts the global mean and every effect."""
    totals = _movie_stats_log(store).read()
    effect = (col("total") - col("n") * mean_from_totals(totals)) / (col("n") + penalty)
    return totals.select(
        "movie_id",
        "n",
        expr("total / n").alias("avg_rating"),
        F.round(effect, TIE_DECIMALS).alias("b_i"),
    )


def _movie_stats_log(store: VersionedStore) -> ChangeLog:
    schema = "movie_id bigint, n bigint, total double"
    return ChangeLog(store, "movie_tallies", schema, sum_by("movie_id"))


def track_genres_by_year(
    ratings: DataFrame,
    movies: DataFrame,
    store: VersionedStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain rating counts and sums by genre and by the year the rating was made."""

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        totals = aggregate_movie_totals(
            with_rating_year(batch_df.dropna(subset="rated_at")), "rating_year"
        )
        totals = materialize(totals)
        # Semi-join first so that a small batch does not shuffle the large catalogue.
        batch_movies = lookup_join(
            movies.select("movie_id", "genres"), totals, "movie_id", "left_semi"
        )
        per_genre = explode_genres(
            totals.join(batch_movies, "movie_id", "left").drop("movie_id")
        )
        return change_log.combine(per_genre)

    change_log = _genre_stats_log(store)
    return write_changes(ratings, change_log, compute_changes, interval)


def read_genres_by_year(store: VersionedStore) -> DataFrame:
    """Return the current count and mean rating for each year and genre."""
    return roll_up_means(
        _genre_stats_log(store).read(), ["rating_year", "genre"], "avg_rating"
    )


def _genre_stats_log(store: VersionedStore) -> ChangeLog:
    schema = "rating_year int, genre string, n bigint, total double"
    return ChangeLog(store, "genre_tallies", schema, sum_by("rating_year", "genre"))


def track_prediction_error(
    lines: DataFrame,
    model: BiasModel,
    store: VersionedStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the monthly squared errors of a fixed model.

    The user effects may be too large to broadcast, so each micro-batch is scored with the batch
    code path, including its skew handling.
    """

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        ratings = parse_ratings(batch_df).dropna(subset=["rating", "rated_at"])
        scored = model.predict(ratings).withColumn("month", epoch_month("rated_at"))
        return squared_errors(scored, by=["month"])

    return write_changes(lines, _monthly_errors_log(store), compute_changes, interval)


def read_prediction_error(store: VersionedStore) -> DataFrame:
    """Return each month's rating count ``n``, missing predictions ``n_missing`` and ``rmse``."""
    rmse = expr("sqrt(try_divide(squared_error, n - n_missing))")
    return (
        _monthly_errors_log(store).read().withColumn("rmse", rmse).drop("squared_error")
    )


def _monthly_errors_log(store: VersionedStore) -> ChangeLog:
    schema = "month string, n bigint, n_missing bigint, squared_error double"
    return ChangeLog(store, "monthly_errors", schema, sum_by("month"))
