"""Rating analysis job: prepare, split, explore and model. Each stage can also run independently."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.columns import append_rows
from starsift.operators.matching import require_unique
from starsift.operators.splits import StoredSplits, verify_known_keys
from starsift.operators.summaries import count_and_sum
from starsift.plans.concurrency import run_concurrently
from starsift.plans.scratch import materialize_if_large, temporary_tables
from starsift.ratings import exploration, tuning
from starsift.ratings.bias import (
    MOVIE_USER_KEYS,
    MOVIE_USER_YEAR_GENRE_KEYS,
    build_movie_effect_histogram,
)
from starsift.ratings.catalogue import (
    ENRICHED_COLUMNS,
    Catalogue,
    find_implausible_years,
    deduplicate_movies,
)
from starsift.ratings.sets import RATING_KEYS, write_splits
from starsift.sources import lines
from starsift.sources.archives import (
    explode_member_lines,
    find_repaired_members,
    extract_archives,
    unreadable_archives,
)
from starsift.sources.store import VersionedStore, Version
from starsift.sources.tables import read_files

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"


class PreparedData(NamedTuple):
    """The enriched ratings and the movie catalogue they were joined with."""

    ratings: DataFrame
    catalogue: Catalogue


def run_on_folder(
    spark: SparkSession,
    input_dir: str,
    overrides: DataFrame,
    output_dir: str,
    prepare_only: bool = False,
) -> DataFrame:
    """Run the full job, or only the prepare stage, on a directory of zip archives."""
    archives = read_files(spark, input_dir, "rating_archives")
    with VersionedStore(spark, output_dir).commit() as out:
        if prepare_only:
            return prepare(archives, overrides, out).ratings
        return run(archives, overrides, out)


def run(archives: DataFrame, overrides: DataFrame, out: Version) -> DataFrame:
    """Run all four stages on the zipped exports and return the model comparison."""
    ratings, catalogue = prepare(archives, overrides, out)
    stored = split(ratings.select(lines.RATING_COLUMNS), out)
    comparison, _ = run_concurrently(
        out.spark,
        [
            partial(compare_models, stored, catalogue, out),
            partial(write_exploration_tables, stored.sets.development, catalogue, out),
        ],
    )
    return comparison


@temporary_tables()
def prepare(archives: DataFrame, overrides: DataFrame, out: Version) -> PreparedData:
    """Parse, enrich and correct the ratings, quarantining unreadable archives and bad lines."""
    blocks, _ = run_concurrently(
        out.spark,
        [
            partial(extract_archives, archives, [RATINGS_MEMBER, MOVIES_MEMBER]),
            partial(require_unique, overrides, "movie_id"),
        ],
    )
    rating_lines = explode_member_lines(blocks, RATINGS_MEMBER)
    movie_lines = explode_member_lines(blocks, MOVIES_MEMBER)
    movies = out.write_all(
        {
            "catalogue": deduplicate_movies(lines.parse_movies(movie_lines)),
            "unreadable_archives": unreadable_archives(blocks),
            "repaired_members": find_repaired_members(blocks),
            "bad_rating_lines": lines.bad_rating_lines(rating_lines),
            "bad_movie_lines": lines.bad_movie_lines(movie_lines),
        }
    )["catalogue"]

    catalogue = Catalogue(movies, overrides)
    enriched = catalogue.enrich(lines.parse_ratings(rating_lines))
    prepared = out.write(
        "prepared_ratings", enriched.select(*ENRICHED_COLUMNS, "rated_at")
    )
    # The audit parses years from the titles, so it reports the values before overrides are applied.
    out.write("release_year_audit", find_implausible_years(prepared, movies))
    return PreparedData(prepared, catalogue)


def split(ratings: DataFrame, out: Version) -> StoredSplits:
    """Write the three splits and verify that no rows are lost and that train covers every key."""
    stored = write_splits(ratings, out)
    verify_known_keys(stored.sets.labelled(), RATING_KEYS)
    return stored


@temporary_tables()
def write_exploration_tables(
    development: DataFrame, catalogue: Catalogue, out: Version
) -> DataFrame:
    """Write exploratory analysis tables for the non-validation ratings and return the overview."""

    def build_movie_totals() -> DataFrame:
        return catalogue.describe(
            materialize_if_large(exploration.aggregate_movie_totals(development))
        )

    aggregates = out.write_all(
        {
            "level_tallies": count_and_sum(development, "rating", "rating"),
            "movie_tallies": build_movie_totals,
            "user_means": exploration.user_means(development),
        }
    )
    rating_levels, movies, users = aggregates.values()
    tables = {
        "exploration_report": exploration.build_overview(rating_levels, movies, users),
        "column_summary": partial(exploration.profile_columns, development, movies),
        "user_activity": partial(exploration.rank_users, users),
        "user_activity_summary": partial(exploration.summarize_users, users),
        "ratings_per_title_histogram": partial(
            exploration.title_popularity_histogram, movies
        ),
        "ratings_per_user_histogram": partial(
            exploration.user_activity_histogram, users
        ),
        "movie_age_trend": partial(exploration.fit_age_trend, movies),
        "movie_age_confidence_band": partial(
            exploration.fit_age_trend_with_band, movies
        ),
        "user_rating_trend": partial(exploration.fit_user_trend, users),
        "user_rating_spline": partial(exploration.fit_user_spline, users),
    }
    return out.write_all(tables)["exploration_report"]


@temporary_tables()
def compare_models(
    stored: StoredSplits, catalogue: Catalogue, out: Version
) -> DataFrame:
    """Fit and tune the five bias models, then append the final validation score.

    The models are nested, so fitting the largest once over the penalty grid scores all of them.
    """
    (train, test, _), buckets = stored
    grid = tuning.fit_bias_grid(
        train, MOVIE_USER_YEAR_GENRE_KEYS, catalogue=catalogue, buckets=buckets
    )
    errors = out.write_all(
        {
            "test_errors": partial(grid.errors, test),
            "movie_effect_histogram": partial(
                build_movie_effect_histogram, grid.tallies, grid.mu
            ),
        }
    )["test_errors"]
    full_model_sweep = tuning.get_penalty_curve(errors, len(MOVIE_USER_YEAR_GENRE_KEYS))

    def build_comparison() -> DataFrame:
        penalty = tuning.get_best_penalty(full_model_sweep)
        final_errors = tuning.compute_validation_errors(
            stored.sets, penalty, ["validation"], grid.hot
        )
        final_errors = final_errors.withColumnRenamed("fit_on", "method").drop(
            "fitted_rows"
        )
        return append_rows(tuning.build_leaderboard(errors), final_errors)

    tables = {
        "model_comparison": build_comparison,
        "penalty_sweep_two_effects": tuning.get_penalty_curve(
            errors, len(MOVIE_USER_KEYS)
        ),
        "penalty_sweep_four_effects": full_model_sweep,
    }
    return out.write_all(tables)["model_comparison"]
