"""Exploratory rating queries: profiles, counts, rankings, histograms and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starsift.jobs import rating_study
from starsift.operators import summaries
from starsift.plans.scratch import materialize_if_large
from starsift.plans.sizing import repartition_if_small
from starsift.queries import common_sql as sql
from starsift.queries.rating_intake import ENRICH_RATINGS_SQL
from starsift.ratings import exploration
from starsift.ratings.catalogue import Catalogue
from starsift.ratings.sets import RATING_KEYS, get_development_ratings
from starsift.sources.store import VersionedStore
from starsift.sources.tables import read_table

_USERS_CTE = f"""{sql.RATED},
users AS (SELECT user_id, count(*) AS n, avg(rating) AS avg_rating FROM rated GROUP BY ALL)"""


def _load_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    movie_totals = exploration.aggregate_movie_totals(
        read_table(spark, data_dir, "ratings")
    )
    return Catalogue.read(spark, data_dir).describe(materialize_if_large(movie_totals))


def _load_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.user_means(read_table(spark, data_dir, "ratings"))


def rating_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the enriched ratings: null count, range, exact quartiles and mean."""
    ratings = read_table(spark, data_dir, "ratings")
    counts = materialize_if_large(summaries.value_counts(ratings, "movie_id"))
    return exploration.profile_columns(
        ratings, Catalogue.read(spark, data_dir).describe(counts)
    )


RATING_COLUMN_SUMMARY_SQL = f"""
WITH enriched AS ({ENRICH_RATINGS_SQL})
SELECT column_name, count(*) AS n, count(*) - count(value) AS n_missing, {sql.STATISTICS}
FROM (SELECT COLUMNS(* EXCLUDE (title, genres))::DOUBLE FROM enriched)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(*) AS n, count(*) - count(value) AS n_missing
FROM enriched UNPIVOT INCLUDE NULLS (value FOR column_name IN (title, genres))
GROUP BY column_name"""


def approx_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate one-pass profile of the ratings; ``n`` counts non-null values."""
    profile = summaries.approx_summarize_columns(
        repartition_if_small(read_table(spark, data_dir, "ratings"), *RATING_KEYS)
    )
    return profile.withColumn("n", expr("n - n_missing"))


def rating_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of users, movies and genre combinations in the ratings."""
    tables = (read_table(spark, data_dir, name) for name in ("ratings", "movies"))
    return exploration.count_distinct_keys(*tables)


RATING_DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT user_id) AS unique_users, count(DISTINCT movie_id) AS unique_movies,
       count(DISTINCT [genres]) AS unique_genres
FROM ratings LEFT JOIN movies USING (movie_id)"""


def rating_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings at each star level."""
    return summaries.value_counts(read_table(spark, data_dir, "ratings"), "rating")


RATING_LEVEL_COUNTS_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY ALL"


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per genre, with the genre's rank by each."""
    return exploration.rank_genres(_load_movie_totals(spark, data_dir))


GENRE_STATS_SQL = f"""
WITH {sql.RATED}
SELECT genre, count(*) AS n, avg(rating) AS avg_rating,
       row_number() OVER (ORDER BY n DESC, genre NULLS LAST)::INT AS count_position,
       row_number() OVER (ORDER BY round(avg_rating, 9), genre NULLS LAST)::INT AS rating_position
FROM (SELECT rating, {sql.EXPLODED_GENRES} AS genre FROM rated LEFT JOIN movies USING (movie_id))
GROUP BY genre"""


def genre_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a spline of rating against year for each genre, with a 95% confidence band."""
    tables = (read_table(spark, data_dir, name) for name in ("ratings", "movies"))
    return exploration.fit_genre_trends(*tables)


def approx_distinct_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact rating count and approximate distinct user and movie counts per genre."""
    ratings = repartition_if_small(read_table(spark, data_dir, "ratings"), *RATING_KEYS)
    return exploration.estimate_distinct_by_genre(
        ratings, read_table(spark, data_dir, "movies")
    )


def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each movie age."""
    return exploration.mean_rating_by_age(_load_movie_totals(spark, data_dir))


RATING_BY_MOVIE_AGE_SQL = f"""
WITH {sql.RATED}, {sql.CATALOGUE}
SELECT movie_age, count(*) AS n, avg(rating) AS avg_rating
FROM {sql.with_catalogue_columns("rated")} GROUP BY ALL"""


def movie_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve of mean rating against movie age."""
    return exploration.fit_age_trend(_load_movie_totals(spark, data_dir))


_AGE_POINTS_CTE = f"""
points AS (
    SELECT movie_age::DOUBLE AS x, avg_rating AS y
    FROM ({RATING_BY_MOVIE_AGE_SQL}) WHERE movie_age IS NOT NULL)"""
_CURVE_SQL = "SELECT point, origin AS x, fitted FROM grid LEFT JOIN fits USING (origin)"

MOVIE_AGE_TREND_SQL = f"WITH {_AGE_POINTS_CTE}, {sql.local_fits()} {_CURVE_SQL}"


def movie_age_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve of mean rating against movie age, with a 95% confidence band."""
    return exploration.fit_age_trend_with_band(_load_movie_totals(spark, data_dir))


MOVIE_AGE_CONFIDENCE_BAND_SQL = f"""
WITH {_AGE_POINTS_CTE}, {sql.local_fits("SELECT origin FROM grid UNION SELECT x FROM points")},
residual_maker AS (
    SELECT origin, x, (origin = x)::INT - w AS r
    FROM weights WHERE origin IN (SELECT x FROM points)),
m AS (
    SELECT one.origin = other.origin AS is_diagonal, sum(one.r * other.r) AS entry
    FROM residual_maker one JOIN residual_maker other USING (x) GROUP BY one.origin, other.origin),
misses AS (
    SELECT sum((y - fitted) ^ 2) AS rss, count(fitted) = count(*) AS all_are_fitted
    FROM points LEFT JOIN fits ON origin = x),
freedom AS (
    SELECT rss / trace AS noise, trace ^ 2 / squares AS df
    FROM misses, (SELECT sum(entry) FILTER (is_diagonal) AS trace, sum(entry ^ 2) AS squares FROM m)
    WHERE all_are_fitted AND trace >= 1e-9),
{sql.T_CRITICAL_VALUE}
SELECT point, origin AS x, fitted, sqrt(noise * gain) AS se, df,
       fitted - t * se AS lower, fitted + t * se AS upper
FROM grid LEFT JOIN fits USING (origin) LEFT JOIN freedom ON true LEFT JOIN student ON true"""


def ratings_per_title_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin, log-scale histogram of the number of ratings per title."""
    return exploration.title_popularity_histogram(_load_movie_totals(spark, data_dir))


RATINGS_PER_TITLE_HISTOGRAM_SQL = f"""
WITH {sql.RATED},
points AS (SELECT log10(count(*)) AS x FROM rated LEFT JOIN movies USING (movie_id) GROUP BY title),
{sql.histogram("points", 100, "titles")}"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by rating count and include their mean rating."""
    return exploration.rank_users(_load_user_means(spark, data_dir))


USER_ACTIVITY_SQL = f"""
WITH {_USERS_CTE} SELECT *, row_number() OVER (ORDER BY n DESC, user_id) AS position FROM users"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for user id, rating count and mean rating across users."""
    return exploration.summarize_users(_load_user_means(spark, data_dir))


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {_USERS_CTE}
SELECT column_name, count(*) AS users, {sql.STATISTICS}
FROM (SELECT COLUMNS(*)::DOUBLE FROM users) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name"""


def ratings_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin, log-scale histogram of the number of ratings per user."""
    return exploration.user_activity_histogram(_load_user_means(spark, data_dir))


RATINGS_PER_USER_HISTOGRAM_SQL = f"""
WITH {_USERS_CTE}, points AS (SELECT log10(n) AS x FROM users),
{sql.histogram("points", 100, "users")}"""


def user_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve of user id against mean rating over all users."""
    return exploration.fit_user_trend(_load_user_means(spark, data_dir))


USER_RATING_TREND_SQL = f"""
WITH {_USERS_CTE}, points AS (SELECT avg_rating AS x, user_id::DOUBLE AS y FROM users),
{sql.local_fits()} {_CURVE_SQL}"""


def user_rating_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confidence band of the user LOESS curve, using finely binned mean ratings."""
    return exploration.fit_user_trend_with_band(_load_user_means(spark, data_dir))


def user_rating_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalised spline of user id against mean rating, with a 95% confidence band."""
    return exploration.fit_user_spline(_load_user_means(spark, data_dir))


def rating_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration tables for ratings outside the validation set and return a summary."""
    development = get_development_ratings(read_table(spark, data_dir, "ratings"))
    with VersionedStore(spark, output_dir).commit() as writer:
        return rating_study.write_exploration_tables(
            development, Catalogue.read(spark, data_dir), writer
        )


RATING_EXPLORATION_REPORT_SQL = f"""
WITH {sql.SPLITS}, {sql.CATALOGUE}, explored AS {sql.with_catalogue_columns("development")}
SELECT section, label, count(*) AS n, avg(rating) AS avg_rating
FROM (SELECT 'total' AS section, 'ratings' AS label, rating FROM explored
      UNION ALL SELECT 'level', printf('%.1f', rating), rating FROM explored
      UNION ALL SELECT 'movie_age', movie_age::VARCHAR, rating FROM explored
      UNION ALL SELECT 'genre', {sql.EXPLODED_GENRES}, rating FROM explored)
GROUP BY section, label
UNION ALL SELECT 'distinct', 'users', count(DISTINCT user_id), NULL FROM explored
UNION ALL SELECT 'distinct', 'movies', count(DISTINCT movie_id), NULL FROM explored
UNION ALL SELECT 'distinct', 'genres', count(DISTINCT [genres]), NULL FROM explored"""
