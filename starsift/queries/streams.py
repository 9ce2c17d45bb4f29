"""Streaming queries that process all available input and return the current result table.

Rerunning a query with the same ``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import common_sql as sql
from starsift.queries.review_sentiment import PRODUCT_SENTIMENT_SQL
from starsift.ratings.bias import MOVIE_USER_KEYS, BiasModel, fit_bias_model
from starsift.ratings.catalogue import Catalogue
from starsift.sources.store import VersionedStore
from starsift.sources.tables import read_table, stream_table
from starsift.streaming import ratings, reviews


def stream_rating_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each rating line exactly once and return the cumulative enriched ratings table."""
    store = VersionedStore(spark, output_dir)
    line_stream = stream_table(spark, data_dir, "rating_lines")
    ratings.ingest_rating_lines(
        line_stream, Catalogue.read(spark, data_dir), store
    ).awaitTermination()
    return ratings.read_ingested_ratings(store)


STREAM_RATING_INGEST_SQL = f"""
WITH {sql.VALID_LINES}, {sql.CATALOGUE}
SELECT line_id, user_id, movie_id, rating, title, genres, {sql.RATING_YEAR} AS rating_year,
       movie_year, movie_age
FROM {sql.with_catalogue_columns("good_lines")}"""


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the running rating count, mean and regularized effect for each movie."""
    store = VersionedStore(spark, output_dir)
    ratings.track_movie_effects(
        stream_table(spark, data_dir, "ratings"), store
    ).awaitTermination()
    return ratings.read_movie_effects(store)


STREAM_MOVIE_EFFECTS_SQL = f"""
WITH {sql.RATED}
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating,
       round(sum(rating - (SELECT avg(rating) FROM rated)) / (n + 2), 9) AS b_i
FROM rated GROUP BY movie_id"""


def stream_yearly_genre_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running rating counts and means per year and genre, including late-arriving data."""
    store = VersionedStore(spark, output_dir)
    rating_stream = stream_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    ratings.track_genres_by_year(rating_stream, movies, store).awaitTermination()
    return ratings.read_genres_by_year(store)


STREAM_YEARLY_GENRE_STATS_SQL = f"""
WITH {sql.RATED}
SELECT rating_year, genre, count(*) AS n, avg(rating) AS avg_rating
FROM (SELECT rating, {sql.RATING_YEAR} AS rating_year, {sql.EXPLODED_GENRES} AS genre
      FROM rated LEFT JOIN movies USING (movie_id) WHERE rated_at IS NOT NULL)
GROUP BY ALL"""


def stream_prediction_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the monthly RMSE of a fixed bias model on incoming rating lines.

    The model is fitted and saved on the first run, so restarts score with the same model.
    """
    store = VersionedStore(spark, output_dir)
    model_store = VersionedStore(spark, f"{store.path}/model")
    if model_store.is_empty():
        with model_store.commit() as out:
            fit_bias_model(read_table(spark, data_dir, "ratings")).save(out)
    line_stream = stream_table(spark, data_dir, "rating_lines")
    ratings.track_prediction_error(
        line_stream, BiasModel.load(model_store.latest()), store
    ).awaitTermination()
    return ratings.read_prediction_error(store)


STREAM_PREDICTION_ERROR_SQL = f"""
WITH {sql.RATED}, {sql.VALID_LINES}, {sql.bias_model("model", "rated", "good_lines", MOVIE_USER_KEYS)}
SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month, count(*) AS n,
       count(*) - count(prediction) AS n_missing, {sql.RMSE} AS rmse
FROM model WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY month"""


def stream_product_emotions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each product's running emotion totals and count of undecodable raw reviews."""
    store = VersionedStore(spark, output_dir)
    body_stream = stream_table(spark, data_dir, "review_bodies")
    lexicon = read_table(spark, data_dir, "emotion_lexicon")
    reviews.track_product_emotions(body_stream, lexicon, store).awaitTermination()
    return reviews.read_product_emotions(store)


STREAM_PRODUCT_EMOTIONS_SQL = f"""
WITH decoded AS (
    SELECT review_id, productid, score,
           regexp_replace(try(decode(body)), '<[^>]+>', '', 'g') AS text
    FROM review_bodies WHERE productid IS NOT NULL AND score IS NOT NULL AND body IS NOT NULL),
{sql.emotion_counts("decoded")}
SELECT productid, count(*) AS reviews, count(*) FILTER (is_unreadable) AS unreadable,
       {sql.EMOTION_SUMS}, sum(positive - negative)::BIGINT AS score
FROM emotions GROUP BY productid"""


def stream_product_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the running negative, positive and net sentiment for each product."""
    store = VersionedStore(spark, output_dir)
    review_stream = stream_table(spark, data_dir, "reviews")
    word_lists = (
        read_table(spark, data_dir, name) for name in ("stop_words", "polarity_lexicon")
    )
    reviews.track_product_sentiment(
        review_stream, *word_lists, store
    ).awaitTermination()
    return reviews.read_product_sentiment(store)


STREAM_PRODUCT_SENTIMENT_SQL = PRODUCT_SENTIMENT_SQL
