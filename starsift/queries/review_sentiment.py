"""Lexicon-based emotion and sentiment polarity queries for reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import review_study
from starsift.plans.scratch import materialize, temporary_tables
from starsift.queries import common_sql as sql
from starsift.queries.inputs import cleaned_reviews, load_sentiment_terms
from starsift.reviews import emotions, sentiment, stars
from starsift.sources import review_files
from starsift.sources.store import VersionedStore
from starsift.sources.tables import read_table

_EMOTIONS_CTE = f"{sql.CLEANED_REVIEWS}, {sql.emotion_counts('cleaned')}"

_TAGGED_TERMS_CTE = f"""{sql.TERMS},
tagged AS (SELECT DISTINCT * FROM terms JOIN polarity_lexicon USING (word))"""


def _load_reviews_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return cleaned_reviews(spark, data_dir), read_table(
        spark, data_dir, "emotion_lexicon"
    )


def review_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lexicon matches per review for eight emotions and two polarities, with a net score."""
    return emotions.count_emotions_per_review(
        *_load_reviews_and_lexicon(spark, data_dir)
    )


REVIEW_EMOTIONS_SQL = f"""
WITH {_EMOTIONS_CTE}
SELECT review_id, {sql.EMOTION_COLUMNS}, positive - negative AS score FROM emotions"""


def emotion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each emotion count and the net score over the corpus."""
    counts = emotions.count_emotions(*_load_reviews_and_lexicon(spark, data_dir), by=[])
    return emotions.compute_corpus_totals(counts)


EMOTION_TOTALS_SQL = f"""
SELECT * FROM (SELECT {sql.EMOTION_SUMS}, sum(score)::BIGINT AS score FROM ({REVIEW_EMOTIONS_SQL}))
UNPIVOT (total FOR category IN (COLUMNS(*)))"""


def emotions_by_star_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate emotion counts by star score to check the lexicon against customer ratings."""
    counts = emotions.count_emotions(
        *_load_reviews_and_lexicon(spark, data_dir), by=["score"]
    )
    return emotions.build_emotion_profile(counts, by=["score"])


EMOTIONS_BY_STAR_SCORE_SQL = f"""
WITH {_EMOTIONS_CTE}
SELECT stars AS score, category, reviews, total, total / reviews AS per_review
FROM (SELECT stars, count(*) AS reviews, {sql.EMOTION_SUMS} FROM emotions GROUP BY stars)
UNPIVOT (total FOR category IN ({sql.EMOTION_COLUMNS}))"""


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative and positive term rows per product and compute the net sentiment."""
    return sentiment.count_polarity_by_product(load_sentiment_terms(spark, data_dir))


PRODUCT_SENTIMENT_SQL = f"""
WITH {_TAGGED_TERMS_CTE}
SELECT *, positive - negative AS sentiment
FROM (SELECT productid, count(*) FILTER (sentiment = 'negative') AS negative,
             count(*) FILTER (sentiment = 'positive') AS positive
      FROM tagged GROUP BY productid)"""


def word_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per opinion word and star score."""
    return sentiment.count_polarity_by_word(load_sentiment_terms(spark, data_dir))


WORD_SENTIMENT_COUNTS_SQL = f"""
WITH {_TAGGED_TERMS_CTE} SELECT word, sentiment, score, count(*) AS n FROM tagged GROUP BY ALL"""


def top_sentiment_words(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Return the words that contribute most to positive and to negative sentiment."""
    return sentiment.top_opinion_words(word_sentiment_counts(spark, data_dir), n)


TOP_SENTIMENT_WORDS_SQL = f"""
SELECT sentiment, word, score, n,
       rank() OVER (PARTITION BY sentiment ORDER BY n DESC)::INT AS word_rank
FROM ({WORD_SENTIMENT_COUNTS_SQL}) QUALIFY word_rank <= 12"""


def sentiment_word_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data (counts and axis positions) for the top opinion words."""
    return sentiment.build_opinion_word_chart(
        materialize(top_sentiment_words(spark, data_dir))
    )


SENTIMENT_WORD_CHART_SQL = f"""
WITH leaders AS ({TOP_SENTIMENT_WORDS_SQL})
SELECT sentiment, word, sum(n)::BIGINT AS n, position
FROM leaders JOIN (SELECT word, row_number() OVER (ORDER BY avg(n), word)::INT AS position
                   FROM leaders GROUP BY word) USING (word)
GROUP BY ALL"""


def score_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean star score for positive words and for negative words."""
    return sentiment.mean_stars_by_polarity(word_sentiment_counts(spark, data_dir))


SCORE_BY_SENTIMENT_SQL = f"""
SELECT sentiment, count(*) AS pairs, avg(score) AS avg_score,
       sum(score * n) / sum(n) AS weighted_avg_score
FROM ({WORD_SENTIMENT_COUNTS_SQL}) GROUP BY sentiment"""


def review_sentiment_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report corpus emotion totals, net sentiment per product and mean star score per polarity.

    All output tables are saved.
    """
    reviews, lexicon = _load_reviews_and_lexicon(spark, data_dir)
    tagged_terms = materialize(load_sentiment_terms(spark, data_dir))
    with VersionedStore(spark, output_dir).commit() as out:
        return review_study.score_sentiment(reviews, tagged_terms, lexicon, out)[
            "sentiment_report"
        ]


REVIEW_SENTIMENT_REPORT_SQL = f"""
SELECT 'emotion' AS section, category AS label, total::DOUBLE AS value FROM ({EMOTION_TOTALS_SQL})
UNION ALL SELECT 'product', productid, sentiment FROM ({PRODUCT_SENTIMENT_SQL})
UNION ALL SELECT 'mean_score', sentiment, avg_score FROM ({SCORE_BY_SENTIMENT_SQL})"""


def review_star_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict star scores for incoming reviews with a model trained on the existing reviews.

    The model is saved and reloaded for scoring, and its error metrics are saved alongside it.
    """
    records = review_files.parse_records(read_table(spark, data_dir, "review_files"))
    stop_words = read_table(spark, data_dir, "stop_words")
    with temporary_tables(), VersionedStore(spark, output_dir).commit() as out:
        stars.fit_star_model(cleaned_reviews(spark, data_dir), stop_words).save(out)
        new_reviews = materialize(
            review_files.get_accepted_records(records).filter("text IS NOT NULL")
        )
        scored_reviews = (
            stars.StarModel.load(out).predict(new_reviews).drop("productid", "text")
        )
        predictions = out.write("star_predictions", scored_reviews)
        out.write("star_errors", stars.compute_prediction_errors(predictions))
    return predictions
