"""Loaders for the preprocessed inputs shared by the review queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.sizing import repartition_if_small
from starsift.reviews.cleaning import clean
from starsift.reviews.sentiment import extract_opinion_terms
from starsift.reviews.terms import TERM_KEY, count_terms
from starsift.sources.tables import read_table


def cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete reviews with HTML tags stripped, partitioned for parallel tokenisation."""
    return clean(
        repartition_if_small(read_table(spark, data_dir, "reviews"), "review_id")
    )


def load_term_counts(
    spark: SparkSession, data_dir: str, key: Sequence[str] = TERM_KEY
) -> DataFrame:
    """Load the cleaned reviews and count terms by ``key``, excluding stop words."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return count_terms(cleaned_reviews(spark, data_dir), stop_words, key)


def load_sentiment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the term counts for words that have a sentiment in the polarity lexicon."""
    word_lists = (
        read_table(spark, data_dir, name) for name in ("stop_words", "polarity_lexicon")
    )
    return extract_opinion_terms(cleaned_reviews(spark, data_dir), *word_lists)
