"""Counts of positive and negative words, per product and per star score.

These tables count *term rows*, so a word counts once per product and star score however often it
is repeated. Pass ``weight="n"`` to count occurrences instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from starsift.operators.ranking import rank_categories, top_n_per_group
from starsift.operators.summaries import pivot_counts, value_counts
from starsift.plans.joins import lookup_join
from starsift.reviews.terms import TERM_KEY, filter_tokens, tokenize

POLARITIES = ("negative", "positive")


def tag_sentiment(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Inner join to the lexicon on ``word``, giving one row for each ``sentiment`` of the word."""
    return lookup_join(
        terms, lexicon.select("word", "sentiment").distinct(), "word", "inner"
    )


def extract_opinion_terms(
    reviews: DataFrame, stop_words: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Build the sentiment-tagged term table from cleaned reviews, batch or streaming.

    The word filters are applied to the lexicon instead of the tokens, and only matching tokens are
    counted, so only a small part of the full term table is shuffled.
    """
    matches = tag_sentiment(tokenize(reviews), filter_tokens(lexicon, stop_words))
    return value_counts(matches, [*TERM_KEY, "sentiment"])


def count_polarity_by_product(
    tagged_terms: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return ``negative`` and ``positive`` counts and net ``sentiment`` per product with a match."""
    counts = pivot_counts(tagged_terms, "productid", "sentiment", POLARITIES, weight)
    return counts.withColumn("sentiment", expr("positive - negative"))


def count_polarity_by_word(
    tagged_terms: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count the products ``n`` that use each opinion word, by sentiment and star score."""
    return value_counts(tagged_terms, ["word", "sentiment", "score"], weight)


def top_opinion_words(word_counts: DataFrame, n: int = 12) -> DataFrame:
    """Return the top ``n`` rows of :func:`count_polarity_by_word` per sentiment, including ties."""
    top_words = top_n_per_group(word_counts, "sentiment", "n", n, "word_rank")
    return top_words.select("sentiment", "word", "score", "n", "word_rank")


def build_opinion_word_chart(top_words: DataFrame) -> DataFrame:
    """Build bar chart data from the output of :func:`top_opinion_words`.

    A word's star scores are stacked into one bar of height ``n``, and its ``position`` on the axis
    is ordered by the mean height of the segments.
    """
    axis_positions = rank_categories(top_words, "word", "n").drop("n")
    bars = value_counts(top_words, ["sentiment", "word"], weight="n")
    return bars.join(axis_positions, "word").select(
        "sentiment", "word", "n", "position"
    )


def mean_stars_by_polarity(word_counts: DataFrame) -> DataFrame:
    """Average the scores in :func:`count_polarity_by_word` per sentiment, with and without weights."""
    return word_counts.groupBy("sentiment").agg(
        count("*").alias("pairs"),
        avg("score").alias("avg_score"),
        expr("sum(double(score) * n) / sum(n)").alias("weighted_avg_score"),
    )
