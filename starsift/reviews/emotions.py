"""Lexicon-based counts of eight emotions and two polarities.

Unlike the term table, this keeps stop words, and counts each distinct word of a review once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr, posexplode_outer

from starsift.functions.text import plain_words
from starsift.operators.summaries import pivot_counts
from starsift.plans.joins import lookup_join

# The categories of an emotion lexicon, in reporting order.
CATEGORIES = (
    "anger",
    "anticipation",
    "disgust",
    "fear",
    "joy",
    "sadness",
    "surprise",
    "trust",
    "negative",
    "positive",
)
_CATEGORY_SUMS = [
    f"zeroifnull(sum({category})) AS {category}" for category in CATEGORIES
]


def count_emotions(
    reviews: DataFrame, lexicon: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count the ``reviews`` in each group and their lexicon matches in each category.

    This is a single aggregation, so it also works on a stream. Reviews with no match or no text
    are included in ``reviews`` and add zero to every category.
    """
    distinct_words = array_distinct(plain_words("text"))
    tokens = reviews.select(
        *by, posexplode_outer(distinct_words).alias("_index", "word")
    )
    # Keep each review's first token even if unmatched, so that every review is counted once.
    is_first_token = "zeroifnull(_index) = 0"
    category_flags = pivot_counts(lexicon.distinct(), "word", "sentiment", CATEGORIES)
    return (
        lookup_join(tokens, category_flags, "word")
        .filter(f"{is_first_token} OR positive IS NOT NULL")
        .groupBy(*by)
        .agg(expr(f"count_if({is_first_token}) AS reviews"), *map(expr, _CATEGORY_SUMS))
    )


def with_net_score(counts: DataFrame) -> DataFrame:
    """Add ``score`` as positive minus negative matches. It is unrelated to the star score."""
    return counts.withColumn("score", expr("positive - negative"))


def count_emotions_per_review(
    reviews: DataFrame, lexicon: DataFrame, row_key: Sequence[str] = ("review_id",)
) -> DataFrame:
    """Return each review's key, ten category counts and net ``score``."""
    return with_net_score(count_emotions(reviews, lexicon, row_key).drop("reviews"))


def compute_corpus_totals(counts: DataFrame) -> DataFrame:
    """Sum any table of category counts into a ``total`` per ``category`` and for the net score."""
    totals = with_net_score(counts.selectExpr(*_CATEGORY_SUMS))
    return totals.unpivot([], totals.columns, "category", "total")


def build_emotion_profile(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot :func:`count_emotions` to a row per group and ``category``, adding ``per_review``."""
    unpivoted = counts.unpivot([*by, "reviews"], list(CATEGORIES), "category", "total")
    return unpivoted.selectExpr(
        *by, "category", "reviews", "total", "total / reviews AS per_review"
    )
