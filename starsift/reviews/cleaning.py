"""Cleaning, decoding and basic profiling of raw reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from starsift.functions.text import strip_tags, validate_text
from starsift.operators.columns import drop_null_rows
from starsift.operators.histograms import histogram_by_width
from starsift.operators.ranking import add_row_number_small
from starsift.operators.summaries import distinct_counts


def clean(reviews: DataFrame, tag_replacement: str = "") -> DataFrame:
    """Drop reviews with a missing value and strip HTML tags from the text."""
    return drop_null_rows(reviews).withColumn(
        "text", strip_tags("text", tag_replacement)
    )


def decode_bodies(raw_reviews: DataFrame) -> DataFrame:
    """Replace ``body`` with ``text`` and ``status``. Invalid UTF-8 is set to null, not repaired."""
    status = (
        when(isnull("body"), "missing")
        .when(isnull("text"), "invalid")
        .otherwise("valid")
    )
    decoded = raw_reviews.withColumn("text", validate_text("body"))
    return decoded.withColumn("status", status).drop("body")


def count_distinct_values(reviews: DataFrame) -> DataFrame:
    """Return exact distinct counts of products, review texts and star scores."""
    columns = {
        "unique_products": "productid",
        "unique_text": "text",
        "unique_score": "score",
    }
    return distinct_counts(reviews, columns)


def score_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per star score, including empty bins, and rank by frequency as ``position``."""
    counts = histogram_by_width(reviews, "score").selectExpr("int(bin) AS score", "n")
    return add_row_number_small(counts, ["-n", "score"])
