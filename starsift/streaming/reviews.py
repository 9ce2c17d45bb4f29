"""Streaming jobs for reviews. They reuse the batch operators and store each micro-batch's sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.text import strip_tags
from starsift.operators.columns import drop_null_rows
from starsift.reviews.cleaning import clean, decode_bodies
from starsift.reviews.emotions import CATEGORIES, count_emotions, with_net_score
from starsift.reviews.sentiment import count_polarity_by_product, tag_sentiment
from starsift.reviews.terms import TERM_KEY, filter_tokens, tokenize
from starsift.sources.changes import ChangeLog, sum_by
from starsift.sources.store import VersionedStore
from starsift.streaming.sinks import write_changes


def track_product_emotions(
    raw_reviews: DataFrame,
    lexicon: DataFrame,
    store: VersionedStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each product's emotion counts from reviews with undecoded binary bodies."""

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        reviews = decode_bodies(drop_null_rows(batch_df)).withColumn(
            "text", strip_tags("text")
        )
        counts = count_emotions(reviews, lexicon, by=["productid", "status"])
        unreadable_count = expr("if(status = 'invalid', reviews, 0)")
        return change_log.combine(
            counts.withColumn("unreadable", unreadable_count).drop("status")
        )

    change_log = _emotion_counts_log(store)
    return write_changes(raw_reviews, change_log, compute_changes, interval)


def read_product_emotions(store: VersionedStore) -> DataFrame:
    """Return each product's current emotion counts and net score."""
    return with_net_score(_emotion_counts_log(store).read())


def _emotion_counts_log(store: VersionedStore) -> ChangeLog:
    counts_ddl = ", ".join(
        f"{name} bigint" for name in ("reviews", "unreadable", *CATEGORIES)
    )
    return ChangeLog(
        store,
        "product_emotions",
        f"productid string, {counts_ddl}",
        sum_by("productid"),
    )


def track_product_sentiment(
    reviews: DataFrame,
    stop_words: DataFrame,
    lexicon: DataFrame,
    store: VersionedStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each product's counts of negative and positive term rows.

    Term rows are deduplicated across the whole stream, so the state store holds every matched row:
    at most one per product, lexicon entry and star score. An aggregation is used instead of
    ``dropDuplicates`` so that a popular product's duplicates are combined before the shuffle. Each
    batch emits only the rows it updates, and a row is new if it has not appeared in a batch with a
    different timestamp.
    """
    matches = tag_sentiment(
        tokenize(clean(reviews)), filter_tokens(lexicon, stop_words)
    )
    updated_terms = (
        matches.withColumn("batch_time", current_timestamp())
        .groupBy(*TERM_KEY, "sentiment")
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        return count_polarity_by_product(batch_df.filter("is_new"))

    return write_changes(
        updated_terms, _polarity_counts_log(store), compute_changes, interval, "update"
    )


def read_product_sentiment(store: VersionedStore) -> DataFrame:
    """Return each product's current negative, positive and net sentiment."""
    return _polarity_counts_log(store).read()


def _polarity_counts_log(store: VersionedStore) -> ChangeLog:
    schema = "productid string, negative bigint, positive bigint, sentiment bigint"
    return ChangeLog(store, "product_sentiment", schema, sum_by("productid"))
