"""Tokenization, term counts and TF-IDF weights.

A document is a product with all of its reviews. The *term table* has one row per product, word and
star score, with the word's number of occurrences ``n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    log,
    posexplode,
    struct,
    xxhash64,
)

from starsift.functions.text import has_letter, words
from starsift.operators.columns import append_rows
from starsift.operators.ranking import top_n_rows, top_n_per_group
from starsift.operators.summaries import estimate_distinct, value_counts
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize, materialize_if_large
from starsift.plans.sizing import (
    fits_broadcast,
    shuffle_partitions,
    round_up_to_core_multiple,
)
from starsift.plans.skew import HotKeys
from starsift.reviews.bags import explode_bags, aggregate_bags, build_word_bags

TERM_KEY = ("productid", "word", "score")
# The term key without the star score, which gives standard TF-IDF.
CELL_KEY = ("productid", "word")
# TF-IDF weights equal to this many decimals are tied.
TF_IDF_DECIMALS = 12


def tokenize(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "word",
    position: str | None = None,
) -> DataFrame:
    """Explode the text into one row per lowercased word, optionally with a 1-based position."""
    if position is None:
        return df.withColumn(output_col, explode(words(text_col))).drop(text_col)
    tokens = df.select(
        "*", posexplode(words(text_col)).alias(position, output_col)
    ).drop(text_col)
    return tokens.withColumn(position, col(position) + 1)


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``word`` is in ``stop_words``."""
    return lookup_join(tokens, stop_words.select("word"), "word", "left_anti")


def filter_tokens(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Keep rows whose ``word`` contains a letter from a to z and is not a stop word."""
    return remove_stop_words(tokens, stop_words).filter(has_letter("word"))


def count_terms(
    reviews: DataFrame, stop_words: DataFrame, key: Sequence[str] = TERM_KEY
) -> DataFrame:
    """Build the term table from cleaned reviews.

    In a large corpus, each product's reviews are co-located and counted in one task. This keeps
    its output rows contiguous, which speeds up all downstream steps. Hot products, with too many
    reviews for one task, use a regular aggregation that distributes them by word.
    """

    def count_with_group_by(df: DataFrame) -> DataFrame:
        return value_counts(filter_tokens(tokenize(df), stop_words), key)

    if not _should_use_bags(reviews, key):
        return count_with_group_by(reviews)
    is_hot = HotKeys(reviews, "productid").part > 0
    bags = build_word_bags(
        reviews.filter(~is_hot), _bag_key(key), _num_bag_partitions(reviews)
    )
    bag_counts = filter_tokens(explode_bags(bags), stop_words).select(*key, "n")
    return append_rows(bag_counts, count_with_group_by(reviews.filter(is_hot)))


def sum_term_counts(terms: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the term counts ``n`` per ``key``."""
    if not _should_use_bags(terms, key):
        return value_counts(terms, key, weight="n")
    return explode_bags(
        aggregate_bags(terms, _bag_key(key), "word", _num_bag_partitions(terms))
    ).select(*key, "n")


def merge_term_counts(*tables: DataFrame) -> DataFrame:
    """Merge the term tables of several corpora, summing their counts."""
    unioned = append_rows(*(table.select(*TERM_KEY, "n") for table in tables))
    return sum_term_counts(unioned, TERM_KEY)


def add_document_totals(terms: DataFrame, doc_col: str = "productid") -> DataFrame:
    """Add each document's word count as ``total``."""
    terms = materialize(terms)
    return lookup_join(terms, _document_totals(terms, doc_col), doc_col)


def add_tf_idf(
    terms: DataFrame, term_col: str = "word", doc_col: str = "productid"
) -> DataFrame:
    """Add ``total``, ``tf``, ``idf`` and ``tf_idf``.

    ``idf`` is the log of the document count over the number of *rows* containing the term, without
    smoothing. With star scores in the key, a product can have several rows for one word, so ``idf``
    can be negative.

    Totals and frequencies are aggregated and joined back. Window functions would put all rows of
    the largest product, or of the most common word, into one task.
    """
    terms = materialize(terms)
    totals = _document_totals(terms, doc_col)
    num_documents = totals.count()
    idf_df = terms.groupBy(term_col).agg(log(num_documents / count("*")).alias("idf"))
    weighted_terms = lookup_join(terms, totals, doc_col).withColumn(
        "tf", expr("n / total")
    )
    weighted_terms = lookup_join(
        weighted_terms,
        materialize_if_large(idf_df),
        term_col,
        hot=HotKeys(terms, term_col),
    )
    return weighted_terms.withColumn("tf_idf", expr("tf * idf"))


def top_terms_by_tf_idf(weighted_terms: DataFrame, n: int = 6) -> DataFrame:
    """Return the top ``n`` rows by descending TF-IDF, with each row's ``position``."""
    order_by = [_rounded_tf_idf().desc(), *TERM_KEY]
    return top_n_rows(weighted_terms, order_by, n, "position")


def extract_keywords(weighted_terms: DataFrame, n: int = 10) -> DataFrame:
    """Return each product's top ``n`` rows by TF-IDF, including ties, with their ``word_rank``."""
    return top_n_per_group(
        weighted_terms, "productid", _rounded_tf_idf(), n, "word_rank"
    )


def top_word_per_product(weighted_terms: DataFrame) -> DataFrame:
    """Return each product's word ``total`` and ``top_word`` by TF-IDF; ties break alphabetically."""
    top_term = F.min(struct(-_rounded_tf_idf(), "word"))
    return weighted_terms.groupBy("productid").agg(
        F.sum("n").alias("total"), top_term["word"].alias("top_word")
    )


def compute_vocabulary_usage(terms: DataFrame) -> DataFrame:
    """Return each word's row count (``term_rows``) and total frequency (``occurrences``)."""
    return terms.groupBy("word").agg(
        count("*").alias("term_rows"), F.sum("n").alias("occurrences")
    )


def count_words(terms: DataFrame, weight: str | None = None) -> DataFrame:
    """Count term rows per word as ``n``, or occurrences with ``weight="n"``."""
    return value_counts(terms, "word", weight)


def estimate_word_counts(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Approximate :func:`count_words` without a term table; tasks shuffle a small sketch per word."""
    tokens = tokenize(
        reviews.select(xxhash64("productid", "score").alias("usage"), "text")
    )
    return (
        filter_tokens(tokens, stop_words)
        .groupBy("word")
        .agg(estimate_distinct("usage").alias("n"))
    )


def most_common_words(counts: DataFrame, n: int = 50) -> DataFrame:
    """Return the ``n`` most frequent words and their ``position``; ties past the limit are dropped."""
    return top_n_rows(counts, ["-n", "word"], n, "position").select(
        "position", "word", "n"
    )


def compute_word_cloud_sizes(
    counts: DataFrame,
    min_count: int = 5,
    max_words: int = 50,
    size_range: tuple[float, float] = (0.3, 3.0),
) -> DataFrame:
    """Select the words for a word cloud, each with a display ``size`` that scales with its count."""
    min_size, max_size = size_range
    top_words = top_n_rows(
        counts.filter(col("n") >= min_count), ["-n", "word"], max_words
    )
    normalized_count = expr("n / max(n) OVER ()")
    return top_words.withColumn(
        "size", min_size + (max_size - min_size) * normalized_count
    )


def _should_use_bags(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether to aggregate using bags.

    Small tables aggregate faster than Python workers start, and streams cannot be sorted.
    """
    return set(CELL_KEY) <= set(key) and not df.isStreaming and not fits_broadcast(df)


def _bag_key(key: Sequence[str]) -> list[str]:
    return [name for name in key if name != "word"]


def _num_bag_partitions(df: DataFrame) -> int:
    return round_up_to_core_multiple(
        df.sparkSession, shuffle_partitions(df.sparkSession)
    )


def _rounded_tf_idf() -> Column:
    return F.round("tf_idf", TF_IDF_DECIMALS)


def _document_totals(terms: DataFrame, doc_col: str) -> DataFrame:
    return materialize_if_large(terms.groupBy(doc_col).agg(F.sum("n").alias("total")))
