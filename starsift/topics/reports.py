"""Term, product and goodness-of-fit reports for a topic model. Topic numbers are 1-based."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    collect_list,
    expr,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from starsift.operators.ranking import rank_categories, top_n_per_group
from starsift.operators.summaries import group_mean, value_counts
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize
from starsift.plans.sizing import choose_task_count
from starsift.reviews.matrix import to_sparse_records
from starsift.reviews.terms import CELL_KEY
from starsift.topics.model import TopicModel


def get_topic_terms(model: TopicModel) -> DataFrame:
    """Return the probability ``beta`` of each ``term`` in each ``topic``."""
    exploded = model.terms().select("word", posexplode("beta").alias("index", "beta"))
    return exploded.selectExpr("index + 1 AS topic", "word AS term", "beta")


def top_topic_terms(terms: DataFrame, n: int = 10) -> DataFrame:
    """Return each topic's top ``n`` rows of :func:`get_topic_terms` by ``beta``, including ties."""
    return top_n_per_group(terms, "topic", "beta", n, "term_rank")


def build_topic_term_chart(top_terms: DataFrame) -> DataFrame:
    """Build bar chart data from :func:`top_topic_terms`, with an axis shared by all topic panels.

    ``position`` ranks terms by ascending ``mean_beta``, averaged over the topics that list the term.
    """
    bars = materialize(top_terms.select("topic", "term", "beta"))
    axis = rank_categories(bars, "term", "beta").withColumnRenamed("beta", "mean_beta")
    return bars.join(axis, "term").select(*bars.columns, "mean_beta", "position")


def get_document_topics(inferred: DataFrame) -> DataFrame:
    """Return the probability ``gamma`` per product and ``topic`` from ``TopicModel.infer`` output."""
    exploded = inferred.select("productid", posexplode("gamma").alias("index", "gamma"))
    return exploded.selectExpr("productid", "index + 1 AS topic", "gamma")


def get_dominant_topics(inferred: DataFrame) -> DataFrame:
    """Return each product's dominant ``topic`` and its ``gamma`` from ``TopicModel.infer`` output."""
    return inferred.selectExpr(
        "productid",
        "int(array_position(gamma, array_max(gamma))) AS topic",
        "array_max(gamma) AS gamma",
    )


def find_unconverged_products(inferred: DataFrame) -> DataFrame:
    """Return products for which ``TopicModel.infer`` did not converge within its iteration limit."""
    return inferred.filter("NOT settled").select("productid", "tokens", "gamma")


def build_product_tables(model: TopicModel, records: DataFrame) -> dict[str, DataFrame]:
    """Build a topic job's product output tables, keyed by name, from a single inference run."""
    inferred = materialize(model.infer(records))
    return {
        "product_topics": get_document_topics(inferred),
        "likeliest_topics": get_dominant_topics(inferred),
        "unsettled_products": find_unconverged_products(inferred),
        "perplexity": compute_perplexity(model, inferred),
    }


def compute_perplexity(model: TopicModel, inferred: DataFrame) -> DataFrame:
    """Return one row with the ``perplexity`` of the inferred products and a unigram ``baseline``.

    The baseline is the perplexity of the training corpus under its own word frequencies.
    """
    baseline = model.vocabulary.selectExpr(
        "exp(ln(sum(n)) - sum(n * ln(n)) / sum(n))"
    ).scalar()
    totals = inferred.selectExpr(
        "count(*) AS documents",
        "zeroifnull(sum(tokens)) AS tokens",
        "exp(-sum(log_likelihood) / sum(tokens)) AS perplexity",
    )
    return totals.select(
        lit(model.settings.k).alias("k"),
        "documents",
        lit(model.vocabulary_size).cast("bigint").alias("vocabulary"),
        "tokens",
        baseline.alias("baseline"),
        "perplexity",
    )


def classify_products(model: TopicModel, terms: DataFrame) -> DataFrame:
    """Apply a fitted model to the products of another term table.

    Out-of-vocabulary words are counted as ``unknown_tokens`` and otherwise ignored. A product with
    no in-vocabulary words gets a null topic.
    """
    counts = value_counts(terms, CELL_KEY, weight="n")
    cells = materialize(
        lookup_join(counts, model.vocabulary.select("word", "term_id"), "word")
    )
    in_vocabulary = cells.filter(isnotnull("term_id"))
    records = materialize(to_sparse_records(in_vocabulary, choose_task_count(cells)))
    coverage = cells.groupBy("productid").agg(
        expr("sum(if(term_id IS NULL, 0, n))").alias("known_tokens"),
        expr("sum(if(term_id IS NULL, n, 0))").alias("unknown_tokens"),
    )
    return coverage.join(get_dominant_topics(model.infer(records)), "productid", "left")


def get_representative_reviews(
    assignments: DataFrame,
    terms: DataFrame,
    reviews: DataFrame,
    n_products: int = 3,
    n_terms: int = 10,
) -> DataFrame:
    """Return all reviews of each topic's top ``n_products``, labelled with its top ``n_terms``.

    ``assignments`` comes from :func:`get_dominant_topics` and ``terms`` from :func:`get_topic_terms`.
    """
    # The second struct field breaks ties, so the number of topics bounds the size of both tables.
    top_products = top_n_per_group(
        assignments, "topic", struct("gamma", "productid"), n_products, "product_rank"
    )
    top_terms = top_n_per_group(terms, "topic", struct("beta", "term"), n_terms)
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    labels = top_terms.groupBy("topic").agg(
        array_join(sorted_terms, " ").alias("top_terms")
    )
    return lookup_join(
        reviews, materialize(top_products.join(labels, "topic")), "productid", "inner"
    ).select(
        "topic",
        "top_terms",
        "product_rank",
        "productid",
        "gamma",
        "review_id",
        "score",
        "text",
    )


def compare_with_topic_means(
    assignments: DataFrame, reviews: DataFrame, polarity: DataFrame
) -> DataFrame:
    """Return each product's mean score and net sentiment, with the averages of both for its topic."""
    products = materialize(
        assignments.join(group_mean(reviews, "productid", "score"), "productid")
        .join(polarity, "productid", "left")
        .selectExpr(
            "productid", "topic", "avg_score", "zeroifnull(sentiment) AS sentiment"
        )
    )
    topic_means = products.groupBy("topic").agg(
        avg("avg_score").alias("topic_avg_score"),
        avg("sentiment").alias("topic_avg_sentiment"),
    )
    # Safe to broadcast: one row per topic, regardless of the number of products.
    joined = products.join(broadcast(topic_means), "topic")
    return joined.select(*products.columns, "topic_avg_score", "topic_avg_sentiment")
