"""Align a refitted model's topics with the previous model's so that topic labels carry over."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from starsift.functions.vectors import array_from_exprs
from starsift.topics.model import TopicModel
from starsift.topics.placement import place_topics


def align_topics(old: TopicModel, new: TopicModel) -> TopicModel:
    """Reorder the topics of ``new`` to maximise their total cosine similarity with ``old``."""
    order = solve_linear_assignment(compute_topic_similarities(old, new))
    weights = array_from_exprs(f"beta[{topic}]" for topic in order).alias("weights")
    table = new.topics.table().select("term_id", weights)
    settings = new.settings
    topics = place_topics(
        table, new.vocabulary_size, settings.k, settings.max_broadcast_weights
    )
    return replace(new, topics=topics)


def compute_topic_similarities(old: TopicModel, new: TopicModel) -> np.ndarray:
    """Return the cosine similarity matrix of old topics (rows) and new topics (columns).

    A word missing from a model has weight 0 in that model.
    """
    k = old.settings.k
    if new.settings.k != k:
        raise ValueError("only models with the same number of topics can be matched")
    sums = (
        _join_topic_terms(old, new)
        .groupBy("index")
        .agg(
            expr("zeroifnull(sum(pow(old_beta[index], 2)))"),
            expr("zeroifnull(sum(pow(new_beta[index], 2)))"),
            array_from_exprs(
                f"zeroifnull(sum(old_beta[index] * new_beta[{topic}]))"
                for topic in range(k)
            ),
        )
    )
    squared_norms = np.zeros((2, k))
    dot_products = np.zeros((k, k))
    for index, *row_squared_norms, row_dot_products in sums.collect():
        squared_norms[:, index], dot_products[index] = (
            row_squared_norms,
            row_dot_products,
        )
    norm_products = np.sqrt(np.outer(*squared_norms))
    return np.divide(
        dot_products, norm_products, out=dot_products, where=norm_products > 0
    )


def compare_topics(old: TopicModel, new: TopicModel) -> DataFrame:
    """Return both models' corpus counts and probabilities for each ``topic`` and ``term``.

    A term missing from one model has a count of 0 and a null probability for that model.
    """
    return _join_topic_terms(old, new).selectExpr(
        "index + 1 AS topic",
        "word AS term",
        *(f"zeroifnull({side}_n) AS {side}_n" for side in ("old", "new")),
        *(f"{side}_beta[index] AS {side}_beta" for side in ("old", "new")),
    )


def solve_linear_assignment(scores: np.ndarray) -> list[int]:
    """Return each row's column in the maximum-score one-to-one assignment of a square matrix.

    Uses the Hungarian algorithm: rows are added one at a time along the shortest augmenting path,
    with row and column potentials that keep the partial assignment optimal.
    """
    size, unassigned = len(scores), -1
    assigned_rows = np.full(size, unassigned)
    row_potentials = scores.max(axis=1)
    column_potentials = np.zeros(size)
    for start_row in range(size):
        costs = np.full(size, np.inf)
        predecessors = np.full(size, unassigned)
        is_visited = np.zeros(size, bool)
        row = start_row
        column = unassigned
        path_cost = 0.0
        while row != unassigned:
            candidate_costs = (
                path_cost + row_potentials[row] + column_potentials - scores[row]
            )
            is_cheaper = ~is_visited & (candidate_costs < costs)
            costs[is_cheaper], predecessors[is_cheaper] = (
                candidate_costs[is_cheaper],
                column,
            )
            column = int(np.where(is_visited, np.inf, costs).argmin())
            is_visited[column], row, path_cost = (
                True,
                assigned_rows[column],
                costs[column],
            )

        needs_update = is_visited & (assigned_rows != unassigned)
        column_potentials[needs_update] += path_cost - costs[needs_update]
        row_potentials[assigned_rows[needs_update]] -= path_cost - costs[needs_update]
        row_potentials[start_row] -= path_cost
        while predecessors[column] != unassigned:
            assigned_rows[column], column = (
                assigned_rows[predecessors[column]],
                predecessors[column],
            )
        assigned_rows[column] = start_row
    return np.argsort(assigned_rows).tolist()


def _join_topic_terms(old: TopicModel, new: TopicModel) -> DataFrame:
    """Full outer join both models' ``n`` and ``beta`` on word, with one row per topic ``index``."""
    old_terms, new_terms = (
        model.terms().selectExpr("word", f"n AS {side}_n", f"beta AS {side}_beta")
        for side, model in (("old", old), ("new", new))
    )
    indices = explode(lit(list(range(old.settings.k))))
    return old_terms.join(new_terms, "word", "full").withColumn("index", indices)
