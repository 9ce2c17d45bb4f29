"""Estimate the document-topic prior jointly with the topics.

Given each product's expected word count per topic, the maximum-likelihood symmetric prior is where
the gradient of the Dirichlet-multinomial log-likelihood is zero (Minka, 2000). A single aggregation
evaluates the gradient over a grid of priors. This step alternates with EM passes until convergence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.plans.scratch import materialize, release, retain, temporary_tables
from starsift.plans.tasks import list_array_to_matrix, register_pickle_by_value
from starsift.reviews.matrix import DocumentTermMatrix
from starsift.topics.model import TopicModel, TopicSettings, fit_topics
from starsift.topics.placement import Documents

register_pickle_by_value(__name__)

# Below this range each product has a single topic; above it, all products share the same mixture.
_ALPHA_GRID = np.geomspace(1e-4, 1e4, 161)
_DIGAMMA_SHIFT = 6


def fit_topics_and_prior(
    matrix: DocumentTermMatrix,
    settings: TopicSettings = TopicSettings(),
    max_rounds: int = 200,
) -> tuple[TopicModel, DataFrame]:
    """Fit a model with ``alpha`` estimated from all products; return it and its inference results.

    The estimate has converged when its relative change in a round is within ``settings.tolerance``.
    """
    model = fit_topics(matrix, settings)
    docs = Documents(matrix.records, settings.k)
    for _ in range(max_rounds):
        with temporary_tables():
            inferred = retain(materialize(model.infer(matrix.records)))
        previous_alpha = model.settings.alpha
        alpha = _estimate_alpha(inferred) or previous_alpha
        model = replace(model, settings=replace(settings, alpha=alpha))
        if math.isclose(alpha, previous_alpha, rel_tol=settings.tolerance):
            docs.free()
            return model, inferred
        release(inferred)
        model = replace(model, topics=model.settings.one_pass(model.topics, docs)[0])
    raise RuntimeError(f"the prior did not settle within {max_rounds} rounds")


def _estimate_alpha(inferred: DataFrame) -> float | None:
    partials = inferred.select("counts").mapInArrow(
        _compute_likelihood_gradients, "slot bigint, slope double"
    )
    gradients = np.array(
        [
            gradient
            for _, gradient in sorted(partials.groupBy("slot").sum("slope").collect())
        ]
    )
    if not len(gradients):
        return None
    nonpositive_indices = np.flatnonzero(gradients <= 0)
    if not len(nonpositive_indices) or nonpositive_indices[0] == 0:
        return float(_ALPHA_GRID[0 if len(nonpositive_indices) else -1])
    bracket = slice(nonpositive_indices[0] - 1, nonpositive_indices[0] + 1)
    return float(
        np.interp(0, -(gradients * _ALPHA_GRID)[bracket], _ALPHA_GRID[bracket])
    )


def _compute_likelihood_gradients(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        k = len(batch["counts"][0])
        counts = list_array_to_matrix(batch["counts"], k)
        tokens = counts.sum(axis=1, keepdims=True)
        gradients = [
            (
                _digamma(counts + a)
                - _digamma(a)
                - _digamma(tokens + k * a)
                + _digamma(k * a)
            ).sum()
            for a in _ALPHA_GRID
        ]
        yield pa.record_batch({"slot": np.arange(len(_ALPHA_GRID)), "slope": gradients})


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to about seven decimals using its recurrence and asymptotic series."""
    shifted = x + _DIGAMMA_SHIFT
    series = (
        np.log(shifted)
        - 1 / (2 * shifted)
        - 1 / (12 * shifted**2)
        + 1 / (120 * shifted**4)
    )
    return series - sum(1 / (x + step) for step in range(_DIGAMMA_SHIFT))
