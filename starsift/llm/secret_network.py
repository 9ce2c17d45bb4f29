"""A character-level CNN that distinguishes secrets from other random-looking strings.

The input is a window of left context, candidate and right context. Characters are embedded and
passed through one convolutional layer. Activations are pooled separately over the far left context,
near left context, candidate and right context, and a hidden layer maps them to a logit.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starsift.plans.tasks import register_pickle_by_value

BEFORE, BODY, AFTER = 32, 64, 12
_TAPS = 5
_EMBEDDING = 12
_FILTERS = 32
_HIDDEN = 32
_NEAR_LEFT = 14
_LEFT = BEFORE - _TAPS // 2
_RIGHT = BEFORE + BODY - _TAPS // 2
_CANDIDATE_ZONE = slice(_LEFT, _RIGHT)
_ZONES = (
    slice(_NEAR_LEFT),
    slice(_NEAR_LEFT, _LEFT),
    _CANDIDATE_ZONE,
    slice(_RIGHT, None),
)
# The vocabulary is ASCII. Id 0 is padding, and all non-ASCII characters map to the last id.
_VOCAB_SIZE = 128
_CHAR_CLASSES = (
    str.isdigit,
    str.islower,
    str.isupper,
    str.isspace,
    "abcdefABCDEF".__contains__,
)
_BATCH_SIZE = 64

Weights = dict[str, np.ndarray]
Example = Sequence[str]


def extract_context(text: str, start: int, end: int) -> Example:
    """Return the model input for a span: its left context, its text and its right context."""
    return (
        text[max(start - BEFORE, 0) : start],
        text[start:end],
        text[end : end + AFTER],
    )


def logits(weights: Weights, examples: Sequence[Example]) -> np.ndarray:
    """Return one logit per example, taking the maximum over the windows of a long candidate."""
    windows = [
        (row, window)
        for row, example in enumerate(examples)
        for window in _windows(*example)
    ]
    max_logits = np.full(len(examples), -np.inf)
    for start in range(0, len(windows), _BATCH_SIZE):
        rows, texts = zip(*windows[start : start + _BATCH_SIZE], strict=True)
        np.maximum.at(
            max_logits, list(rows), ForwardPass(weights, _symbols(texts)).logits
        )
    return max_logits


def fit(
    examples: Sequence[Example], labels: Sequence[bool], epochs: int, seed: int
) -> Weights:
    """Minimise the cross-entropy loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    targets = np.array(labels, np.float32)
    char_ids = _symbols(_windows(*example)[0] for example in examples)
    weights = initial_weights(rng)
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}

    order = np.concatenate([rng.permutation(len(targets)) for _ in range(epochs)])
    batches = np.array_split(order, len(order) // _BATCH_SIZE + 1)
    for step, batch in enumerate(batches, 1):
        step_size = (
            0.015
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in (
            ForwardPass(weights, char_ids[batch]).gradients(targets[batch]).items()
        ):
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights


def initial_weights(rng: np.random.Generator) -> Weights:
    """Initialise random weights, with character-class indicators in the first embedding columns."""

    def he_normal(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, *output_dims))

    embedding = rng.normal(0, 0.3, (_VOCAB_SIZE, _EMBEDDING))
    embedding[:, : len(_CHAR_CLASSES)] = [
        [in_class(chr(c)) for in_class in _CHAR_CLASSES] for c in range(_VOCAB_SIZE)
    ]
    weights = {
        "embedding": embedding,
        "filters": he_normal(_TAPS * _EMBEDDING, _FILTERS),
        "filter_bias": np.zeros(_FILTERS),
        "hidden": he_normal((len(_ZONES) + 1) * _FILTERS, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": he_normal(_HIDDEN) / 4,
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch of windows, with activations cached for backpropagation."""

    def __init__(self, weights: Weights, char_ids: np.ndarray) -> None:
        self._weights = weights
        self._taps = sliding_window_view(char_ids, _TAPS, axis=1)
        self._inputs = (
            weights["embedding"]
            .take(self._taps, axis=0)
            .reshape(-1, _TAPS * _EMBEDDING)
        )
        activations = np.maximum(
            self._inputs @ weights["filters"] + weights["filter_bias"], 0
        )
        self._responses = activations.reshape(len(char_ids), -1, _FILTERS)
        max_pools = [self._responses[:, zone].max(axis=1) for zone in _ZONES]
        self._pooled = np.hstack(
            [*max_pools, self._responses[:, _CANDIDATE_ZONE].mean(axis=1)]
        )
        self._hidden = np.maximum(
            self._pooled @ weights["hidden"] + weights["hidden_bias"], 0
        )
        self.logits = self._hidden @ weights["output"] + weights["output_bias"]

    def gradients(self, targets: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self._weights
        grad_logits = (sigmoid(self.logits) - targets) / len(targets)
        grad_hidden = np.outer(grad_logits, weights["output"]) * (self._hidden > 0)
        *grad_max_pools, grad_mean_pool = np.hsplit(
            grad_hidden @ weights["hidden"].T, len(_ZONES) + 1
        )

        grad_conv = np.zeros_like(self._responses)
        for zone, grad_max_pool in zip(_ZONES, grad_max_pools, strict=True):
            max_indices = self._responses[:, zone].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                grad_conv[:, zone], max_indices, grad_max_pool[:, None], axis=1
            )
        grad_conv[:, _CANDIDATE_ZONE] += grad_mean_pool[:, None] / BODY
        grad_conv = (grad_conv * (self._responses > 0)).reshape(-1, _FILTERS)

        grad_inputs = (grad_conv @ weights["filters"].T).reshape(-1, _EMBEDDING)
        char_ids = self._taps.ravel()
        return {
            "embedding": np.column_stack(
                [np.bincount(char_ids, grad, _VOCAB_SIZE) for grad in grad_inputs.T]
            ),
            "filters": self._inputs.T @ grad_conv,
            "filter_bias": grad_conv.sum(axis=0),
            "hidden": self._pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": self._hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(values / 2)) / 2


def _windows(before: str, candidate: str, after: str) -> list[str]:
    left = before[-BEFORE:].rjust(BEFORE, "\0")
    right = after[:AFTER].ljust(AFTER, "\0")
    starts = [*range(0, len(candidate) - BODY, BODY), max(len(candidate) - BODY, 0)]
    return [
        left + candidate[start : start + BODY].ljust(BODY, "\0") + right
        for start in starts
    ]


def _symbols(windows: Iterable[str]) -> np.ndarray:
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32)
    return (
        code_points.clip(max=_VOCAB_SIZE - 1)
        .astype(np.intp)
        .reshape(-1, BEFORE + BODY + AFTER)
    )


register_pickle_by_value(__name__)
