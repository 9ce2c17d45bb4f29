"""Detect and redact secrets using rules and a calibrated character-level neural network."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, struct, xxhash64

from starsift.llm.batches import sanitized_text, with_batch_results
from starsift.llm.secret_network import (
    AFTER,
    BEFORE,
    BODY,
    Example,
    Weights,
    fit,
    extract_context,
    logits,
    sigmoid,
)
from starsift.llm.secret_patterns import PREFILTER_PATTERN, find_potential_secrets
from starsift.llm.tables import materialize_stage
from starsift.operators.ranking import top_n_per_group
from starsift.plans.scratch import release
from starsift.plans.tasks import register_pickle_by_value

PLACEHOLDER = "[REDACTED]"
_FINDING_TYPE = (
    "struct<kind: string, start: int, end: int, value_start: int, probability: double>"
)
_EXAMPLE_COLUMNS = ["before", "candidate", "after"]
_ASSIGNMENT_PREFIX_PATTERN = r"""[:=]\x20*["']?\Z"""
# Bin width and clipping magnitude for the histogram of held-out logits.
_LOGIT_STEP, _LOGIT_LIMIT = 0.125, 32
_MAX_FAMILIES = 100
_WINDOWS_PER_CHUNK = 16


@dataclass(frozen=True)
class SecretModel:
    """Network weights, Platt scaling coefficients and decision thresholds.

    ``thresholds`` holds one threshold for bare candidates and one for candidates that follow a
    colon or an equals sign. ``recall`` and ``false_alarms`` are the true and false positive rates
    at those thresholds over all held-out findings, and ``flagged`` is the flag rate per family.
    Rates for synthetic families apply only to the formats that were generated.
    """

    weights: Weights
    calibration: tuple[float, float]
    thresholds: tuple[float, float]
    recall: float
    false_alarms: float
    flagged: dict[str, float]

    def probabilities(self, examples: list[Example]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret, given its context."""
        return sigmoid(np.polyval(self.calibration, logits(self.weights, examples)))


def train_secret_model(
    findings: DataFrame,
    recall: float = 0.98,
    per_family: int = 600,
    epochs: int = 8,
    seed: int = 1,
) -> SecretModel:
    """Train a model on rows of ``family``, ``secret``, ``before``, ``candidate`` and ``after``.

    A third of the candidates are held out. The network is trained on the rest, using at most
    ``per_family`` windows from each of up to 100 families. All held-out rows are then used for
    Platt scaling and to select the highest thresholds that reach the target ``recall``. Families
    are weighted equally so that a common, easy family cannot mask false negatives in the others.
    Rows containing a null are dropped.

    A secret that a scan would not pass to the network counts as a false negative. If there are too
    many of these, the thresholds are set to detect all remaining secrets, and the model's
    ``recall`` falls below the target.
    """
    held_out = pmod(xxhash64(lit(seed), "candidate"), 3) == 0
    findings = materialize_stage(
        findings.select("family", "secret", *_EXAMPLE_COLUMNS).dropna().distinct()
    )
    sample = _sample_training_examples(findings.where(~held_out), per_family, seed)
    weights = fit([row[1:] for row in sample], [row[0] for row in sample], epochs, seed)
    counts = _logit_histogram(findings.where(held_out), weights)
    release(findings)

    counts["weight"] = counts["count"] / counts.groupby("family")["count"].transform(
        "sum"
    )
    calibration = _fit_platt_scaling(counts[counts["met"]])
    counts["probability"] = (
        sigmoid(np.polyval(calibration, counts["logit"])) * counts["met"]
    )
    context_masks = (~counts["assigned"], counts["assigned"])
    thresholds = [
        _threshold_at_recall(counts[counts["secret"] & mask], recall)
        for mask in context_masks
    ]
    flagged = counts["probability"] >= np.take(
        thresholds, counts["assigned"].astype(int)
    )
    counts["flagged"] = (flagged & counts["met"]) * counts["weight"]
    by_label = counts.groupby("secret")
    by_family = counts.groupby("family")["flagged"].sum()
    rates = (by_label["flagged"].sum() / by_label["weight"].sum())[::-1]
    return SecretModel(
        weights, calibration, tuple(thresholds), *rates, by_family.to_dict()
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Scan each ``text`` in full and add a ``findings`` array, sorted by start and then by kind.

    Each finding has a ``kind``, the code point offsets ``start``, ``end`` and ``value_start``, and
    the network's ``probability``. Every rule match is reported. Candidates that reach their
    threshold and are not contained in a rule match are reported with kind ``model``.

    Null or empty texts have no findings. Duplicate rows are preserved, empty input gives empty
    output, and an existing ``findings`` column is replaced.
    """

    def scan(texts: pa.Array) -> list[list]:
        results: list[list] = [[] for _ in range(len(texts))]
        for row, _, findings in _scan_batch(texts, model):
            results[row] = [
                (*finding, probability) for finding, probability in findings
            ]
        return [results]

    return with_batch_results(
        docs, sanitized_text(), f"findings array<{_FINDING_TYPE}>", lambda: scan
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret value that :func:`scan_secrets` finds in ``text`` with ``placeholder``.

    Overlapping values are merged into one placeholder. All rows are preserved. Texts without
    findings, null or empty texts and all other columns are unchanged. Empty input gives empty
    output.
    """

    def redact(texts: pa.Array) -> list[list]:
        redacted: list[str | None] = [None] * len(texts)
        for row, text, findings in _scan_batch(texts, model):
            pieces, cursor = [], 0
            for start, end in sorted(
                (finding.value_start, finding.end) for finding, _ in findings
            ):
                if start > cursor or not pieces:
                    pieces += [text[cursor:start], placeholder]
                cursor = max(cursor, end)
            redacted[row] = "".join([*pieces, text[cursor:]]) if pieces else None
        return [redacted]

    rows = docs.select(struct("*").alias("row"), "text")
    rows = with_batch_results(rows, sanitized_text(), "redacted string", lambda: redact)
    redacted_row = col("row").withField("text", coalesce("redacted", "row.text"))
    return rows.select(redacted_row.alias("row")).select("row.*")


def _scan_batch(texts: pa.Array, model: SecretModel) -> Iterator[tuple[int, str, list]]:
    """Yield the index, text and scored findings of each row that passes the prefilter."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    pending = [
        (text, find_potential_secrets(text)) for text in texts.take(rows).to_pylist()
    ]
    examples = [
        extract_context(text, m.value_start, m.end)
        for text, matches in pending
        for m in matches
    ]
    scored = zip(examples, model.probabilities(examples).tolist(), strict=True)
    for row, (text, matches) in zip(rows.to_pylist(), pending, strict=True):
        findings = [
            (match, probability)
            for match, ((before, _, _), probability) in zip(
                matches, scored, strict=False
            )
            if match.kind != "model"
            or probability >= model.thresholds[_is_assigned(before)]
        ]
        yield row, text, findings


def _is_assigned(before: str) -> bool:
    return re.search(_ASSIGNMENT_PREFIX_PATTERN, before) is not None


def _is_scan_candidate(before: str, candidate: str, after: str) -> bool:
    """Return whether a scan would score this string in the given context."""
    start = len(before)
    end = len(before) + len(candidate)
    return any(
        m.value_start < end and m.end > start
        for m in find_potential_secrets(before + candidate + after)
    )


def _sample_training_examples(
    findings: DataFrame, per_family: int, seed: int
) -> list[tuple]:
    """Sample labeled examples from each family, windowing candidates the same way a scan does.

    A row's windows are sampled together. Very long candidates are sampled in strided chunks that
    span the whole string, so that a single row cannot use up its family's quota.
    """
    full_windows = f"regexp_extract_all(candidate, '(?s).{{{BODY}}}(?=.)', 0)"
    windows = findings.select(
        "family",
        "secret",
        expr(f"right(before, {BEFORE}) AS before"),
        expr(f"left(after, {AFTER}) AS after"),
        xxhash64(lit(seed), *_EXAMPLE_COLUMNS).alias("row"),
        expr(f"length(candidate) div {BODY * _WINDOWS_PER_CHUNK} + 1 AS lots"),
        expr(f"array_append({full_windows}, right(candidate, {BODY})) AS windows"),
    ).selectExpr("* EXCEPT (windows)", "posexplode(windows) AS (number, candidate)")
    sort_key = expr("struct(-(number % lots), row, number)")
    selected = top_n_per_group(windows, "family", sort_key, per_family).select(
        "secret", *_EXAMPLE_COLUMNS
    )
    sample = selected.orderBy(selected.columns).head(_MAX_FAMILIES * per_family + 1)
    if len(sample) > _MAX_FAMILIES * per_family:
        raise ValueError(f"the findings have more than {_MAX_FAMILIES} families")
    if len({row["secret"] for row in sample}) < 2:
        raise ValueError("the findings must hold both secrets and other strings")
    return [tuple(row) for row in sample]


def _logit_histogram(findings: DataFrame, weights: Weights) -> pd.DataFrame:
    """Count logits, rounded down to their bin, by family, label, ``assigned`` and ``met``.

    ``assigned`` marks candidates that follow a colon or an equals sign, and ``met`` marks those
    that a scan would score.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = list(
                zip(
                    *(batch[name].to_pylist() for name in _EXAMPLE_COLUMNS), strict=True
                )
            )
            bins = (
                logits(weights, examples).clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
                // _LOGIT_STEP
            )
            assigned = pa.array([_is_assigned(before) for before, _, _ in examples])
            labels = batch.select(["family", "secret"]).append_column(
                "assigned", assigned
            )
            labels = labels.append_column(
                "met", pa.array([_is_scan_candidate(*ex) for ex in examples])
            )
            yield labels.append_column("logit", pa.array(bins * _LOGIT_STEP))

    schema = (
        "family string, secret boolean, assigned boolean, met boolean, logit double"
    )
    scored = findings.mapInArrow(score, schema)
    return (
        scored.groupBy(scored.columns)
        .count()
        .toArrow()
        .to_pandas()
        .sort_values(scored.columns)
    )


def _fit_platt_scaling(counts: pd.DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of smoothed labels on logits and return its slope and intercept."""
    is_secret = counts["secret"].to_numpy()
    weight = counts["weight"].to_numpy()
    if is_secret.all() or not is_secret.any():
        raise ValueError("too few findings to hold out both secrets and other strings")
    n_positive = counts["count"][is_secret].sum()
    n_negative = counts["count"][~is_secret].sum()
    targets = np.where(
        is_secret, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.vander(counts["logit"], 2)
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (weight * fitted * (1 - fitted)) @ inputs + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (weight * (targets - fitted)))
        coefficients += step
        if np.abs(step).max() < 1e-8:
            return tuple(coefficients.tolist())
    raise ArithmeticError("the calibration did not converge")


def _threshold_at_recall(secrets: pd.DataFrame, recall: float) -> float:
    """Return the highest threshold that reaches ``recall``, or 0.5 if no secret would be scored."""
    if not secrets["met"].any():
        return 0.5
    probabilities = secrets["probability"]
    weights = secrets["weight"]
    threshold = np.quantile(
        probabilities, 1 - recall, weights=weights, method="inverted_cdf"
    )
    return max(threshold, probabilities[secrets["met"]].min())


register_pickle_by_value(__name__)
