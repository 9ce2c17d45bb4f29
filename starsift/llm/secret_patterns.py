"""Regex rules for detecting secrets and extracting candidates for the model to classify."""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from starsift.plans.tasks import register_pickle_by_value

# Finding kinds in tie-break order: the three rules, then the model.
KINDS = ("assign", "access", "hex", "model")
# Rules: a value assigned to a sensitive key name, an AWS access key id, and a long hex string.
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")

# Any value after a colon or equals sign is a candidate, up to its closing quote or whitespace.
_ASSIGNED_VALUE_PATTERN = re.compile(
    r"""[:=](?![:=]|//)\x20*+(?:"([^"\n]++)"|'([^'\n]++)'|["']?+(\S++))"""
)
# Runs of key characters are also candidates, even inside such a value (e.g. a key in a URL).
_VALUE_PATTERN = r"""[:=]\x20*+["']?(?!//)([A-Za-z0-9+/_.!#$%^*?~-]{8,}+={0,2})"""
_TOKEN_PATTERN = r"([A-Za-z0-9][A-Za-z0-9+/_.-]{11,}+(?:={1,2}(?![\w\"']))?)"
_CANDIDATE_PATTERN = re.compile(f"{_VALUE_PATTERN}|{_TOKEN_PATTERN}")
_NON_WORD_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]")
# Texts that do not match this pattern cannot contain a finding or a candidate.
PREFILTER_PATTERN = r"[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{16}"


class Finding(NamedTuple):
    """A text span in code points, end exclusive. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def find_rule_matches(text: str) -> list[Finding]:
    """Return each rule's leftmost non-overlapping matches. Matches of different rules may overlap."""
    assignments = (
        match
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_LENGTH
    )
    findings = [
        Finding("assign", *match.span(), match.start(2)) for match in assignments
    ]
    for kind, pattern in (("access", ACCESS_KEY_PATTERN), ("hex", HEX_PATTERN)):
        findings += [
            Finding(kind, *match.span(), match.start())
            for match in pattern.finditer(text)
        ]
    return findings


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the spans of all assigned values and of long standalone tokens that are not word-like."""

    def trim_span(match: re.Match, punctuation: str) -> tuple[int, int]:
        start = match.start(match.lastindex)
        return start, start + len(match[match.lastindex].rstrip(punctuation))

    matches = (
        match
        for match in _CANDIDATE_PATTERN.finditer(text)
        if match[1] or _NON_WORD_PATTERN.search(match[2])
    )
    end_by_start = dict(trim_span(match, ".") for match in matches)
    end_by_start.update(
        trim_span(match, ".,;\"'" if match[3] else "")
        for match in _ASSIGNED_VALUE_PATTERN.finditer(text)
    )
    return sorted((start, end) for start, end in end_by_start.items() if start < end)


def find_potential_secrets(text: str) -> list[Finding]:
    """Return rule matches and the candidates not contained in one, sorted by start and kind."""

    def sort_findings(findings: list[Finding]) -> list[Finding]:
        return sorted(
            findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )

    rule_matches = sort_findings(find_rule_matches(text))
    starts = [f.start for f in rule_matches]
    max_ends = [0, *accumulate((f.end for f in rule_matches), max)]
    uncovered_spans = (
        span
        for span in find_candidate_spans(text)
        if max_ends[bisect_right(starts, span[0])] < span[1]
    )
    return sort_findings(
        rule_matches
        + [Finding("model", start, end, start) for start, end in uncovered_spans]
    )


register_pickle_by_value(__name__)
