"""Naive Python reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from fractions import Fraction

import numpy as np
import regex

VALID_LINE_PATTERN = regex.compile(
    r"([0-9]{1,18})::([0-9]{1,18})::([0-9]+(?:\.[0-9]+)?)?::([0-9]{1,10})?"
)
WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*")


def read_member_lines(
    archives: Iterable[tuple[str, bytes]], member: str
) -> list[tuple]:
    """Return (archive, member path, line number, line) rows for files named ``member``."""
    rows = []
    for name, content in archives:
        if not zipfile.is_zipfile(io.BytesIO(content)):
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        for path in archive.namelist():
            if path.split("/")[-1] == member:
                *lines, last_line = regex.split(r"\r?\n", archive.read(path).decode())
                lines += [last_line] if last_line else []
                rows += [
                    (name, path, line_number, line)
                    for line_number, line in enumerate(lines, 1)
                ]
    return rows


def read_archived_ratings(archives: Sequence[tuple[str, bytes]]) -> list[tuple]:
    """Parse the valid rating lines into numeric tuples."""
    matches = (
        VALID_LINE_PATTERN.fullmatch(row[3])
        for row in read_member_lines(archives, "ratings.dat")
    )
    types = (int, int, float, int)
    return [
        tuple(
            text and cast(text)
            for cast, text in zip(types, match.groups(), strict=True)
        )
        for match in matches
        if match
    ]


def read_archived_movies(archives: Sequence[tuple[str, bytes]]) -> list[tuple]:
    """Read movies from all archives, deduplicating by id and keeping the minimum (title, genres)."""
    versions = defaultdict(list)
    for *_, line in read_member_lines(archives, "movies.dat"):
        raw_id, title, genres = (line.split("::", 2) + ["", ""])[:3]
        if regex.fullmatch(r" *[0-9]{1,18} *", raw_id):
            versions[int(raw_id)].append((title, genres))
    return [(movie, *min(candidates)) for movie, candidates in versions.items()]


def enrich_ratings(
    ratings: Sequence[tuple], movies: Sequence[tuple], overrides: dict
) -> list[tuple]:
    """Build the analysis table: ratings with title, genres, rating year, release year and age."""
    movies_by_id = {movie: (title, genres) for movie, title, genres in movies}
    rows = []
    for user, movie, stars, timestamp in ratings:
        title, genres = movies_by_id.get(movie, (None, None))
        year_match = regex.search("[0-9]{4}", title or "")
        release_year = overrides.get(movie, year_match and int(year_match[0]))
        rating_year = (
            None if timestamp is None else datetime.fromtimestamp(timestamp, UTC).year
        )
        age = None if release_year is None else 2022 - release_year
        rows.append((user, movie, stars, title, genres, rating_year, release_year, age))
    return rows


def stratified_sample(
    ratings: Sequence[tuple], seed: int, fraction: Fraction
) -> list[tuple]:
    """Return each rating with its stratum and a holdout flag."""
    stars = [row[2] for row in ratings]
    edges = {q for q in np.quantile(stars, [0.25, 0.5, 0.75]) if q > min(stars)}
    strata = defaultdict(list)
    for row in ratings:
        strata[sum(1 for edge in edges if edge < row[2])].append(row)

    def sort_key(row: tuple) -> tuple:
        digest = hashlib.md5(f"{seed}:{row[0]}:{row[1]}".encode()).hexdigest()
        return digest, row[3] is None, row[3] or 0, row[2]

    return [
        (*row, stratum, index < math.ceil(fraction * len(rows)))
        for stratum, rows in strata.items()
        for index, row in enumerate(sorted(rows, key=sort_key))
    ]


def split_ratings(ratings: Sequence[tuple]) -> list[list[tuple]]:
    """Split ratings into train, test and validation sets."""
    train = [row for row in ratings if row[2] is not None]
    holdout_sets = []
    for seed in (1, 2):
        sampled = stratified_sample(train, seed, Fraction(1, 10))
        users, movies = ({row[key] for row in sampled if not row[5]} for key in (0, 1))
        holdout_mask = [
            row[5] and row[0] in users and row[1] in movies for row in sampled
        ]
        holdout_sets.insert(
            0,
            [
                row[:4]
                for row, is_holdout in zip(sampled, holdout_mask, strict=True)
                if is_holdout
            ],
        )
        train = [
            row[:4]
            for row, is_holdout in zip(sampled, holdout_mask, strict=True)
            if not is_holdout
        ]
    return [train, *holdout_sets]


def fit_bias_model(
    rows: Sequence[tuple], keys: Sequence[int], penalty: float
) -> tuple[float, dict]:
    """Return the global mean and the (row count, effect) of each value of each column in ``keys``.

    The rating must be the third field of each row.
    """
    mu = float(np.mean([row[2] for row in rows]))
    residuals, effects = [row[2] - mu for row in rows], {}
    for key in keys:
        groups = defaultdict(list)
        for row, residual in zip(rows, residuals, strict=True):
            groups[row[key]].append(residual)
        effects[key] = {
            v: (len(g), sum(g) / (len(g) + penalty)) for v, g in groups.items()
        }
        residuals = [
            r - effects[key][row[key]][1]
            for row, r in zip(rows, residuals, strict=True)
        ]
    return mu, effects


def model_rmse(model: tuple[float, dict], rows: Sequence[tuple]) -> float:
    """Return the RMSE of a model from :func:`fit_bias_model`, treating missing effects as 0."""
    mu, effects = model
    biases = (
        sum(table.get(row[key], (0, 0))[1] for key, table in effects.items())
        for row in rows
    )
    return math.sqrt(
        np.mean([(row[2] - mu - b) ** 2 for row, b in zip(rows, biases, strict=True)])
    )


def latest_ratings(ratings: Sequence[tuple], lines: Sequence[tuple]) -> list[tuple]:
    """Return the latest non-null rating for each (user, movie) pair, with its source."""
    candidates = [(*row, -math.inf) for row in ratings]
    for line_id, _, line in lines:
        if match := VALID_LINE_PATTERN.fullmatch(line or ""):
            fields = zip((int, int, float, int), match.groups(), strict=True)
            candidates.append(
                (*(text and cast(text) for cast, text in fields), line_id)
            )
    rated = [row for row in candidates if row[2] is not None]
    rated.sort(
        key=lambda row: (-math.inf if row[3] is None else row[3], row[4], row[2])
    )
    latest = {row[:2]: row for row in rated}.values()
    return [
        (*row[:4], "stored" if row[4] == -math.inf else "delivered") for row in latest
    ]


def fit_local_quadratic(
    points: Sequence[tuple], x0: float, span: float = 0.75
) -> float | None:
    """Evaluate the tricube-weighted least-squares quadratic at ``x0``, using exact arithmetic."""
    n_neighbours = math.floor(span * len(points))
    bandwidth = (
        sorted(abs(x - x0) for x, _ in points)[n_neighbours - 1] if n_neighbours else 0
    )
    neighbours = [
        (Fraction(x) - Fraction(x0), Fraction(y))
        for x, y in points
        if abs(x - x0) < bandwidth
    ]
    if len({offset for offset, _ in neighbours}) < 3:
        return None
    weighted = [
        (Fraction((1 - float(abs(u) / bandwidth) ** 3) ** 3), u, y)
        for u, y in neighbours
    ]
    s0, s1, s2, s3, s4 = (
        sum(w * u**power for w, u, _ in weighted) for power in range(5)
    )
    t0, t1, t2 = (sum(w * y * u**power for w, u, y in weighted) for power in range(3))
    c0 = s2 * s4 - s3 * s3
    c1 = s2 * s3 - s1 * s4
    c2 = s1 * s3 - s2 * s2
    return float((t0 * c0 + t1 * c1 + t2 * c2) / (s0 * c0 + s1 * c1 + s2 * c2))


def parse_review_records(files: Iterable[tuple[str, bytes]]) -> list[tuple]:
    """Parse CSV and JSON Lines files into (file name, id, product, score, text) rows."""

    def parse_uint(text: str | None, bits: int) -> int | None:
        is_valid = text and regex.fullmatch("[0-9]+", text) and int(text) < 2**bits
        return int(text) if is_valid else None

    rows = []
    for name, content in files:
        text = content.decode("utf-8-sig")
        if name.endswith(".csv"):
            records = csv.DictReader(io.StringIO(text, newline=""))
        elif name.endswith(".jsonl"):
            records = [json.loads(line) for line in text.split("\n") if line.strip()]
        else:
            continue
        for record in records:
            get_field = {
                k.lower(): str(v) for k, v in record.items() if v not in (None, "")
            }.get
            review_id = parse_uint(get_field("id"), 63)
            score = parse_uint(get_field("score"), 31)
            rows.append(
                (name, review_id, get_field("productid"), score, get_field("text"))
            )
    return rows


def clean_reviews(reviews: Iterable[tuple]) -> list[tuple]:
    """Drop rows with nulls and return (product, score, text) with HTML tags stripped.

    Input rows must end with those three fields.
    """
    return [
        (*row[-3:-1], regex.sub("<[^>]+>", "", row[-1]))
        for row in reviews
        if None not in row
    ]


def count_terms(reviews: Iterable[tuple], stop_words: Iterable[tuple]) -> Counter:
    """Count occurrences per product, word and score."""
    stop_word_set = {word for (word,) in stop_words}
    return Counter(
        (product, word, score)
        for product, score, text in clean_reviews(reviews)
        for word in WORD_PATTERN.findall(text.lower())
        if word not in stop_word_set and regex.search("[a-z]", word)
    )


def build_word_bags(terms: Counter) -> dict[str, Counter]:
    """Return each product's bag of words, with counts summed across scores."""
    bags = defaultdict(Counter)
    for (product, word, _), n in terms.items():
        bags[product][word] += n
    return dict(bags)


def tf_idf(terms: Counter) -> list[tuple]:
    """Return the term table with TF-IDF weights."""
    totals = {product: bag.total() for product, bag in build_word_bags(terms).items()}
    rows_per_word = Counter(word for _, word, _ in terms)
    table = []
    for (product, word, score), n in terms.items():
        tf = n / totals[product]
        idf = math.log(len(totals) / rows_per_word[word])
        table.append((product, word, score, n, totals[product], tf, idf, tf * idf))
    return table


def topic_cohesion(
    bags: dict[str, Counter], topics: dict[str, int]
) -> tuple[float, float]:
    """Return the mean cosine similarity of products within the same topic and across topics."""
    words = sorted({word for product in topics for word in bags[product]})
    vectors = np.array(
        [[bags[product][word] for word in words] for product in topics], float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array(list(topics.values()))
    similarities = vectors @ vectors.T
    same_topic = labels[:, None] == labels
    return (
        similarities[same_topic & ~np.eye(len(labels), dtype=bool)].mean(),
        similarities[~same_topic].mean(),
    )
