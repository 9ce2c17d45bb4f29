"""Check queries against pure-Python references and hand-computed cases, independent of their SQL."""

import math
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest

from starsift.queries import (
    rating_exploration,
    rating_intake,
    rating_models,
    review_sentiment,
    review_terms,
)
from starsift.ratings.bias import BiasModel
from starsift.reviews.emotions import CATEGORIES
from starsift.sources.store import VersionedStore
from tests import brute_force
from tests.awkward_tables import write_table
from tests.brute_force import fit_bias_model, model_rmse
from tests.support import assert_rows_equal, collect_rows, read_input_rows

# Column indices of movie, user, release year and genres in the enriched ratings table.
EFFECT_COLUMNS = {"movie": 1, "user": 0, "movie_year": 6, "genres": 4}
KEYS = list(EFFECT_COLUMNS.values())


def enrich(data_dir, ratings, movies=None):
    overrides = dict(read_input_rows(data_dir, "year_overrides"))
    return brute_force.enrich_ratings(
        ratings, movies or read_input_rows(data_dir, "movies"), overrides
    )


def rating_stats_by_label(labeled_ratings):
    groups = defaultdict(list)
    for label, rating in labeled_ratings:
        groups[label].append(rating)
    return [(label, len(ratings), mean(ratings)) for label, ratings in groups.items()]


def rating_stats_by_genre(rows):
    genre_ratings = (
        (row[4].split("|") if row[4] is not None else [None], row[2]) for row in rows
    )
    return rating_stats_by_label(
        (genre, rating) for genres, rating in genre_ratings for genre in genres
    )


def expected_term_counts(data_dir):
    return brute_force.count_terms(
        *(read_input_rows(data_dir, t) for t in ("reviews", "stop_words"))
    )


@pytest.fixture(scope="module")
def sets(awkward_dir):
    splits = brute_force.split_ratings(read_input_rows(awkward_dir, "ratings"))
    return [enrich(awkward_dir, rows) for rows in splits]


def test_leaderboard_and_validation_rmse(spark, awkward_dir, sets):
    train, test, validation = sets

    def tune_penalty(num_effects, penalties):
        rmses = {
            p: model_rmse(fit_bias_model(train, KEYS[:num_effects], p), test)
            for p in penalties
        }
        penalty = min(rmses, key=lambda p: (round(rmses[p], 12), p))
        return penalty, len(test), rmses[penalty]

    grid = [step / 4 for step in range(41)]
    penalty = tune_penalty(4, grid)[0]
    validation_metrics = {
        name: (
            len(rows),
            len(validation),
            model_rmse(fit_bias_model(rows, KEYS[:2], penalty), validation),
        )
        for name, rows in (("validation", validation), ("train", train + test))
    }
    assert_rows_equal(
        rating_models.rating_model_leaderboard(spark, awkward_dir),
        [
            ("Just the average", *tune_penalty(0, [0])),
            ("movie bias added", *tune_penalty(1, [0])),
            ("movie and user bias added", *tune_penalty(2, [0])),
            ("regularization method", *tune_penalty(2, grid)),
            (
                "regularization method enhanced with year and genre",
                *tune_penalty(4, grid),
            ),
            ("validation", penalty, *validation_metrics["validation"][1:]),
        ],
    )
    expected = [
        (name, penalty, *metrics) for name, metrics in validation_metrics.items()
    ]
    assert_rows_equal(rating_models.validation_rmse(spark, awkward_dir), expected)


def test_exploration_report(spark, awkward_dir, sets):
    rows = sets[0] + sets[1]
    distinct_columns = {"users": 0, "movies": 1, "genres": 4}
    sections = {
        "total": rating_stats_by_label(("ratings", row[2]) for row in rows),
        "level": rating_stats_by_label((f"{row[2]:.1f}", row[2]) for row in rows),
        "movie_age": rating_stats_by_label(
            (None if row[7] is None else str(row[7]), row[2]) for row in rows
        ),
        "genre": rating_stats_by_genre(rows),
        "distinct": [
            (name, len({row[idx] for row in rows}), None)
            for name, idx in distinct_columns.items()
        ],
    }
    expected = [(name, *row) for name, section in sections.items() for row in section]
    assert_rows_equal(
        rating_exploration.rating_exploration_report(spark, awkward_dir), expected
    )


def test_genre_queries_handle_ties_and_null_genre(spark, tmp_path):
    movies = [(1, "One", "A|B|A"), (2, None, "B|"), (3, "Three", None), (4, "One", "B")]
    write_table(tmp_path, "movies", movies)
    write_table(tmp_path, "year_overrides", [])
    movie_ratings = [(1, 4.0), (2, 4.0), (3, 2.0), (9, 4.0), (4, 1.0), (4, None)]
    write_table(tmp_path, "ratings", [(7, *pair, 0) for pair in movie_ratings])
    assert_rows_equal(
        rating_exploration.genre_stats(spark, str(tmp_path)),
        [
            ("B", 3, 3.0, 1, 1),
            ("A", 2, 4.0, 2, 4),
            (None, 2, 3.0, 3, 2),
            ("", 1, 4.0, 4, 3),
        ],
    )
    top_movies = [("A", 1, "One"), ("B", 1, "One"), ("B", 2, None)]
    result_df = rating_models.top_movies_per_genre(spark, str(tmp_path), n=1)
    assert_rows_equal(result_df, [(*movie, 1, 3 + 1 / 3, 1) for movie in top_movies])


def test_hidden_year_errors(spark, tmp_path):
    titles = [
        "2001: A Trip (1968)",
        "1984 (1956) ",
        "1941 (1979)",
        "Plain (1990)",
        "1900 x",
        None,
    ]
    write_table(
        tmp_path,
        "movies",
        [(movie_id, title, "") for movie_id, title in enumerate(titles)],
    )
    write_table(tmp_path, "year_overrides", [(2, 1979), (3, 1991), (8, 1950)])
    write_table(tmp_path, "ratings", [(1, 0, None, 0), (1, 0, 4.0, 0), (1, 0, 4.0, 0)])
    expected = [(0, 2001, 1968, 3), (1, 1984, 1956, 0), (3, 1991, 1990, 0)]
    result_df = rating_intake.hidden_year_errors(spark, str(tmp_path))
    assert_rows_equal(
        result_df, [(movie_id, titles[movie_id], *rest) for movie_id, *rest in expected]
    )


def test_upsert_tie_breaking_and_delivery_report(spark, tmp_path):
    existing_rows = [
        (1, 1, 2.0, 5),
        (1, 1, 3.0, 5),
        (1, 2, 5.0, 5),
        (1, 3, 1.0, None),
        (1, 4, 4.0, 5),
    ]
    write_table(tmp_path, "ratings", [*existing_rows, (1, 5, None, 5)])
    valid_lines = [
        "1::1::5::4",
        "1::2::4::5",
        "1::2::1::5",
        "1::3::2::0",
        "1::4::::9",
        "1::4::1::",
    ]
    invalid_lines = [None, "  ", "1::2::3", "1::2::NA::4"]
    write_table(
        tmp_path,
        "rating_lines",
        [(n, "a.dat", line) for n, line in enumerate(valid_lines + invalid_lines)],
    )
    assert_rows_equal(
        rating_intake.upsert_latest_ratings(spark, str(tmp_path)),
        [
            (1, 1, 3.0, 5, "stored"),
            (1, 2, 1.0, 5, "delivered"),
            (1, 3, 2.0, 0, "delivered"),
            (1, 4, 4.0, 5, "stored"),
        ],
    )
    report_df = rating_intake.rating_delivery_report(spark, str(tmp_path))
    assert_rows_equal(report_df, [("a.dat", 10, 6, 2, 1, 1)])


def test_product_keywords(spark, awkward_dir):
    bags = brute_force.build_word_bags(expected_term_counts(awkward_dir))
    expected = []
    doc_freq = Counter(word for bag in bags.values() for word in bag)
    for product, bag in bags.items():
        weights = {
            w: n / bag.total() * math.log(len(bags) / doc_freq[w])
            for w, n in bag.items()
        }
        for word, weight in weights.items():
            rank = 1 + sum(
                round(other, 12) > round(weight, 12) for other in weights.values()
            )
            expected += [(product, word, bag[word], weight, rank)] * (rank <= 10)
    assert_rows_equal(review_terms.product_keywords(spark, awkward_dir), expected)


def test_emotions_by_star_score(spark, awkward_dir):
    lexicon = set(read_input_rows(awkward_dir, "emotion_lexicon"))
    review_counts = Counter()
    emotion_counts = Counter()
    for _, score, text in brute_force.clean_reviews(
        read_input_rows(awkward_dir, "reviews")
    ):
        words = set(re.findall("[a-z']+", text.lower()))
        review_counts[score] += 1
        emotion_counts.update(
            (score, category) for word, category in lexicon if word in words
        )
    expected = [
        (
            score,
            category,
            n,
            emotion_counts[score, category],
            emotion_counts[score, category] / n,
        )
        for score, n in review_counts.items()
        for category in CATEGORIES
    ]
    assert_rows_equal(
        review_sentiment.emotions_by_star_score(spark, awkward_dir), expected
    )


def test_sentiment_word_chart(spark, tiny_dir):
    lexicon = set(read_input_rows(tiny_dir, "polarity_lexicon"))
    counts = Counter(
        (sentiment, word, score)
        for _, word, score in expected_term_counts(tiny_dir)
        for sentiment in ("negative", "positive")
        if (word, sentiment) in lexicon
    )
    bar_totals = Counter()
    counts_by_word = defaultdict(list)
    for (sentiment, word, _), n in counts.items():
        if sum(key[0] == sentiment and other > n for key, other in counts.items()) < 12:
            bar_totals[sentiment, word] += n
            counts_by_word[word].append(n)
    word_order = sorted(
        counts_by_word, key=lambda word: (mean(counts_by_word[word]), word)
    )
    expected = [
        (*bar, n, word_order.index(bar[1]) + 1) for bar, n in bar_totals.items()
    ]
    assert_rows_equal(review_sentiment.sentiment_word_chart(spark, tiny_dir), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_backtest_matches_independent_fit_per_year(spark, data_dir):
    rows = enrich(
        data_dir,
        [row for row in read_input_rows(data_dir, "ratings") if None not in row],
    )
    expected = []
    for year in sorted({row[5] for row in rows})[1:]:
        train, test = [r for r in rows if r[5] < year], [
            r for r in rows if r[5] == year
        ]
        models = [
            fit_bias_model(train, KEYS[:num_effects], 2) for num_effects in range(3)
        ]
        cold_start_count = sum(
            any(row[key] not in models[2][1][key] for key in KEYS[:2]) for row in test
        )
        rmses = (model_rmse(model, test) for model in models)
        expected.append((year, len(train), len(test), cold_start_count, *rmses))
    assert_rows_equal(rating_models.rating_model_backtest(spark, data_dir), expected)


def test_model_refresh_compares_old_and_new_models_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def compute_effects(rating_lines, movie_lines):
        movies = {row[0]: row for row in read_input_rows(awkward_dir, "movies")}
        for *_, line in sorted(movie_lines):
            movie_id, title, genres = [*(line or "").split("::", 2), "", ""][:3]
            if re.fullmatch(" *[0-9]{1,18} *", movie_id):
                movies[int(movie_id)] = int(movie_id), title, genres
        latest = brute_force.latest_ratings(
            read_input_rows(awkward_dir, "ratings"), rating_lines
        )
        rows = enrich(awkward_dir, [row[:4] for row in latest], list(movies.values()))
        mu, effect_tables = fit_bias_model(rows, KEYS, 2)
        return {("mean", "all"): (len(rows), mu)} | {
            (name, None if value is None else str(value)): stats
            for name, key in EFFECT_COLUMNS.items()
            for value, stats in effect_tables[key].items()
        }

    def save_first_version_only(model, version):
        if version.number:
            raise InterruptedError
        return original_save(model, version)

    old = compute_effects([], [])
    new = compute_effects(
        *(
            read_input_rows(awkward_dir, name)
            for name in ("rating_lines", "movie_lines")
        )
    )
    effect_pairs = {
        key: [effects.get(key, (0, None)) for effects in (old, new)]
        for key in old | new
    }
    expected = [(*key, a[0], b[0], a[1], b[1]) for key, (a, b) in effect_pairs.items()]

    original_save = BiasModel.save
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BiasModel, "save", save_first_version_only)
        rating_models.rating_model_refresh(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        rating_models.rating_model_refresh(spark, awkward_dir, str(tmp_path)), expected
    )
    assert len(VersionedStore(spark, f"{tmp_path}/models").versions()) == 2


def test_star_prediction_beats_mean_baseline_on_new_reviews(spark, small_dir, tmp_path):
    predictions = collect_rows(
        review_sentiment.review_star_prediction(spark, small_dir, str(tmp_path))
    )
    records = brute_force.parse_review_records(
        read_input_rows(small_dir, "review_files")
    )
    baseline = mean(
        row[1]
        for row in brute_force.clean_reviews(read_input_rows(small_dir, "reviews"))
    )
    expected = [
        (name, number, score, baseline)
        for name, number, _, score, text in records
        if text
    ]
    assert_rows_equal([row[:4] for row in predictions], expected)
    assert all(1 <= row[4] <= 5 for row in predictions)

    labeled_rows = [row for row in predictions if row[2] is not None]
    rmses = [
        math.sqrt(mean((row[2] - row[idx]) ** 2 for row in labeled_rows))
        for idx in (3, 4)
    ]
    assert rmses[1] < 0.95 * rmses[0]
    assert_rows_equal(
        VersionedStore(spark, str(tmp_path)).read("star_errors"),
        [(len(labeled_rows), *rmses)],
    )
