"""Check that approximate queries stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest

from starsift.queries.rating_exploration import (
    approx_distinct_by_genre,
    approx_rating_summary,
)
from starsift.queries.rating_intake import RATING_GENRE_ROWS_SQL
from starsift.queries.review_terms import approx_top_words
from tests import brute_force
from tests.support import collect_rows, run_sql, read_input_rows


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_by_genre_is_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT genre, count(*), count(DISTINCT user_id), count(DISTINCT movie_id)
        FROM ({RATING_GENRE_ROWS_SQL}) WHERE rating IS NOT NULL GROUP BY genre"""
    actual = {
        genre: counts
        for genre, *counts in collect_rows(approx_distinct_by_genre(spark, data_dir))
    }
    assert actual == {
        genre: [n, approx_count(num_users), approx_count(num_movies)]
        for genre, n, num_users, num_movies in collect_rows(
            run_sql(data_dir, exact_sql)
        )
    }


def test_approx_top_words_includes_all_frequent_words(spark, data_dir):
    tables = (read_input_rows(data_dir, name) for name in ("reviews", "stop_words"))
    exact_counts = Counter(word for _, word, _ in brute_force.count_terms(*tables))
    actual = sorted(collect_rows(approx_top_words(spark, data_dir)))
    assert [position for position, *_ in actual] == list(
        range(1, min(50, len(exact_counts)) + 1)
    )
    assert actual == sorted(actual, key=lambda row: (-row[2], row[1]))
    assert all(n == approx_count(exact_counts.pop(word)) for _, word, n in actual)
    assert max(exact_counts.values(), default=0) <= 1.06 * actual[-1][2] + 2
