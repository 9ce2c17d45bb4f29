"""Test term tables, the document-term matrix and lexicon sentiment against hand-computed results."""

import math

import pytest

from starsift.plans.sizing import literal_table
from starsift.reviews import cleaning, emotions, sentiment, terms
from starsift.reviews.matrix import build_matrix, to_sparse_records
from starsift.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

TERMS = [
    ("A", "tasty", 5, 3),
    ("A", "tasty", 4, 1),
    ("A", "stale", 1, 1),
    ("B", "tasty", 5, 1),
    ("B", "bitter", 2, 3),
]


@pytest.fixture
def table(spark):
    return literal_table(
        spark, TERMS, "productid string, word string, score int, n bigint"
    )


@pytest.fixture
def tagged(spark, table):
    entries = [("tasty", "positive"), ("stale", "negative"), ("bitter", "negative")] * 2
    lexicon = literal_table(spark, entries, SCHEMAS["polarity_lexicon"])
    return sentiment.tag_sentiment(table, lexicon)


def test_term_counts(spark):
    text = "The Tea<br>pot, the TEA: 12oz 42 чай"
    rows = [(1, "A", 5, text), (2, "A", None, "lost"), (3, "A", 5, "tea")]
    reviews = cleaning.clean(literal_table(spark, rows, SCHEMAS["reviews"]))
    stop_words = literal_table(spark, [("the",), ("the",), ("Tea",)], "word string")
    assert_rows_equal(
        terms.count_terms(reviews, stop_words),
        [("A", "teapot", 5, 1), ("A", "tea", 5, 2), ("A", "12oz", 5, 1)],
    )


def test_idf_counts_rows_and_can_be_negative(table):
    idf = {"tasty": math.log(2 / 3), "stale": math.log(2), "bitter": math.log(2)}
    totals = {"A": 5, "B": 4}
    expected = [
        (
            doc,
            word,
            score,
            n,
            totals[doc],
            n / totals[doc],
            idf[word],
            n / totals[doc] * idf[word],
        )
        for doc, word, score, n in TERMS
    ]
    assert_rows_equal(terms.add_tf_idf(table), expected)
    assert_rows_equal(terms.add_document_totals(table), [row[:5] for row in expected])
    assert_rows_equal(
        terms.top_word_per_product(terms.add_tf_idf(table)),
        [("A", 5, "stale"), ("B", 4, "bitter")],
    )


def test_count_words_counts_rows_unless_weighted(table):
    assert_rows_equal(
        terms.count_words(table), [("tasty", 3), ("stale", 1), ("bitter", 1)]
    )
    assert_rows_equal(
        terms.count_words(table, "n"), [("tasty", 5), ("stale", 1), ("bitter", 3)]
    )


def test_top_words_break_ties_and_word_cloud_scales_sizes(table):
    counts = terms.count_words(table)
    assert_rows_equal(
        terms.most_common_words(counts, 2), [(1, "tasty", 3), (2, "bitter", 1)]
    )
    assert_rows_equal(
        terms.compute_word_cloud_sizes(counts, 1, 2),
        [("tasty", 3, 3.0), ("bitter", 1, 1.2)],
    )
    assert terms.compute_word_cloud_sizes(counts).isEmpty()


def test_matrix_sums_counts_across_scores(table):
    matrix = build_matrix(table)
    assert (matrix.vocabulary_size, matrix.tokens) == (3, 9)
    assert_rows_equal(
        matrix.vocabulary, [("tasty", 0, 5), ("bitter", 1, 3), ("stale", 2, 1)]
    )
    assert_rows_equal(matrix.records, [("A", [0, 2], [4, 1]), ("B", [0, 1], [1, 3])])


def test_to_sparse_records_uses_one_shuffle(table):
    records = to_sparse_records(build_matrix(table).cells, partitions=2)
    assert get_physical_plan(records).count("Exchange hashpartitioning") == 1


def test_skewed_product_yields_one_record_with_all_cells(spark):
    cells = spark.range(120_000).selectExpr(
        "if(id >= 10, 'huge', 'small') AS productid",
        "concat('w', id) AS word",
        "id + 1 AS n",
    )
    matrix = build_matrix(cells)
    records = collect_rows(matrix.records)
    assert sorted(row[0] for row in records) == ["huge", "small"]
    unpacked = [
        (row[0], *cell) for row in records for cell in zip(row[1], row[2], strict=True)
    ]
    assert_rows_equal(matrix.cells.drop("word"), unpacked)


def test_polarity_tables(tagged):
    assert_rows_equal(
        sentiment.count_polarity_by_product(tagged), [("A", 1, 2, 1), ("B", 1, 1, 0)]
    )
    assert_rows_equal(
        sentiment.count_polarity_by_product(tagged, "n"),
        [("A", 1, 4, 3), ("B", 3, 1, -2)],
    )
    counts = sentiment.count_polarity_by_word(tagged)
    assert_rows_equal(
        sentiment.top_opinion_words(counts, 1),
        [
            ("positive", "tasty", 5, 2, 1),
            ("negative", "stale", 1, 1, 1),
            ("negative", "bitter", 2, 1, 1),
        ],
    )
    assert_rows_equal(
        sentiment.mean_stars_by_polarity(counts),
        [("positive", 2, 4.5, 14 / 3), ("negative", 2, 1.5, 1.5)],
    )


def test_each_distinct_word_counts_once_per_emotion(spark):
    rows = [
        (1, "the Happy happy day"),
        (2, ""),
        (3, "gloom2gloom, happy"),
        (4, "nothing here"),
    ]
    entries = [
        ("happy", "joy"),
        ("happy", "positive"),
        ("gloom", "negative"),
        ("day", "weather"),
    ]
    counts = emotions.count_emotions_per_review(
        literal_table(spark, rows, "review_id bigint, text string"),
        literal_table(spark, entries, SCHEMAS["emotion_lexicon"]),
    )
    assert_rows_equal(
        counts.select("review_id", "anger", "joy", "negative", "positive", "score"),
        [
            (1, 0, 1, 0, 1, 1),
            (2, 0, 0, 0, 0, 0),
            (3, 0, 1, 1, 1, 0),
            (4, 0, 0, 0, 0, 0),
        ],
    )
    zero_totals = dict.fromkeys([*emotions.CATEGORIES, "score"], 0)
    totals = zero_totals | {"joy": 2, "negative": 1, "positive": 2, "score": 1}
    assert_rows_equal(emotions.compute_corpus_totals(counts), totals.items())
    assert_rows_equal(
        emotions.compute_corpus_totals(counts.limit(0)), zero_totals.items()
    )
