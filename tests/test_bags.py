"""Bag-of-words aggregation of large term tables and matrices matches a regular group-by sum."""

import random
from collections import Counter

import pytest

from starsift.plans.scratch import write_and_read
from starsift.plans.sizing import is_plain_scan, literal_table
from starsift.reviews import bags, terms
from starsift.reviews.matrix import build_matrix
from starsift.sources.tables import SCHEMAS
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    session_setting,
)

TERM_SCHEMA = "productid string, word string, score int, n bigint"
PRODUCTS = [None, "", "é", *(f"p{number}" for number in range(60))]
WORDS = ["tea", "zest", "12oz", "état", *(f"w{number}" for number in range(20))]

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture(params=[7, bags.CHUNK_COUNTS], ids=["groups span chunks", "one chunk"])
def chunks(request, spark, monkeypatch):
    monkeypatch.setattr(bags, "CHUNK_COUNTS", request.param)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        yield


def make_term_rows(seed):
    choice = random.Random(seed).choice
    return [
        (choice(PRODUCTS), choice(WORDS), choice([None, 1, 5]), choice([1, 2**40]))
        for _ in range(900)
    ]


def sum_counts_by_key(rows):
    totals = Counter()
    for *key, n in rows:
        totals[tuple(key)] += n
    return [(*key, n) for key, n in totals.items()]


@pytest.mark.usefixtures("chunks")
def test_count_terms_counts_hot_and_rare_products_exactly_once(spark):
    rng = random.Random(1)
    excluded_words = ["the", "42", "чай"]
    texts = [
        None,
        "",
        "?!",
        *(" ".join(rng.choices(WORDS + excluded_words, k=12)) for _ in range(20)),
    ]
    products = rng.choices(PRODUCTS + ["common"] * 40, k=600)
    rows = [
        (1, product, rng.choice([None, 5]), rng.choice(texts)) for product in products
    ]
    reviews_df = literal_table(spark, rows, SCHEMAS["reviews"])
    counts_df = terms.count_terms(
        reviews_df, literal_table(spark, [("the",)], "word string")
    )
    tokens = [
        (product, word, score, 1)
        for _, product, score, text in rows
        for word in (text or "").split()
        if word in WORDS
    ]
    assert counts_df.dtypes == literal_table(spark, [], TERM_SCHEMA).dtypes
    assert "MapInArrow" in get_physical_plan(
        counts_df
    ) and "HashAggregate" in get_physical_plan(counts_df)
    assert_rows_equal(counts_df, sum_counts_by_key(tokens))


@pytest.mark.usefixtures("chunks")
def test_merge_term_counts_does_not_shuffle_by_word(spark):
    batches = [
        make_term_rows(1),
        [*make_term_rows(2), ("p1", None, 5, 1), ("p1", None, 5, 2)],
    ]
    merged_df = terms.merge_term_counts(
        *(literal_table(spark, rows, TERM_SCHEMA) for rows in batches)
    )
    (shuffle,) = (
        line for line in get_physical_plan(merged_df).splitlines() if "Exchange" in line
    )
    assert "word" not in shuffle
    assert_rows_equal(merged_df, sum_counts_by_key(batches[0] + batches[1]))


@pytest.mark.usefixtures("chunks")
def test_build_matrix_from_stored_table_materializes_only_vocabulary(
    spark, tmp_path, scratch_dir
):
    rows = make_term_rows(3)
    stored_df = write_and_read(
        literal_table(spark, rows, TERM_SCHEMA), str(tmp_path / "terms")
    )
    matrix = build_matrix(stored_df)
    assert len(list(scratch_dir.iterdir())) == 1

    word_to_id = {word: term_id for word, term_id, _ in collect_rows(matrix.vocabulary)}
    cells = sum_counts_by_key(
        (product, word, word_to_id[word], n) for product, word, _, n in rows
    )
    assert_rows_equal(matrix.cells, cells)
    records = collect_rows(matrix.records)
    assert Counter(record[0] for record in records) == Counter(PRODUCTS)
    for product, term_ids, counts in records:
        expected = sorted(cell[2:] for cell in cells if cell[0] == product)
        assert list(zip(term_ids, counts, strict=True)) == expected


def test_is_plain_scan_accepts_only_file_scans_and_column_selections(spark, tmp_path):
    in_memory_df = literal_table(spark, make_term_rows(4), TERM_SCHEMA)
    stored_df = write_and_read(in_memory_df, str(tmp_path / "terms"))
    assert is_plain_scan(stored_df) and is_plain_scan(stored_df.select("n", "word"))
    non_scan_dfs = [
        in_memory_df,
        stored_df.filter("n > 1"),
        stored_df.selectExpr("upper(word)"),
        stored_df.distinct(),
    ]
    assert not any(map(is_plain_scan, non_scan_dfs))
