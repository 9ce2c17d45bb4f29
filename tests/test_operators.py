"""Tests for the reshaping, matching, ranking and summary operators."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starsift.operators import columns, matching, quantiles, ranking, summaries
from starsift.plans.sizing import literal_table
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    session_setting,
)


def test_conform_columns(spark):
    df = literal_table(
        spark, [("1", 2, "x"), ("one", 3, "y")], "a string, b int, c string"
    )
    conformed_df = columns.conform_columns(
        df, {"a": "bigint", "b": "string"}, drop=["c"]
    )
    assert_rows_equal(conformed_df, [(1, "2"), (None, "3")])


def test_lowercase_columns_rejects_name_collisions(spark):
    df = spark.range(1).selectExpr("1 AS Id", "2 AS TEXT")
    assert columns.lowercase_columns(df).columns == ["id", "text"]
    with pytest.raises(ValueError, match="collide"):
        columns.lowercase_columns(df.selectExpr("*", "3 AS ID"))


def test_drop_null_rows_and_filter_by_key(spark):
    rows = [("p", 1), ("", 0), ("P", None), (None, 2), ("p ", 3)]
    df = literal_table(spark, rows, "product string, score int")
    assert_rows_equal(columns.drop_null_rows(df), [("p", 1), ("", 0), ("p ", 3)])
    assert_rows_equal(columns.filter_by_key(df, "product", "p"), [("p", 1)])


def test_explode_delimited_preserves_null_and_empty_values(spark):
    df = literal_table(
        spark, [(1, "A|A|"), (2, ""), (3, None)], "id int, genres string"
    )
    exploded_df = columns.explode_delimited(df, "genres", "|", "genre")
    assert exploded_df.columns == ["id", "genre"]
    assert_rows_equal(exploded_df, [(1, "A"), (1, "A"), (1, ""), (2, ""), (3, None)])


def test_append_rows_matches_columns_by_name(spark):
    df = literal_table(spark, [(1, "x")], "a int, b string")
    assert_rows_equal(columns.append_rows(df, df.select("b", "a"), df), [(1, "x")] * 3)


def test_filter_known_keys_checks_each_key_independently(spark):
    schema = "user int, movie int"
    known_df = literal_table(spark, [(1, 10), (1, 10), (2, 20)], schema)
    df = literal_table(spark, [(1, 20), (1, 20), (1, 30), (3, 10), (None, 10)], schema)
    assert_rows_equal(
        matching.filter_known_keys(df, known_df, ["user", "movie"]), [(1, 20), (1, 20)]
    )


def test_null_safe_anti_join_drops_all_matching_rows(spark):
    left_df = literal_table(
        spark, [(1, None), (1, None), (2, "x"), (2, "x")], "a int, b string"
    )
    right_df = literal_table(
        spark, [(1, None, 0), (2, "y", 0)], "a int, b string, c int"
    )
    assert_rows_equal(
        matching.null_safe_anti_join(left_df, right_df), [(2, "x"), (2, "x")]
    )


def test_overrides_are_unique_and_idempotent(spark):
    df = literal_table(spark, [(1, 3000), (2, None), (3, 1990)], "id int, year int")
    overrides_df = literal_table(
        spark, [(1, 1999), (2, 2001), (9, 1950)], "id int, year int"
    )
    updated_df = matching.apply_overrides(df, overrides_df, "id", "year")
    assert_rows_equal(updated_df, [(1, 1999), (2, 2001), (3, 1990)])
    assert_rows_equal(
        matching.apply_overrides(updated_df, overrides_df, "id", "year"),
        collect_rows(updated_df),
    )
    matching.require_unique(overrides_df, "id")
    with pytest.raises(ValueError, match="occurs 2 times"):
        matching.require_unique(overrides_df.union(df), "id")


def test_sorting_puts_nulls_last_in_both_directions(spark):
    df = literal_table(spark, [(None, 1), (1, None), (1, 2), (2, 5)], "a int, b int")
    assert collect_rows(ranking.sort_rows(df, ["-a", "b"])) == [
        (2, 5),
        (1, 2),
        (1, None),
        (None, 1),
    ]
    assert collect_rows(ranking.top_n_rows(df, ["a", "-b"], 2, "place")) == [
        (1, 2, 1),
        (1, None, 2),
    ]


def test_top_n_per_group_keeps_ties_and_limits_before_shuffle(spark):
    rows = [("a", 9), ("a", 7), ("a", 7), ("a", 5), ("b", None), ("b", 1)]
    top_df = ranking.top_n_per_group(
        literal_table(spark, rows, "g string, w int"), "g", "w", 2
    )
    assert_rows_equal(top_df, [("a", 9, 1), ("a", 7, 2), ("a", 7, 2), ("b", 1, 1)])
    assert "Partial" in get_physical_plan(
        top_df
    ) and "WindowGroupLimit" in get_physical_plan(top_df)


def test_rank_categories_orders_by_mean(spark):
    df = literal_table(
        spark, [("a", 1), ("a", 9), ("b", 6), ("c", 5)], "label string, n int"
    )
    ranked_df = ranking.rank_categories(df, "label", "n")
    assert_rows_equal(ranked_df, [("a", 5.0, 1), ("c", 5.0, 2), ("b", 6.0, 3)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 0, id % 11) AS n")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        numbered_df = ranking.add_row_number_distributed(df, ["-n", "id"])
    assert len(numbered_df.inputFiles()) > 1
    sorted_rows = sorted(collect_rows(df), key=lambda row: (-row[1], row[0]))
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
    )
    assert ranking.add_row_number_distributed(df.limit(0), ["id"]).isEmpty()


@pytest.mark.parametrize("intervals_per_pass", [0, quantiles.INTERVALS_PER_PASS])
def test_exact_quantiles_match_numpy_across_distributions(
    spark, monkeypatch, intervals_per_pass
):
    monkeypatch.setattr(quantiles, "INTERVALS_PER_PASS", intervals_per_pass)
    rng = random.Random(1)
    samples = [
        [1.0, 2.0, 3.0, 4.0],
        [7.5],
        [rng.gauss(0, 1) for _ in range(5000)],
        [0.0] * 3000 + [-0.0] + [rng.lognormvariate(0, 40) for _ in range(4000)],
        [1e15 + rng.randrange(50_000) for _ in range(5000)],
        [1 + step * 2**-52 for step in range(200)],
        [-1.7e308, -1e-323, 1e-323, 2e-323, 1.6e308, 1.7e308],
    ]
    rows = [
        (series, value, 1) for series, values in enumerate(samples) for value in values
    ]
    rows += [(0, None, 5), (0, math.nan, 5), (len(samples), None, 1)]
    probabilities = [0, 0.25, 0.5, 0.75, 0.999, 1]
    df = literal_table(spark, rows, "series int, value double, n bigint")
    actual = quantiles.exact_quantiles(df, probabilities)
    assert actual.keys() == set(range(len(samples)))
    assert actual[0][1:4] == [1.75, 2.5, 3.25]
    for series, values in enumerate(samples):
        assert actual[series] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-12, abs=0
        )


def test_exact_quantiles_handle_weights_and_infinities(spark):
    rows = [(0, -math.inf, 1), (0, 1.0, 10**12), (0, 2.0, 10**12 + 1), (0, math.inf, 1)]
    df = literal_table(spark, rows, "series int, value double, n bigint")
    assert quantiles.exact_quantiles(df, [0, 0.25, 0.5, 1]) == {
        0: [-math.inf, 1.0, 2.0, math.inf]
    }


def test_summarize_columns(spark):
    rows = [
        (1, "a", None),
        (2, "", None),
        (3, None, None),
        (4, "b", None),
        (None, "b", None),
    ]
    df = literal_table(spark, rows, "x int, name string, nothing double")
    numeric_stats = [1.0, 1.75, 2.5, 2.5, 3.25, 4.0]
    null_stats = [None] * 6
    assert_rows_equal(
        summaries.summarize_columns(df),
        [
            ("x", 5, 1, *numeric_stats),
            ("name", 5, 1, *null_stats),
            ("nothing", 5, 5, *null_stats),
        ],
    )
    for summarize in (summaries.summarize_columns, summaries.approx_summarize_columns):
        assert_rows_equal(summarize(df.limit(0), ["x"]), [("x", 0, 0, *null_stats)])


def test_distinct_counts_include_null(spark):
    df = literal_table(spark, [(1, ""), (None, "a"), (1, "A")], "x int, y string")
    assert collect_rows(summaries.distinct_counts(df, {"xs": "x", "ys": "y"})) == [
        (2, 3)
    ]
    assert collect_rows(summaries.distinct_counts(df.limit(0), {"xs": "x"})) == [(0,)]


def test_estimate_distinct(spark):
    df = spark.range(300_000).withColumn("few", col("id") % 7)
    high_cardinality, low_cardinality = df.agg(
        *map(summaries.estimate_distinct, ["id", "few"])
    ).first()
    assert high_cardinality == pytest.approx(300_000, rel=0.03) and low_cardinality == 7


def test_counts_means_and_pivots(spark):
    rows = [("a", "up", 1), ("a", "up", 2), ("a", "down", 6), (None, "up", 4)]
    df = literal_table(spark, rows, "g string, way string, x int")
    assert collect_rows(summaries.value_counts(df, "g", sort=True)) == [
        ("a", 3),
        (None, 1),
    ]
    expected_means = [("a", 3, 3.0), (None, 1, 4.0)]
    assert_rows_equal(summaries.group_mean(df, "g", "x"), expected_means)
    assert_rows_equal(
        summaries.roll_up_means(
            summaries.count_and_sum(df, ["g", "way"], "x"), "g", "mean"
        ),
        expected_means,
    )
    pivoted_df = summaries.pivot_counts(df, "g", "way", ["down", "up"])
    assert_rows_equal(pivoted_df, [("a", 1, 2), (None, 0, 1)])


def test_count_out_of_range_uses_inclusive_bounds(spark):
    rows = [(1, 1899), (1, 1899), (2, 1900), (3, 2018), (4, 2019), (5, None)]
    df = literal_table(spark, rows, "id int, year int")
    out_of_range_df = summaries.count_out_of_range(df, "year", ["id"], 1900, 2018)
    assert_rows_equal(out_of_range_df, [(1, 1899, "low", 2), (4, 2019, "high", 1)])
