"""Splits bucketed by user: a single write, balanced buckets, and no user shuffle when fitting."""

import random
import re

import pytest
from pyspark.sql.functions import count, spark_partition_id
from starsift.plans.buckets import SHARD_COLUMN, repartition_into_buckets
from starsift.plans.skew import HotKeys
from starsift.queries.rating_models import (
    RATING_MODEL_LEADERBOARD_SQL,
    rating_model_leaderboard,
)
from starsift.queries.rating_splits import train_test_validation_split
from tests.awkward_tables import write_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    read_input_rows,
)

USER_SHUFFLE = re.compile(r"Exchange hashpartitioning\(user_id")


@pytest.fixture(scope="module")
def even_dir(tiny_dir, tmp_path_factory):
    """Return a data directory with synthetic ratings of the sample movies and no user skew."""
    data_dir = tmp_path_factory.mktemp("even")
    rng = random.Random(1)
    movie_ids = [row[0] for row in read_input_rows(tiny_dir, "movies")]
    ratings = [
        (n % 400, rng.choice(movie_ids), rng.randrange(1, 11) / 2, n)
        for n in range(4000)
    ]
    write_table(data_dir, "ratings", ratings)
    for name in ("movies", "year_overrides"):
        write_table(data_dir, name, read_input_rows(tiny_dir, name))
    return str(data_dir)


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_is_salted_across_buckets_and_fully_aggregated(spark):
    skewed_df = spark.range(0, 9000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id"
    )
    bucketed_df, buckets = repartition_into_buckets(
        skewed_df, "key", 16, HotKeys(skewed_df, "key")
    )
    stored_df = buckets.store(bucketed_df)
    totals_df = buckets.store(buckets.aggregate(stored_df, count("*").alias("n")))
    joined_df = buckets.join(stored_df, totals_df)
    assert "Exchange" not in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df.select("id", "n"), [(n, 6 if n % 3 else 3000) for n in range(9000)]
    )
    assert (
        max(n for _, n in collect_rows(joined_df.groupBy(spark_partition_id()).count()))
        < 2000
    )
    assert not spark.catalog.listTables()


@pytest.mark.parametrize(("broadcasts", "moves"), [(True, 0), (False, 2)])
def test_user_aggregates_and_effects_are_not_shuffled(
    spark, even_dir, tmp_path, request, broadcasts, moves
):
    if not broadcasts:
        request.getfixturevalue("no_broadcast")
    train_test_validation_split(spark, even_dir, str(tmp_path))
    all_plans = request.getfixturevalue("all_plans")
    result_df = rating_model_leaderboard(spark, even_dir, splits_dir=str(tmp_path))
    assert_matches_sql(result_df, even_dir, RATING_MODEL_LEADERBOARD_SQL)

    plans = [
        plan
        for plan in all_plans(result_df).split("AdaptiveSparkPlan")
        if SHARD_COLUMN in plan
    ]
    # If the movie join needs a shuffle, the train and test sets are each repartitioned by user once.
    assert len(USER_SHUFFLE.findall("".join(plans))) == moves
    assert not any(USER_SHUFFLE.search(plan) for plan in plans if "partial_sum" in plan)
    assert any("SortMergeJoin [user_id" in plan for plan in plans)
