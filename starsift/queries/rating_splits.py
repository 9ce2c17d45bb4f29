"""Queries that split ratings into training and evaluation sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import rating_study
from starsift.queries import common_sql as sql
from starsift.ratings.sets import hold_out_at_random, hold_out_latest_year
from starsift.sources.store import VersionedStore
from starsift.sources.tables import read_table


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating with its quartile and randomly hold out exactly 10% of each quartile."""
    return hold_out_at_random(read_table(spark, data_dir, "ratings"))


STRATIFIED_HOLDOUT_SQL = f"""
WITH {sql.RATED},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at) AS copy_no
    FROM rated),
{sql.stratified_split("drawn", "numbered", 1, "user_id, movie_id, rating, rated_at, copy_no")}
SELECT * FROM drawn"""


def repair_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the latest year, moving ratings with an unseen user or movie back to training."""
    return hold_out_latest_year(read_table(spark, data_dir, "ratings")).labelled()


REPAIR_HOLDOUT_SQL = f"""
WITH {sql.RATED},
marked AS (
    SELECT *, coalesce({sql.RATING_YEAR} = max({sql.RATING_YEAR}) OVER (), false) AS held_out
    FROM rated),
{sql.repaired_holdout("checked", "marked")}
SELECT user_id, movie_id, rating, rated_at, if(held, 'holdout', 'train') AS split,
       held_out AND NOT held AS moved
FROM checked"""


def train_test_validation_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and validate the three splits, and return each rating labelled with its split."""
    with VersionedStore(spark, output_dir).commit() as out:
        return rating_study.split(
            read_table(spark, data_dir, "ratings"), out
        ).sets.labelled()


TRAIN_TEST_VALIDATION_SPLIT_SQL = f"""
WITH {sql.SPLITS}
SELECT *, 'train' AS split FROM train
UNION ALL SELECT *, 'test' FROM test
UNION ALL SELECT *, 'validation' FROM validation"""
