"""Tables bucketed by a key, so that aggregations and joins on that key need no shuffle.

A key with a third of the rows would produce an equally skewed bucket. Every row therefore also has
a *shard*: 0 for a regular key, or a salt starting at 1 for a hot key. Tables are bucketed by both.

Spark stores bucketing metadata in the catalog, not in the files. A temporary external table is
registered only while a directory is being written or opened; dropping it never deletes the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from starsift.plans.filesystem import qualified_path
from starsift.plans.scratch import materialize
from starsift.plans.skew import HotKeys

SHARD_COLUMN = "_shard"
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


class BucketLayout(NamedTuple):
    """A layout of ``number`` buckets by ``key``, with ``shards`` shards per hot key (0 if none)."""

    key: str
    number: int
    shards: int

    @property
    def columns(self) -> list[str]:
        """The bucketing columns."""
        return [self.key, SHARD_COLUMN]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition rows into one partition per bucket."""
        return rows.repartition(self.number, *self.columns)

    def write(self, rows: DataFrame, path: str, *partition_by: str) -> None:
        """Write a new bucketed Parquet table. Each task writes one file per bucket it holds."""
        writer = rows.write.bucketBy(self.number, *self.columns).sortBy(*self.columns)
        location = qualified_path(rows.sparkSession, path)
        with _temporary_catalog_table(rows.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", partitionBy=list(partition_by), path=location
            )

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read the output of :meth:`write`, or one partition of it, with one task per bucket."""
        bucket_ddl = f"USING parquet CLUSTERED BY (`{self.key}`, {SHARD_COLUMN}) INTO {self.number} BUCKETS"
        location = qualified_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) {bucket_ddl} LOCATION '{location}'"
            )
            return spark.table(table_name)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize rows that are already partitioned by bucket, preserving the partitioning."""

        def write_and_read(df: DataFrame, path: str) -> DataFrame:
            self.write(df, path)
            return self.read(df.sparkSession, path, nullable_schema(df))

        return materialize(rows, write_and_read)

    def aggregate(self, rows: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate by key across all shards, and replicate the result to each of the key's shards.

        Only the partial aggregates of hot keys are shuffled.
        """
        if not self.shards:
            return rows.groupBy(self.columns).agg(*agg_exprs)
        regular_df = (
            rows.filter(col(SHARD_COLUMN) == 0).groupBy(self.columns).agg(*agg_exprs)
        )
        hot_df = rows.filter(col(SHARD_COLUMN) > 0).groupBy(self.key).agg(*agg_exprs)
        all_shards = explode(sequence(lit(1), lit(self.shards)))
        return regular_df.unionByName(
            self.deal(hot_df.withColumn(SHARD_COLUMN, all_shards))
        )

    def join(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join rows to a stored :meth:`aggregate` result with a bucketed sort-merge join."""
        return rows.join(lookup_df.hint("merge"), self.columns, "left")


def repartition_into_buckets(
    rows: DataFrame, key: str, num_buckets: int, hot_keys: HotKeys
) -> tuple[DataFrame, BucketLayout]:
    """Add the shard column and repartition by bucket. Return the DataFrame and its layout."""
    layout = BucketLayout(key, min(num_buckets, MAX_BUCKETS), hot_keys.parts)
    return layout.deal(rows.withColumn(SHARD_COLUMN, hot_keys.part)), layout


def nullable_schema(df: DataFrame) -> str:
    """Return the schema as DDL with all columns nullable, for :meth:`BucketLayout.read`."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"starsift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
