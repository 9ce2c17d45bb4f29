"""Hot key detection and salting to prevent skewed shuffle partitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from starsift.functions.vectors import array_from_exprs, vector_sum
from starsift.plans.sizing import fits_broadcast

MAX_SALTS = 1024
STREAM_SALTS = 16
SALT_COLUMN = "_salt"


def as_list(names: str | Sequence[str]) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


class HotKeys:
    """The keys of ``rows`` that have more rows than half an average shuffle partition.

    Hot keys are detected lazily, in one pass with bounded memory, and then cached. Reuse an
    instance across operations on the same rows to run that pass only once, or pass a predicate on
    the key as ``known`` to skip it. A stream cannot be scanned in advance, so all of its keys are
    salted, with at most :data:`STREAM_SALTS` salts each.
    """

    def __init__(
        self, rows: DataFrame, on: str | Sequence[str], known: Column | None = None
    ) -> None:
        self._rows = rows
        self._known = known
        self._fingerprint = "xxhash64({})".format(
            ", ".join(f"`{key}`" for key in as_list(on))
        )

    @property
    def exist(self) -> bool:
        """Whether any key needs salting."""
        return self._is_hot is not None

    @property
    def are_found(self) -> bool:
        """Whether detection has run, after which the input can be released."""
        return "_is_hot" in vars(self)

    @property
    def salt(self) -> Column:
        """The salt for each row; always 0 for a key that is not hot.

        Salting by input partition ID also spreads duplicate rows and is stable across task retries.
        """
        return when(self._is_hot, spark_partition_id() % self._salts).otherwise(0)

    @property
    def every_salt(self) -> Column:
        """A generator expression that explodes a row into one row per salt of its key."""
        return explode(
            sequence(lit(0), when(self._is_hot, self._salts - 1).otherwise(0))
        )

    @property
    def parts(self) -> int:
        """The number of salts per hot key, or 0 if there are no hot keys."""
        return self._salts if self.exist else 0

    @property
    def part(self) -> Column:
        """Like :attr:`salt`, but 1-based for hot keys, so that 0 always means an unsalted key."""
        return when(self._is_hot, self.salt + 1).otherwise(0) if self.exist else lit(0)

    @cached_property
    def _salts(self) -> int:
        num_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return min(
            num_partitions, STREAM_SALTS if self._rows.isStreaming else MAX_SALTS
        )

    @cached_property
    def _is_hot(self) -> Column | None:
        if self._known is None and self._rows.isStreaming:
            return lit(True)
        if self._known is not None or fits_broadcast(self._rows):
            return self._known
        hot_hashes = [f"{key_hash}L" for key_hash in self._find(most=2 * self._salts)]
        return (
            expr(f"{self._fingerprint} IN ({', '.join(hot_hashes)})")
            if hot_hashes
            else None
        )

    def _find(self, most: int) -> list[int]:
        """Return up to ``most`` key hashes, including those with over ``1 / most`` of the rows.

        Such a key also exceeds that share in at least one group of input partitions, so each group
        is sketched separately and no single task has to merge all the sketches.
        """
        sketch = expr(
            f"approx_top_k({self._fingerprint}, {most}, {16 * most}) AS leaders"
        )
        salted_df = self._rows.withColumn("_part", spark_partition_id() % self._salts)
        heavy_hitters_df = (
            salted_df.groupBy("_part")
            .agg(count("*").alias("total"), sketch)
            .select("total", inline("leaders"))
            .filter(f"count * {most} > total")
            .groupBy("item")
            .agg(F.sum("count").alias("count"))
        )
        return [
            row["item"] for row in heavy_hitters_df.orderBy(desc("count")).head(most)
        ]


def hot_keys_by_column(
    rows: DataFrame, keys: Iterable[str], known: Mapping[str, HotKeys] | None = None
) -> dict[str, HotKeys]:
    """Return the :class:`HotKeys` of each key column, reusing those ``known`` from similar data."""
    return {key: HotKeys(rows, key) for key in keys} | dict(known or {})


def sum_terms_by_sparse_key(
    rows: DataFrame, key: str, terms: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Sum many SQL expressions into a ``sums`` array per ``key``, where most keys are rare.

    A task seldom sees a rare key twice, so map-side aggregation would only turn each narrow input
    row into a wide one. The narrow rows are shuffled first instead, with hot keys salted.
    """
    sums = array_from_exprs(f"sum({term})" for term in terms).alias("sums")
    if not hot_keys.exist:
        return rows.repartition(key).groupBy(key).agg(sums)
    partial_sums_df = (
        rows.withColumn(SALT_COLUMN, hot_keys.salt)
        .repartition(key, SALT_COLUMN)
        .groupBy(key, SALT_COLUMN)
        .agg(sums)
    )
    return partial_sums_df.groupBy(key).agg(
        vector_sum("sums", len(terms)).alias("sums")
    )
