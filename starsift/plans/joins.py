"""Skew-aware lookup joins, for large inputs where one key may hold a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from starsift.plans.sizing import fits_broadcast
from starsift.plans.skew import SALT_COLUMN, HotKeys, as_list


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per join key.

    ``how`` is left, inner, left_semi or left_anti. With ``null_safe``, null keys match each other.
    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled: hot keys
    in ``df`` are salted across partitions, and their lookup rows are replicated for each salt.
    """
    keys = as_list(on)
    if fits_broadcast(lookup_df):
        return _equi_join(df, broadcast(lookup_df), keys, how, null_safe)

    # The hint stops Spark from broadcasting ``df``, whose size it may underestimate.
    lookup_df = lookup_df.hint("merge")
    hot = hot or HotKeys(df, keys)
    if not hot.exist:
        return _equi_join(df, lookup_df, keys, how, null_safe)
    # Hot keys are identified by hash, so the join keys must have the same type on both sides.
    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated_df = lookup_df.withColumn(SALT_COLUMN, hot.every_salt)
    return _equi_join(
        df.withColumn(SALT_COLUMN, hot.salt),
        replicated_df,
        [*keys, SALT_COLUMN],
        how,
        null_safe,
    ).drop(SALT_COLUMN)


def _equi_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    """Equi-join on ``keys``, keeping the columns of ``df`` first and in their original order."""
    aliases = {key: f"_table_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
    )
    joined_df = df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())
