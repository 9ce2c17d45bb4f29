"""Filter, flag and update the rows of one DataFrame by matching keys against another."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, isnotnull, lit, posexplode

from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize_if_large
from starsift.plans.sizing import fits_broadcast
from starsift.plans.skew import HotKeys, hot_keys_by_column


def cast_keys_to_common_type(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Cast the key columns to string if their types differ, so one aggregation can cover all."""
    same_type = len({df.schema[key].dataType for key in keys}) == 1
    return [col(key) if same_type else col(key).cast("string") for key in keys]


def flag_known_keys(
    df: DataFrame,
    is_new: Column,
    keys: Sequence[str],
    output_col: str = "known",
    hot_keys: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Return the new rows, flagged if each of their ``keys`` occurs in an existing (non-new) row.

    Each key is matched independently. A single aggregation finds the values that occur only in new
    rows, using a bitmask with one bit per key. That result is usually small, and only the new rows
    are joined to it.
    """
    return _add_known_keys_flag(
        df.filter(is_new),
        _find_unknown_key_values(df, is_new, keys),
        keys,
        output_col,
        hot_keys,
    )


def mark_known_new_rows(
    df: DataFrame,
    is_new: Column,
    keys: Sequence[str],
    output_col: str,
    hot_keys: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Return all rows, flagging the new rows that :func:`flag_known_keys` would flag.

    If the unknown values can be broadcast, a single scan handles every row. Otherwise existing rows
    are scanned separately, so only new rows are shuffled. A null ``is_new`` is treated as false.
    """
    is_new = coalesce(is_new, lit(False))
    unknown_df = _find_unknown_key_values(df, is_new, keys)
    if fits_broadcast(unknown_df):
        return _add_known_keys_flag(
            df, unknown_df, keys, output_col, hot_keys
        ).withColumn(output_col, is_new & col(output_col))
    new_df = _add_known_keys_flag(
        df.filter(is_new), unknown_df, keys, output_col, hot_keys
    )
    return df.filter(~is_new).withColumn(output_col, lit(False)).unionByName(new_df)


def filter_known_keys(
    df: DataFrame, known_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``keys`` all occur in ``known_df``, not necessarily in the same row."""
    combined_df = df.selectExpr("*", "true AS _is_new").unionByName(
        known_df.selectExpr(*keys, "false AS _is_new"), allowMissingColumns=True
    )
    flagged_df = flag_known_keys(combined_df, col("_is_new"), keys, "_known")
    return flagged_df.filter("_known").select(df.columns)


def null_safe_anti_join(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows with no match in ``other`` on the shared columns, using null-safe equality.

    All duplicates of a matched row are dropped, and all duplicates of an unmatched row are kept.
    ``other`` is first semi-joined to ``df``, so a small batch never shuffles a large table.
    """
    join_keys = [name for name in df.columns if name in other.columns]
    if not join_keys:
        raise ValueError("the tables share no column")
    keys_df = materialize_if_large(df.select(join_keys).distinct())
    matched_df = lookup_join(
        other.select(join_keys), keys_df, join_keys, "left_semi", null_safe=True
    ).distinct()
    return lookup_join(
        df, materialize_if_large(matched_df), join_keys, "left_anti", null_safe=True
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if ``key`` has duplicate values."""
    duplicate = df.groupBy(key).count().filter("count > 1").first()
    if duplicate is not None:
        raise ValueError(f"{key} {duplicate[key]!r} occurs {duplicate['count']} times")


def apply_overrides(
    df: DataFrame,
    overrides_df: DataFrame,
    key: str,
    column: str,
    flag_col: str | None = None,
) -> DataFrame:
    """Update ``column`` with the non-null values in ``overrides_df``, which must be unique by ``key``.

    If ``flag_col`` is given, add a boolean column of that name marking the overridden rows.
    """
    lookup_df = overrides_df.select(key, col(column).alias("_override"))
    updates = {column: coalesce("_override", column)}
    if flag_col:
        updates[flag_col] = isnotnull("_override")
    return lookup_join(df, lookup_df, key).withColumns(updates).drop("_override")


def _find_unknown_key_values(
    df: DataFrame, is_new: Column, keys: Sequence[str]
) -> DataFrame:
    """Return each value ``col`` seen only in new rows, with a per-key bitmask in ``_unknown``."""
    values_df = df.select(
        is_new.alias("new"), posexplode(array(cast_keys_to_common_type(df, keys)))
    )
    unknown_mask = expr("bit_or(1 << pos) & ~bit_or(if(new, 0, 1 << pos)) AS _unknown")
    return materialize_if_large(
        values_df.groupBy("col").agg(unknown_mask).filter("_unknown != 0")
    )


def _add_known_keys_flag(
    df: DataFrame,
    unknown_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    hot_keys: Mapping[str, HotKeys] | None,
) -> DataFrame:
    flagged_df = df.withColumn(output_col, lit(True))
    hot_keys = hot_keys_by_column(df, keys, hot_keys)
    for index, key in enumerate(keys):
        lookup_df = unknown_df.withColumnRenamed("col", key)
        key_type = df.schema[key].dataType
        if lookup_df.schema[key].dataType != key_type:
            lookup_df = lookup_df.filter(f"getbit(_unknown, {index}) = 1")
            lookup_df = lookup_df.withColumn(key, col(key).try_cast(key_type))
        is_known = f"`{output_col}` AND `{key}` IS NOT NULL AND getbit(nvl(_unknown, 0), {index}) = 0"
        flagged_df = lookup_join(flagged_df, lookup_df, key, hot=hot_keys[key])
        flagged_df = flagged_df.withColumn(output_col, expr(is_known)).drop("_unknown")
    return flagged_df
