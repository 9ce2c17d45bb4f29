"""Narrow transformations (no shuffle): cast, rename, filter, explode and union."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, lit, split


def conform_columns(
    df: DataFrame, types: Mapping[str, str], drop: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to the given types and drop those in ``drop``. Failed casts become null."""
    casts = {name: df[name].try_cast(data_type) for name, data_type in types.items()}
    return df.withColumns(casts).drop(*drop)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if that creates duplicates."""
    names = [name.lower() for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"column names collide once lower-cased: {collisions}")
    return df.toDF(*names)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in df.columns))


def filter_by_key(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where ``column`` equals ``value`` exactly."""
    return df.filter(col(column) == lit(value))


def explode_delimited(
    df: DataFrame, column: str, sep: str, output_col: str | None = None
) -> DataFrame:
    """Explode a delimited string into one row per element, preserving empty strings and nulls."""
    exploded = explode_outer(split(column, re.escape(sep)))
    return df.withColumn(column, exploded).withColumnRenamed(
        column, output_col or column
    )


def append_rows(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
