"""Helpers for fixed-length arrays used as small dense vectors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def array_from_exprs(exprs: Iterable[str]) -> Column:
    """Build an array column from one SQL expression per element.

    Unrolled expressions support codegen and partial aggregation; ``transform`` supports neither.
    """
    return expr(f"array({', '.join(exprs)})")


def vector_sum(col_name: str, length: int) -> Column:
    """Aggregate an array column into its element-wise sum."""
    return array_from_exprs(f"sum({col_name}[{i}])" for i in range(length))


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"double('{float(value)!r}')"
