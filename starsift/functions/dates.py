"""Extract date parts from epoch seconds and release years from movie titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    substring_index,
    try_divide,
    try_subtract,
    year,
)

SECONDS_PER_DAY = 86_400
# Movie age is computed relative to this year, not to the rating timestamp.
AGE_AS_OF_YEAR = 2022
# Release year regexes, keyed by position in the title. Group 1 captures the year.
TITLE_YEAR_PATTERNS = {
    "first": r"([0-9]{4})",
    "trailing": r"\(([0-9]{4})\) *\z",
}


def epoch_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    days = floor(try_divide(seconds, lit(SECONDS_PER_DAY)))
    return date_from_unix_date(days.try_cast("int"))


def epoch_year(seconds: Column | str) -> Column:
    """Extract the UTC year from epoch seconds."""
    return year(epoch_date(seconds))


def epoch_month(seconds: Column | str) -> Column:
    """Extract the UTC month from epoch seconds, formatted as ``YYYY-MM``."""
    return substring_index(epoch_date(seconds).cast("string"), "-", 2)


def title_year(title: Column | str, position: str = "first") -> Column:
    """Extract the release year from a title, or return null if there is no match.

    ``first`` matches the first four consecutive digits, which misparses ``2001: A Voyage (1968)``.
    ``trailing`` matches the year in parentheses at the end.
    """
    if position not in TITLE_YEAR_PATTERNS:
        raise ValueError(
            f"position must be one of {sorted(TITLE_YEAR_PATTERNS)}: {position!r}"
        )
    return regexp_extract(title, TITLE_YEAR_PATTERNS[position], 1).try_cast("int")


def item_age(release_year: Column | str, as_of: int = AGE_AS_OF_YEAR) -> Column:
    """Return the age in years as of a reference year. Later releases have a negative age."""
    return try_subtract(lit(as_of), release_year)
