"""Join ratings to the movie catalogue, and parse and correct release years."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, struct

from starsift.functions.dates import epoch_year, item_age, title_year
from starsift.operators.columns import explode_delimited
from starsift.operators.matching import apply_overrides
from starsift.operators.summaries import count_out_of_range, value_counts
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize
from starsift.plans.sizing import fits_broadcast
from starsift.sources.tables import read_table

GENRE_SEPARATOR = "|"
# Release years outside this inclusive range are treated as parsing errors.
PLAUSIBLE_YEARS = (1900, 2018)
# Columns of the enriched ratings table.
ENRICHED_COLUMNS = [
    "user_id",
    "movie_id",
    "rating",
    "title",
    "genres",
    "rating_year",
    "movie_year",
    "movie_age",
]


@dataclass(frozen=True)
class Catalogue:
    """The ``movies`` table and its release year ``overrides``, both keyed by ``movie_id``."""

    movies: DataFrame
    overrides: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalogue:
        """Read the movies and year overrides tables from ``data_dir``."""
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("movies", "year_overrides")
            )
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Add ``title``, ``genres``, the corrected ``movie_year`` and ``movie_age``.

        The year is parsed once per title rather than once per row. Overrides also apply to movies
        missing from the catalogue. Unless both tables can be broadcast, they are merged first so
        that ``df`` is joined only once.
        """
        movies_with_year = self.movies.withColumn("movie_year", title_year("title"))
        if fits_broadcast(movies_with_year) and fits_broadcast(self.overrides):
            return self._correct(join_movies(df, movies_with_year))
        corrections = self.overrides.selectExpr(
            "movie_id", "movie_year AS corrected_year"
        )
        merged_df = movies_with_year.hint("merge").join(corrections, "movie_id", "full")
        merged_df = merged_df.withColumn(
            "movie_year", coalesce("corrected_year", "movie_year")
        )
        enriched_df = join_movies(df, materialize(merged_df.drop("corrected_year")))
        return enriched_df.withColumn("movie_age", item_age("movie_year"))

    def enrich(self, ratings: DataFrame) -> DataFrame:
        """Add the movie attributes and the UTC ``rating_year`` to each rating."""
        return self.describe(with_rating_year(ratings))

    def corrected(self) -> DataFrame:
        """Return movies with ``title_year``, ``movie_year``, ``overridden`` and ``movie_age``."""
        year_columns = dict.fromkeys(["title_year", "movie_year"], title_year("title"))
        return self._correct(self.movies.withColumns(year_columns), flag="overridden")

    def _correct(self, df: DataFrame, flag: str | None = None) -> DataFrame:
        corrected_df = apply_overrides(
            df, self.overrides, "movie_id", "movie_year", flag
        )
        return corrected_df.withColumn("movie_age", item_age("movie_year"))


def deduplicate_movies(parsed_df: DataFrame) -> DataFrame:
    """Keep one row per non-null ``movie_id``, choosing the minimum by title, then genres."""
    valid_df = parsed_df.filter(isnotnull("movie_id"))
    deduped_df = valid_df.groupBy("movie_id").agg(
        F.min(struct("title", "genres")).alias("winner")
    )
    return deduped_df.select("movie_id", "winner.*")


def join_movies(df: DataFrame, movies: DataFrame, *columns: str) -> DataFrame:
    """Left join catalogue columns (all by default) on ``movie_id``; unmatched rows get nulls."""
    return lookup_join(
        df, movies.select("movie_id", *columns) if columns else movies, "movie_id"
    )


def with_rating_year(ratings: DataFrame) -> DataFrame:
    """Add the UTC year in which each rating was made."""
    return ratings.withColumn("rating_year", epoch_year("rated_at"))


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode the delimited ``genres`` column into one row per ``genre``."""
    return explode_delimited(df, "genres", GENRE_SEPARATOR, "genre")


def find_implausible_years(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rated movies whose uncorrected year is out of range, with their rating counts."""
    movies_with_year = movies.select(
        "movie_id", "title", title_year("title").alias("movie_year")
    )
    rated_movies = value_counts(ratings, "movie_id").join(movies_with_year, "movie_id")
    return count_out_of_range(
        rated_movies, "movie_year", ["movie_id", "title"], *PLAUSIBLE_YEARS, weight="n"
    )


def find_misparsed_years(ratings: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return movies whose corrected year still differs from the trailing year in their title."""
    mismatched_df = (
        catalogue.corrected()
        .withColumn("trailing_year", title_year("title", "trailing"))
        .filter("movie_year != trailing_year")
        .select("movie_id", "title", "movie_year", "trailing_year")
    )
    return mismatched_df.join(
        value_counts(ratings, "movie_id"), "movie_id", "left"
    ).fillna(0, "n")
