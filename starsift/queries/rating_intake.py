"""Rating and movie ingestion queries: parsing, enriching, correcting and merging batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import maintenance, rating_study
from starsift.operators import matching
from starsift.queries import common_sql as sql
from starsift.ratings import catalogue
from starsift.ratings.catalogue import Catalogue
from starsift.ratings.sets import RATING_KEYS, drop_null_ratings
from starsift.sources import archives, lines
from starsift.sources.store import VersionedStore
from starsift.sources.tables import read_table


def archive_member_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = rating_study.RATINGS_MEMBER,
) -> DataFrame:
    """Extract the numbered lines of ``member`` from each zip archive and report unreadable ones."""
    blocks = archives.extract_archives(
        read_table(spark, data_dir, "rating_archives"), [member]
    )
    with VersionedStore(spark, output_dir).commit() as writer:
        writer.write("unreadable_archives", archives.unreadable_archives(blocks))
        writer.write("repaired_members", archives.find_repaired_members(blocks))
    return archives.explode_member_lines(blocks, member)


def rating_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the zipped exports and write ratings with rating year, corrected movie year and age."""
    exports = read_table(spark, data_dir, "rating_archives")
    with VersionedStore(spark, output_dir).commit() as writer:
        prepared = rating_study.prepare(
            exports, read_table(spark, data_dir, "year_overrides"), writer
        )
    return prepared.ratings.select(catalogue.ENRICHED_COLUMNS)


def parse_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse valid input lines into typed ratings and quarantine the rest in ``bad_lines``."""
    raw_lines = read_table(spark, data_dir, "rating_lines")
    with VersionedStore(spark, output_dir).commit() as writer:
        writer.write("bad_lines", lines.bad_rating_lines(raw_lines))
    return lines.parse_ratings(raw_lines).drop("file_name")


PARSE_RATING_LINES_SQL = f"WITH {sql.VALID_LINES} SELECT * FROM good_lines"


def rating_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines in each input file, and the invalid lines by rejection reason."""
    return lines.delivery_report(read_table(spark, data_dir, "rating_lines"))


RATING_DELIVERY_REPORT_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER ({sql.IS_VALID_LINE}) AS good,
       count(*) FILTER (coalesce(trim(line, ' '), '') = '') AS blank,
       count(*) FILTER (trim(line, ' ') != '' AND len(string_split(line, '::')) != 4)
           AS wrong_field_count,
       lines - good - blank - wrong_field_count AS bad_value
FROM rating_lines GROUP BY file_name"""


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw catalogue line into movie id, title and genres."""
    return lines.parse_movies(read_table(spark, data_dir, "movie_lines")).drop(
        "file_name"
    )


PARSE_MOVIE_LINES_SQL = f"WITH {sql.PARSED_MOVIES} SELECT * FROM parsed_movies"


def keep_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming ratings whose user and movie both appear in the stored non-null ratings."""
    incoming = lines.parse_ratings(read_table(spark, data_dir, "rating_lines")).drop(
        "file_name"
    )
    train = drop_null_ratings(read_table(spark, data_dir, "ratings"))
    return matching.filter_known_keys(incoming, train, RATING_KEYS)


KEEP_KNOWN_KEYS_SQL = f"""
WITH {sql.VALID_LINES}, {sql.RATED}
SELECT * FROM good_lines
WHERE user_id IN (SELECT user_id FROM rated) AND movie_id IN (SELECT movie_id FROM rated)"""


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rating with its year and the movie's title, genres, corrected year and age."""
    enriched = Catalogue.read(spark, data_dir).enrich(
        read_table(spark, data_dir, "ratings")
    )
    return enriched.select(catalogue.ENRICHED_COLUMNS)


ENRICH_RATINGS_SQL = f"""
WITH {sql.CATALOGUE}
SELECT user_id, movie_id, rating, title, genres, {sql.RATING_YEAR} AS rating_year,
       movie_year, movie_age
FROM {sql.with_catalogue_columns("ratings")}"""


def rating_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the ratings into one row per rating and genre."""
    ratings = read_table(spark, data_dir, "ratings").drop("rated_at")
    movies = read_table(spark, data_dir, "movies")
    return catalogue.explode_genres(catalogue.join_movies(ratings, movies, "genres"))


RATING_GENRE_ROWS_SQL = f"""
SELECT user_id, movie_id, rating, {sql.EXPLODED_GENRES} AS genre
FROM ratings LEFT JOIN movies USING (movie_id)"""


def release_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movies whose title year is out of range, and count the affected ratings."""
    tables = (read_table(spark, data_dir, name) for name in ("ratings", "movies"))
    return catalogue.find_implausible_years(*tables)


RELEASE_YEAR_AUDIT_SQL = f"""
SELECT movie_id, title, movie_year, if(movie_year > 2018, 'high', 'low') AS side, count(*) AS n
FROM ratings JOIN (SELECT *, {sql.TITLE_YEAR} AS movie_year FROM movies) USING (movie_id)
WHERE movie_year NOT BETWEEN 1900 AND 2018 GROUP BY ALL"""


def apply_year_overrides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the manual release year overrides, then write and return the corrected catalogue."""
    movies = Catalogue.read(spark, data_dir)
    matching.require_unique(movies.overrides, "movie_id")
    with VersionedStore(spark, output_dir).commit() as writer:
        stored = writer.write("corrected_catalogue", movies.corrected())
    return stored.select(
        "movie_id", "title", "title_year", "overridden", "movie_year", "movie_age"
    )


APPLY_YEAR_OVERRIDES_SQL = f"""
WITH {sql.CATALOGUE}
SELECT movie_id, title, {sql.TITLE_YEAR} AS title_year,
       movie_id IN (SELECT movie_id FROM year_overrides) AS overridden, movie_year, movie_age
FROM catalogue SEMI JOIN movies USING (movie_id)"""


def hidden_year_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies whose year is still misparsed from a number in the title after overrides."""
    ratings = read_table(spark, data_dir, "ratings")
    return catalogue.find_misparsed_years(ratings, Catalogue.read(spark, data_dir))


HIDDEN_YEAR_ERRORS_SQL = rf"""
WITH {sql.CATALOGUE}
SELECT movie_id, title, movie_year,
       TRY_CAST(regexp_extract(title, '\(([0-9]{{4}})\) *$', 1) AS INT) AS trailing_year,
       (SELECT count(*) FROM ratings r WHERE r.movie_id = c.movie_id) AS n
FROM catalogue c WHERE movie_year != trailing_year"""


def append_new_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming rows to a stored copy of the ratings, skipping those already present."""
    store = VersionedStore(spark, output_dir)
    maintenance.start_ratings(store, read_table(spark, data_dir, "ratings"))
    return maintenance.append_ratings(
        store, read_table(spark, data_dir, "rating_lines")
    )


APPEND_NEW_RATINGS_SQL = f"""
WITH {sql.VALID_LINES}
SELECT *, 'stored' AS source FROM ratings
UNION ALL
SELECT g.* EXCLUDE (line_id), 'delivered' FROM good_lines g ANTI JOIN ratings r
  ON g.user_id = r.user_id AND g.movie_id = r.movie_id
 AND g.rating IS NOT DISTINCT FROM r.rating AND g.rated_at IS NOT DISTINCT FROM r.rated_at"""


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming ratings into a stored copy, keeping the latest per user and movie."""
    store = VersionedStore(spark, output_dir)
    maintenance.start_latest_ratings(store, read_table(spark, data_dir, "ratings"))
    maintenance.upsert_ratings(store, read_table(spark, data_dir, "rating_lines"))
    return maintenance.read_latest_ratings(store).drop("line_id")


UPSERT_LATEST_RATINGS_SQL = f"""
WITH {sql.VALID_LINES}
SELECT user_id, movie_id, rating, rated_at, source
FROM (SELECT *, 'stored' AS source FROM ratings
      UNION ALL BY NAME SELECT *, 'delivered' AS source FROM good_lines)
WHERE rating IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, line_id DESC NULLS LAST, rating DESC)"""


def upsert_movie_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and updated movies into a stored copy of the catalogue."""
    store = VersionedStore(spark, output_dir)
    maintenance.start_movies(store, read_table(spark, data_dir, "movies"))
    maintenance.upsert_movies(store, read_table(spark, data_dir, "movie_lines"))
    return maintenance.read_movies(store)


UPSERT_MOVIE_CATALOGUE_SQL = f"""
WITH {sql.PARSED_MOVIES},
latest AS (
    SELECT movie_id, title, genres FROM parsed_movies WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
SELECT l.*, CASE WHEN m.movie_id IS NULL THEN 'inserted'
                 WHEN l.title = m.title AND l.genres = m.genres THEN 'unchanged'
                 ELSE 'updated' END AS action
FROM latest l LEFT JOIN movies m ON l.movie_id = m.movie_id
UNION ALL
SELECT *, 'unchanged' FROM movies ANTI JOIN latest USING (movie_id)"""
