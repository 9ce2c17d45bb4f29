"""Schemas and readers for the input tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.filesystem import glob
from starsift.sources.files import list_files

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "year_overrides": "movie_id bigint, movie_year int",
    "rating_lines": "line_id bigint, file_name string, line string",
    "movie_lines": "line_id bigint, file_name string, line string",
    "rating_archives": "archive_name string, content binary",
    "reviews": "review_id bigint, productid string, score int, text string",
    "review_files": "file_name string, content binary",
    "review_bodies": "review_id bigint, productid string, score int, body binary",
    "stop_words": "word string",
    "polarity_lexicon": "word string, sentiment string",
    "emotion_lexicon": "word string, sentiment string",
}
# Tables with one row per file, mapped to their file name column and glob pattern.
FILE_TABLES = {
    "rating_archives": ("archive_name", "*.zip"),
    "review_files": ("file_name", "*.{csv,jsonl}"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files.

    A file table is read from the raw files in ``<data_dir>/<name>`` instead, if that folder exists.
    """
    if name in FILE_TABLES and glob(spark, f"{data_dir}/{name}"):
        return read_files(spark, f"{data_dir}/{name}", name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet input table as a stream that picks up new files as they arrive."""
    # The braces make the path a glob, which lets a single file be streamed as well as a folder.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def read_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """List the files under a folder as one of :data:`FILE_TABLES`, named by relative path."""
    name_column, pattern = FILE_TABLES[name]
    return list_files(spark, folder, pattern, name_column)
