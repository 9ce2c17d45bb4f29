"""Review ingestion queries: loading, decoding, cleaning, sampling and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import review_study
from starsift.operators.columns import filter_by_key
from starsift.operators.sampling import sample_by_key
from starsift.operators.summaries import value_counts
from starsift.plans.scratch import materialize
from starsift.queries import common_sql as sql
from starsift.reviews import cleaning
from starsift.sources import review_files
from starsift.sources.store import VersionedStore
from starsift.sources.tables import read_table

EXAMPLE_PRODUCT = "PX00000042"


def load_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all exported files into one typed table, quarantining ambiguous records."""
    files = read_table(spark, data_dir, "review_files")
    records = materialize(review_files.parse_records(files))
    with VersionedStore(spark, output_dir).commit() as out:
        out.write("rejected_records", review_files.get_rejected_records(records))
        out.write("load_report", review_files.load_report(records, files))
    return review_files.get_accepted_records(records)


def review_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exported file's record count and how many records cleaning will drop."""
    files = read_table(spark, data_dir, "review_files")
    return review_files.load_report(review_files.parse_records(files), files)


def review_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, save and return the TF-IDF weighted term table for the exported files."""
    tables = (
        read_table(spark, data_dir, name) for name in ("review_files", "stop_words")
    )
    with VersionedStore(spark, output_dir).commit() as out:
        return review_study.prepare(*tables, out).terms


def validate_review_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw review bytes as UTF-8, returning null text for invalid input."""
    return cleaning.decode_bodies(read_table(spark, data_dir, "review_bodies"))


VALIDATE_REVIEW_ENCODING_SQL = """
SELECT review_id, productid, score, try(decode(body)) AS text,
       CASE WHEN body IS NULL THEN 'missing' WHEN text IS NULL THEN 'invalid' ELSE 'valid' END
       AS status
FROM review_bodies"""


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete reviews and strip HTML tags."""
    return cleaning.clean(read_table(spark, data_dir, "reviews"))


CLEAN_REVIEWS_SQL = f"WITH {sql.CLEANED_REVIEWS} SELECT * FROM cleaned"


def product_reviews(
    spark: SparkSession, data_dir: str, product: str = EXAMPLE_PRODUCT
) -> DataFrame:
    """Return the cleaned reviews of one product for manual inspection."""
    return filter_by_key(clean_reviews(spark, data_dir), "productid", product)


PRODUCT_REVIEWS_SQL = f"{CLEAN_REVIEWS_SQL} WHERE productid = '{EXAMPLE_PRODUCT}'"


def sample_reviews_by_product(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Save all reviews of a sample of products, and return total and sampled counts per product."""
    reviews = read_table(spark, data_dir, "reviews").filter("productid IS NOT NULL")
    with VersionedStore(spark, output_dir).commit() as out:
        sample = out.write(
            "sampled_reviews", sample_by_key(reviews, "productid", fraction, seed)
        )
    sample_counts = value_counts(sample, "productid").withColumnRenamed(
        "n", "sampled_reviews"
    )
    total_counts = value_counts(reviews, "productid").withColumnRenamed("n", "reviews")
    return total_counts.join(sample_counts, "productid", "left").fillna(
        0, "sampled_reviews"
    )


def review_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products, texts and star scores in the cleaned reviews."""
    return cleaning.count_distinct_values(clean_reviews(spark, data_dir))


REVIEW_DISTINCT_COUNTS_SQL = f"""
WITH {sql.CLEANED_REVIEWS}
SELECT count(DISTINCT productid) AS unique_products, count(DISTINCT text) AS unique_text,
       count(DISTINCT score) AS unique_score
FROM cleaned"""


def review_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned reviews per star score and rank the scores by frequency."""
    return cleaning.score_distribution(clean_reviews(spark, data_dir))


REVIEW_SCORE_HISTOGRAM_SQL = f"""
WITH {sql.CLEANED_REVIEWS}
SELECT score, count(review_id) AS n, row_number() OVER (ORDER BY n DESC, score)::INT AS position
FROM (SELECT unnest(generate_series(min(score), max(score)))::INT AS score FROM cleaned)
LEFT JOIN cleaned USING (score) GROUP BY score"""
