"""Review text queries: tokens, term counts, TF-IDF weights and the document-term matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import maintenance
from starsift.queries import common_sql as sql
from starsift.queries.inputs import cleaned_reviews, load_term_counts
from starsift.reviews import terms
from starsift.reviews.matrix import build_matrix
from starsift.sources.store import VersionedStore
from starsift.sources.tables import read_table


def _tf_idf_cte(source: str) -> str:
    return f"""
weighted AS (
    SELECT *, tf * idf AS tf_idf
    FROM (SELECT *, sum(n) OVER (PARTITION BY productid)::BIGINT AS total, n / total AS tf,
                 ln(count(DISTINCT productid) OVER () / count(*) OVER (PARTITION BY word)) AS idf
          FROM {source}))"""


_PRODUCT_WORD_COUNTS_CTE = f"""{sql.TERMS},
cells AS (SELECT productid, word, sum(n)::BIGINT AS n FROM terms GROUP BY ALL)"""


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the cleaned reviews into one row per lowercase word, with its position."""
    tokens = terms.tokenize(cleaned_reviews(spark, data_dir), position="position")
    return tokens.select("review_id", "position", "productid", "score", "word")


REVIEW_TOKENS_SQL = f"""
WITH {sql.CLEANED_REVIEWS}
SELECT review_id, generate_subscripts(words, 1)::INT AS position, productid, score,
       unnest(words) AS word
FROM (SELECT *, {sql.WORDS} AS words FROM cleaned)"""


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms per product and star score, excluding stop words, and add product totals."""
    return terms.add_document_totals(load_term_counts(spark, data_dir))


REVIEW_TERM_COUNTS_SQL = f"""
WITH {sql.TERMS} SELECT *, sum(n) OVER (PARTITION BY productid)::BIGINT AS total FROM terms"""


def term_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add TF-IDF weights to the term table, treating each product as a document."""
    return terms.add_tf_idf(load_term_counts(spark, data_dir))


TERM_TF_IDF_SQL = f"WITH {sql.TERMS}, {_tf_idf_cte('terms')} SELECT * FROM weighted"


def top_tf_idf_rows(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Return the ``n`` term rows with the highest TF-IDF in the corpus."""
    top_terms = terms.top_terms_by_tf_idf(term_tf_idf(spark, data_dir), n)
    return top_terms.select("position", *terms.TERM_KEY, "n", "tf_idf")


TOP_TF_IDF_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(tf_idf, 12) DESC, productid, word, score)::INT AS position,
       productid, word, score, n, tf_idf
FROM ({TERM_TF_IDF_SQL}) QUALIFY position <= 6"""


def product_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each product's top ``n`` keywords by standard TF-IDF over all of its reviews."""
    weighted_terms = terms.add_tf_idf(load_term_counts(spark, data_dir, terms.CELL_KEY))
    return terms.extract_keywords(
        weighted_terms.select(*terms.CELL_KEY, "n", "tf_idf"), n
    )


PRODUCT_KEYWORDS_SQL = f"""
WITH {_PRODUCT_WORD_COUNTS_CTE}, {_tf_idf_cte("cells")}
SELECT productid, word, n, tf_idf,
       rank() OVER (PARTITION BY productid ORDER BY round(tf_idf, 12) DESC)::INT AS word_rank
FROM weighted QUALIFY word_rank <= 10"""


def merge_term_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming review files into the stored term table and recompute its TF-IDF weights."""
    store = VersionedStore(spark, output_dir)
    stop_words = read_table(spark, data_dir, "stop_words")
    maintenance.start_term_table(store, cleaned_reviews(spark, data_dir), stop_words)
    files = read_table(spark, data_dir, "review_files")
    return maintenance.merge_review_files(store, files, stop_words)


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term row count and total occurrences of each word in the vocabulary."""
    return terms.compute_vocabulary_usage(load_term_counts(spark, data_dir))


WORD_FREQUENCIES_SQL = f"""
WITH {sql.TERMS}
SELECT word, count(*) AS term_rows, sum(n)::BIGINT AS occurrences FROM terms GROUP BY word"""


def top_words(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the top ``n`` words by term row count."""
    return terms.most_common_words(
        terms.count_words(load_term_counts(spark, data_dir)), n
    )


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY term_rows DESC, word)::INT AS position, word, term_rows AS n
FROM ({WORD_FREQUENCIES_SQL}) QUALIFY position <= 50"""


def approx_top_words(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Estimate the top ``n`` words using sketches, for fast exploration of a very large corpus."""
    stop_words = read_table(spark, data_dir, "stop_words")
    counts = terms.estimate_word_counts(cleaned_reviews(spark, data_dir), stop_words)
    return terms.most_common_words(counts, n)


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words for the word cloud with their display sizes."""
    return terms.compute_word_cloud_sizes(
        terms.count_words(load_term_counts(spark, data_dir))
    )


WORD_CLOUD_WEIGHTS_SQL = f"""
SELECT word, n, 0.3 + 2.7 * (n / max(n) OVER ()) AS size FROM ({TOP_WORDS_SQL}) WHERE n >= 5"""


def document_term_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the product-by-word matrix's vocabulary and rows, and return its non-zero entries."""
    matrix = build_matrix(load_term_counts(spark, data_dir, terms.CELL_KEY))
    with VersionedStore(spark, output_dir).commit() as out:
        return matrix.save(out).cells


DOCUMENT_TERM_MATRIX_SQL = f"""
WITH {_PRODUCT_WORD_COUNTS_CTE}
SELECT productid, word, term_id, n
FROM cells JOIN (SELECT word, row_number() OVER (ORDER BY sum(n) DESC, word) - 1 AS term_id
                 FROM cells GROUP BY word) USING (word)"""
