"""Corpus pipeline: filter by language, deduplicate, redact secrets, resample and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Any
model a stage needs is fitted on that input. All stages except the last return the ``documents``
columns and pass extra columns through unchanged, regardless of their names. Every stage processes
texts of any length without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, when

from starsift.llm.bpe import encode_texts
from starsift.llm.jaccard import drop_near_duplicates
from starsift.llm.language import filter_recognized_languages, learn_profiles
from starsift.llm.mixing import cyclic_weights, mix_sources
from starsift.llm.queries import BYTE_TOKENIZER, SOURCE_WEIGHTS, round_trip_digests
from starsift.llm.secret_labels import label_findings
from starsift.llm.secret_scan import PLACEHOLDER, redact_secrets, train_secret_model
from starsift.llm.stages import run_stages
from starsift.llm.tables import read_documents, tokenizer_path, materialize_stage
from starsift.plans.scratch import release, retain, temporary_tables
from starsift.plans.sizing import repartition_if_small
from starsift.session import get_or_create_session


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but are
    still classified. If no row is labelled, every text containing a letter is kept. Duplicate rows
    are either all kept or all dropped.
    """
    docs = repartition_if_small(docs)
    return filter_recognized_languages(
        docs, learn_profiles(docs), learn_from=isnotnull("lang")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates.

    The lowest ``doc_id`` is kept, with nulls sorted last and ties broken by a hash of the text.
    Duplicate rows collapse to one. Texts that are null, empty or contain no words are never
    clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update the lengths of the affected documents.

    All rows are kept, including duplicates. Null and empty texts are unchanged. ``n_chars`` is
    recomputed only where the resulting text contains the placeholder.
    """
    redacted = redact_secrets(docs, train_secret_model(label_findings(docs)))
    redacted_length = when(col("text").contains(PLACEHOLDER), length("text"))
    return redacted.withColumn("n_chars", redacted_length.otherwise(col("n_chars")))


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each source reaches its target share of words.

    A null source is treated as its own source. Texts that are null, empty or contain no words are
    dropped. Duplicate rows and rows with a null id count as separate documents, each sampled at
    most three times.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids`` and add digests of the ids and the decoded text.

    Null and empty texts produce no ids, and duplicate rows are preserved. Only the ``doc_id``,
    ``lang`` and ``source`` input columns are passed through, including null values.
    """
    encoded = encode_texts(
        repartition_if_small(docs), tokenizer_path(BYTE_TOKENIZER), round_trip=True
    )
    return encoded.select(
        "doc_id", "n_tokens", *round_trip_digests(), "lang", "source", "ids"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", deduplicate_documents),
    ("secret_scan", redact_documents),
    ("source_mix", resample_by_source),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``.

    Each result is written as Parquet to the cluster's shared folder and read again, so a lost
    executor costs only its running tasks. A stage's tables are freed when the next is written.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_tables():
            result = retain(materialize_stage(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, persist each stage's output to a store and show a per-stage summary."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="a folder with documents.parquet")
    parser.add_argument(
        "output_dir", help="the store; name it again to resume a stopped run"
    )
    args = parser.parse_args(argv)
    run_stages(get_or_create_session(), STAGES, args.data_dir, args.output_dir).show()


if __name__ == "__main__":
    main()
