"""Incremental job that merges new review files and refreshes the topic model.

The output directory contains two stores, ``terms`` and ``topics``. Each step commits independently
and is idempotent, so an interrupted refresh can be rerun. All versions of ``topics`` are retained,
each containing a model readable by ``TopicModel.load`` and its ``product_topics`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from starsift.jobs import maintenance
from starsift.plans.scratch import temporary_tables
from starsift.reviews.matrix import build_matrix
from starsift.sources.store import VersionedStore
from starsift.topics.matching import compare_topics, align_topics
from starsift.topics.model import TopicModel, TopicSettings, fit_topics
from starsift.topics.reports import build_product_tables


def initialize_topics(
    reviews: DataFrame,
    stop_words: DataFrame,
    output_dir: str,
    settings: TopicSettings = TopicSettings(),
) -> None:
    """Create the term table and topic model from cleaned reviews, unless they already exist."""
    terms, models = _open_stores(reviews.sparkSession, output_dir)
    maintenance.start_term_table(terms, reviews, stop_words)
    if models.is_empty():
        _fit_and_store(terms.read("term_table"), models, settings)


def refresh_topics(
    files: DataFrame, stop_words: DataFrame, output_dir: str
) -> DataFrame:
    """Merge unprocessed files, refit the model and compare the latest two model versions.

    The fit is warm-started from the stored topics and preserves topic ids. If the files add no
    tokens, no new version is written, so a rerun returns the same rows. If only one version exists,
    it is compared with itself.
    """
    terms, models = _open_stores(files.sparkSession, output_dir)
    current_model = TopicModel.load(models.latest())
    merged_terms = maintenance.merge_review_files(terms, files, stop_words)
    # Merges only increase counts, so equal totals mean the model was fitted on this exact corpus.
    if _total_token_count(merged_terms) != _total_token_count(current_model.vocabulary):
        _fit_and_store(merged_terms, models, current_model.settings, current_model)
    recent_models = [TopicModel.load(version) for version in models.versions()[-2:]]
    return compare_topics(recent_models[0], recent_models[-1])


def _open_stores(spark: SparkSession, output_dir: str) -> list[VersionedStore]:
    return [
        VersionedStore(spark, f"{output_dir}/{name}") for name in ("terms", "topics")
    ]


def _total_token_count(counts: DataFrame) -> int:
    return counts.agg(zeroifnull(F.sum("n"))).first()[0]


@temporary_tables()
def _fit_and_store(
    terms: DataFrame,
    models: VersionedStore,
    settings: TopicSettings,
    old: TopicModel | None = None,
) -> None:
    matrix = build_matrix(terms).materialized()
    model = fit_topics(matrix, settings, start=old)
    if old:
        model = align_topics(old, model)
    with models.commit() as out:
        model.save(out)
        out.write_all(build_product_tables(model, matrix.records))
