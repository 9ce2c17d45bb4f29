"""The sparse product-by-word count matrix used as input for topic modelling."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from starsift.operators.ranking import add_row_number_distributed
from starsift.operators.summaries import value_counts
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize
from starsift.plans.sizing import (
    fits_broadcast,
    is_plain_scan,
    choose_task_count,
    round_up_to_core_multiple,
)
from starsift.plans.skew import HotKeys
from starsift.reviews.bags import aggregate_bags
from starsift.reviews.terms import CELL_KEY, sum_term_counts
from starsift.sources.store import Version


@dataclass(frozen=True)
class DocumentTermMatrix:
    """Word counts per product, in three views.

    * ``vocabulary``: ``word``, its 0-based ``term_id`` by descending frequency, and its total ``n``.
    * ``cells``: ``productid``, ``word``, ``term_id`` and ``n`` for every non-zero cell.
    * ``records``: one sparse row per product, see :func:`to_sparse_records`.
    """

    vocabulary: DataFrame
    cells: DataFrame
    records: DataFrame
    vocabulary_size: int
    tokens: int

    def save(self, folder: Version) -> DocumentTermMatrix:
        """Write the vocabulary and sparse rows, and return a matrix backed by the saved tables."""
        saved_tables = folder.write_all(
            {"vocabulary": self.vocabulary, "document_term_matrix": self.records}
        )
        return replace(
            self,
            vocabulary=saved_tables["vocabulary"],
            records=saved_tables["document_term_matrix"],
        )

    def materialized(self) -> DocumentTermMatrix:
        """Return a copy with the sparse rows materialized, for fits that read them repeatedly."""
        return replace(self, records=materialize(self.records))


def build_matrix(terms: DataFrame) -> DocumentTermMatrix:
    """Build the matrix from a term table, summing over star scores. No word or product is pruned.

    A large stored table is scanned directly instead of being materialized, and its counts are
    summed over scores while the records are built.
    """
    counts = terms.select(*CELL_KEY, "n")
    if is_plain_scan(counts) and not fits_broadcast(counts):
        cell_counts = sum_term_counts(counts, CELL_KEY)
        num_partitions = round_up_to_core_multiple(
            terms.sparkSession, choose_task_count(counts)
        )
    else:
        cell_counts = counts = materialize(sum_term_counts(counts, CELL_KEY))
        num_partitions = choose_task_count(counts)
    ranked_words = add_row_number_distributed(
        value_counts(counts, "word", weight="n"), ["-n", "word"], "term_id"
    )
    vocabulary = ranked_words.selectExpr("word", "term_id - 1 AS term_id", "n")
    vocabulary_size, num_tokens = vocabulary.selectExpr(
        "count(*)", "zeroifnull(sum(n))"
    ).first()
    term_ids = vocabulary.drop("n")
    hot_words = HotKeys(counts, "word")
    cells = lookup_join(cell_counts, term_ids, "word", hot=hot_words).select(
        *CELL_KEY, "term_id", "n"
    )
    records = to_sparse_records(
        lookup_join(counts, term_ids, "word", hot=hot_words), num_partitions
    )
    return DocumentTermMatrix(vocabulary, cells, records, vocabulary_size, num_tokens)


def to_sparse_records(cells: DataFrame, partitions: int) -> DataFrame:
    """Return one record per product, with ascending ``term_ids`` and their ``counts``.

    Rows for the same cell are summed, so a record's length is bounded by the vocabulary size
    regardless of the number of reviews.
    """
    bags = aggregate_bags(cells, ["productid"], "term_id", partitions)
    return bags.toDF("productid", "term_ids", "counts")
