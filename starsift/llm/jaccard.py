"""Exact n-gram Jaccard self-join, implemented as a blocked sparse matrix product.

Let A be the document-by-shingle incidence matrix. A times its transpose gives all pairwise
overlaps. Two rows are linked if their similarity is at least the threshold t. Bounds derived from
the set sizes restrict the product to blocks that can contain a link:

1. Columns with a single entry contribute nothing and are dropped, as are rows of size n with fewer
   than t * n entries left.
2. Rows that are now identical, and linked to each other, are deduplicated and their copies counted.
3. Prefix filtering: with columns sorted rarest first, linked rows share one of their first
   n - t * n + 1 columns. Rows of similar size that share such a column form a block, keyed by its
   leader row.
4. Rows close enough to a leader that every pair must be linked form a clique, whose links are
   counted from its size without a product. If only components are needed, pairs already connected
   through links to leaders are skipped in every block.
5. For the remaining pairs, each block is split into parts, and each pair of parts is a tile handled
   by one task. The task accumulates overlaps and emits one row per document, never the pairs.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.llm.arrays import to_list_array, lengths_to_offsets
from starsift.llm.components import connected_components
from starsift.llm.overlaps import link_tile
from starsift.llm.shingles import shingle_sets
from starsift.llm.tables import materialize_stage
from starsift.llm.text_blocks import BLOCK_BYTES, TextBlocks
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import release
from starsift.plans.tasks import register_pickle_by_value

_ROWS = (
    "doc_id bigint, text_hash bigint, size bigint, set_id binary, oddness bigint, "
    "columns array<bigint>"
)
_LABEL = "struct<nameless: boolean, doc_id: bigint, text_hash: bigint>"
# Minimum entry count per row when sizing parts, since a part stores products as well as rows.
_LEAST_WEIGHT = 512
# Low bits of a row number reserved for ``monotonically_increasing_id``; the rest store ``oddness``.
_SERIAL_BITS = 53


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and per-task size limits. The size limits do not affect the result."""

    words: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    part_rows: int = 768

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10**6)


def jaccard_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    counts as a single shingle; a null or wordless text has no shingles and no links. The component
    id is the smallest ``doc_id`` reachable through links, or null if no reachable row has an id.
    ``n_links`` counts links to other rows, including duplicates. Empty input gives empty output,
    and no other columns are read.

    Cost is linear in the size of a group of exact and very close duplicates. Only rows near the
    threshold are multiplied with the rest of their group, in tiles distributed across executors.
    If ``count_links`` is false, ``n_links`` is omitted and rows linked to a leader are skipped too.
    """
    components = _assign_components(docs, settings, count_links)
    count_cols = ["n_links"] * count_links
    component_id = col("root.doc_id").alias("component_id")
    return components.select(
        "doc_id", col("size").alias("n_shingles"), component_id, *count_cols
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`jaccard_join` component, unchanged.

    Null ids sort last, and ties are broken by text hash. Rows with the same id and text count as
    one. Texts without words are never near-duplicates and are retained.
    """
    roots = _assign_components(docs, settings, count_links=False).filter(
        _row_label() == col("root")
    )
    # Casting the label to a string lets the join reuse the deduplication shuffle.
    label = _row_label().cast("string").alias("label")
    root_labels = materialize_stage(roots.select(label).distinct())
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )
    distinct_docs = keyed_docs.select(label, "row").dropDuplicates(["label"])
    return distinct_docs.join(root_labels.hint("merge"), "label").select("row.*")


def _row_label() -> Column:
    """Return a struct that identifies a row and sorts preferred rows first."""
    return struct(isnull("doc_id").alias("nameless"), "doc_id", "text_hash")


def _assign_components(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return every row with its component's ``root`` label and, optionally, its ``n_links``."""
    words, threshold = settings.words, settings.ratio
    rows = materialize_stage(
        TextBlocks(docs, settings.block_bytes).with_key_counts(
            lambda block: shingle_sets(block["text"], words)[:1],
            lambda block, get_counts: _build_matrix_rows(
                block, get_counts, words, threshold
            ),
            _ROWS,
        )
    )
    sets = materialize_stage(_distinct_sets(rows))
    members = _block_members(sets, threshold, count_links)
    tiles = _tiles(
        members if count_links else _merge_clusters(members), settings.part_rows
    )
    tile_links = tiles.groupBy("leader", "low", "high").applyInArrow(
        lambda tile: link_tile(tile, threshold),
        f"label {_LABEL}, root {_LABEL}, links bigint",
    )
    links = materialize_stage(tile_links.unionByName(_cluster_links(members)))
    release(members)

    roots = connected_components(links, "label", "root").withColumnRenamed(
        "node", "label"
    )
    partial_results = (
        sets.select("label", "set_id", (col("copies") - 1).alias("links"))
        .unionByName(links.drop("root"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
    )
    set_results = partial_results.groupBy("label").agg(
        F.max("set_id").alias("set_id"),
        coalesce(F.max("root"), "label").alias("root"),
        F.sum("links").alias("n_links"),
    )
    rows = rows.drop("columns", "oddness")
    singletons = rows.filter(isnull("set_id")).withColumns(
        {"root": _row_label(), "n_links": lit(0)}
    )
    candidates = lookup_join(
        rows.filter(isnotnull("set_id")),
        materialize_stage(set_results.drop("label")),
        "set_id",
    )
    release(sets, links)
    return candidates.unionByName(singletons).drop(
        *([] if count_links else ["n_links"])
    )


def _build_matrix_rows(
    block: pa.Table, get_counts: Callable, words: int, threshold: Fraction
) -> pa.Table:
    """Build the matrix rows for a text block, assigning a ``set_id`` to rows that can have a link.

    Shingles that occur only once are excluded from the id, provided rows that differ only in such
    shingles are linked. The block's first row for each id lists its shared ``columns``, rarest
    first. Its ``oddness`` is the scaled fraction of shingles much rarer than its median shingle,
    which is low for an unedited original.
    """
    shingles, sizes = shingle_sets(block["text"], words)
    frequencies = get_counts(shingles)
    offsets = lengths_to_offsets(sizes)
    n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    can_link = (n_shared > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    can_ignore_unique = (
        n_shared * threshold.denominator >= (2 * sizes - n_shared) * threshold.numerator
    )

    set_ids = [None] * len(block)
    seen_ids = set()
    columns = [shingles[:0]]
    rarity_scores, column_counts = np.zeros((2, len(block)), np.int64)
    for row in np.flatnonzero(can_link):
        span = slice(offsets[row], offsets[row + 1])
        key_shingles = (
            shingles[span][frequencies[span] > 1]
            if can_ignore_unique[row]
            else shingles[span]
        )
        set_ids[row] = hashlib.blake2b(
            key_shingles, digest_size=16, salt=sizes[row].tobytes()
        ).digest()
        if set_ids[row] not in seen_ids:
            seen_ids.add(set_ids[row])
            order = np.argsort(frequencies[span], kind="stable")
            sorted_frequencies = frequencies[span][order]
            n_rare = np.searchsorted(
                sorted_frequencies, sorted_frequencies[sizes[row] // 2] / 2, "right"
            )
            rarity_scores[row], column_counts[row] = (
                n_rare << 63 - _SERIAL_BITS
            ) // sizes[row], n_shared[row]
            columns.append(shingles[span][order[-n_shared[row] :]])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "size": sizes,
            "set_id": pa.array(set_ids, pa.binary()),
            "oddness": rarity_scores,
            "columns": to_list_array(
                np.concatenate(columns).view(np.int64),
                lengths_to_offsets(column_counts),
            ),
        }
    )


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Deduplicate to one row per shingle set, numbered in ascending order of ``oddness``."""
    grouped = rows.filter(isnotnull("set_id")).groupBy("set_id", "size")
    row_number = shiftleft("oddness", _SERIAL_BITS) + monotonically_increasing_id()
    return grouped.agg(
        F.min(_row_label()).alias("label"),
        count("*").alias("copies"),
        F.max("oddness").alias("oddness"),
        F.max("columns").alias("columns"),
    ).withColumns({"number": row_number, "shared": F.size("columns").cast("bigint")})


def _min_overlap(ratio: Fraction) -> Column:
    """Return ``ceil(size * ratio)`` using integer arithmetic."""
    return expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )


def _prefix_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit each row's prefix columns for its own size band and those of any smaller match.

    The overlap must cover a larger fraction of the smaller row of a pair, so the common column
    falls within an even shorter prefix of that row. Only those entries, flagged by ``opens``, can
    create a block.
    """
    min_overlap = _min_overlap(threshold)
    min_overlap_if_smaller = _min_overlap(2 * threshold / (1 + threshold))
    own_band = floor(log2("size"))
    prefixes = sets.select(
        "number",
        F.slice("columns", 1, (col("shared") - min_overlap + 1).cast("int")).alias(
            "prefix"
        ),
        (col("shared") - min_overlap_if_smaller).alias("last_opening"),
        own_band.alias("own_band"),
        explode(sequence(floor(log2(min_overlap)), own_band)).alias("band"),
    )
    return prefixes.select("*", posexplode("prefix").alias("place", "column")).select(
        "number",
        xxhash64("column", "band").alias("key"),
        expr("band = own_band AND place <= last_opening").alias("opens"),
    )


def _block_members(
    sets: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Emit each row once per block, encoded as its symmetric difference from the block's leader.

    Rows in the same cluster (``circle``) need no comparison in a tile; see :func:`_cluster_leader`.
    """
    entries = _prefix_entries(sets, threshold)
    leaders = materialize_stage(
        entries.groupBy("key")
        .agg(
            F.min("number").alias("leader"),
            expr("count(*) > 1 AND bool_or(opens) AS useful"),
        )
        .filter("useful")
        .drop("useful")
    )
    blocks_by_row = lookup_join(entries, leaders, "key", "inner").groupBy("number")
    assignments = (
        sets.join(
            blocks_by_row.agg(collect_set("leader").alias("leaders")).hint("merge"),
            "number",
        )
        .withColumn("leader", explode("leaders"))
        .withColumn("earlier", F.filter("leaders", lambda other: other < col("leader")))
    )
    set_cols = ["size", "shared", "columns"]
    assignments = materialize_stage(
        assignments.select("leader", "earlier", "number", "label", "copies", *set_cols)
    )
    leader_sets = sets.selectExpr(
        "number AS leader", *(f"{name} AS leader_{name}" for name in set_cols)
    )

    members = materialize_stage(
        lookup_join(assignments, leader_sets, "leader", "inner")
        .withColumn("added", array_except("columns", "leader_columns"))
        .withColumn("overlap", col("shared") - F.size("added"))
        .withColumn(
            "columns", concat("added", array_except("leader_columns", "columns"))
        )
        .withColumn("circle", _cluster_leader(threshold, count_links))
        .select(*assignments.columns, "circle")
    )
    release(leaders, assignments)
    return members


def _cluster_leader(threshold: Fraction, count_links: bool) -> Column:
    """Return the leader of the cluster a row joins based on its ``overlap``, or null if none.

    For components, a link to the leader is sufficient. To count links, the cluster must be a
    clique: two rows share at least the leader's shingles that both contain, so they are linked if
    each uses at most half of the allowed difference. A row joins only its first clique, to avoid
    double-counting links.
    """
    overlap, size, (numerator, denominator) = (
        col("overlap"),
        col("size"),
        threshold.as_integer_ratio(),
    )
    if not count_links:
        is_linked = (
            overlap * (numerator + denominator)
            >= (size + col("leader_size")) * numerator
        )
        return when(is_linked, col("leader"))
    is_in_clique = (2 * overlap - col("leader_shared")) * (
        numerator + denominator
    ) >= 2 * size * numerator
    return F.min(when(is_in_clique, col("leader"))).over(Window.partitionBy("label"))


def _merge_clusters(members: DataFrame) -> DataFrame:
    """Merge clusters that share a row, and assign their rows the merged cluster in every block."""
    roots = connected_components(members, "number", "circle").toDF("number", "merged")
    merged = lookup_join(members, roots, "number").withColumn(
        "circle", coalesce("merged", "number")
    )
    return merged.drop("merged")


def _cluster_links(members: DataFrame) -> DataFrame:
    """Return each row's in-cluster link count, with the cluster's smallest label as ``root``."""
    rows = members.filter("circle = leader").select("circle", "label", "copies")
    clusters = rows.groupBy("circle").agg(
        F.min("label").alias("root"), F.sum("copies").alias("all")
    )
    joined = lookup_join(rows, materialize_stage(clusters), "circle", "inner")
    return joined.selectExpr("label", "root", "`all` - copies AS links").filter(
        "links > 0"
    )


def _tiles(members: DataFrame, part_rows: int) -> DataFrame:
    """Assign each member to a part and replicate it to every tile involving that part.

    A block's largest cluster by weight is ``settled``, meaning it needs no internal comparisons.
    Its parts are numbered last and paired only with the remaining (open) parts.
    """
    weight = F.sum(greatest(F.size("columns"), lit(_LEAST_WEIGHT))).alias("weight")
    largest_cluster = F.max(when(isnotnull("circle"), struct("weight", "circle")))
    settled_weight = zeroifnull(largest_cluster["weight"])
    part_weight = part_rows * _LEAST_WEIGHT
    cluster_weights = members.groupBy("leader", "circle").agg(weight)
    part_counts = cluster_weights.groupBy("leader").agg(
        largest_cluster["circle"].alias("settled"),
        ceil((F.sum("weight") - settled_weight) / part_weight).alias("open_parts"),
        ceil(settled_weight / part_weight).alias("settled_parts"),
    )
    joined = lookup_join(
        members,
        materialize_stage(part_counts.filter("open_parts > 0")),
        "leader",
        "inner",
    )

    is_settled = col("circle") == col("settled")
    label_hash = xxhash64("label")
    n_open = col("open_parts")
    n_settled = col("settled_parts")
    part = when(is_settled, n_open + pmod(label_hash, n_settled)).otherwise(
        pmod(label_hash, n_open)
    )
    partner_parts = sequence(
        lit(0), when(is_settled, n_open).otherwise(n_open + n_settled) - 1
    )
    return (
        joined.withColumn("part", part)
        .withColumn("partner", explode(partner_parts))
        .withColumns(
            {"low": least("part", "partner"), "high": greatest("part", "partner")}
        )
        .drop("settled", "open_parts", "settled_parts", "partner")
    )


register_pickle_by_value(__name__)
