"""Merkle manifest with one root hash for a corpus and an inclusion proof for each document.

Each source has a Merkle tree over its documents. The roots of these trees, the *subroots*, are the
leaves of a top-level tree. All hashes are lowercase hex SHA-256, and a parent is the hash of its
children's concatenated hex digests.

Trees are built one level at a time. Each level is self-joined on computed sibling indices, and the
first node of each sibling group emits the parent. Proofs are propagated from parents to children
with similar joins. No join key has more than ``arity`` rows, so even a very large source is spread
across all tasks without skew, and each level is a fraction of the size of the one below it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    transform,
    zeroifnull,
)

from starsift.operators.columns import append_rows
from starsift.operators.ranking import add_row_number_distributed
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize, release, temporary_tables
from starsift.plans.sizing import fits_broadcast

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MANIFEST_COLUMNS = ("doc_id", "source", "position", "leaf", "subroot", "root", "proof")
_NODE_KEY = ["tree", "index"]
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


class _MerkleForest(NamedTuple):
    """Merkle trees stored as node rows with ``tree``, ``index``, ``hash`` and level ``width``.

    ``levels`` holds the non-root nodes from the leaves up, with their sibling hashes in ``before``
    and ``after``. ``tops`` holds the root node of each tree and its ``height``.
    """

    levels: list[DataFrame]
    tops: DataFrame
    arity: int


def leaf_hash(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<value>``, or ``-`` if it is null."""
    texts = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return _hash(*(coalesce(field, lit("-")) for field in encoded))


def build_manifest(
    docs: DataFrame, arity: int = 2, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document with :data:`MANIFEST_COLUMNS` and the columns in ``keep``.

    Leaves are sorted by ``doc_id`` within each source, and ``position`` is their zero-based index.
    Each group of ``arity`` nodes (the last may be smaller) is hashed into a parent until one node
    remains. Subroots are sorted by source in byte order. For each level up to the ``root``,
    ``proof`` lists the sibling hashes ``before`` and ``after`` the node on the document's path.

    A null source forms its own group. Null sources and IDs sort first, and ties on ID are broken by
    leaf hash. Duplicate rows get separate leaves, and null and empty texts hash differently. Texts
    of any length are hashed before any shuffle. Empty input returns an empty manifest. Other
    columns are ignored, regardless of their names.
    """
    if conflicts := set(keep) & set(MANIFEST_COLUMNS):
        raise ValueError(f"the manifest has its own columns {sorted(conflicts)}")
    forest, top_tree = _build_corpus_trees(docs, leaf_hash(), arity, keep)
    root = top_tree.tops.selectExpr(
        "*", "struct(hash AS root) AS above", f"{_EMPTY_PROOF} AS proof"
    )
    subroot_proofs = _propagate_proofs(top_tree, root).selectExpr(
        "entry.*", "struct(hash AS subroot, above.root) AS above", "proof"
    )
    return _propagate_proofs(forest, materialize(subroot_proofs)).selectExpr(
        "entry.doc_id",
        "entry.source",
        "index AS position",
        "hash AS leaf",
        "above.*",
        "proof",
        *(f"entry.`{name}`" for name in keep),
    )


@temporary_tables()
def corpus_root(docs: DataFrame, arity: int = 2, leaf: str | None = None) -> str | None:
    """Compute the same root hash as :func:`build_manifest` without generating proofs.

    If ``leaf`` names a column of precomputed leaf hashes, the text is not read. This can be used to
    check a manifest for completeness, since its rows only reproduce the published root if none were
    removed. Returns ``None`` for empty input.
    """
    _, top_tree = _build_corpus_trees(docs, col(leaf) if leaf else leaf_hash(), arity)
    return top_tree.tops.agg(F.max("hash")).first()[0]


def root_from_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf and its proof. A valid leaf yields the manifest's root."""
    return aggregate(
        proof, leaf, lambda node, step: _hash(step["before"], node, step["after"])
    )


def proof_siblings(proof: Column | str = "proof") -> Column:
    """Concatenate a proof's sibling hashes into one string, level by level and left to right."""
    per_level = transform(proof, lambda step: concat(step["before"], step["after"]))
    return array_join(per_level, "")


def verify_leaves(manifest: DataFrame, leaf: Column | str) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf``, and ``verified``, true if it equals ``root``.

    A null leaf yields a null root and fails verification. Existing columns with either name are
    overwritten.
    """
    recomputed = manifest.withColumn("folded_root", root_from_proof(leaf))
    return recomputed.withColumn("verified", expr("folded_root <=> root"))


def audit_documents(docs: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Reconcile a copy of a corpus with its manifest, trusting only the published ``root``.

    For each ``doc_id`` on either side, including null, count the rows that match (``intact``), are
    only in the manifest (``missing``) or are only in the copy (``unproven``). A modified document
    counts as both missing and unproven. Manifest entries with invalid proofs are ignored.

    Documents removed from both sides are not reported. Use :func:`corpus_root` to detect that case.
    """
    verified = manifest.filter(root_from_proof("leaf") == root)
    hashed = docs.select("doc_id", leaf_hash().alias("leaf"))
    combined = append_rows(
        verified.selectExpr("doc_id", "leaf", "1 AS listed", "0 AS found"),
        hashed.selectExpr("doc_id", "leaf", "0 AS listed", "1 AS found"),
    )
    leaf_counts = combined.groupBy("doc_id", "leaf").agg(
        F.sum("listed").alias("listed"), F.sum("found").alias("found")
    )
    return leaf_counts.groupBy("doc_id").agg(
        expr("sum(least(listed, found)) AS intact"),
        expr("sum(greatest(listed - found, 0)) AS missing"),
        expr("sum(greatest(found - listed, 0)) AS unproven"),
    )


def _hash(*parts: Column | str) -> Column:
    return sha2(concat(*parts), 256)


def _build_corpus_trees(
    docs: DataFrame, leaf: Column, arity: int, keep: Sequence[str] = ()
) -> tuple[_MerkleForest, _MerkleForest]:
    """Build the per-source trees and the top-level tree over their roots."""
    if arity < 2:
        raise ValueError("a parent needs room for at least two children")
    entry = struct("doc_id", "source", *(col(f"`{name}`") for name in keep)).alias(
        "entry"
    )
    hashed = materialize(docs.select(entry, leaf.alias("hash")))
    # The input partition ID only acts as a salt, to avoid skew from heavily duplicated rows.
    order = [asc("entry.source"), asc("entry.doc_id"), "hash", "origin"]
    ranked = add_row_number_distributed(
        hashed.withColumn("origin", spark_partition_id()), order, "rank"
    )
    release(hashed)

    ranked = ranked.withColumn("source", col("entry.source"))
    spans = ranked.groupBy("source").agg(
        F.min("rank").alias("first"), count("*").alias("width")
    )
    sources = add_row_number_distributed(spans, ["first"], "tree")
    num_sources, max_width = sources.agg(count("*"), zeroifnull(F.max("width"))).first()
    leaves = lookup_join(ranked, sources, "source", "inner", null_safe=True).selectExpr(
        "tree", "rank - first AS index", "width", "hash", "entry"
    )
    forest = _build_forest(leaves, max_width, arity)
    subroots = forest.tops.selectExpr(
        "0L AS tree",
        "tree - 1 AS index",
        f"{num_sources}L AS width",
        "hash",
        "struct(*) AS entry",
    )
    return forest, _build_forest(materialize(subroots), num_sources, arity)


def _build_forest(leaves: DataFrame, max_width: int, arity: int) -> _MerkleForest:
    """Build and materialize each level. ``max_width`` is the leaf count of the largest tree."""
    nodes, levels, roots = leaves, [], []
    while True:
        roots.append(nodes.filter("width = 1").withColumn("height", lit(len(levels))))
        if max_width <= 1:
            return _MerkleForest(levels, append_rows(*roots), arity)
        levels.append(materialize(_with_siblings(nodes.filter("width > 1"), arity)))
        first_children = levels[-1].filter(f"index % {arity} = 0")
        nodes = first_children.select(
            "tree",
            expr(f"index div {arity} AS index"),
            expr(f"(width + {arity - 1}) div {arity} AS width"),
            _hash("hash", "after").alias("hash"),
            lit(None).cast(leaves.schema["entry"].dataType).alias("entry"),
        )
        max_width = -(-max_width // arity)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add sibling hashes using one self-join per sibling. Out-of-range indices match no row."""
    siblings = _with_join_hint(
        nodes.selectExpr("tree", "index AS wanted", "hash AS sibling")
    )
    level = nodes.selectExpr("*", "'' AS before", "'' AS after")
    slot = f"index % {arity}"
    for i in range(arity - 1):
        offset = f"{i} + int({i} >= {slot}) - {slot}"
        sibling_index = "index ^ 1" if arity == 2 else f"index + {offset}"
        joined = level.withColumn("wanted", expr(sibling_index)).join(
            siblings, ["tree", "wanted"], "left"
        )
        level = joined.selectExpr(
            *nodes.columns,
            "concat_ws('', before, if(wanted < index, sibling, NULL)) AS before",
            "concat_ws('', after, if(wanted > index, sibling, NULL)) AS after",
        )
    return level


def _propagate_proofs(forest: _MerkleForest, roots: DataFrame) -> DataFrame:
    """Propagate proofs from each tree's root down to its leaves.

    Each leaf inherits its root's ``above`` column, and its ``proof`` ends with its root's proof.
    """
    columns = [*_NODE_KEY, "hash", "entry", "above", "proof"]
    proofs = roots.filter(col("height") == len(forest.levels)).select(columns)
    for height, level in reversed(list(enumerate(forest.levels))):
        parents = proofs.selectExpr("tree", "index AS parent", "above", "proof").hint(
            "merge"
        )
        children = (
            level.withColumn("parent", expr(f"index div {forest.arity}"))
            .join(parents, ["tree", "parent"])
            .withColumn("proof", expr("concat(array(struct(before, after)), proof)"))
        )
        roots_at_height = roots.filter(col("height") == height)
        proofs = append_rows(children.select(columns), roots_at_height.select(columns))
    return proofs


def _with_join_hint(nodes: DataFrame) -> DataFrame:
    return broadcast(nodes) if fits_broadcast(nodes) else nodes.hint("merge")
