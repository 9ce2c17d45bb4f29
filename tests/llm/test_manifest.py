"""Test the manifest against reference Merkle trees and check that its proofs detect tampering."""

import pytest
from pyspark.sql.functions import expr, lit

from starsift.llm.manifest import (
    MANIFEST_COLUMNS,
    audit_documents,
    build_manifest,
    corpus_root,
    verify_leaves,
)
from starsift.llm.queries import MANIFEST_ARITY, corpus_manifest
from starsift.llm.tables import DOCUMENTS_SCHEMA
from starsift.plans.sizing import literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_text, with_conflicting_columns
from tests.llm.merkle_trees import build_reference_manifest
from tests.support import assert_rows_equal, collect_rows, read_input_rows

# The last two sources are in UTF-8 sort order; UTF-16 would sort them in reverse.
SOURCE_SIZES = {None: 2, "": 1, "Z": 3, "a": 4, "hot": 28, "é": 9, "￮": 1, "😀": 10}
ROWS = [
    *(
        (i * 7 - 20, EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)], "en", source, i or None)
        for source, size in SOURCE_SIZES.items()
        for i in range(size)
    ),
    *[(8, "repeated", None, "hot", 8)] * 3,
    (None, "no id", "-", "hot", 5),
    (1 << 62, make_text(200_000, "long"), "de", "hot", -1),
]


def expected_manifest(rows, arity):
    return [
        (row[0], row[3], *tree_fields)
        for row, *tree_fields in build_reference_manifest(rows, arity)
    ]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_manifest_matches_reference_merkle_trees(spark, arity):
    docs = literal_table(spark, ROWS, DOCUMENTS_SCHEMA).repartition(3)
    assert_rows_equal(build_manifest(docs, arity), expected_manifest(ROWS, arity))


@pytest.mark.usefixtures("no_broadcast")
def test_no_source_is_collected_into_one_task_when_broadcast_is_disabled(
    spark, all_plans
):
    manifest = build_manifest(literal_table(spark, ROWS, DOCUMENTS_SCHEMA), 3)
    assert_rows_equal(manifest, expected_manifest(ROWS, 3))
    plans = all_plans(manifest)
    assert not any(
        operator in plans
        for operator in ("Window", "collect_list", "Broadcast", "Python")
    )


@pytest.mark.parametrize("sources", [["a"], ["a", "a"], ["a", "b"]])
def test_single_node_is_its_own_root(spark, sources):
    rows = [(doc_id, "text", "en", source, 4) for doc_id, source in enumerate(sources)]
    manifest = build_manifest(literal_table(spark, rows, DOCUMENTS_SCHEMA), 3)
    assert_rows_equal(manifest, expected_manifest(rows, 3))


def test_empty_input_and_invalid_arguments(spark):
    docs = literal_table(spark, [], DOCUMENTS_SCHEMA)
    manifest = build_manifest(docs)
    assert (tuple(manifest.columns), collect_rows(manifest)) == (MANIFEST_COLUMNS, [])
    with pytest.raises(ValueError, match="two children"):
        build_manifest(docs, arity=1)
    with pytest.raises(ValueError, match="own columns"):
        build_manifest(docs, keep=["root"])


def test_verify_leaves_accepts_only_valid_leaf_despite_conflicting_columns(spark):
    docs = with_conflicting_columns(
        literal_table(spark, ROWS[:10], DOCUMENTS_SCHEMA), "hash", "tree", "root"
    )
    manifest = build_manifest(docs, 3, keep=["hash", "odd.name"])
    claimed_leaf = expr(
        "CASE position WHEN 0 THEN leaf WHEN 1 THEN sha2(leaf, 256) END"
    )
    result_df = verify_leaves(manifest, claimed_leaf).select(
        "position", "verified", "hash", "`odd.name`"
    )
    positions = [row[2] for row in expected_manifest(ROWS[:10], 3)]
    assert_rows_equal(
        result_df,
        [(position, position == 0, "clash", "clash") for position in positions],
    )


def test_audit_detects_modified_missing_added_and_forged_documents(spark):
    def make_docs(texts):
        rows = [(doc_id, text, "en", "web", 0) for doc_id, text in texts]
        return literal_table(spark, rows, DOCUMENTS_SCHEMA)

    manifest = build_manifest(
        make_docs([(1, "same"), (2, "old"), (3, "lost"), (4, "twice")])
    )
    root = manifest.first()["root"]
    # Forge a manifest entry that claims the real root hash.
    forged_df = build_manifest(make_docs([(6, "forged")])).withColumn("root", lit(root))
    tampered_docs = make_docs(
        [
            (1, "same"),
            (2, "new"),
            (4, "twice"),
            (4, "twice"),
            (5, "added"),
            (6, "forged"),
        ]
    )
    assert_rows_equal(
        audit_documents(tampered_docs, manifest.unionByName(forged_df), root),
        [
            (1, 1, 0, 0),
            (2, 0, 1, 1),
            (3, 0, 1, 0),
            (4, 1, 0, 1),
            (5, 0, 0, 1),
            (6, 0, 0, 1),
        ],
    )


def test_corpus_root_changes_when_an_entry_is_removed(spark, scratch_dir):
    entries = expected_manifest(ROWS[:6], 3)
    leaves = [(doc_id, source, leaf) for doc_id, source, _, leaf, *_ in entries]
    full_root, truncated_root = (
        corpus_root(
            literal_table(spark, rows, "doc_id long, source string, h string"), 3, "h"
        )
        for rows in (leaves, leaves[:-1])
    )
    assert (
        corpus_root(literal_table(spark, ROWS[:6], DOCUMENTS_SCHEMA), 3)
        == entries[0][5]
    )
    assert full_root == entries[0][5] != truncated_root
    assert corpus_root(literal_table(spark, [], DOCUMENTS_SCHEMA)) is None
    assert not list(scratch_dir.iterdir())


def test_corpus_manifest_matches_reference_on_sample_data(spark, tiny_dir):
    rows = read_input_rows(tiny_dir, "documents")
    assert_rows_equal(
        corpus_manifest(spark, tiny_dir), expected_manifest(rows, MANIFEST_ARITY)
    )
