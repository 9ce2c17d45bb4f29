from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import jaccard
from starsift.llm.components import connected_components
from starsift.llm.jaccard import JoinSettings, drop_near_duplicates, jaccard_join
from starsift.llm.overlaps import sparse_product
from starsift.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from starsift.plans.sizing import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_text,
    make_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan


def brute_force_jaccard(rows, shingle_size=5, threshold=Fraction(4, 5)):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            if components[a] is not components[b]:
                components[a] |= components[b]
                for member in components[b]:
                    components[member] = components[a]
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[i]), min_ids[i], link_counts[i])
        for i, row in enumerate(rows)
    ]


def make_edge_case_corpus():
    base_text = make_text(130, "base")
    long_text = make_text(40_000, "long")
    chain_words = words(400, "chain")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two WORDS",
        "É b",
        "é b",
        long_text,
        replace_random_words(long_text, 200, 1),
    ]
    texts += [base_text] * 40 + [base_text.upper().replace(" ", "\t \n")]
    texts += [replace_random_words(base_text, n % 5, n) for n in range(120)]
    texts += [" ".join(chain_words[start : start + 64]) for start in range(0, 300, 6)]
    texts += [make_text(90, "shared") + " " + make_text(n % 20, n) for n in range(60)]
    texts += [make_text(30, n, vocabulary=2) for n in range(60)]
    # A pair sharing 80 of 100 shingles is exactly at the threshold; 79 is just below it.
    texts += [
        make_text(count, seed)
        for seed, prefix_len in (("on", 84), ("off", 83))
        for count in (104, prefix_len)
    ]
    # Shared prefix, unique suffixes: these match each other with a 10-word suffix but not with 11.
    texts += [
        f"{make_text(84, k)} {make_text(k, (k, n))}"
        for k in (10, 11, 12)
        for n in range(3)
    ]
    texts += [make_text(84, 12)]
    Random(1).shuffle(texts)
    return [(3 * n - 100, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize("density", [0.002, 0.05, 0.6])
def test_sparse_product_matches_dense_product(density):
    dense = np.random.default_rng(1).random((300, 1500)) < density
    sparse = pa.chunked_array([[np.flatnonzero(row) for row in dense]])
    left, right = np.arange(200), np.arange(120, 300)
    assert (
        sparse_product(sparse, left, right) == (dense[left] * 1.0) @ dense[right].T
    ).all()


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = Random(1).sample(range(1, 120), 119)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        (700, 700),
        *((900, n) for n in range(500, 600)),
    ]
    roots_df = connected_components(
        literal_table(spark, edges * 2, "a bigint, b bigint"), "a", "b"
    )
    expected_star_rows = [(n, 500) for n in [*range(501, 600), 900]]
    assert_rows_equal(roots_df, [(n, 1) for n in range(2, 120)] + expected_star_rows)


def test_join_matches_brute_force_when_groups_are_tiled(spark, no_broadcast):
    rows = make_edge_case_corpus()
    rows += [
        rows[5],
        (rows[6][0], rows[9][1]),
        (None, make_text(130, "base")),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows), "size", "block", "label", "n_links"
    )
    result_df = jaccard_join(docs, JoinSettings(block_bytes=50_000, part_rows=16))
    assert_rows_equal(result_df, brute_force_jaccard(rows))


@pytest.fixture
def tiled(monkeypatch):
    """Spy on `jaccard._tiles` and record the number of tile rows produced by each join."""
    row_counts, original_tiles = [], jaccard._tiles

    def spy_tiles(members, part_rows):
        tiles_df = original_tiles(members, part_rows)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)
    return row_counts


def test_loose_near_duplicates_are_grouped_without_tiling(spark, tiled):
    base_text = make_text(300, "base")
    rows = list(
        enumerate(
            [base_text, *(replace_random_words(base_text, 5, n) for n in range(3000))]
        )
    )
    result_df = jaccard_join(make_texts_df(spark, rows), count_links=False)
    assert_rows_equal(result_df.drop("n_shingles"), [(n, 0) for n, _ in rows])
    assert tiled == [0]


def test_close_near_duplicate_links_are_counted_without_tiling(spark, tiled):
    base_words = words(400, "base")
    # Each edit also appears in other variants, so no two distinct variants can be merged.
    edits = combinations(range(5, 395, 6), 2)
    texts = [
        " ".join("new" if n in positions else word for n, word in enumerate(base_words))
        for positions in edits
    ]
    rows = list(enumerate([*texts, *texts[:50], " ".join(base_words)]))
    result_df = jaccard_join(make_texts_df(spark, rows), JoinSettings(part_rows=16))
    assert_rows_equal(result_df, [(n, 396, 0, len(rows) - 1) for n, _ in rows])
    assert tiled == [0]


def test_custom_shingle_size_and_threshold(spark):
    rows = [(n, make_text(3 + n % 40, n, vocabulary=6)) for n in range(150)]
    result_df = jaccard_join(
        make_texts_df(spark, rows), JoinSettings(words=2, threshold=0.6)
    )
    assert_rows_equal(result_df, brute_force_jaccard(rows, 2, Fraction(3, 5)))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_edge_case_corpus()
    root_ids = {
        doc_id
        for doc_id, _, component, _ in brute_force_jaccard(rows)
        if doc_id == component
    }
    extra_rows = [
        *rows[:30],
        (None, make_text(130, "base")),
        (None, "no id"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows + extra_rows), "label", "root", "text_hash"
    )
    deduped_df = drop_near_duplicates(docs, JoinSettings(part_rows=16))
    assert deduped_df.columns == docs.columns
    assert get_physical_plan(deduped_df).count("Exchange hashpartitioning") == 2
    expected = [row for row in rows if row[0] in root_ids] + [(None, "no id")]
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(jaccard_join(make_texts_df(spark, [])), [])


def test_near_duplicate_groups_match_reference_sql(spark, small_dir):
    result_df = near_duplicate_groups(spark, small_dir)
    assert_matches_sql(result_df, small_dir, NEAR_DUPLICATE_GROUPS_SQL)
