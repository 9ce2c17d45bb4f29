import math
from collections import Counter
from itertools import combinations, product
from random import Random
from statistics import mean

import pytest
import regex
from pyspark.sql.functions import lit, xxhash64

from starsift.functions.hashing import seeded_uniform
from starsift.llm.fingerprints import (
    format_fingerprint,
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from starsift.llm.queries import document_fingerprints
from starsift.plans.sizing import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_text,
    make_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    read_input_rows,
)

FINGERPRINT_PART_TYPE = "struct<terms: int, signatures: array<bigint>>"
FINGERPRINT_TYPE = (
    f"struct<band: {FINGERPRINT_PART_TYPE}, secondary: {FINGERPRINT_PART_TYPE}>"
)
BAND = (0.5, 4.0)
BASE_TEXT = make_text(300, "base")
TEXTS = [
    BASE_TEXT,
    " ; ".join(reversed(BASE_TEXT.upper().split())),
    replace_random_words(BASE_TEXT, 3, 1),
    BASE_TEXT[: len(BASE_TEXT) // 2] + make_text(150, "other"),
    make_text(200_000, "long"),
    *(f"everywhere {make_text(300, n)}" for n in range(80)),
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
]


def extract_terms(text):
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def compute_similarities(spark, pairs):
    pairs_df = literal_table(
        spark, pairs, f"a {FINGERPRINT_TYPE}, b {FINGERPRINT_TYPE}"
    )
    return [
        value
        for (value,) in collect_rows(pairs_df.select(fingerprint_similarity("a", "b")))
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        make_texts_df(spark, enumerate(TEXTS)), "term", "code", "whole"
    )


@pytest.fixture(scope="module")
def lexicon(docs):
    return build_lexicon(docs, BAND)


@pytest.fixture(scope="module")
def prints(docs, lexicon):
    return dict(collect_rows(fingerprint_texts(docs, lexicon)))


def test_lexicon_is_sorted_idf_band_with_geometrically_shrinking_subsets(lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in extract_terms(text))
    band_terms = sorted(
        t
        for t, n in doc_freqs.items()
        if BAND[0] <= math.log(len(TEXTS) / n) <= BAND[1]
    )
    codes = dict(collect_rows(lexicon.terms))
    assert sorted(codes, key=codes.get) == ["", *band_terms]
    assert "everywhere" not in codes
    for subset in (0, 3, 10):
        fraction = sum(code >> subset & 1 for code in codes.values()) / len(band_terms)
        assert fraction == pytest.approx(0.8**subset, abs=0.03)


def test_signatures_match_iff_subset_terms_match(spark, lexicon, prints):
    codes = dict(collect_rows(lexicon.terms))
    out_of_band_terms = {
        (term,) for text in TEXTS for term in extract_terms(text) - codes.keys()
    }
    membership_cols = [
        seeded_uniform(1, lit(j), xxhash64("term")) < 0.8**j for j in range(32)
    ]
    membership_df = literal_table(
        spark, sorted(out_of_band_terms), "term string"
    ).select("term", *membership_cols)
    membership = {term: bits for term, *bits in collect_rows(membership_df)}
    membership |= {
        term: [code >> j & 1 for j in range(32)] for term, code in codes.items()
    }

    def expected_subsets(text, kind):
        terms = {
            term for term in extract_terms(text) if (term in codes) == (kind == "band")
        }
        if kind == "secondary" and not extract_terms(text):
            return [{("whole", text or "")}, *[None] * 31]
        return [
            {term for term in terms if membership[term][j]} or None for j in range(32)
        ]

    for kind in ("band", "secondary"):
        expected = [expected_subsets(text, kind) for text in TEXTS]
        term_counts, signatures = zip(
            *(prints[n][kind].values() for n in range(len(TEXTS))), strict=True
        )
        assert list(term_counts) == [len(subsets[0] or ()) for subsets in expected]
        for a, b in combinations(range(len(TEXTS)), 2):
            for j in range(32):
                assert (signatures[a][j] is None) == (expected[a][j] is None)
                assert (signatures[a][j] == signatures[b][j]) == (
                    expected[a][j] == expected[b][j]
                )


def test_adding_one_word_keeps_similarity_high_for_any_band_term_count(spark, lexicon):
    band_terms = sorted(term for term, _ in collect_rows(lexicon.terms) if term)
    rng = Random(1)
    band_counts = (0, 1, 3, 4, 5, 20, 59, 60, 61, 150, 300)
    texts = []
    for band_count, trial in product(band_counts, range(30)):
        added_term, *sampled_terms = rng.sample(band_terms, band_count + 1)
        text = " ".join(
            [
                *sampled_terms,
                *(f"q{trial}q{band_count}q{n}" for n in range(300 - band_count)),
            ]
        )
        texts += [text, f"{text} {added_term}", f"{text} z{trial}z{band_count}"]
    fingerprints = dict(
        collect_rows(fingerprint_texts(make_texts_df(spark, enumerate(texts)), lexicon))
    )
    for offset in (1, 2):
        scores = compute_similarities(
            spark,
            [
                (fingerprints[n], fingerprints[n + offset])
                for n in range(0, len(texts), 3)
            ],
        )
        assert (
            min(mean(scores[start : start + 30]) for start in range(0, len(scores), 30))
            > 0.7
        )


def test_similarity_decreases_with_edit_size(spark, prints):
    pairs = [(prints[0], prints[doc_id]) for doc_id in (1, 2, 3, 10)]
    reordered, lightly_edited, half_replaced, unrelated = compute_similarities(
        spark, pairs
    )
    assert 1 == reordered > lightly_edited > 0.5 > half_replaced >= unrelated == 0


@pytest.mark.parametrize(("changes", "least"), [(1, 0.7), (8, 0.4)])
def test_near_duplicates_stay_similar_when_they_are_a_third_of_the_corpus(
    spark, changes, least
):
    near_duplicates = [
        " ".join(words(changes, f"edit {n}") + BASE_TEXT.split()[changes:])
        for n in range(99)
    ]
    docs = make_texts_df(
        spark,
        enumerate(
            [BASE_TEXT, *near_duplicates, *(make_text(300, n) for n in range(200))]
        ),
    )
    fingerprints = dict(collect_rows(fingerprint_texts(docs, build_lexicon(docs))))
    scores = compute_similarities(
        spark, [(fingerprints[0], fingerprints[n]) for n in range(1, 300)]
    )
    duplicate_scores = scores[:99]
    unrelated_scores = scores[99:]
    assert least < mean(duplicate_scores) < 1
    assert min(duplicate_scores) > 0.1 > max(unrelated_scores)


def test_similarity_and_formatting_match_hand_computed_values(spark):
    pair = [
        (((1, [10, None, 3, None]), (4, [7, 8])), ((2, [10, 5, 4, None]), (12, [7, 8])))
    ]
    pair_df = literal_table(spark, pair, f"a {FINGERPRINT_TYPE}, b {FINGERPRINT_TYPE}")
    expected = (3**2 * 1 / 3 + 4**2 * 1) / (3**2 + 4**2)
    assert_rows_equal(
        pair_df.select(fingerprint_similarity("a", "b"), format_fingerprint("b")),
        [(expected, "2:a,5,4,;c:7,8")],
    )


def test_document_fingerprints_are_equal_for_identical_texts(spark, tiny_dir):
    fingerprints = dict(collect_rows(document_fingerprints(spark, tiny_dir)))
    pairs = {
        (text, fingerprints[doc_id])
        for doc_id, text, *_ in read_input_rows(tiny_dir, "documents")
    }
    assert (
        len(fingerprints)
        > len(pairs)
        == len(dict(pairs))
        >= len(set(fingerprints.values()))
        > 150
    )


def test_shuffle_join_and_duplicate_rows_do_not_change_fingerprints(
    docs, lexicon, prints, no_broadcast
):
    result_df = fingerprint_texts(docs.union(docs), lexicon, broadcast_bytes=0)
    assert sorted(collect_rows(result_df)) == sorted(prints.items())
    assert not regex.search(
        "Python|Arrow|Pandas|Broadcast", get_physical_plan(result_df)
    )


def test_null_key_is_preserved(spark, lexicon, prints):
    result_df = fingerprint_texts(make_texts_df(spark, [(None, BASE_TEXT)]), lexicon)
    assert collect_rows(result_df) == [(None, prints[0])]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_texts_df(spark, [])
    assert_rows_equal(fingerprint_texts(empty_df, build_lexicon(empty_df)), [])
