import string
import zlib
from base64 import b64encode
from collections import Counter
from random import Random

import numpy as np
import pytest
import regex

from corpus_pipeline import filter_by_language
from starsift.llm import language
from starsift.llm.language import (
    identify_languages,
    filter_recognized_languages,
    learn_profiles,
)
from starsift.llm.queries import predicted_languages
from starsift.llm.tables import read_documents
from starsift.plans.sizing import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    make_texts_df,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows_equal, collect_rows, read_input_rows


def gram_counts(*texts):
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", " ".join(texts)):
        padded = " " + "".join(letter.lower()[0] for letter in word) + " "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return {
        sum(ord(c) << 42 - 21 * i for i, c in enumerate(g)): n
        for g, n in counts.items()
    }


def top_ngrams(counts, limit):
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:limit]


def classify(text, profiles):
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    ngrams = top_ngrams(gram_counts(text), 300)

    def out_of_place_distance(profile):
        profile_ranks = {ngram: rank for rank, ngram in enumerate(profile)}
        return sum(
            abs(profile_ranks[g] - rank) if g in profile_ranks else 1000
            for rank, g in enumerate(ngrams)
        )

    min_distance, lang = min(
        (out_of_place_distance(profile), lang) for lang, profile in profiles.items()
    )
    return lang, 1 - min_distance / (1000 * len(ngrams))


@pytest.fixture(scope="module")
def profiles(spark, tiny_dir):
    return learn_profiles(read_documents(spark, tiny_dir))


def test_profiles_rank_ngrams_across_all_labelled_texts(profiles, tiny_dir):
    rows = read_input_rows(tiny_dir, "documents")
    assert profiles == {
        lang: top_ngrams(gram_counts(*(row[1] for row in rows if row[2] == lang)), 1000)
        for lang in {row[2] for row in rows}
    }


def test_ngram_counts_are_independent_of_window_size(monkeypatch):
    monkeypatch.setattr(language, "_WINDOW_CHARS", 7)
    texts = EDGE_CASE_TEXTS[1:]
    actual = list(
        zip(*language.count_ngrams(texts, np.arange(len(texts))), strict=True)
    )
    expected_counts = [sorted(gram_counts(text).items()) for text in texts]
    assert actual == [
        (i, *entry)
        for i, text_counts in enumerate(expected_counts)
        for entry in text_counts
    ]


def test_predictions_match_reference_out_of_place_measure(spark, profiles, tiny_dir):
    samples = {row[2]: row[1] for row in read_input_rows(tiny_dir, "documents")}
    mostly_german = (
        samples["en"] + " " + samples["de"] * (400_000 // len(samples["de"]))
    )
    distinct_cjk_chars = " ".join(map(chr, range(0x4E00, 0x5A00)))
    texts = [
        *EDGE_CASE_TEXTS,
        *samples.values(),
        "́",
        distinct_cjk_chars,
        mostly_german,
    ]
    rows = [*enumerate(texts), (None, "the end"), (None, "the end")]
    docs = with_conflicting_columns(make_texts_df(spark, rows), "score", "lang_pred")
    result_df = identify_languages(docs, profiles).select(
        "doc_id", "lang_pred", "score"
    )
    assert_rows_equal(
        result_df, [(doc_id, *classify(text, profiles)) for doc_id, text in rows]
    )
    assert classify(mostly_german, profiles)[0] == "de"


def test_ties_are_broken_by_language_name(spark):
    rows = [("zz", "same words"), ("aa", "same words"), (None, "other"), ("mm", None)]
    docs = literal_table(spark, rows, "lang string, text string")
    result_df = identify_languages(docs, learn_profiles(docs)).select(
        "lang", "lang_pred"
    )
    assert_rows_equal(
        result_df, [("zz", "aa"), ("aa", "aa"), (None, "aa"), ("mm", "und")]
    )


def test_language_is_undetermined_without_profiles(spark):
    empty_df = literal_table(spark, [], "lang string, text string")
    assert learn_profiles(empty_df) == {}
    assert identify_languages(empty_df, {}).count() == 0
    docs = make_texts_df(spark, [(1, "words"), (2, "123")])
    assert_rows_equal(
        identify_languages(docs, {}).select("lang_pred", "score"), [("und", 0.0)] * 2
    )
    assert_rows_equal(filter_recognized_languages(docs, {}), [(1, "words")])


def test_filter_drops_only_unrecognized_languages(spark, profiles, tiny_dir):
    valid_rows = [row[:2] for row in read_input_rows(tiny_dir, "documents")] + [
        (-1, "A.")
    ]
    rejected_rows = [
        (-2, None),
        (-3, "12 + 34"),
        (-4, "совсем другой язык"),
        (-5, "日本語"),
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, valid_rows + rejected_rows), "score"
    )
    filtered_df = filter_recognized_languages(docs, profiles)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), valid_rows)


@pytest.mark.parametrize("label", [None, "en"])
def test_filter_drops_gibberish_and_unknown_latin_script_languages(
    spark, small_dir, label
):
    # The gibberish and the Finnish and Polish sentences are synthetic test data.
    rng = Random(1)
    unknown_texts = [
        "".join(rng.choices(string.ascii_lowercase + "    ", k=5000)),
        b64encode(rng.randbytes(3000)).decode(),
        "Aamulla järven rannalla oli hiljaista, ja vanha kalastaja souti veneellään kohti saarta.",
        "Wczoraj wieczorem poszliśmy z przyjaciółmi nad rzekę, żeby popatrzeć na zachód słońca.",
    ]
    valid_rows = [row[1:3] for row in read_input_rows(small_dir, "documents")]
    rows = valid_rows + [(text, label) for text in unknown_texts]
    docs = literal_table(spark, rows, "text string, lang string")
    assert_rows_equal(filter_by_language(spark, docs, small_dir), valid_rows)


def test_held_out_accuracy(spark, small_dir):
    true_labels = {row[0]: row[2] for row in read_input_rows(small_dir, "documents")}
    predictions = collect_rows(predicted_languages(spark, small_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in predictions
    )
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = ["seen" if zlib.crc32(b"%d" % n) % 4 != 2 else "hidden" for n in range(20)]
    rows = [(n, make_text(30, n), label, None, None) for n, label in enumerate(labels)]
    result_df = predicted_languages(spark, write_documents(spark, tmp_path, rows))
    assert "hidden" in labels
    assert {row[2] for row in collect_rows(result_df)} == {"seen"}
