import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import parsing, repeats
from starsift.llm.arrays import flatten_strings, lengths_to_segment_ids, concat_ranges
from starsift.llm.queries import repeated_passages
from starsift.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    read_input_rows,
)


def brute_force_repeats(rows, window):
    seen, results = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append((doc_id, len(data), spans, kept_bytes))
    return results


def collect_repeat_rows(df):
    return [
        (i, n, [tuple(s.values()) for s in spans], kept_bytes)
        for i, n, spans, kept_bytes in collect_rows(df)
    ]


def make_edge_case_texts():
    rng, passage = Random(1), make_text(60, "passage")
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 3000,
        "ab" * 700,
        "\0" * 150,
        "日本語" * 90,
        "é" * 49 + "ab",
    ]
    texts += [
        passage,
        passage[:99] + "#",
        "#" + passage[7:107],
        passage[:60],
        passage[60:120],
    ]
    texts += [
        make_text(n % 9, n) + passage[n : n + 90 + n] + make_text(n % 7, -n)
        for n in range(150)
    ]
    texts += [replace_random_words(make_text(200, "base"), n % 6, n) for n in range(60)]
    texts += [
        "".join(rng.choices(["ab" * 20, "b" * 31, "\0" * 17], k=40)) for _ in range(40)
    ]
    return texts + ["".join(rng.choices("01", k=1500)) for _ in range(10)]


@pytest.mark.parametrize("window", [16, 37, 100])
def test_phrase_parse_and_suffix_order_sort_windows_lexicographically(
    window, monkeypatch
):
    monkeypatch.setattr(parsing, "_STRETCH", 5000)
    data, offsets = flatten_strings(pa.array(make_edge_case_texts()[1::3]))
    columns = zip(*parsing.parse_phrases(data, offsets, window), strict=True)
    _, first, last, trigger, _ = map(np.concatenate, columns)
    window_counts = last - first + 1
    raw_bytes = data.tobytes()
    starts = concat_ranges(first, window_counts)
    assert (
        starts == concat_ranges(offsets[:-1], (np.diff(offsets) - window + 1).clip(0))
    ).all()

    phrases = pa.array(
        [raw_bytes[a : b + window] for a, b in zip(first, last, strict=True)]
    )
    suffix_order = parsing.SuffixOrder(
        *flatten_strings(phrases), trigger - first, window
    )
    order, is_group_start = suffix_order.sort(
        lengths_to_segment_ids(window_counts), concat_ranges(0, window_counts)
    )
    windows = [raw_bytes[start : start + window] for start in starts[order]]
    assert windows == sorted(windows)
    assert is_group_start.tolist() == [
        a != b for a, b in zip(windows, [None, *windows], strict=False)
    ]


@pytest.mark.parametrize(
    ("window", "crowd"), [(100, 10**6), (100, 3), (17, 10**6), (17, 20)]
)
def test_remove_repeats_matches_brute_force_for_any_trigger_skew_threshold(
    spark, monkeypatch, window, crowd
):
    monkeypatch.setattr(repeats, "_CROWDED_BOUNDS", (crowd, crowd))
    monkeypatch.setattr(repeats, "_RECORDS_AT_ONCE", 500)
    monkeypatch.setattr(repeats, "_SUFFIXES_AT_ONCE", 5000)
    rows = [(5 * n - 70, text) for n, text in enumerate(make_edge_case_texts())]
    rows += [(1 << 62, make_text(50, "twice"))] * 2 + [(None, make_text(70, "twice"))]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows[::-1]), "block", "kept", "text_hash"
    )
    result_df = remove_repeats(docs, window, block_bytes=20_000)
    assert_rows_equal(collect_repeat_rows(result_df), brute_force_repeats(rows, window))


def test_very_long_texts(spark):
    long_text = make_text(70_000, "long")
    rows = list(
        enumerate(
            [
                long_text + long_text[:300_000],
                replace_random_words(long_text, 500, 1),
                "z" * 600_000,
            ]
        )
    )
    assert_rows_equal(
        collect_repeat_rows(remove_repeats(make_texts_df(spark, rows))),
        brute_force_repeats(rows, 100),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeats(make_texts_df(spark, [])), [])


def test_repeated_passages_matches_brute_force_and_scans_input_once(spark, tiny_dir):
    rows = sorted(row[:2] for row in read_input_rows(tiny_dir, "documents"))
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeats(rows, 100)
    ]
    result_df = repeated_passages(spark, tiny_dir)
    assert_rows_equal(result_df, expected)
    assert (
        get_physical_plan(result_df).split("Initial Plan")[0].count("documents.parquet")
        == 1
    )
