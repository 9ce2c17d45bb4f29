import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsift.llm.queries import PIECE_TOKENIZER, token_lengths
from starsift.llm.tables import tokenizer_path
from starsift.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, read_input_rows


def make_reference_counter(tokenizer_name):
    if tokenizer_name.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer_path(tokenizer_name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [PIECE_TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_TEXTS[1:]) * 3,
        make_text(200, 1),
        "a" * 500,
        "x   y" * 40,
        "x ",
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, rows), "n_tokens", "n_bytes"
    )
    result_df = count_tokens(
        docs_df, tokenizer_path(name), batch_bytes=64, piece_chars=1
    )
    reference_counter = make_reference_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text))
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "n_bytes", "n_tokens"), expected)


def test_counts_long_texts_with_and_without_whitespace(spark):
    rows = list(
        enumerate([make_text(150_000, 2), "日本語の文章です。" * 20_000, " " * 30_000])
    )
    result_df = count_tokens(
        make_texts_df(spark, rows), tokenizer_path(PIECE_TOKENIZER)
    )
    reference_counter = make_reference_counter(PIECE_TOKENIZER)
    assert_rows_equal(
        result_df.select("doc_id", "n_tokens"),
        [(i, reference_counter(text)) for i, text in rows],
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        count_tokens(make_texts_df(spark, []), tokenizer_path(PIECE_TOKENIZER)), []
    )


def test_token_lengths_match_reference_on_sample_data(spark, tiny_dir):
    reference_counter = make_reference_counter(PIECE_TOKENIZER)
    lengths = [
        (i, len(t.encode()), reference_counter(t))
        for i, t, *_ in read_input_rows(tiny_dir, "documents")
    ]
    assert_rows_equal(
        token_lengths(spark, tiny_dir), [(*row, row[2] > 4096) for row in lengths]
    )
