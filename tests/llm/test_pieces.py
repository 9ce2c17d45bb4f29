"""Test that encoding and decoding exactly match the reference SentencePiece library."""

import hashlib
import time
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from starsift.llm.merge_rounds import ABSORBED, MergeRounds
from starsift.llm.piece_model import read_piece_model
from starsift.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from starsift.llm.queries import PIECE_TOKENIZER, piece_round_trip
from starsift.llm.tables import read_tokenizer, tokenizer_path
from starsift.plans.sizing import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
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

TEXT_FRAGMENTS = [
    *"abeinrst=-. \n\t▁éßя日😀𐍈\x00",
    "  ",
    "the",
    "ing",
    "<s>",
    "<0x0A>",
    " " * 17,
    "=" * 33,
]


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def make_edge_case_texts(count):
    rng = Random(12)
    alphabets = (rng.sample(TEXT_FRAGMENTS, rng.randint(1, 8)) for _ in range(count))
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(60))) for alphabet in alphabets
    ]


def encode_all(codec, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def write_modified_model(model_file, output_dir, modify):
    proto = ModelProto.FromString(read_tokenizer(model_file))
    modify(proto)
    (output_dir / "changed.model").write_bytes(proto.SerializeToString())
    return str(output_dir / "changed.model")


def test_ids_and_decoded_texts_match_sentencepiece(spark, model_file, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_text(400_000, "long"),
        *make_edge_case_texts(500),
    ]
    encoded_df = encode_pieces(
        make_texts_df(spark, enumerate(texts)), model_file, round_trip=True
    )
    expected = [library.encode(text or "") for text in texts]
    assert_rows_equal(
        encoded_df.drop("text"),
        [
            (doc_id, ids, len(ids), library.decode(ids))
            for doc_id, ids in enumerate(expected)
        ],
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


@pytest.mark.parametrize("window", [4, 20, 96])
def test_ids_are_independent_of_window_size_and_word_cache(model_file, library, window):
    codec = PieceCodec(read_piece_model(model_file), window)
    texts = make_edge_case_texts(1200)
    for batch in (texts[:700], [], [""], texts[500:]):
        assert encode_all(codec, batch) == [library.encode(text) for text in batch]


@pytest.mark.parametrize(
    "parts", [[" "], ["a"], ["="], ["ab"], list("acgt"), ["in", "ter"]]
)
def test_very_long_word_is_encoded_exactly_within_time_limit(
    model_file, library, parts
):
    word = "x" + "".join(Random(1).choices(parts, k=300_001))
    codec = PieceCodec(read_piece_model(model_file))
    start_time = time.process_time()
    ids = encode_all(codec, [word])
    assert time.process_time() - start_time < 20
    assert ids == [library.encode(word)]


def test_merge_at_end_of_word_propagates_back_through_all_windows():
    # Each pair has higher merge priority than the one to its left, so word length determines every token.
    merges = np.array(
        [(left, left + 1, 1000 + left, 500 - left) for left in range(200)], np.int32
    )
    for length in (200, 201):
        tokens = MergeRounds(merges, 8)(
            np.arange(length, dtype=np.int32), np.array([0, length])
        )
        expected = [0] * (length % 2) + list(range(1000 + length % 2, 1000 + length, 2))
        assert tokens[tokens != ABSORBED].tolist() == expected


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model_file, library):
    rng = Random(3)
    id_pool = [
        0,
        1,
        2,
        *library.encode("  a the 𐍈 é\n"),
        *(3 + byte for byte in b" \xe2\x96\x81\xff"),
    ]
    id_lists = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(3000)]
    ids_df = literal_table(spark, enumerate(id_lists), "number int, ids array<int>")
    decoded_df = decode_pieces(ids_df, model_file).drop("ids")
    assert_rows_equal(
        decoded_df, [(i, library.decode(ids) or "") for i, ids in enumerate(id_lists)]
    )


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, model_file, library):
    id_lists = [None, [None], [-1], [32_000], [1 << 40]]
    ids_df = literal_table(spark, enumerate(id_lists), "number int, ids array<bigint>")
    decoded_df = decode_pieces(with_conflicting_columns(ids_df, "decoded"), model_file)
    assert_rows_equal(
        decoded_df.select("number", "decoded"),
        enumerate(["", *[library.decode([0])] * 4]),
    )


def test_model_without_byte_fallback_or_dummy_prefix(model_file, tmp_path):
    def modify(proto):
        proto.trainer_spec.byte_fallback = proto.normalizer_spec.add_dummy_prefix = (
            False
        )
        remaining_pieces = [
            entry
            for entry in proto.pieces
            if entry.type != entry.BYTE and entry.piece != "e"
        ]
        del proto.pieces[:]
        proto.pieces.extend(remaining_pieces)

    path = write_modified_model(model_file, tmp_path, modify)
    texts = make_edge_case_texts(600)
    codec = PieceCodec(read_piece_model(path))
    reference = SentencePieceProcessor(model_file=path)
    assert encode_all(codec, texts) == reference.encode(texts)
    decoded = codec.decode(*codec.encode(pa.array(texts)))
    assert decoded.to_pylist() == reference.decode(reference.encode(texts))


def test_rejects_model_that_normalizes_input(model_file, tmp_path):
    def modify(proto):
        proto.normalizer_spec.remove_extra_whitespaces = True

    with pytest.raises(ValueError, match="plain SentencePiece"):
        read_piece_model(write_modified_model(model_file, tmp_path, modify))


def test_conflicting_columns_and_empty_input(spark, model_file, library):
    docs = with_conflicting_columns(
        make_texts_df(spark, [(None, "two words")]), "ids", "n_tokens"
    )
    encoded_df = encode_pieces(docs, model_file)
    assert sorted(encoded_df.columns) == sorted(docs.columns)
    assert collect_rows(encoded_df.select("ids", "row")) == [
        (library.encode("two words"), "clash")
    ]
    assert (
        collect_rows(
            encode_pieces(make_texts_df(spark, []), model_file, round_trip=True)
        )
        == []
    )


def test_piece_round_trip_digests_match_sentencepiece(spark, tiny_dir, library):
    def expected_row(doc_id, text, *_):
        ids = library.encode(text or "")
        payloads = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
        )

    rows = read_input_rows(tiny_dir, "documents")
    assert_rows_equal(
        piece_round_trip(spark, tiny_dir), [expected_row(*row) for row in rows]
    )
