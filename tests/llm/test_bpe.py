from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starsift.llm.arrays import flatten_strings
from starsift.llm.boundaries import BoundaryFinder
from starsift.llm.bpe import Encoder, decode_ids, encode_texts, make_encoder_getter
from starsift.llm.merges import LibraryMerges, RankedMerges
from starsift.llm.queries import BYTE_TOKENIZER, bpe_round_trip
from starsift.llm.tables import tokenizer_path
from starsift.llm.vocabulary import read_vocabulary
from starsift.plans.sizing import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, read_input_rows

TEXT_FRAGMENTS = [
    *"'stdm aé1!\n\t  \x00\x1c\x85日😀",
    "re",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def packed_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@pytest.mark.parametrize("merges", [RankedMerges, LibraryMerges])
def test_encoding_random_texts_matches_reference_tokenizer(path, library, merges):
    rng = Random(1)
    encoder = Encoder(read_vocabulary(path), merges)
    code_points = [*range(0xD800), *range(0xE000, 0x32000)]
    batches = [
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(10)))
            for _ in range(5000)
        ],
        ["".join(map(chr, rng.choices(code_points, k=8))) + "'s" for _ in range(500)],
        ["".join(rng.choices("aab", k=length)) for length in range(200)],
        [""],
        ["a"],
    ]
    for texts in batches:
        expected = [packed_ids(library, text) for text in texts]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_splits_words_at_byte_pairs_absent_from_all_tokens(path, library):
    assert not any("qz" in token or "zq" in token for token in library.get_vocab())
    boundaries = BoundaryFinder(read_vocabulary(path)).find(
        *flatten_strings(pa.array(["aqzquit"]))
    )
    assert boundaries.tolist() == [0, 2, 3, 7]


def test_edge_case_and_long_texts_round_trip(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(400_000, 1),
        make_text(5000, 2).replace(" ", ""),
        "=" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(make_texts_df(spark, rows), "ids", "decoded")
    actual = decode_ids(encode_texts(docs, path), path).select(
        "doc_id", "ids", "decoded"
    )
    assert_rows_equal(
        actual,
        [(doc_id, packed_ids(library, text), text or "") for doc_id, text in rows],
    )
    assert "Exchange" not in get_physical_plan(actual)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, path, library):
    rng = Random(2)
    id_lists = [rng.choices([*range(90, 260), 50256, 60000], k=6) for _ in range(300)]
    rows = [(i, np.array(ids, "<u4").tobytes()) for i, ids in enumerate(id_lists)]
    actual = decode_ids(
        literal_table(spark, [*rows, (-1, None)], "n int, ids binary"), path
    )
    expected = [
        (i, library.decode(ids, skip_special_tokens=False))
        for i, ids in enumerate(id_lists)
    ]
    assert_rows_equal(actual.select("n", "decoded"), [*expected, (-1, "")])


def test_invalid_utf8_becomes_replacement_characters(spark, path):
    # The input is deliberately invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert_rows_equal(
        encode_texts(docs, path, round_trip=True).select("decoded"), [("a�b",)]
    )


def test_empty_input_returns_no_rows(spark, path):
    assert_rows_equal(encode_texts(make_texts_df(spark, []), path), [])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(tokenizer_path("word_bpe_49k.json"))


def test_sample_data_digests_match_reference(spark, tiny_dir, library):
    encoded = [
        (i, packed_ids(library, t), t)
        for i, t, *_ in read_input_rows(tiny_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in encoded
    ]
    assert_rows_equal(bpe_round_trip(spark, tiny_dir), expected)


def test_encoder_is_reused_across_tasks_on_a_worker(spark, path):
    get_encoder = make_encoder_getter(spark, path)

    def count_uses(batches):
        for _ in batches:
            encoder = get_encoder()
            encoder.uses = getattr(encoder, "uses", 0) + 1
            yield pa.record_batch({"uses": [encoder.uses]})

    uses = spark.range(64, numPartitions=64).mapInArrow(count_uses, "uses bigint")
    assert uses.filter("uses > 1").count() > 0
