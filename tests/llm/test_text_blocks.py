"""Global key counts are independent of the number of shuffle hops, and message counts are bounded."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import text_blocks
from starsift.llm.arrays import mix64
from starsift.llm.text_blocks import TextBlocks
from tests.llm.corpora import make_texts_df
from tests.support import assert_rows_equal, collect_rows


def make_number_lists(num_lists):
    """Generate lists that each contain 0 plus a random mix of repeated and unique numbers."""
    rng = np.random.default_rng(num_lists)
    return [
        [0, *rng.integers(1, 40 * num_lists, 60).tolist()] for _ in range(num_lists)
    ]


def count_keys(spark, number_lists):
    def parse_numbers(block):
        return np.array(b" ".join(block["text"].to_pylist()).split()).astype(np.int64)

    def extract_keys(block):
        return [mix64(parse_numbers(block).view(np.uint64))]

    def process_block(block, lookup_counts):
        return pa.table(
            {"number": parse_numbers(block), "n": lookup_counts(*extract_keys(block))}
        )

    texts = (
        " ".join(f"{number:07d}" for number in numbers) for numbers in number_lists
    )
    blocks = TextBlocks(make_texts_df(spark, enumerate(texts)), block_bytes=4 * 61 * 8)
    return blocks.with_key_counts(
        extract_keys, process_block, "number bigint, n bigint"
    )


@pytest.mark.parametrize("fan", [1024, 5, 2], ids=["one hop", "two hops", "five hops"])
def test_key_counts_are_global_for_any_fan_out(spark, monkeypatch, fan):
    monkeypatch.setattr(text_blocks, "MAX_FAN", fan)
    number_lists = make_number_lists(90)
    counts = Counter(number for numbers in number_lists for number in numbers)
    assert_rows_equal(
        count_keys(spark, number_lists),
        [(key, counts[key]) for key in counts.elements()],
    )


def test_messages_per_hop_scale_linearly_with_bounded_fan_in(spark, monkeypatch):
    def exchange_spy(messages, route):
        fan_ins.extend(
            size for _, size in collect_rows(messages.groupBy("receiver").count())
        )
        return original_exchange(messages, route)

    original_exchange = text_blocks._exchange
    messages_per_hop = []
    monkeypatch.setattr(text_blocks, "_exchange", exchange_spy)
    monkeypatch.setattr(text_blocks, "MAX_FAN", 4)
    for num_blocks in (16, 64):
        fan_ins = []
        count_keys(spark, make_number_lists(4 * num_blocks))
        assert max(fan_ins) <= 4
        messages_per_hop.append(sum(fan_ins) / np.emath.logn(4, num_blocks))
    assert messages_per_hop[1] <= 4.5 * messages_per_hop[0]
