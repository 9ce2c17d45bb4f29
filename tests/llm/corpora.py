"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from starsift.llm.tables import DOCUMENTS_SCHEMA
from starsift.plans.sizing import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two  Words ",
    "it's they'll 'tis ''s \n\n  x  y",
    "naïve café İstanbul ǅ é ß",
    "日本語のテキスト、😀👩‍🔬",
    "nul\x00byte \x1c\x85 � ﻿",
    "before <|endoftext|> after<|endoftext|><s></s><unk> ▁mark",
    "12345 67.89 !!! ???",
]


def words(count: int, seed: object, vocabulary: int = 5000) -> list[str]:
    """Generate random words of two to eleven letters."""
    rng = Random(str(seed))
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [
        "".join("kvetaosnri"[int(d)] for d in str(n * n + 10)) + "x" * (n % 4)
        for n in word_ids
    ]


def make_text(count: int, seed: object, vocabulary: int = 5000) -> str:
    return " ".join(words(count, seed, vocabulary))


def replace_random_words(text: str, n_replacements: int, seed: object) -> str:
    """Return the text with up to ``n_replacements`` randomly chosen words replaced."""
    rng, tokens = Random(str(seed)), text.split(" ")
    for word in words(n_replacements, seed, vocabulary=30):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def make_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return literal_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, plus columns with edge-case names and types."""
    extra_columns = {
        name: lit("clash") for name in (*names, "row", "count", "odd.name", "odd name")
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def write_documents(spark: SparkSession, folder: Path, rows: Iterable[Sequence]) -> str:
    """Write rows as the documents table in ``folder`` and return the data directory path."""
    pq.write_table(
        literal_table(spark, rows, DOCUMENTS_SCHEMA).toArrow(),
        folder / "documents.parquet",
    )
    return str(folder)
