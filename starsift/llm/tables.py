"""Helpers for reading corpus tables and tokenizer files and materializing intermediate tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Tokenizer files are broadcast to every executor, so their size is capped.
MAX_TOKENIZER_BYTES = 64 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan ``<data_dir>/documents.parquet``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/embeddings.parquet``, whose vectors may contain floats or doubles."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    """Return the contents of a tokenizer file, which only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    return Path(path).read_bytes()


def materialize_stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its upstream shuffle files, which are no longer needed."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
