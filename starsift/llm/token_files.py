"""Store a corpus as one compressed, randomly accessible stream of token ids in document order.

The stream is split into segments of whole documents. Each segment is encoded as patched
frame-of-reference blocks (see :mod:`starsift.llm.patched_blocks`) with an index of block offsets.
Parquet serves only as the container, providing atomic task commits on any file system that Spark
can write to. Two tables are committed together as one version of a
:class:`~starsift.sources.store.VersionedStore`::

    segments   part, first, size, doc_ids, lengths, block_starts, blocks
    parts      part, part_start, part_size, longest_segment

Each part is one file. A segment holds ``size`` ids starting at stream position
``part_start + first``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from starsift.llm.arrays import (
    to_binary_array,
    to_list_array,
    slices_by_size,
    flatten_strings,
    lengths_to_offsets,
)
from starsift.llm.batches import sanitized_text
from starsift.llm.bpe import BATCH_BYTES, ID_TYPE, make_encoder_getter
from starsift.llm.merges import LibraryMerges
from starsift.llm.patched_blocks import BLOCK_SIZE, pack_blocks, unpack_blocks
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import write_and_read
from starsift.plans.sizing import literal_table
from starsift.plans.tasks import register_pickle_by_value
from starsift.sources.store import VersionedStore

_SEGMENTS_SCHEMA = (
    "part bigint, first bigint, size bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block_starts array<bigint>, blocks binary"
)
_PARTS_SCHEMA = (
    "part bigint, part_start bigint, part_size bigint, longest_segment bigint"
)
# Segment rows are large: the writer must check sizes often, and readers buffer a whole row group.
_FILE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
    ids_per_segment: int = 1 << 17,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids to the store at ``path``.

    Fragments missing from a worker's cache are encoded with the ``tokenizers`` library. Documents
    are sorted by ascending ``doc_id``, with nulls last and ties broken by text hash. Duplicate rows
    are preserved. A null or empty text produces only the end id, and empty input produces an empty
    stream. No other columns are read. An interrupted write can safely be rerun, and readers see the
    previous version until it commits.
    """
    spark = docs.sparkSession
    get_encoder = make_encoder_getter(spark, tokenizer_file, LibraryMerges)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for batch in batches:
            encoder = get_encoder()
            for rows in slices_by_size(pc.binary_length(batch["text"]), BATCH_BYTES):
                doc_ids = batch["doc_id"][rows]
                ids = encoder.encode(batch["text"][rows])
                lengths = (
                    pc.binary_length(ids).to_numpy().astype(np.int64)
                    // ID_TYPE.itemsize
                    + 1
                )
                for span in slices_by_size(lengths, ids_per_segment):
                    data, offsets = flatten_strings(ids[span])
                    stream = np.insert(
                        data.view(ID_TYPE), offsets[1:] // ID_TYPE.itemsize, end_id
                    )
                    yield _build_segment_batch(
                        position,
                        doc_ids[span],
                        lengths[span],
                        *pack_blocks(stream, percentile),
                    )
                    position += len(stream)

    # The input partition id is only a salt, to avoid skew from heavily duplicated rows.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitized_text().alias("text"),
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    segments = (
        texts.orderBy(sort_keys)
        .select("doc_id", "text")
        .mapInArrow(encode_partition, _SEGMENTS_SCHEMA)
    )
    with VersionedStore(spark, path).commit() as out:
        written = write_and_read(segments, f"{out.path}/segments", **_FILE_OPTIONS)
        sizes = sorted(
            written.groupBy("part").agg(F.sum("size"), F.max("size")).collect()
        )
        starts = accumulate((size for _, size, _ in sizes), initial=0)
        parts = [
            (part, start, *rest)
            for (part, *rest), start in zip(sizes, starts, strict=False)
        ]
        out.write("parts", literal_table(spark, parts, _PARTS_SCHEMA).coalesce(1))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a row per document with ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    The ids include the end id and are packed as little-endian unsigned 32-bit integers.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, payload, block_starts in _iter_segments(batches):
            lengths = segment["lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        unpack_blocks(payload, block_starts), offsets
                    ),
                }
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _placed(*_open_tables(spark, path)).mapInArrow(decode_documents, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read stream positions ``[start, stop)`` as chunks with ``start`` and ``ids`` columns.

    Parts and row groups outside the range are pruned from the scan, and only the blocks that
    overlap the range are unpacked.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, payload, block_starts in _iter_segments(batches):
            segment_start = segment["start"].as_py()
            low = max(start - segment_start, 0)
            high = min(stop - segment_start, segment["size"].as_py())
            ids = unpack_blocks(
                payload, block_starts[low // BLOCK_SIZE : (high - 1) // BLOCK_SIZE + 1]
            )
            chunk = ids[low % BLOCK_SIZE :][: high - low]
            yield pa.record_batch(
                {"start": [segment_start + low], "ids": [chunk.tobytes()]}
            )

    def overlaps(start_col: str, size_col: str) -> str:
        return f"greatest({start_col}, {start:d}) < least({start_col} + {size_col}, {stop:d})"

    segments, parts = _open_tables(spark, path)
    part_info = struct("part", "part_start", "longest_segment")
    matching_parts = parts.filter(overlaps("part_start", "part_size"))
    first_part, last_part = matching_parts.agg(
        F.min(part_info), F.max(part_info)
    ).first()
    pushdown_filter = lit(False)
    part = col("part")
    segment_offset = col("first")
    if first_part:
        lower_bound = start - first_part["part_start"] - first_part["longest_segment"]
        pushdown_filter = (
            part.between(first_part["part"], last_part["part"])
            & ((part > first_part["part"]) | (segment_offset > lower_bound))
            & (
                (part < last_part["part"])
                | (segment_offset < stop - last_part["part_start"])
            )
        )
    matching_segments = _placed(
        segments.filter(pushdown_filter), matching_parts
    ).filter(overlaps("start", "size"))
    return matching_segments.mapInArrow(decode_range, "start bigint, ids binary")


def _build_segment_batch(
    position: int,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    payload: np.ndarray,
    block_starts: np.ndarray,
) -> pa.RecordBatch:
    def single_row_offsets(values) -> np.ndarray:
        return np.array([0, len(values)])

    return pa.record_batch(
        {
            "part": [TaskContext.get().partitionId()],
            "first": [position],
            "size": [lengths.sum()],
            "doc_ids": to_list_array(doc_ids, single_row_offsets(doc_ids)),
            "lengths": to_list_array(lengths, single_row_offsets(lengths)),
            "block_starts": to_list_array(
                block_starts, single_row_offsets(block_starts)
            ),
            "blocks": to_binary_array(payload, single_row_offsets(payload)),
        }
    )


def _open_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    version_dir = VersionedStore(spark, path).latest().path
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{version_dir}/segments")
    return segments, spark.read.schema(_PARTS_SCHEMA).parquet(f"{version_dir}/parts")


def _placed(segments: DataFrame, parts: DataFrame) -> DataFrame:
    return lookup_join(segments, parts, "part").withColumn(
        "start", expr("part_start + `first`")
    )


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each segment row with its payload and block offsets."""
    for batch in batches:
        for segment in batch.to_struct_array():
            payload = np.frombuffer(segment["blocks"].as_buffer(), np.uint8)
            yield segment, payload, segment["block_starts"].values.to_numpy()


register_pickle_by_value(__name__)
