"""Read text lines from zip archives.

A compressed stream is not splittable, so each member is decompressed by a single task. For archives
in a folder, the zip central directories are read first and each archive's members are distributed
across several tasks. These tasks only decompress: they emit blocks of whole lines, which are
shuffled, then split and parsed across the cluster. An archive passed as binary content is
decompressed in the task that reads its row.
"""

from __future__ import annotations

import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, split, substring_index

from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize
from starsift.plans.sizing import shuffle_partitions
from starsift.plans.tasks import register_pickle_by_value
from starsift.sources.files import TaskFile, distribute_files, map_files
from starsift.sources.tables import read_files

register_pickle_by_value(__name__)

BLOCK_BYTES = 32 << 10
_BLOCK_COLUMNS = {
    "member": pa.string(),
    "first_line_no": pa.int64(),
    "text": pa.string(),
    "repairs": pa.int64(),
    "error": pa.string(),
}
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
# Standard library errors for missing, truncated, corrupt, encrypted or unsupported archives.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archive_lines(spark: SparkSession, folder: str, member: str) -> DataFrame:
    """Read the lines of the named member from every zip file under a folder."""
    return explode_member_lines(
        extract_archives(read_files(spark, folder, "rating_archives"), [member]), member
    )


def extract_archives(
    archives: DataFrame, members: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Decompress the named members, matched by base name, into blocks of whole lines.

    The blocks are materialized. An unreadable archive produces no blocks, only one row with its
    ``error``. Pass the result to :func:`explode_member_lines`, :func:`unreadable_archives`
    and :func:`find_repaired_members`.
    """
    extract_fn = partial(
        _iter_archive_blocks, members=frozenset(members), block_bytes=block_bytes
    )
    assignments = distribute_members(archives, members)
    extracted = map_files(assignments, "archive_name", extract_fn, **_BLOCK_COLUMNS)
    blocks = materialize(
        extracted.repartition("archive_name", "member", "first_line_no")
    )
    # Checksums are verified at the end of a member, so a corrupt archive may emit blocks first.
    errors = (
        unreadable_archives(blocks)
        .groupBy("archive_name")
        .agg(F.min("error").alias("error"))
    )
    failed = materialize(errors)
    valid_blocks = lookup_join(
        blocks.filter("error IS NULL"), failed, "archive_name", "left_anti"
    )
    return valid_blocks.unionByName(failed, allowMissingColumns=True)


def distribute_members(archives: DataFrame, members: Sequence[str]) -> DataFrame:
    """Distribute members across tasks, as rows of an archive and the ``entries`` to extract.

    If a row has no ``entries``, its task extracts all the named members.
    """
    files = distribute_files(archives, "archive_name")
    if "content" in files.columns:
        return files
    num_tasks = shuffle_partitions(files.sparkSession)
    assign_fn = partial(_partition_members, members=frozenset(members), tasks=num_tasks)
    assignments = map_files(
        files, "archive_name", assign_fn, path=pa.string(), entries=pa.list_(pa.int64())
    )
    return assignments.repartition(num_tasks)


def explode_member_lines(blocks: DataFrame, member: str) -> DataFrame:
    """Explode a member into rows of ``archive_name``, ``member``, ``line_no`` and ``line``."""
    lines = blocks.filter(substring_index("member", "/", -1) == member).select(
        "archive_name",
        "member",
        "first_line_no",
        posexplode(split("text", "\n")).alias("offset", "line"),
    )
    line_no = col("first_line_no") + col("offset")
    return lines.select("archive_name", "member", line_no.alias("line_no"), "line")


def unreadable_archives(blocks: DataFrame) -> DataFrame:
    """Return the archives that could not be read, each with its ``error``."""
    return blocks.filter(col("error").isNotNull()).select("archive_name", "error")


def find_repaired_members(blocks: DataFrame) -> DataFrame:
    """Return the members with invalid UTF-8; ``repairs`` counts their U+FFFD replacements."""
    grouped = blocks.filter("repairs > 0").groupBy("archive_name", "member")
    return grouped.agg(F.sum("repairs").alias("repairs"))


def _find_members(
    archive: zipfile.ZipFile, members: frozenset[str]
) -> dict[int, zipfile.ZipInfo]:
    entries = enumerate(archive.infolist())
    return {
        index: info
        for index, info in entries
        if info.filename.split("/")[-1] in members
    }


def _partition_members(
    file: TaskFile, members: frozenset[str], tasks: int
) -> list[dict]:
    """Assign an archive's named members round-robin, largest first, to at most ``tasks`` rows."""
    try:
        with file.open() as source:
            matched = _find_members(zipfile.ZipFile(source), members)
    except _ARCHIVE_READ_ERRORS:
        # The extraction task retries the archive and reports any error.
        return [{"path": file.row["path"]}]
    by_size = sorted(matched, key=lambda index: -matched[index].file_size)
    task_ids = range(min(tasks, len(matched)))
    return [
        {"path": file.row["path"], "entries": sorted(by_size[i::tasks])}
        for i in task_ids
    ]


def _iter_archive_blocks(
    file: TaskFile, members: frozenset[str], block_bytes: int
) -> Iterator[dict]:
    try:
        with file.open() as source, zipfile.ZipFile(source) as archive:
            matched = _find_members(archive, members)
            for info in (
                matched[index] for index in file.row.get("entries") or matched
            ):
                with archive.open(info) as stream:
                    for block in _iter_line_blocks(stream, block_bytes):
                        yield {"member": info.filename, **block}
    except _ARCHIVE_READ_ERRORS as error:
        yield {"error": f"{type(error).__name__}: {error}"}


def _iter_line_blocks(stream: IO[bytes], block_bytes: int) -> Iterator[dict]:
    """Yield blocks of whole lines joined by LF, each with the number of its first line."""
    line_no = 1
    while block := stream.read(block_bytes) + stream.readline():
        block = block.replace(b"\r\n", b"\n").removesuffix(b"\n")
        text = block.decode("utf-8", errors="replace")
        repairs = text.count(_REPLACEMENT_CHAR) - block.count(
            _REPLACEMENT_CHAR.encode()
        )
        yield {"first_line_no": line_no, "text": text, "repairs": repairs}
        line_no += block.count(b"\n") + 1
