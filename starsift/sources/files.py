"""Tables with one row per file, such as exports and archives.

A file table has a name column and either a ``content`` or a ``path`` column. A folder is always
loaded as a manifest of paths, regardless of the downstream reader. Tasks open each path as a
stream, with no size limit. If Arrow cannot access the file system, Spark loads the contents
instead, which limits each file to 2 GB. The fallback depends on the file system, never on an
individual file.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Callable, Iterable, Iterator
from typing import IO, NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.plans.filesystem import absolute_path
from starsift.plans.sizing import literal_table, shuffle_partitions
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps Hadoop file system schemes to their Arrow equivalents, where Arrow supports them.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_BATCH_BYTES = 8 << 20


class TaskFile(NamedTuple):
    """One ``row`` of a file table within a task, with the task's cached ``connections``."""

    row: dict
    connections: dict[str, tuple[FileSystem, str]]

    def open(self) -> IO[bytes]:
        """Open the file as a seekable stream."""
        if "content" in self.row:
            return io.BytesIO(self.row["content"])
        # Parse only the root as a URI: Arrow rejects many characters that Spark leaves unescaped.
        if (root := _arrow_root_uri(self.row["path"])) not in self.connections:
            self.connections[root] = FileSystem.from_uri(root)
        filesystem, base_path = self.connections[root]
        path = base_path.rstrip("/") + unquote(urlsplit(self.row["path"]).path)
        return io.BufferedReader(filesystem.open_input_file(path), 1 << 20)


def list_files(spark: SparkSession, folder: str, pattern: str, name: str) -> DataFrame:
    """List each matching file under a folder: its ``path``, and its relative path as ``name``.

    Empty files are included. As in any Spark scan, names starting with ``_`` or ``.`` are skipped.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    root = absolute_path(spark, folder).rstrip("/") + "/"
    paths = sorted(files.inputFiles())
    rows = [(unquote(urlsplit(path).path).removeprefix(root), path) for path in paths]
    return literal_table(spark, rows, f"{name} string, path string")


def collect_paths(files: DataFrame) -> list[str]:
    """Collect a manifest's paths. The list is no larger than the one Spark keeps for any scan."""
    return [path for (path,) in files.select("path").collect()]


def scan_files(
    spark: SparkSession, paths: list[str], source: str, **options: str
) -> DataFrame:
    """Scan exactly these paths, escaping glob characters, and add file metadata to each row.

    ``path`` matches :func:`normalize_path` of the manifest; ``split`` is a byte offset in the file.
    """
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths]
    metadata_columns = {
        "path": normalize_path("_metadata.file_path"),
        "split": col("_metadata.file_block_start"),
    }
    return spark.read.load(escaped_paths, source, **options).withColumns(
        metadata_columns
    )


def normalize_path(column: str = "path") -> Column:
    """Normalize a file URI so that ``file:/a`` and ``file:///a`` compare equal."""
    return regexp_replace(column, "^([^/]*:)/+", "$1/").alias("path")


def distribute_files(files: DataFrame, name: str) -> DataFrame:
    """Distribute files across tasks as ``name`` and ``path``, falling back to ``content``."""
    if "path" not in files.columns:
        return files.select(name, "content")
    spark = files.sparkSession
    paths = collect_paths(files)
    if all(map(_is_arrow_accessible, set(map(_arrow_root_uri, paths)))):
        # Repartition explicitly: the manifest is too small for Spark to parallelize on its own.
        return files.select(name, "path").repartition(shuffle_partitions(spark))
    # Spark's scan skips empty files, so left join from the manifest to keep them.
    contents = scan_files(spark, paths, "binaryFile").select("path", "content")
    joined = files.select(name, normalize_path()).join(
        contents.hint("merge"), "path", "left"
    )
    return joined.select(name, coalesce("content", lit(b"")).alias("content"))


def map_files(
    files: DataFrame,
    name: str,
    read_fn: Callable[[TaskFile], Iterable[dict]],
    **columns: pa.DataType,
) -> DataFrame:
    """Flat-map ``read_fn`` over the rows of :func:`distribute_files`, keeping each ``name``."""
    schema = pa.schema({name: pa.string(), **columns})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size, connections = [], 0, {}
        for file_row in (
            item.as_py() for batch in batches for item in batch.to_struct_array()
        ):
            for row in read_fn(TaskFile(file_row, connections)):
                buffer.append({name: file_row[name], **row})
                buffer_size += sum(
                    len(value)
                    for value in row.values()
                    if isinstance(value, str | bytes)
                )
                if buffer_size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return files.mapInArrow(read_partition, from_arrow_schema(schema))


def compute_file_digests(files: DataFrame, name: str) -> DataFrame:
    """Return each file's ``name`` and the ``sha256`` of its content."""

    def compute_digest(file: TaskFile) -> list[dict]:
        with file.open() as stream:
            return [{"sha256": hashlib.file_digest(stream, "sha256").hexdigest()}]

    return map_files(
        distribute_files(files, name), name, compute_digest, sha256=pa.string()
    )


def _arrow_root_uri(path: str) -> str | None:
    """Return the Arrow root URI of a path's file system, or None if the scheme is unsupported."""
    scheme, host, *_ = urlsplit(path)
    return f"{ARROW_SCHEMES[scheme]}://{host}/" if scheme in ARROW_SCHEMES else None


def _is_arrow_accessible(root: str | None) -> bool:
    """Check that Arrow can access ``root``; it may lack Spark's native library or credentials."""
    if root is None:
        return False
    try:
        filesystem, base_path = FileSystem.from_uri(root)
        filesystem.get_file_info(base_path)
    except (OSError, pa.ArrowException):
        return False
    return True
