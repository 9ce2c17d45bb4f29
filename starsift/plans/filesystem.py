"""Hadoop filesystem operations that Spark's readers and writers do not expose."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host.

    The catalog would otherwise resolve a relative path against the warehouse directory.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def read_parquet_footer_stats(
    spark: SparkSession, file_uris: Iterable[str]
) -> tuple[int, int, float]:
    """Return the total row count, value count and unencoded string bytes of Parquet files.

    Only footers are read. The byte count is infinite if a writer did not record size statistics.
    """
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    uri_cls, path_cls, input_file_cls, reader_cls, options = (
        getattr(jvm, class_name)
        for class_name in (
            "java.net.URI",
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.util.HadoopInputFile",
            "org.apache.parquet.hadoop.ParquetFileReader",
            "org.apache.parquet.HadoopReadOptions",
        )
    )
    num_rows = 0
    num_values = 0
    string_bytes = 0
    options = options.builder(hadoop_conf).build()
    for uri in file_uris:
        with closing(
            reader_cls(
                input_file_cls.fromPath(path_cls(uri_cls(uri)), hadoop_conf), options
            )
        ) as reader:
            num_rows, row_groups = num_rows + reader.getRecordCount(), _to_python_list(
                reader.getRowGroups()
            )
        for chunk in (
            chunk
            for group in row_groups
            for chunk in _to_python_list(group.getColumns())
        ):
            num_values += chunk.getValueCount()
            if chunk.getType().name() == "BINARY":
                size_stats = chunk.getSizeStatistics()
                size = (
                    size_stats
                    and size_stats.getUnencodedByteArrayDataBytes().orElse(None)
                )
                string_bytes += math.inf if size is None else size
    return num_rows, num_values, string_bytes


def _to_python_list(java_list) -> list:
    """Copy a Java list by index. Iteration ends with a Java exception, which is slow over Py4J."""
    return [java_list.get(index) for index in range(java_list.size())]


class ManagedDirectory:
    """A uniquely named directory that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:16]}"
        self._filesystem, self._path = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._path)

    def touch(self, name: str) -> None:
        """Create an empty file in the directory."""
        self._filesystem.create(self._path.suffix(f"/{name}")).close()

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._filesystem.deleteOnExit(self._path)
