"""Versioned output folders with atomic multi-table commits.

Every run, merge or micro-batch writes plain Parquet tables into a new numbered subfolder and
adds a commit marker at the end::

    <store>/v00000003-<id>/<table>/part-*.parquet
    <store>/v00000003-<id>/_COMMITTED

Readers see only committed versions. Nothing is overwritten in place, so an interrupted job leaves
the previous result intact and can safely be rerun. A store supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.concurrency import run_concurrently
from starsift.plans.filesystem import ManagedDirectory, glob
from starsift.plans.scratch import create_scratch_dir, write_and_read

COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Version:
    """One version of a store: a folder of named Parquet tables."""

    spark: SparkSession
    path: str

    @property
    def number(self) -> int:
        """The zero-based version number."""
        return int(self.path.rsplit("/v", 1)[1].partition("-")[0])

    def has(self, name: str) -> bool:
        """Return whether the table exists in this version."""
        return bool(glob(self.spark, f"{self.path}/{name}"))

    def read(self, name: str) -> DataFrame:
        """Read a table from this version."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back for use in downstream steps."""
        return write_and_read(df, f"{self.path}/{name}")

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently.

        Pass a callable for any table that triggers Spark jobs while it is being built.
        """

        def write_table(name: str) -> DataFrame:
            table = tables[name]
            return self.write(name, table if isinstance(table, DataFrame) else table())

        written = run_concurrently(
            self.spark, [partial(write_table, name) for name in tables]
        )
        return dict(zip(tables, written, strict=True))


class VersionedStore:
    """A folder of versions. Defaults to a temporary folder in the shared scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (path or create_scratch_dir(spark).path).rstrip("/")
        self._written: dict[int, ManagedDirectory] = {}

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = glob(self.spark, f"{self.path}/v[0-9]*-*/{COMMIT_MARKER}")
        return [Version(self.spark, marker.rpartition("/")[0]) for marker in markers]

    def has(self, version_number: int) -> bool:
        """Return whether the given version has been committed."""
        return bool(
            glob(
                self.spark,
                f"{self.path}/{_format_version(version_number)}-*/{COMMIT_MARKER}",
            )
        )

    def is_empty(self) -> bool:
        """Return whether the store has no committed versions."""
        return not self.versions()

    def latest(self) -> Version:
        """Return the latest committed version."""
        return self._committed()[-1]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot table, which each version replaces, from the latest version."""
        return self.latest().read(name)

    def read_appended(self, name: str) -> DataFrame:
        """Read an append-only table across all committed versions."""
        return self.spark.read.parquet(
            *(f"{version.path}/{name}" for version in self._committed())
        )

    @contextmanager
    def commit(self, version_number: int | None = None) -> Iterator[Version]:
        """Open the next version for writing, and commit it if the block exits without error."""
        if version_number is None:
            version_number = (
                max((version.number for version in self.versions()), default=-1) + 1
            )
        version_dir = ManagedDirectory(
            self.spark, self.path, _format_version(version_number)
        )
        yield Version(self.spark, version_dir.path)
        version_dir.touch(COMMIT_MARKER)
        self._written[version_number] = version_dir

    def prune(self, keep: int) -> None:
        """Delete all but the latest ``keep`` versions committed by this instance."""
        self.prune_except(set(sorted(self._written, reverse=True)[:keep]))

    def prune_except(self, retained_versions: set[int]) -> None:
        """Delete the versions committed by this instance, except ``retained_versions``."""
        for version_number in self._written.keys() - retained_versions:
            self._written.pop(version_number).remove()

    def _committed(self) -> list[Version]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return versions


def _format_version(version_number: int) -> str:
    return f"v{version_number:08d}"
