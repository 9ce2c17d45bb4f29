"""Intermediate tables materialized to shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.filesystem import ManagedDirectory
from starsift.plans.sizing import fits_broadcast

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Scratch tables hold mostly IDs and sums, so fall back from dictionary encoding early.
_SCRATCH_WRITE_OPTIONS = {"parquet.dictionary.page.size": str(64 << 10)}
_scoped_dirs: ContextVar[list[ManagedDirectory]] = ContextVar("block_folders")
_table_dirs: WeakKeyDictionary[DataFrame, ManagedDirectory] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode has a default."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> ManagedDirectory:
    """Create an empty subdirectory of the shared directory, deleted when the application exits."""
    scratch_dir = ManagedDirectory(spark, get_shared_dir(spark), "starsift")
    scratch_dir.remove_on_exit()
    return scratch_dir


def write_and_read(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame,
    store_fn: Callable[[DataFrame, str], DataFrame] = partial(
        write_and_read, **_SCRATCH_WRITE_OPTIONS
    ),
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. ``store_fn`` writes it and reads it back.

    Writing a table is preferred to ``checkpoint()`` because later scans can prune columns, and
    because its size on disk is known, which broadcast decisions depend on.
    """
    scratch_dir = create_scratch_dir(df.sparkSession)
    _scoped_dirs.get([]).append(scratch_dir)
    table = store_fn(df, f"{scratch_dir.path}/rows")
    _table_dirs[table] = scratch_dir
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. Other DataFrames are ignored."""
    for table in tables:
        if table in _table_dirs:
            _table_dirs.pop(table).remove()


def retain(table: DataFrame) -> DataFrame:
    """Exclude a materialized table from cleanup by the enclosing :func:`temporary_tables` block."""
    _scoped_dirs.get().remove(_table_dirs[table])
    return table


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a derived lookup table unless it is already known to fit in a broadcast."""
    return df if fits_broadcast(df) else materialize(df)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized in this block, or decorated function, on exit.

    Any result needed afterwards must be written elsewhere before then.
    """
    scratch_dirs: list[ManagedDirectory] = []
    token = _scoped_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()
