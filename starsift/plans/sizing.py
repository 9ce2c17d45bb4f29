"""Size estimates for choosing between broadcast and shuffle, and for setting parallelism."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from starsift.plans.filesystem import read_parquet_footer_stats

# Below this much input per core, a scan has too few splits to keep the cluster busy.
MIN_BYTES_PER_CORE = 2 << 20
# Minimum input size that justifies a Python task, and the maximum that one task should process.
HEAVY_TASK_BYTES_RANGE = (1 << 20, 64 << 20)
# Maximum in-memory size of a broadcast table, as a multiple of the broadcast threshold.
DECODED_SIZE_FACTOR = 8
_ROW_BYTES, _SLOT_BYTES = 16, 8
_SMALL_ROW_COUNT = 1000
_SIZE_CACHE_MAX_ENTRIES = 1000
_size_cache: dict[tuple, float] = {}


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its input file sizes.

    It overestimates filters, aggregates and joins. It does not account for rows added by a
    generator or a Python function, so materialize such a DataFrame before relying on the estimate.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only selects columns from files, so materializing it gains nothing."""
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() == "Project" and plan.outputSet().subsetOf(
        plan.child().outputSet()
    ):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and bool(df.inputFiles())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is known to be small enough to broadcast, both on disk and decoded.

    The on-disk limit is ``spark.sql.autoBroadcastJoinThreshold``. Repetitive values can compress
    100x, so the decoded size must also stay within :data:`DECODED_SIZE_FACTOR` times that limit.
    """
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= limit and _decoded_size_fits(
        df, DECODED_SIZE_FACTOR * limit
    )


def _decoded_size_fits(df: DataFrame, limit: int) -> bool:
    """Check the decoded size using the plan or Parquet footers, falling back to a full scan."""
    plan = df._jdf.queryExecution().optimizedPlan()
    max_rows = plan.maxRows()
    if max_rows.isDefined() and max_rows.get() <= _SMALL_ROW_COUNT:
        return True

    def estimate_from_footers() -> float:
        num_rows, num_values, string_bytes = read_parquet_footer_stats(
            df.sparkSession, files
        )
        return num_rows * _ROW_BYTES + num_values * _SLOT_BYTES + string_bytes

    def measure_by_scan() -> int:
        return (
            df.agg(F.sum(_value_bytes(F.struct("*"), df.schema) + _ROW_BYTES)).first()[
                0
            ]
            or 0
        )

    # Plans over the same files share cached footer stats. The key includes sizes to detect rewrites.
    files = frozenset(df.inputFiles())
    scans = plan.collectLeaves()
    scan_sizes = (
        str(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())
    )
    cache_key = hash(files), frozenset(scan_sizes)
    if files and all(file.endswith(".parquet") for file in files):
        if _get_cached_size(cache_key, estimate_from_footers) <= limit:
            return True
    return _get_cached_size((*cache_key, df.semanticHash()), measure_by_scan) <= limit


def _get_cached_size(key: tuple, compute_size: Callable[[], float]) -> float:
    if (size := _size_cache.get(key)) is None:
        if len(_size_cache) >= _SIZE_CACHE_MAX_ENTRIES:
            _size_cache.clear()
        size = _size_cache[key] = compute_size()
    return size


def _value_bytes(value: Column, data_type: DataType) -> Column:
    payload_bytes = lit(0).cast("bigint")
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            payload_bytes,
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes += array_size(value) * _SLOT_BYTES
    elif isinstance(data_type, StringType | BinaryType | ArrayType | MapType):
        payload_bytes += octet_length(value.cast("string"))
    return coalesce(payload_bytes, lit(0)) + _SLOT_BYTES


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Larger inputs already have a split for every core and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimated_bytes(df) >= cores * MIN_BYTES_PER_CORE
        or len(df.inputFiles()) >= cores
    ):
        return df
    return df.repartition(cores, *keys)


def choose_task_count(df: DataFrame) -> int:
    """Choose a task count for CPU-heavy work on a stored table: one per core, within size limits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_tasks, min_tasks = (
        estimated_bytes(df) // size + 1 for size in HEAVY_TASK_BYTES_RANGE
    )
    return max(min_tasks, min(cores, max_tasks))


def round_up_to_core_multiple(spark: SparkSession, tasks: float) -> int:
    """Round ``tasks`` up to a multiple of the core count, so no core is idle in the last wave."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(tasks / cores), 1)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the plan, which needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
