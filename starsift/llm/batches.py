"""Single-column Arrow UDFs with input batched by byte size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.arrays import slices_by_size
from starsift.plans.tasks import register_pickle_by_value

BatchFunction = Callable[[pa.Array], Sequence]
T = TypeVar("T")


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8: nulls become empty strings, invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so their size must be bounded. The result is cached inside the
    worker's copy of the broadcast value, which is reused across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"tables": cloudpickle.dumps(args)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cloudpickle.loads(cache["tables"]))
        return cache["built"]

    return get_or_create


def with_batch_results(
    df: DataFrame,
    input_col: Column,
    schema: str,
    make_batch_fn: Callable[[], BatchFunction],
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Add or overwrite the columns in ``schema`` using a batch function, without a shuffle.

    Each task calls ``make_batch_fn`` once. The returned function receives string or binary values
    from ``input_col`` in batches of at most ``batch_bytes`` (or a single oversized value) and
    returns one array per output column. Input is rebatched because Spark batches by row count, so
    its batch sizes vary with text length.
    """
    output_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for values in batches:
            for batch_slice in slices_by_size(pc.binary_length(values), batch_bytes):
                outputs = zip(batch_fn(values[batch_slice]), fields, strict=True)
                columns = [pa.array(column, field.type) for column, field in outputs]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    udf = arrow_udf(process_batches, output_type).asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    output_cols = {field: col(temp_col)[field] for field in output_type.names}
    return (
        df.withColumn(temp_col, udf(input_col)).withColumns(output_cols).drop(temp_col)
    )


register_pickle_by_value(__name__)
