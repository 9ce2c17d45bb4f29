"""Run a pipeline of corpus stages with checkpoints, so that an interrupted job can resume.

Each stage commits one version of a :class:`~starsift.sources.store.VersionedStore` with two
tables::

    rows     the stage's full output, which is the next stage's input
    report   step, stage, input_id, rows_in, rows_out
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from starsift.llm.tables import shuffle_cleanup, read_documents
from starsift.plans.scratch import temporary_tables
from starsift.plans.sizing import literal_table
from starsift.sources.store import VersionedStore

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
_REPORT_SCHEMA = (
    "step int, stage string, input_id bigint, rows_in bigint, rows_out bigint"
)


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Run the stages not yet committed to ``output_dir`` and return a report covering all stages.

    Read the final output with ``VersionedStore(spark, output_dir).read("rows")``. An interrupted
    stage is rerun from the start. If the store was written by different stages or from different
    input files, ``ValueError`` is raised and the store is left unchanged.
    """
    store = VersionedStore(spark, output_dir)
    docs = read_documents(spark, data_dir)
    input_id = _input_fingerprint(docs)
    completed = store.versions()
    recorded = [
        tuple(version.read("report").select("stage", "input_id").first())
        for version in completed
    ]
    if recorded != [(name, input_id) for name, _ in stages[: len(completed)]]:
        raise ValueError(
            f"{output_dir} holds the results of other stages or of other input files"
        )
    if completed:
        docs = completed[-1].read("rows")

    for step, (name, stage) in enumerate(stages[len(completed) :], len(completed)):
        with store.commit(step) as out, temporary_tables():
            result = stage(spark, docs, data_dir)
            with shuffle_cleanup(spark):
                written = out.write("rows", result)
            report = [(step, name, input_id, docs.count(), written.count())]
            out.write("report", literal_table(spark, report, _REPORT_SCHEMA))
        docs = written
    return store.read_appended("report").drop("input_id").orderBy("step")


def _input_fingerprint(df: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of the input files that contain rows."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    files = df.select(xxhash64(*metadata_cols).alias("file")).distinct()
    return files.agg(bit_xor("file")).first()[0]
