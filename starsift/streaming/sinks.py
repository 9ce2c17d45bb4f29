"""Exactly-once streaming sinks that write to a versioned store."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.plans.scratch import temporary_tables
from starsift.sources.changes import ChangeLog
from starsift.sources.store import VersionedStore

# Number of recent versions to retain, since readers may still be using a superseded one.
RECENT_VERSIONS = 3


def write_stream(
    stream: DataFrame,
    store: VersionedStore,
    build_tables: Callable[[DataFrame], Mapping[str, DataFrame]],
    interval: str | None = None,
    *,
    output_mode: str = "append",
    replace: bool = True,
) -> StreamingQuery:
    """Commit each micro-batch's ``build_tables`` output as a store version numbered by batch ID.

    The checkpoint is kept inside the store, so restarting on the same store resumes the query.
    Writes are idempotent: a batch replayed after a failure is skipped if its version was committed,
    and an uncommitted attempt is never visible. With ``replace``, each version supersedes the
    previous one; otherwise versions accumulate. The query processes all available data and stops,
    unless a trigger ``interval`` is given.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has(batch_id):
            # Stateful operators commit their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables(), store.commit(batch_id) as version:
            for name, table in build_tables(batch_df).items():
                version.write(name, table)
        if replace:
            store.prune(keep=RECENT_VERSIONS)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.path}/_progress")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def write_changes(
    stream: DataFrame,
    change_log: ChangeLog,
    compute_changes: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Commit only each micro-batch's changes, to avoid rewriting a potentially large table."""

    def build_tables(batch_df: DataFrame) -> dict[str, DataFrame]:
        change_log.prune(RECENT_VERSIONS)
        return {change_log.name: change_log.entry(compute_changes(batch_df))}

    return write_stream(
        stream,
        change_log.store,
        build_tables,
        interval,
        output_mode=output_mode,
        replace=False,
    )
