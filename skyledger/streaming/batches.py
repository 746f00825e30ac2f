"""Apply each micro-batch of a stream to a stored table exactly once.

Observations can arrive months late and must not be dropped, so a watermark cannot be used to evict
aggregation state. Running aggregates are therefore kept in the stored table, not on the executors.

Every job accepts a trigger ``interval`` such as ``"5 minutes"`` and runs until stopped. Without an
interval, it processes all available data and terminates, which suits scheduled runs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.sources.stored_table import StoredTable, checkpoint_with_affected_years
from skyledger.sources.tables import rebalance_by


def create_stream_writer(
    stream: DataFrame, table_path: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that checkpoints inside the table directory, so the two stay together."""
    writer = stream.writeStream.option("checkpointLocation", f"{table_path}/_progress")
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def start_idempotent_sink(
    stream: DataFrame,
    table: StoredTable,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` once per micro-batch.

    ``apply_batch`` must commit its batch ID to the table. Spark can replay the last batch after a
    restart; it is skipped if the table has already committed it.
    """

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Upstream stateful operators commit their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
        else:
            apply_batch(batch, batch_id)

    writer = create_stream_writer(stream, table.path, interval)
    return writer.outputMode("update").foreachBatch(apply_once).start()


def start_rewrite_aggregation(
    stream: DataFrame,
    table: StoredTable,
    combine: Callable[[DataFrame], DataFrame],
    summarise: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a small aggregate of the stream, rewriting the table on every batch.

    ``combine`` merges stored and new partial aggregates into the table's rows. ``summarise``
    converts a batch to partial aggregates; omit it if the rows are already in that form.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        partial = summarise(batch)
        merged = combine(table.read().select(*partial.columns).unionByName(partial))
        table.replace(merged, batch_id=batch_id)

    return start_idempotent_sink(stream, table, merge_batch, interval)


def start_append_aggregation(
    stream: DataFrame,
    table: StoredTable,
    combine: Callable[[DataFrame], DataFrame],
    summarise: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_rewrite_aggregation`, but for an aggregate that keeps growing.

    Each batch appends only its own partial aggregates, which are compacted once enough have
    accumulated. For a table partitioned by year, compaction rewrites only the affected years.
    Read the result with :func:`read_merged_aggregate`.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(combine(summarise(batch)), batch_id)
        if not table.is_due_for_compaction():
            return
        if table.by_year:
            additions, years = checkpoint_with_affected_years(table.additions())
            table.replace(
                rebalance_by(combine(table.read(years).union(additions)), "year"), years
            )
        else:
            table.replace(read_merged_aggregate(table, combine))

    return start_idempotent_sink(stream, table, append_batch, interval)


def read_merged_aggregate(
    table: StoredTable, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read a table written by :func:`start_append_aggregation`, merging uncompacted additions."""
    stored = table.read()
    return (
        combine(stored.union(table.additions())) if table.addition_paths() else stored
    )
