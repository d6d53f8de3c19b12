"""Exactly-once micro-batch sinks whose cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from platbook.sources.scratch import scratch_scope
from platbook.sources.table import MicroBatch, Table

# Number of writes at which a merge-on-read table is compacted regardless of row counts.
MAX_WRITES = 32


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, MicroBatch], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a foreachBatch query. Without a `trigger_interval`, such as '1 minute', it stops once it has caught up."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, MicroBatch(query_id or checkpoint, batch_id))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that stores upserts as appends and applies `combine` on read to get the current rows.

    `combine` must give the same result regardless of how its input was previously grouped and combined. The
    table is compacted only when the appended row count reaches the compacted row count, or at MAX_WRITES writes.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        stored = self.table.read()
        return self.combine(stored) if len(self.table.rows_per_write()) > 1 else stored

    def merge(self, updates: DataFrame, batch: MicroBatch) -> None:
        """Upsert `updates`, which must already be combined within the batch."""
        compacted_count, *appended_counts = self.table.rows_per_write() or [0]
        if appended_counts and (
            sum(appended_counts) >= compacted_count
            or len(appended_counts) + 1 >= MAX_WRITES
        ):
            stored = self.table.read()
            self.table.replace(
                self.combine(stored.unionByName(updates.select(*stored.columns))), batch
            )
        else:
            self.table.append(updates, batch)
