"""Write a stream to a store with exactly-once semantics for each micro-batch.

These streams must not drop late rows, which rules out watermarks, and without watermarks Spark's state
store would grow to hold the full history. State is therefore kept in time-partitioned tables. Each batch
reads only the affected partitions and, for large tables, appends only the changed rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.storage import Store, discarding_scratch

# Applies one micro-batch to the store. It runs inside a transaction.
Step = Callable[[DataFrame, Store], None]

LAST_BATCH = "last_batch"


def start(
    stream: DataFrame, store: Store, step: Step, every_seconds: int | None = None
) -> StreamingQuery:
    """Start or resume a stream. Without ``every_seconds``, stop after processing all available data.

    Spark replays a batch if the job stopped while processing it. The batch ID is committed atomically with the
    batch's writes, so a replayed batch is either skipped or reprocessed from the previous committed state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_store = store.reopen()
        if batch_id > current_store.marks.get(LAST_BATCH, -1):
            with discarding_scratch(store.spark), current_store.transaction():
                step(batch_df, current_store)
                current_store.marks[LAST_BATCH] = batch_id

    return start_foreach_batch(stream, store, process_batch, every_seconds)


def run_available_now(stream: DataFrame, store: Store, step: Step) -> Store:
    """Process all available data and return the updated store."""
    start(stream, store, step).awaitTermination()
    store = store.reopen()
    if LAST_BATCH not in store.marks:
        # No data has arrived yet, so run an empty batch to create the tables.
        with store.transaction():
            step(store.spark.createDataFrame([], stream.schema), store)
    return store


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    batch_fn: Callable[[DataFrame, int], None],
    every_seconds: int | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query checkpointed in the store. ``batch_fn`` must handle replayed batches itself."""
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    writer = stream.writeStream.option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    )
    return writer.foreachBatch(batch_fn).trigger(**trigger).start()


def get_affected_partitions(df: DataFrame, partition_col: Column) -> list[int]:
    """Return the sorted, distinct partition values (such as days or hours) in ``df``."""
    return sorted(value for (value,) in df.select(partition_col).distinct().collect())
