"""Write a stream to a warehouse with exactly-once semantics, one run per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.warehouse import Run, Warehouse


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Run, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query with trigger interval `every`, or `availableNow` if unset.

    The batch ID is committed atomically with the batch's tables. Spark replays a batch if the query
    stopped before checkpointing it, and the committed ID is used to detect the replay.
    """
    last_batch_key = f"{name}.last_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.run() as run:
            if batch_id > run.counters.get(last_batch_key, -1):
                process_batch(run, batch)
                run.counters[last_batch_key] = batch_id
            else:
                # A replayed batch must still be evaluated so that Spark commits its state store.
                batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
