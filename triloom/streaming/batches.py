"""Helpers for writing a stream to a warehouse with exactly-once micro-batch commits."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triloom.sinks.warehouse import Warehouse

# Commits all the actions for one micro-batch in a single call, like ``Warehouse.commit``.
Commit = Callable[..., object]


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Commit], None],
    warehouse: Warehouse,
    name: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls ``process_batch(batch_df, commit)`` for each micro-batch.

    Without a trigger ``interval`` such as ``1 minute``, it processes the available data and stops.
    Restarting with the same ``name`` resumes from the checkpoint. Spark then replays at most the
    last batch, which the warehouse detects by its batch ID.
    """
    change_id = f"stream-{name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        if warehouse.has_applied(change_id, batch_id):
            # Spark commits streaming state only after the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(
                batch_df, partial(warehouse.commit, change=change_id, step=batch_id)
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    ).start()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side first. Each batch has its own timestamp, which Spark logs and reuses on
    replay, so a row is new as long as it has been seen at only one timestamp.
    """
    grouped = stream_df.withColumn("_seen_at", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = (F.min("_seen_at") == F.max("_seen_at")).alias("_is_new")
    return grouped.agg(is_new).where("_is_new").drop("_is_new")
